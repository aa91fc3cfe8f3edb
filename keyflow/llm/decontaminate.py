"""Finding benchmark passages in a corpus with a prefix-filtered containment join.

A benchmark item is cut into windows of 13 consecutive words (a shorter item is
one window).  A text contains a window only if it contains each of its words, so
one word is a necessary prefix; the corpus's rarest one leaves the fewest
candidates.  Each occurrence of that word in a text fixes where the window lies
(positional bound) and whether it fits (length bound); then the words around it
are compared with the item's one by one.

The benchmark is cut into blocks of a fixed number of words, so what is sent to
the executors is bounded whatever its size.  Texts are never shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from keyflow.llm.common import free_name, let, words_of
from keyflow.session import checkpoint_root

WINDOW = 13
BLOCK_WORDS = 1_000_000  # benchmark words sent to the executors at once

class WindowIndex:
    """Benchmark words by which windows are looked up: word -> [(item, place in the item)].

    Every window is looked up by its rarest word; neighbouring windows mostly share it,
    and windows of the same words are looked up once for each item.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], rarity: dict[bytes, int], window: int = WINDOW):
        self.items, self.window = items, window
        self.places: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, words) in enumerate(items):
            rank = [(rarity.get(w, 0), w, i) for i, w in enumerate(words)]
            first = {tuple(words[a:a + window]): a for a in range(max(0, len(words) - window), -1, -1)}
            for i in sorted({min(rank[a:a + window])[2] for a in first.values()}):
                self.places[words[i]].append((k, i))
        self.rare = frozenset(self.places)

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """(stretches of the text made of whole windows, ids of the items they come from)."""
        found, ids = [], set()
        present = self.rare.intersection(words)
        if present:
            for i, w in enumerate(words):
                if w in present:
                    for k, at in self.places[w]:
                        name, item = self.items[k]
                        size = min(self.window, len(item))
                        left = right = 0
                        while left + 1 < size and left < min(i, at) and words[i - left - 1] == item[at - left - 1]:
                            left += 1
                        most = min(size, len(words) - i, len(item) - at) - 1
                        while right < most and words[i + right + 1] == item[at + right + 1]:
                            right += 1
                        if left + right + 1 >= size:
                            start, end = i - left, i + right + 1
                            if found and start <= found[-1][1]:
                                start, end = min(start, found[-1][0]), max(end, found[-1][1])
                                found.pop()
                            found.append((start, end))
                            ids.add(name)
        return found, ids


def _rarity(docs: DataFrame, text_column: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many texts of the corpus each word of the (bounded) vocabulary occurs."""
    words = docs.sparkSession.sparkContext.broadcast(frozenset(vocabulary))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.iloc[:, 0]:
                seen.update(words.value.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    rows = docs.select(text_column).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in rows.collect()}


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, size: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items with words, read from the cluster a partition at a time, in blocks of about ``size`` words."""
    block, n = [], 0
    for row in benchmark.select(F.col(item_column).cast("string"), text_column).toLocalIterator():
        if words := words_of(row[1]):
            block.append((row[0] or "", words))
            n += len(words)
            if n >= size:
                yield block
                block, n = [], 0
    if block:
        yield block


FOUND = "n_words long, stretches array<struct<start: int, end: int>>, items array<string>"


def _finder(docs: DataFrame, index: WindowIndex) -> Callable[[Column], Column]:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @pandas_udf(FOUND)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                words = words_of(text)
                stretches, ids = shared.value.hits(words)
                rows.append((len(words), [{"start": a, "end": b} for a, b in stretches], list(ids)))
            yield pd.DataFrame(rows, columns=["n_words", "stretches", "items"])

    return find


def _covered(stretches: Column) -> Column:
    """How many places the stretches cover together."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    return F.aggregate(F.sort_array(stretches), start, lambda acc, x: F.struct(
        (acc["total"] + F.greatest(F.lit(0), x["end"] - F.greatest(acc["end"], x["start"]))).alias("total"),
        F.greatest(acc["end"], x["end"]).alias("end")), lambda acc: acc["total"].cast("long"))


def with_contamination(docs: DataFrame, benchmark: DataFrame, result: str, text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text",
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with a struct column ``result``: n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the words inside any occurrence of a benchmark window; a text is
    contaminated if they are at least a twentieth of its words.  Rows and other
    columns pass through untouched.  A null text has no words, a null or wordless
    item no windows; items sharing an id count as one.
    """
    checkpoint_root(docs.sparkSession)
    held, parts = docs, []
    for block in _blocks(benchmark, item_column, item_text_column, block_words):
        if parts:
            held = held.checkpoint()  # else the executors would hold the indexes of all blocks at once
        index = WindowIndex(block, _rarity(docs, text_column, {w for _, words in block for w in words}))
        parts.append(free_name(held, f"found_{len(parts)}", [result]))
        held = held.withColumn(parts[-1], _finder(docs, index)(F.col(text_column)))
    if not parts:
        parts.append(free_name(held, "found_0", [result]))
        held = held.withColumn(parts[-1], _finder(docs, WindowIndex([], {}))(F.col(text_column)))
    n_words = F.col(parts[0])["n_words"]
    items = F.sort_array(F.array_distinct(F.flatten(F.array(*[F.col(p)["items"] for p in parts]))))
    n_hit = _covered(F.flatten(F.array(*[F.col(p)["stretches"] for p in parts])))
    return held.withColumn(result, let(n_hit, lambda hit: let(items, lambda names: F.struct(
        n_words.alias("n_words"), hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        ((hit > 0) & (20 * hit >= n_words)).alias("contaminated"))))).drop(*parts)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Benchmark contamination of every text, one row per input row (see ``with_contamination``)."""
    found = with_contamination(docs.select(F.col(id_column), F.col(text_column).alias("text")), benchmark, "found")
    return found.select(id_column, "found.*")
