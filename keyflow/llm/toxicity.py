"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over terms that set toxic
examples apart: words, and the beginnings of words, which also catch inflected and
compounded forms.  The examples sit in an inverted index whose postings are cut
into blocks of neighbouring examples; each term's largest weight in a block bounds
what the block can score, so most blocks are never opened, yet the nearest examples
are exact.  Their labels vote with the squared similarity as weight.

Labels are read from a bounded sample of examples.  Its terms, vectors and index
are small and go to every executor; scoring is a map over the texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from keyflow.llm.common import DOUBLE, LONG, struct_of, words_of
from keyflow.session import checkpoint_root

EXAMPLES = 20_000       # labelled texts that are read at most
TERMS = 4_000           # terms in the vectors at most
MIN_TOXIC = 3           # toxic examples that a term must occur in
MIN_RATIO = 8.0         # times more often in toxic than in other examples
PREFIXES = (4, 5, 6)    # bytes of a word's beginning that make a term
NEIGHBOURS = 15
PRIOR = 2.0             # weight of the base rate in the vote
THRESHOLD = 0.3
BLOCK = 64              # examples in a block of the index
HELD_OUT = 2            # remainder of crc32(id) mod 4 whose labels are never learnt


def terms_of(text: str | None) -> Counter[bytes]:
    """Distinct words and marked word beginnings, with the number of distinct words behind each."""
    words = set(words_of(text.lower())) if text else set()
    terms = Counter(words)
    for n in PREFIXES:
        terms.update([w[:n] + b"*" for w in words if len(w) > n])
    return terms


class Vocabulary:
    """Terms by number with their inverse document frequency, kept so that a text is matched quickly."""

    def __init__(self, idf: dict[bytes, float]):
        self.idf = list(idf.values())
        number = {t: i for i, t in enumerate(idf)}
        self.words = {t: i for t, i in number.items() if not t.endswith(b"*")}
        self.starts = [(n, {t[:-1]: i for t, i in number.items() if t.endswith(b"*") and len(t) == n + 1}) for n in PREFIXES]

    def vector(self, text: str | None) -> dict[int, float]:
        """The text's TF-IDF vector of length 1; empty without any known term."""
        words = set(words_of(text.lower())) if text else set()
        tf = Counter([self.words[w] for w in self.words.keys() & words])
        for n, starts in self.starts:
            if starts:
                tf.update([starts[w[:n]] for w in words if w[:n] in starts and len(w) > n])
        weights = {i: (1 + math.log(k)) * self.idf[i] for i, k in tf.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {i: weights[i] / norm for i in sorted(weights)}


class Example(NamedTuple):
    doc_id: int
    toxic: float
    vector: dict[int, float]


class BlockMaxIndex:
    """Exact nearest examples by cosine, opening blocks only while they can still hold one."""

    def __init__(self, examples: list[Example], n_terms: int, block: int = BLOCK):
        # Similar vectors side by side make the blocks' bounds tight.
        self.examples = sorted(examples, key=lambda e: (sorted(e.vector, key=lambda t: -e.vector[t]), e.doc_id))
        self.block = block
        n_blocks = -(-len(examples) // block)
        postings: list[list[tuple[int, float]]] = [[] for _ in range(n_terms)]
        for k, e in enumerate(self.examples):
            for t, w in e.vector.items():
                postings[t].append((k, w))
        self.at = [np.array([k for k, _ in p], dtype=np.int32) for p in postings]
        self.weight = [np.array([w for _, w in p]) for p in postings]
        edges = np.arange(n_blocks + 1) * block
        self.offset = np.array([np.searchsorted(a, edges) for a in self.at], dtype=np.int32).reshape(n_terms, n_blocks + 1)
        self.most = np.zeros((n_terms, n_blocks))
        for t, (a, w) in enumerate(zip(self.at, self.weight, strict=True)):
            np.maximum.at(self.most[t], a // block, w)

    def nearest(self, vector: dict[int, float], k: int = NEIGHBOURS) -> list[tuple[float, Example]]:
        """The k most similar examples with a term in common, best first; ties by place in the index."""
        if not vector or not self.examples:
            return []
        terms, weights = list(vector), np.array(list(vector.values()))
        bound = weights @ self.most[terms]
        best: list[tuple[float, int]] = []
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or len(best) == k and bound[b] < -best[-1][0] - 1e-9:
                break
            scores = np.zeros(self.block)
            for t, w in zip(terms, weights, strict=True):
                part = slice(self.offset[t, b], self.offset[t, b + 1])
                scores[self.at[t][part] - b * self.block] += w * self.weight[t][part]
            found = np.flatnonzero(scores)
            best = sorted(best + [(-round(float(scores[i]), 12), int(b * self.block + i)) for i in found])[:k]
        return [(-s, self.examples[i]) for s, i in best]


class Scorer:
    """Votes of the nearest examples; without any, the rate of toxic texts among examples that share no term."""

    def __init__(self, vocabulary: Vocabulary, index: BlockMaxIndex, base_rate: float):
        self.vocabulary, self.index, self.base_rate = vocabulary, index, base_rate
        self.known: dict[tuple, tuple[float, list[int]]] = {}

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """(probability that the text is toxic, ids of the examples it rests on)."""
        vector = self.vocabulary.vector(text)
        key = tuple(vector.items())
        if key not in self.known:
            if len(self.known) > 20_000:
                self.known.clear()
            near = self.index.nearest(vector)
            votes = sum(s * s for s, _ in near)
            toxic = sum(s * s * e.toxic for s, e in near)
            self.known[key] = ((toxic + PRIOR * self.base_rate) / (votes + PRIOR), [e.doc_id for _, e in near])
        return self.known[key]


def _count_terms(examples: DataFrame, only: Iterable[bytes] | None = None) -> dict[bytes, int]:
    """In how many of the example texts each term occurs (of ``only``, if given; else those in ``MIN_TOXIC`` texts)."""
    wanted = None if only is None else examples.sparkSession.sparkContext.broadcast(frozenset(only))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                terms = terms_of(text).keys()
                seen.update(terms if wanted is None else wanted.value.intersection(terms))
        yield pd.DataFrame({"term": list(seen), "n": list(seen.values())})

    counts = examples.select("text").mapInPandas(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = counts if only is not None else counts.where(F.col("n") >= MIN_TOXIC)
    return {bytes(r["term"]): r["n"] for r in counts.collect()}


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", examples: int = EXAMPLES) -> Scorer:
    """A scorer from at most ``examples`` labelled texts, chosen by a hash of their id.

    Only ids whose crc32 modulo 4 is not ``HELD_OUT`` are learnt from.  Null labels and
    labels without a text are skipped; an id labelled twice counts as toxic if either says so.
    Of an id's texts the first in order is learnt from, however often the id is repeated.
    """
    checkpoint_root(docs.sparkSession)
    doc_id = F.col(id_column)
    learnt = labels.where((F.crc32(doc_id.cast("string")) % 4 != HELD_OUT) & F.col(label_column).isNotNull())
    sample = learnt.groupBy(doc_id.alias("id")).agg(F.max(label_column).alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(examples)
    texts = docs.select(doc_id.alias("id"), F.col(text_column).alias("text"))
    chosen = texts.join(F.broadcast(sample), "id").groupBy("id", "toxic").agg(F.min("text").alias("text")).checkpoint()
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    toxic = _count_terms(chosen.where("toxic = 1"))
    clean = _count_terms(chosen.where("toxic = 0"), toxic)
    ratio = {t: (n / max(1, n_toxic)) / ((clean.get(t, 0) + 0.5) / (n_clean + 1)) for t, n in toxic.items()}
    telling = sorted((t for t, r in ratio.items() if r >= MIN_RATIO), key=lambda t: (-toxic[t] * math.log(ratio[t]), t))[:TERMS]
    vocabulary = Vocabulary({t: math.log((n_toxic + n_clean + 1) / (toxic[t] + clean.get(t, 0))) for t in telling})
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @pandas_udf(T.MapType(T.IntegerType(), DOUBLE))
    def vectors(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.vector(t) for t in batch])

    merged: dict[tuple, list] = {}
    n_plain = toxic_plain = 0
    for r in chosen.select("id", "toxic", vectors("text").alias("v")).orderBy("id").collect():
        if r["v"]:
            same = merged.setdefault(tuple(sorted(r["v"].items())), [r["id"], 0, 0])
            same[1] += r["toxic"]
            same[2] += 1
        else:
            n_plain += 1
            toxic_plain += r["toxic"]
    found = [Example(i, n1 / n, dict(v)) for v, (i, n1, n) in merged.items()]
    return Scorer(vocabulary, BlockMaxIndex(found, len(telling)), toxic_plain / max(1, n_plain))


def toxicity(docs: DataFrame, scorer: Scorer) -> Callable[[Column], Column]:
    """A column function: text -> struct(score, evidence), ``evidence`` being the ids of the voting examples."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @pandas_udf(struct_of(score=DOUBLE, evidence=T.ArrayType(LONG)))
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.score(t) for t in batch], columns=["score", "evidence"])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, held_out, score, predicted, evidence), one row per input row; null and empty texts score the base rate."""
    score = toxicity(docs, train(docs, labels, id_column, text_column))
    found = docs.select(F.col(id_column), score(F.col(text_column)).alias("t"))
    return found.select(
        id_column, (F.crc32(F.col(id_column).cast("string")) % 4 == HELD_OUT).alias("held_out"), "t.score",
        (F.col("t")["score"] >= THRESHOLD).cast("int").alias("predicted"), "t.evidence")
