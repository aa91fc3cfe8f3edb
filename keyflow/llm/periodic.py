"""Periodic runs in texts: stretches of words that repeat the same few words over and over.

Seed and extend.  A run of period q that goes round at least r times shows up on the
diagonal of lag q: every word of it but the last q equals the word q places on.  Lags
are taken in classes that double.  All runs of a class share a least overlap with
their own shifted copy, so the word sequences of that length are indexed, and each
pair of neighbouring occurrences whose distance lies in the class is a seed.  A seed
is extended both ways, unless the table of furthest covered places per lag shows that
it lies on a diagonal already followed.

The sequences of a class are longer than its lags, so inside a run they recur exactly
one period apart: neighbouring occurrences are enough, multiples of a period never
show up, and a text of n words costs O(n log n) per class however repetitive it is.
Word numbers are told apart by document, which lets one pass take many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.common import LONG, STRING, portions, struct_of

ROUNDS = 4     # a run goes through its period at least so often
MIN_WORDS = 6  # and has at least so many words

_RUNS = T.ArrayType(struct_of(start=LONG, length=LONG, period=LONG), containsNull=False)


def _number(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Numbers from 0 for the distinct keys that occur more than once; -1 for the others."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = counts > 1
    numbers = np.where(repeated, np.cumsum(repeated) - 1, -1)
    return numbers[inverse], int(repeated.sum())


def _pairs(at: np.ndarray, grams: np.ndarray, distinct: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose sequence and the one ``shift`` words on both recur, with a key for the two together."""
    at = at[at + shift < len(grams)]
    at = at[grams[at + shift] >= 0]
    return at, grams[at] * distinct + grams[at + shift]


def _equal_ahead(words: np.ndarray, a: int, lag: int) -> int:
    """End of the stretch from ``a`` on whose words equal those ``lag`` places further."""
    step, last = 64, len(words) - lag
    while a < last:
        end = min(a + step, last)
        differ = words[a:end] != words[a + lag:end + lag]
        if differ.any():
            return a + int(differ.argmax())
        a, step = end, step * 2
    return a


def _equal_behind(words: np.ndarray, a: int, lag: int) -> int:
    """Start of the stretch up to ``a`` whose words equal those ``lag`` places further."""
    step = 64
    while a > 0:
        start = max(a - step, 0)
        differ = words[start:a] != words[start + lag:a + lag]
        if differ.any():
            return a - int(differ[::-1].argmax())
        a, step = start, step * 2
    return a


def periodic_runs(words: np.ndarray, rounds: int = ROUNDS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run in a sequence of word numbers, by start and period.

    ``period`` is the run's smallest; ``rounds`` must be 3 or more.
    """
    if rounds < 3:
        raise ValueError("runs must go through their period at least three times")
    runs = []
    grams, distinct = _number(words)
    at, size, least = np.flatnonzero(grams >= 0), 1, 1
    while len(at):
        overlap = max(min_words - (2 * least - 1), (rounds - 1) * least)
        while 2 * size <= overlap and len(at):
            at, keys = _pairs(at, grams, distinct, size)
            numbers, distinct = _number(keys)
            grams = np.full(len(words), -1)
            grams[at] = numbers
            at, size = at[numbers >= 0], 2 * size
        seeds, keys = _pairs(at, grams, distinct, overlap - size)
        order = np.argsort(keys, kind="stable")
        seeds, keys = seeds[order], keys[order]
        lags = np.diff(seeds)
        near = (keys[1:] == keys[:-1]) & (lags >= least) & (lags < 2 * least)
        seeds, lags = seeds[:-1][near], lags[near]
        order = np.lexsort((seeds, lags))
        seeds, lags = seeds[order], lags[order]
        # A seed right behind another one of its lag lies on the same diagonal.
        first = np.ones(len(seeds), dtype=bool)
        first[1:] = (np.diff(seeds) != 1) | (np.diff(lags) != 0)
        covered: dict[int, int] = {}
        for seed, lag in zip(seeds[first].tolist(), lags[first].tolist()):
            if seed < covered.get(lag, 0):
                continue
            start = _equal_behind(words, seed, lag)
            covered[lag] = end = _equal_ahead(words, seed, lag)
            if end + lag - start >= max(min_words, rounds * lag):
                runs.append((start, end + lag - start, lag))
        least *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _of_texts(texts: list[str | None], rounds: int, min_words: int) -> Iterator[dict]:
    """Each text's runs and its words without the repeats, for texts that are searched in one pass."""
    split = [(t or "").encode().split() for t in texts]
    ends = np.cumsum([len(ws) for ws in split])
    flat = pa.array([w for ws in split for w in ws], pa.binary()).dictionary_encode()
    document = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    words = document * max(1, len(flat.dictionary)) + flat.indices.to_numpy()
    found: dict[int, list[tuple[int, int, int]]] = {}
    for run in periodic_runs(words, rounds, min_words):
        found.setdefault(int(document[run[0]]), []).append(run)
    for i, ws in enumerate(split):
        begin, runs = int(ends[i]) - len(ws), found.get(i, ())
        if runs:
            kept = np.ones(len(ws), dtype=bool)
            for start, length, period in runs:
                kept[start - begin + period:start - begin + length] = False
            ws = [w for w, keep in zip(ws, kept.tolist()) if keep]
        yield {"runs": [{"start": s - begin, "length": n, "period": p} for s, n, p in runs],
               "collapsed": b" ".join(ws).decode()}


def text_runs(text: Column, rounds: int = ROUNDS, min_words: int = MIN_WORDS) -> Column:
    """Struct of a text's ``runs`` (start and length in words, period) and the ``collapsed`` text.

    Words are split at ASCII white space and numbered from 0.  The collapsed text is
    all words joined by one blank, but for those that lie in a run behind its first
    period.  A null text counts as empty.
    """
    result = T.StructType([T.StructField("runs", _RUNS), T.StructField("collapsed", STRING)])
    arrow = pa.struct([("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                       ("collapsed", pa.string())])

    @F.arrow_udf(result)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row for texts in portions(batch) for row in _of_texts(texts.to_pylist(), rounds, min_words)], arrow)

    return find(text)


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              rounds: int = ROUNDS, min_words: int = MIN_WORDS) -> DataFrame:
    """(id, runs, collapsed), one row per input row, repeated and unnamed rows included; see :func:`text_runs`."""
    found = text_runs(F.col(text_column), rounds, min_words)
    return docs.select(id_column, found.alias("found")).select(id_column, "found.*")


def longest_run(runs: Column) -> Column:
    """The run of greatest length, of equally long ones the first and then that of the smallest period; null if none."""
    ranked = F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("a"), (-r["period"]).alias("b")))
    best = F.array_max(ranked)
    return F.when(best.isNotNull(), F.struct((-best["a"]).alias("start"), best["length"].alias("length"), (-best["b"]).alias("period")))


def run_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One flat row per text of :func:`find_runs`: number of runs, the longest one, digests of runs and collapsed text."""
    longest = longest_run(F.col("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        id_column, F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
