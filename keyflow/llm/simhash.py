"""Near-duplicate groups by SimHash fingerprints.

Fingerprints link when at most two of their 64 bits differ.  Candidates come from
pigeonring filtering: the bits form a ring of five segments, and with two
differences in all, some segment starts a chain along the ring whose first l
segments hold at most 2 l / 5 differences, for every l.  The first two segments of
that chain are therefore equal and serve as the join key; the next two may differ
in one bit.  Only pairs that keep within every budget get the full comparison.

The work is on distinct fingerprints, so exact copies cost nothing.  A key shared
by very many fingerprints (a large family of near copies) is not paired up:
members of such a crowd are linked through the points one bit away from them.
Fingerprints at most two bits apart have such a point in common, all that share a
point are at most two bits apart, and a point has only 65 possible neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from keyflow.llm.common import LONG
from keyflow.llm.components import components
from keyflow.session import checkpoint_root

SHINGLE = 3
SEED = 42
MAX_BITS = 2
SEGMENTS = 5
CROWD = 48  # fingerprints that share a key and are still compared pair by pair

_SIZES = [64 // SEGMENTS + (i < 64 % SEGMENTS) for i in range(SEGMENTS)]
_STARTS = [sum(_SIZES[:i]) for i in range(SEGMENTS)]
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for a in range(0, n, _AT_ONCE):
        part = words[a:a + _AT_ONCE + shingle - 1]
        shingles = map(b" ".join, zip(*[part[k:] for k in range(shingle)])) if n > 1 or len(words) == shingle else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


@pandas_udf(LONG)
def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([fingerprint(t) for t in batch], dtype="int64")


def _segment_mask(i: int) -> int:
    i %= SEGMENTS
    mask = ((1 << _SIZES[i]) - 1) << _STARTS[i]
    return mask - (1 << 64) if mask >> 63 else mask


def _key(fp: Column, start: int) -> Column:
    """The two segments from ``start`` on, marked with their place in the ring."""
    return F.struct(F.lit(start).alias("start"), fp.bitwiseAND(_segment_mask(start) | _segment_mask(start + 1)).alias("bits"))


def _within_budgets(a: Column, b: Column, start: Column) -> Column:
    """The chain's budgets beyond its equal first two segments, then the full comparison."""
    differing = a.bitwiseXOR(b)
    ok = F.bit_count(differing) <= MAX_BITS
    for length in range(SEGMENTS - 1, 2, -1):
        masks = []
        for s in range(SEGMENTS):
            mask = 0
            for k in range(2, length):
                mask |= _segment_mask(s + k)
            masks.append(F.lit(mask).cast("long"))
        ok = (F.bit_count(differing.bitwiseAND(F.get(F.array(*masks), start))) <= length * MAX_BITS // SEGMENTS) & ok
    return ok


def link(fps: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``fp``) at most two bits apart."""
    keyed = fps.select("fp", F.explode(F.array(*[_key(F.col("fp"), s) for s in range(SEGMENTS)])).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = keyed.join(shared, "key").checkpoint()
    few = members.where(F.col("n") <= CROWD).groupBy("key").agg(F.collect_list("fp").alias("fps"))
    pairs = few.select("key", "fps", F.explode("fps").alias("a")).select("a", F.explode(F.filter(
        "fps", lambda b: (b > F.col("a")) & _within_budgets(F.col("a"), b, F.col("key")["start"]))).alias("b"))
    flips = F.array(*[F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)]])
    crowd = members.where(F.col("n") > CROWD).select("fp").distinct()
    points = crowd.select("fp", F.explode(F.transform(flips, lambda f: F.col("fp").bitwiseXOR(f))).alias("point"))
    stars = points.groupBy("point").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    return pairs.union(stars.select("a", F.explode("fps").alias("b")).where("a <> b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint, component_id), one row per input row.

    ``component_id`` is the smallest id reachable over linked fingerprints, the
    row's own included.  Texts without words, null ones included, have fingerprint
    zero and link like any other; rows without an id take part but name no group.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column)).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("least")).checkpoint()
    roots = components(link(distinct.select("fp")))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
