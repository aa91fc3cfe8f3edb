"""Changelog tables: latest value per key, change streams, versions and as-of reads.

A table-like log is a changelog: the newest record of a key (highest offset)
is its current value, and a null value (tombstone) deletes the key.  The
latest record must be chosen *before* tombstones or filters are applied, or a
deleted key would come back with an older value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators import scans


def latest_per_key(df: DataFrame, key: str = "key", order: tuple[str, ...] = ("offset", "partition"),
                   columns: list[str] | None = None) -> DataFrame:
    """Each non-null key's newest record (tombstones included), one row per key.

    A ``max_by`` aggregate: partial aggregation runs before the shuffle, so a
    key with many records sends one row per input split, not all its records.
    """
    cols = columns or df.columns
    latest = (df.where(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.max_by(F.struct(*[c for c in cols if c != key]), F.struct(*order)).alias("_latest")))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols if c != key])


def current_table(df: DataFrame, key: str = "key", value: str = "value",
                  order: tuple[str, ...] = ("offset", "partition")) -> DataFrame:
    """The current table: latest record per key, keys whose latest value is a tombstone removed."""
    return latest_per_key(df, key, order).where(F.col(value).isNotNull())


def table_as_of(df: DataFrame, as_of: Column, key: str = "key", value: str = "value",
                ts: str = "ts", order: tuple[str, ...] = ("offset", "partition")) -> DataFrame:
    """The table as it stood at ``as_of``: per key the record with the greatest ts <= as_of
    (then the highest offset); keys whose chosen record is a tombstone are left out."""
    before = df.where(F.col(ts) <= as_of)
    return current_table(before, key, value, (ts, *order))


def filtered_changelog(df: DataFrame, passes: Column, key: str = "key",
                       order: tuple[str, ...] = ("offset", "partition"),
                       chunking: scans.Chunking | None = None,
                       rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Change stream of a filtered table, per record in key order.

    A record that passes emits an upsert (``_upsert`` true).  A record that
    fails (or is a tombstone) emits a delete only when the key's previous
    record passed; otherwise nothing, because the key was already absent.
    """
    flagged = df.where(F.col(key).isNotNull()).withColumn("_passes", passes)
    with_prev = scans.previous_row(flagged, [key], list(order), {"passes": F.col("_passes")},
                                   "_prev", chunking, rows_per_chunk)
    prev_passed = F.coalesce(F.col("_prev.passes"), F.lit(False))
    return (with_prev.where(F.col("_passes") | prev_passed)
                     .withColumn("_upsert", F.col("_passes"))
                     .drop("_prev", "_passes"))


def validity_ranges(df: DataFrame, key: str = "key", ts: str = "ts",
                    order: tuple[str, ...] = ("offset", "partition"),
                    chunking: scans.Chunking | None = None,
                    rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``valid_to``: the ts of the key's next record (a newer version or a delete), else null."""
    keyed = df.where(F.col(key).isNotNull())
    with_next = scans.next_row(keyed, [key], list(order), {"ts": F.col(ts)}, "_next",
                               chunking, rows_per_chunk)
    return with_next.withColumn("valid_to", F.col("_next.ts")).drop("_next")


def as_of_lookup(probes: DataFrame, versions: DataFrame, probe_key: str, probe_ts: str,
                 version_key: str = "key", version_ts: str = "ts",
                 version_order: str = "offset", version_value: str = "value",
                 out: str = "version", chunking: scans.Chunking | None = None,
                 rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Attach to each probe the table version in force at its time.

    The version is the record of ``versions`` with the probe's key and the
    greatest ts <= the probe's ts, then the highest offset.  ``out`` is a
    struct ``(ts, offset, value)``; it is null when no version exists, and its
    ``value`` is null when that version is a tombstone.  Probes whose key is
    null find nothing.

    Probes and versions are interleaved by time and scanned per key with
    :func:`scans.last_known`, so a busy key is cut into time chunks.
    ``chunking`` gives the time cut points (epoch microseconds); pass one
    computed from the raw logs to avoid evaluating the probes twice.
    """
    pcols = probes.columns
    p = probes.select(*[F.col(c) for c in pcols],
                      F.col(probe_key).alias("_k"), F.col(probe_ts).alias("_t"),
                      F.lit(1).alias("_side"), F.lit(None).cast("long").alias("_vo"),
                      F.lit(None).alias("_ver"))
    ver = F.struct(F.col(version_ts).alias("ts"), F.col(version_order).alias("offset"),
                   F.col(version_value).alias("value"))
    v = versions.where(F.col(version_key).isNotNull()).select(
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in pcols],
        F.col(version_key).alias("_k"), F.col(version_ts).alias("_t"),
        F.lit(0).alias("_side"), F.col(version_order).cast("long").alias("_vo"), ver.alias("_ver"))
    p = p.withColumn("_ver", F.lit(None).cast(v.schema["_ver"].dataType))
    both = p.unionByName(v)
    if chunking is None:
        chunking = scans.chunking_for(both, "_t", rows_per_chunk)
    scanned = scans.last_known(both, ["_k"], ["_t", "_side", "_vo"], "_ver", out, chunking)
    return scanned.where(F.col("_side") == 1).drop("_k", "_t", "_side", "_vo", "_ver")
