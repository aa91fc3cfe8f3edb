"""Keyed aggregations of priced records.

Totals are sums, so Spark combines them map-side before the shuffle and a hot
key costs one partial row per input split.  Ordered forms (running totals,
coalesced updates) use the chunked scans of :mod:`keyflow.operators.scans`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators import scans


def keyed_total(df: DataFrame, key: str = "key", price: Column | None = None,
                out: str = "total") -> DataFrame:
    """Sum of prices per key, starting from 0.0."""
    price = F.col("value.price") if price is None else price
    return df.groupBy(key).agg(F.coalesce(F.sum(price), F.lit(0.0)).alias(out))


def running_totals(df: DataFrame, key: str = "key", price: Column | None = None,
                   order: tuple[str, ...] = ("offset", "partition"), out: str = "running_total",
                   chunking: scans.Chunking | None = None,
                   rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add the key's total after each record, in log order (the per-record update stream)."""
    price = F.col("value.price") if price is None else price
    d = df.withColumn("_price", price)
    return scans.running_sum(d, [key], list(order), "_price", out, chunking, rows_per_chunk).drop("_price")


def interval_start(ts: Column, seconds: float) -> Column:
    """Start of the epoch-aligned interval ``[t, t + seconds)`` holding ``ts``."""
    size = int(round(seconds * 1_000_000))
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def coalesced_updates(updates: DataFrame, interval_seconds: float, key: str = "key",
                      ts: str = "ts", value: str = "running_total",
                      order: tuple[str, ...] = ("offset", "partition")) -> DataFrame:
    """Keep each key's last update per epoch-aligned interval of record time.

    This is what a cache flushed on every commit publishes: only the newest
    value of a key per commit interval.
    """
    start = interval_start(F.col(ts), interval_seconds)
    last = F.max_by(F.struct(*order, value), F.struct(*order))
    return (updates.withColumn("interval_start", start)
                   .groupBy(key, "interval_start")
                   .agg(last.alias("_last"))
                   .select(key, "interval_start", *[F.col(f"_last.{c}").alias(c) for c in (*order, value)]))


def cents(price: Column) -> Column:
    """Price in whole cents: price x 100 rounded to the nearest integer, halves away from zero."""
    return F.round(price * F.lit(100.0), 0).cast("bigint")


def total_cents(df: DataFrame, key: str = "key", price: Column | None = None) -> DataFrame:
    """Exact integer total of cents and record count per key; independent of addition order."""
    price = F.col("value.price") if price is None else price
    return df.groupBy(key).agg(F.sum(cents(price)).alias("total_cents"),
                               F.count(F.lit(1)).alias("orders"))
