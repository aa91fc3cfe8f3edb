"""Tumbling event-time windows with a grace period, stream clocks and late data.

Windows are ``[start, start + size)``, aligned to the epoch.  Each clock group
(by default a log partition) has a *stream clock*: the greatest event time
among its earlier records (lower offsets).  A record is late, and ignored,
when its window's end plus the grace period is at or before the clock at its
arrival - being older than the grace alone is not enough while the window is
still open.  A window's total is final once the group's final clock reaches
its end plus grace; windows still open at the end of the log are withheld.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators import scans

HOUR = 3600.0
GRACE = 300.0


def window_start(ts: Column, size_seconds: float) -> Column:
    """Start of the epoch-aligned window of ``size_seconds`` holding ``ts``."""
    size = int(round(size_seconds * 1_000_000))
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def utc_day(ts: Column) -> Column:
    """The UTC date of ``ts``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def with_windows(df: DataFrame, event_time: str, size_seconds: float) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for each record's event time."""
    start = window_start(F.col(event_time), size_seconds)
    return (df.withColumn("window_start", start)
              .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {int(size_seconds * 1_000_000)} MICROSECONDS")))


def with_stream_clock(df: DataFrame, event_time: str, clock_by: tuple[str, ...] = ("partition",),
                      order: tuple[str, ...] = ("offset",), out: str = "clock",
                      chunking: scans.Chunking | None = None,
                      rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add the stream clock at each record: the greatest event time of earlier records of its group."""
    return scans.running_max_before(df, list(clock_by), list(order), event_time, out,
                                    chunking, rows_per_chunk)


def plus(ts: Column, seconds: float) -> Column:
    """``seconds`` after ``ts``."""
    return ts + F.expr(f"INTERVAL {int(round(seconds * 1_000_000))} MICROSECONDS")


def with_lateness(df: DataFrame, event_time: str, size_seconds: float = HOUR,
                  grace_seconds: float = GRACE, clock_by: tuple[str, ...] = ("partition",),
                  order: tuple[str, ...] = ("offset",), chunking: scans.Chunking | None = None,
                  rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add window bounds, the stream clock and ``late`` (window end + grace <= clock)."""
    w = with_windows(df, event_time, size_seconds)
    w = with_stream_clock(w, event_time, clock_by, order, "clock", chunking, rows_per_chunk)
    late = F.col("clock").isNotNull() & (plus(F.col("window_end"), grace_seconds) <= F.col("clock"))
    return w.withColumn("late", late)


def final_window_totals(df: DataFrame, event_time: str, price: Column, key: str = "key",
                        size_seconds: float = HOUR, grace_seconds: float = GRACE,
                        clock_by: tuple[str, ...] = ("partition",), order: tuple[str, ...] = ("offset",),
                        chunking: scans.Chunking | None = None,
                        rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Final totals per key and window: late records dropped, open windows withheld.

    The final clock per group is a table of one row per log partition, joined
    to the records; the totals are a partial-then-final hash aggregate.
    """
    marked = with_lateness(df.withColumn("_price", price), event_time, size_seconds, grace_seconds,
                           clock_by, order, chunking, rows_per_chunk)
    final_clock = df.groupBy(*clock_by).agg(F.max(event_time).alias("_final_clock"))
    closed = (marked.where(~F.col("late"))
                    .join(final_clock, list(clock_by))
                    .where(F.col("_final_clock") >= plus(F.col("window_end"), grace_seconds)))
    return (closed.groupBy(key, "window_start", "window_end")
                  .agg(F.sum("_price").alias("total")))


def window_totals(df: DataFrame, event_time: str, price: Column, key: str = "key",
                  size_seconds: float = HOUR) -> DataFrame:
    """Totals and record counts per key and window, open or closed, late records included."""
    w = with_windows(df, event_time, size_seconds)
    return (w.groupBy(key, "window_start", "window_end")
             .agg(F.sum(price).alias("total"), F.count(F.lit(1)).alias("orders")))
