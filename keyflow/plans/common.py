"""Helpers shared by the named jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import scans
from keyflow.sources.logs import once_per_position, read_log

# Moment used by the point-in-time reports when none is given (UTC).
DEFAULT_AS_OF = "2026-03-05 12:00:00"


def as_of_micros(as_of: str | datetime) -> int:
    """Epoch microseconds of a UTC moment given as text or datetime."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    delta = as_of - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_of_column(as_of: str | datetime) -> Column:
    return F.timestamp_micros(F.lit(as_of_micros(as_of)))


class Log:
    """One log of a data folder: raw rows, distinct records and offset chunking."""

    def __init__(self, spark: SparkSession, data_dir: str, topic: str,
                 rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK):
        self.spark, self.data_dir, self.topic = spark, data_dir, topic
        self.rows_per_chunk = rows_per_chunk
        self.raw: DataFrame = read_log(spark, data_dir, topic)
        self._chunking: scans.Chunking | None = None

    @property
    def records(self) -> DataFrame:
        """Whole records, one per position (values kept bit for bit)."""
        return once_per_position(self.raw)

    def rows(self, *columns: Column | str, where: Column | None = None) -> DataFrame:
        """Distinct records reduced to ``partition``, ``offset`` and the given columns.

        Replayed copies of a position are identical, so filtering and
        projecting before de-duplication gives the same rows as after.  Doing
        it first lets the Parquet scan prune columns and skip rows, and the
        de-duplication becomes a hash aggregate on a few flat columns that
        combines copies map-side before the shuffle.
        """
        df = self.raw if where is None else self.raw.where(where)
        names = [c if isinstance(c, str) else None for c in columns]
        cols = [c for c in ("partition", "offset") if c not in names]
        return df.select(*cols, *columns).distinct()

    def keyed_rows(self, *columns: Column | str) -> DataFrame:
        """Distinct records with a key and a value (what a keyed aggregation sees), projected."""
        return self.rows(*columns, where=F.col("key").isNotNull() & F.col("value").isNotNull())

    @property
    def keyed(self) -> DataFrame:
        r = self.records
        return r.where(r["key"].isNotNull() & r["value"].isNotNull())

    @property
    def chunking(self) -> scans.Chunking:
        """Offset chunks from the raw log's offset column (a footer-level statistic)."""
        if self._chunking is None:
            self._chunking = scans.chunking_for(self.raw, "offset", self.rows_per_chunk)
        return self._chunking


def sql_ts(micros_sql: str) -> str:
    """SQL for a UTC timestamp from epoch microseconds."""
    return f"(to_timestamp(0) + to_microseconds(CAST({micros_sql} AS BIGINT)))"


def distinct_sql(table: str, where: str = "TRUE") -> str:
    return f'SELECT DISTINCT "partition", "offset", ts, "key", value FROM {table} WHERE {where}'
