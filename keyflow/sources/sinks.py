"""Output logs and tables kept as Parquet folders, written without deleting anything.

Every write goes to a new *attempt* folder; a one-row commit record written
after the data names the attempt.  Readers take, for each batch or version,
the newest committed attempt, so:

* a retried or replayed batch replaces the earlier attempt for readers and
  never duplicates records;
* a write that failed half-way is never read (it has no commit record);
* nothing is removed or overwritten, so a restarted job cannot destroy
  output it did not just write.

An output log folder stands in for a topic: records (tombstones included)
appended batch by batch.  A versioned table keeps one complete snapshot per
version.  A merge table keeps only each batch's rows per version and merges
on read, with periodic compaction.  A restarted job resumes from the newest
committed version.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMITS = "_commits"
_COMMIT_SCHEMA = "unit bigint, kind string, attempt string, committed_us bigint"


class _CommitLog:
    """Commit records of a folder: (unit, kind, attempt), newest committed attempt wins.

    The records are listed from storage once per instance and then kept up
    to date by this instance's own commits (one writer per folder).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._known: dict[tuple[int, str], tuple] | None = None

    def _load(self) -> dict[tuple[int, str], tuple]:
        if self._known is None:
            self._known = {}
            try:
                rows = (self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                        .parquet(f"{self.path}/{COMMITS}").collect())
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            for r in rows:
                self._note(int(r["unit"]), r["kind"], r["attempt"], int(r["committed_us"]))
        return self._known

    def _note(self, unit: int, kind: str, attempt: str, committed_us: int) -> None:
        best = self._known.get((unit, kind))
        if best is None or (committed_us, attempt) > (best[1], best[0]):
            self._known[(unit, kind)] = (attempt, committed_us)

    def units(self, kind: str) -> list[int]:
        return sorted(u for u, k in self._load() if k == kind)

    def attempt(self, unit: int, kind: str) -> str | None:
        entry = self._load().get((unit, kind))
        return None if entry is None else entry[0]

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def commit(self, unit: int, kind: str, attempt: str) -> None:
        """Record ``attempt`` as committed for ``unit``; the newest commit of a unit wins."""
        committed_us = time.time_ns() // 1000
        record = self.spark.createDataFrame([(int(unit), kind, attempt, committed_us)], _COMMIT_SCHEMA)
        record.coalesce(1).write.parquet(f"{self.path}/{COMMITS}/{kind}-{int(unit)}-{attempt}")
        if self._known is not None:
            self._note(int(unit), kind, attempt, committed_us)


def append_log(df: DataFrame, path: str, batch_id: int, split_by: tuple[str, ...] = ()) -> None:
    """Append one batch of records to an output log folder, with a subfolder per value of ``split_by``.

    Retrying the batch writes a new attempt that supersedes the earlier one
    for readers; nothing is deleted.
    """
    log = _CommitLog(df.sparkSession, path)
    attempt = log.new_attempt()
    df.write.partitionBy(*split_by).parquet(f"{log.path}/batch={int(batch_id)}/attempt={attempt}")
    log.commit(batch_id, "batch", attempt)


def last_batch(spark: SparkSession, path: str) -> int:
    """Number of the newest batch of an output log folder, -1 if it holds none."""
    return max(_CommitLog(spark, path).units("batch"), default=-1)


def read_output_log(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    batches: Container[int] | None = None, split: bool = False) -> DataFrame:
    """All records of an output log folder, or of some batches: the newest committed attempt of each batch.

    ``split`` tells that the log was written with ``split_by`` columns, which are then added.
    """
    log = _CommitLog(spark, path)
    paths = [f"{log.path}/batch={b}/attempt={log.attempt(b, 'batch')}" for b in log.units("batch")
             if batches is None or b in batches]
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed batches in {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    if split:
        return reader.option("basePath", log.path).parquet(*paths).drop("batch", "attempt")
    return reader.parquet(*paths)


class VersionedTable:
    """A table stored as complete snapshots, one per version."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._log = _CommitLog(spark, self.path)

    def latest_version(self, before: int | None = None) -> int | None:
        """Newest committed version (below ``before`` if given), or None for a new table."""
        versions = [v for v in self._log.units("version") if before is None or v < before]
        return max(versions) if versions else None

    def read(self, version: int | None = None) -> DataFrame:
        """A committed version (the newest by default); an empty table before the first commit."""
        if version is None:
            version = self.latest_version()
        attempt = None if version is None else self._log.attempt(version, "version")
        if attempt is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={int(version)}/attempt={attempt}")

    def before(self, version: int) -> DataFrame:
        """The table as the versions below ``version`` left it; empty if there are none."""
        last = self.latest_version(before=version)
        return self.spark.createDataFrame([], self.schema) if last is None else self.read(last)

    def commit(self, df: DataFrame, version: int) -> None:
        """Write a complete snapshot as ``version``; a repeated commit supersedes the earlier one."""
        attempt = self._log.new_attempt()
        df.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/v={int(version)}/attempt={attempt}")
        self._log.commit(version, "version", attempt)


class MergeTable:
    """A keyed table kept as per-batch deltas plus periodic compacted bases.

    Each batch writes only its own rows (a delta) as version ``v``; the table
    at version ``v`` is ``merge`` applied to the newest base at or below
    ``v`` together with the deltas after it.  ``merge`` must be an exact,
    order-independent combination of rows per key - the latest record by
    offset (tombstones kept), a sum or a maximum - so deltas can be merged in
    any grouping.  Writing a batch costs the batch, not the table; every
    ``compact_every`` versions the merged table is written as a new base so
    reads stay short.  A replayed batch's delta supersedes its earlier one.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 merge: Callable[[DataFrame], DataFrame], compact_every: int = 16):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.merge, self.compact_every = merge, compact_every
        self._log = _CommitLog(spark, self.path)

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in self._log.units("delta") if before is None or v < before]
        return max(versions) if versions else None

    def read(self, version: int | None = None) -> DataFrame:
        """The merged table at ``version`` (newest by default); empty before the first commit."""
        return self._read(version, base_below=None)

    def before(self, version: int) -> DataFrame:
        """The table as the versions below ``version`` left it; empty if there are none."""
        last = self.latest_version(before=version)
        return self.spark.createDataFrame([], self.schema) if last is None else self.read(last)

    def _read(self, version: int | None, base_below: int | None) -> DataFrame:
        if version is None:
            version = self.latest_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        bases = [v for v in self._log.units("base") if v <= version and (base_below is None or v < base_below)]
        base = max(bases) if bases else None
        deltas = [v for v in self._log.units("delta") if v <= version and (base is None or v > base)]
        paths = ([f"{self.path}/base/v={base}/attempt={self._log.attempt(base, 'base')}"]
                 if base is not None else [])
        paths += [f"{self.path}/delta/v={v}/attempt={self._log.attempt(v, 'delta')}" for v in deltas]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths))

    def commit(self, delta: DataFrame, version: int) -> None:
        """Write one batch's rows as ``version``; compact every ``compact_every`` versions."""
        attempt = self._log.new_attempt()
        delta.select(*self.schema.fieldNames()).write.parquet(
            f"{self.path}/delta/v={int(version)}/attempt={attempt}")
        self._log.commit(version, "delta", attempt)
        if self.compact_every and (int(version) + 1) % self.compact_every == 0:
            self.compact(version)

    def compact(self, version: int) -> None:
        """Write the merged table at ``version`` as a base, so later reads skip older deltas.

        The base is built from older bases and deltas only, never from a base
        of the same version.
        """
        merged = self._read(version, base_below=int(version))
        attempt = self._log.new_attempt()
        merged.select(*self.schema.fieldNames()).write.parquet(
            f"{self.path}/base/v={int(version)}/attempt={attempt}")
        self._log.commit(version, "base", attempt)
