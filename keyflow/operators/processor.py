"""Custom stateful processors: a user's function sees each key's records in log order.

The function takes a key's state and one record and returns the new state and any
number of output rows.  Records are taken in batch by batch.  A batch's records of
one key meet in one task, together with the state that earlier batches left, so a
task holds at most a batch however long the key's history is.

A state may carry a timer.  Timers run on stream time: a log partition's clock is the
greatest ts of its records so far.  Once it reaches a state's ``due`` time, the
processor's ``expire`` function gets the state, and the key starts afresh.  That happens
in the batch that moves the clock there, whether or not the key has a record in it.

State and outputs are kept in a folder, with each partition's clock and the offset up to
which it was read.  A later run, or a repeated batch, continues from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keyflow.operators import scans
from keyflow.sources import sinks
from keyflow.sources.sinks import MergeTable

ROWS_PER_BATCH = 1 << 24

_PLACE = [T.StructField("partition", T.IntegerType()), T.StructField("key", T.StringType())]
_PROGRESS = T.StructType([_PLACE[0], T.StructField("offset", T.LongType()), T.StructField("clock", T.TimestampType())])


@dataclass(frozen=True)
class Processor:
    """A processor's rule and the shapes of its state and outputs.

    ``step(state, record)`` returns ``(state, outputs)``; all of them are dicts of
    column values.  ``state`` is None for a key without one.  With ``expire``, states
    have a ``due`` time and records a ``clock``: their partition's, themselves included.
    ``expire(state)`` returns the outputs for a state whose time has come.
    """

    state: T.StructType
    output: T.StructType
    step: Callable[[dict[str, Any] | None, dict[str, Any]], tuple[dict[str, Any], Iterable[dict[str, Any]]]]
    expire: Callable[[dict[str, Any]], Iterable[dict[str, Any]]] | None = None


class ProcessorStore:
    """A processor's state per partition and key, and its output log, in one folder."""

    def __init__(self, spark: SparkSession, path: str, processor: Processor):
        self.spark, self.processor, self.path = spark, processor, path
        self.schema = T.StructType([*_PLACE, T.StructField("batch", T.LongType()), T.StructField("state", processor.state)])
        self.states = MergeTable(spark, f"{path}/state", self.schema, lambda df: df.groupBy("partition", "key").agg(
            F.max("batch").alias("batch"), F.max_by("state", "batch").alias("state")).where(F.col("state").isNotNull()))
        self.progress = MergeTable(spark, f"{path}/progress", _PROGRESS, lambda df: df.groupBy("partition").agg(
            F.max("offset").alias("offset"), F.max("clock").alias("clock")))

    def outputs(self) -> DataFrame:
        """Every output row so far, with the partition and key it belongs to."""
        return sinks.read_output_log(self.spark, f"{self.path}/outputs", T.StructType([*_PLACE, *self.processor.output.fields]))

    def _with_clocks(self, records: DataFrame, now: DataFrame, batch_id: int) -> DataFrame:
        """Add each record's ``clock``, and an empty record for every key whose time has come."""
        saved = self.progress.before(batch_id).select("partition", F.col("clock").alias("_saved"))
        clocked = scans.running_max_before(records, ["partition"], ["offset"], "ts", "clock").join(F.broadcast(saved), "partition", "left")
        clocked = clocked.withColumn("clock", F.greatest("ts", "clock", "_saved")).drop("_saved")
        due = self.states.before(batch_id).join(F.broadcast(now), "partition").where(F.col("state")["due"] <= F.col("_now"))
        return clocked.unionByName(due.select("partition", "key"), allowMissingColumns=True)

    def advance(self, records: DataFrame, batch_id: int) -> None:
        """Process one batch of records (partition, offset, key, ts, ...) that no other batch holds.

        The outputs are committed before the state.  If the run stops in between, the
        batch is processed again and its new outputs take the place of the old ones.
        """
        before = self.states.before(batch_id)
        ends = records.groupBy("partition").agg(F.max("offset").alias("offset"), F.max("ts").alias("clock"))
        # One row per log partition.
        now = self.progress.merge(self.progress.before(batch_id).unionByName(ends)).select("partition", F.col("clock").alias("_now"))
        rows = records if self.processor.expire is None else self._with_clocks(records, now, batch_id)
        rows = rows.join(F.broadcast(now), "partition").join(
            before.select("partition", "key", F.col("state").alias("_state")), ["partition", "key"], "left")
        result = T.StructType([*self.schema.fields, T.StructField("outputs", T.ArrayType(self.processor.output))])
        arrow, step, expire = to_arrow_schema(result), self.processor.step, self.processor.expire

        def run(table: pa.Table) -> pa.Table:
            table = table.sort_by("offset")
            state, now, outputs = table["_state"][0].as_py(), table["_now"][0].as_py(), []
            for part in table.drop_columns(["_state", "_now"]).to_batches(max_chunksize=10_000):
                for record in part.to_pylist():
                    if record["offset"] is None:  # the key is only here for its timer
                        continue
                    if expire and state and state["due"] <= record["clock"]:
                        outputs.extend(expire(state))
                        state = None
                    state, emitted = step(state, record)
                    outputs.extend(emitted)
            if expire and state and state["due"] <= now:
                outputs.extend(expire(state))
                state = None
            return pa.Table.from_pylist([{"partition": table["partition"][0].as_py(), "key": table["key"][0].as_py(),
                                          "batch": batch_id, "state": state, "outputs": outputs}], schema=arrow)

        done = rows.groupBy("partition", "key").applyInArrow(run, result).persist()
        try:
            sinks.append_log(done.select("partition", "key", F.explode("outputs").alias("_o")).select(
                "partition", "key", "_o.*"), f"{self.path}/outputs", batch_id)
            self.states.commit(done, batch_id)
            self.progress.commit(ends, batch_id)
        finally:
            done.unpersist()

    def catch_up(self, records: DataFrame, rows_per_batch: int = ROWS_PER_BATCH) -> None:
        """Process all records of a log export that earlier runs have not seen, in batches of about equal size."""
        done = self.progress.latest_version()
        fresh = beyond(records.dropDuplicates(["partition", "offset"]), self.progress.read())
        n = fresh.count()
        batches = -(-n // rows_per_batch)
        shares = [b / batches for b in range(1, batches)]
        limits = fresh.agg(F.percentile_approx("offset", shares, 10_000)).first()[0] if shares else []
        last = F.lit(None).cast("long")
        for b, limit in enumerate([*sorted(set(limits)), None][:batches]):
            part = fresh.where((last.isNull() | (F.col("offset") > last)) & (F.lit(limit is None) | (F.col("offset") <= F.lit(limit))))
            self.advance(part, (0 if done is None else done + 1) + b)
            last = F.lit(limit).cast("long")


def beyond(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Records with a higher offset than any that ``seen`` holds for their log partition."""
    read_to = seen.groupBy("partition").agg(F.max("offset").alias("_read_to"))
    return records.join(read_to, "partition", "left").where(
        F.col("_read_to").isNull() | (F.col("offset") > F.col("_read_to"))).drop("_read_to")
