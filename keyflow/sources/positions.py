"""Which log positions a job has taken in, for records that may arrive in any order.

Every batch's positions are kept, together with their least and greatest offset per log
partition.  A new batch is compared only with earlier batches whose ranges it touches.
A log that arrives in order touches none, so nothing is looked up; files that come late,
twice or interleaved are compared position by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.sources import sinks
from keyflow.sources.logs import POSITION
from keyflow.sources.sinks import MergeTable

_POSITIONS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
_RANGES = T.StructType([T.StructField("batch", T.LongType()), T.StructField("partition", T.IntegerType()),
                        T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])


def _ranges(df: DataFrame, first: str = "offset", last: str = "offset", *by: str) -> DataFrame:
    return df.groupBy(*by, "partition").agg(F.min(first).alias("first"), F.max(last).alias("last"))


class SeenPositions:
    """The log positions of all batches of one job, kept in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self._positions = spark, f"{path}/positions"
        self._ranges = MergeTable(spark, f"{path}/ranges", _RANGES, lambda df: _ranges(df, "first", "last", "batch"))

    def fresh(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The records, once each, whose positions no batch below ``batch_id`` holds."""
        once = records.dropDuplicates(list(POSITION))
        if self._ranges.latest_version(before=batch_id) is None:
            return once
        here = _ranges(records).select("partition", F.col("first").alias("_first"), F.col("last").alias("_last"))
        touched = self._ranges.before(batch_id).join(here, "partition").where("first <= _last AND last >= _first")
        batches = {row["batch"] for row in touched.select("batch").distinct().collect()}
        if not batches:
            return once
        seen = sinks.read_output_log(self.spark, self._positions, _POSITIONS, batches)
        return once.join(seen, list(POSITION), "left_anti")

    def commit(self, records: DataFrame, batch_id: int) -> None:
        """Remember a batch's positions; doing so again replaces them."""
        sinks.append_log(records.select(*POSITION).sortWithinPartitions(*POSITION), self._positions, batch_id)
        self._ranges.commit(_ranges(records).withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
