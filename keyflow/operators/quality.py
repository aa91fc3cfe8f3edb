"""Checks and observations of log contents: replays, retries, key mismatches, metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def partition_quality(raw: DataFrame, topic: str) -> DataFrame:
    """Per log partition: stored rows, distinct records, replays, producer retries,
    null keys, tombstones and the offset range.

    A retry copy is a record for which another record of the same partition
    at a lower offset has equal key, value and ts (nulls equal).  Records are
    grouped by their content; each content group of ``n`` records holds
    ``n - 1`` retry copies.
    """
    positions = (raw.groupBy("partition", "offset", "key", "value", "ts")
                    .agg(F.count(F.lit(1)).alias("_copies")))
    contents = (positions.groupBy("partition", "key", "value", "ts")
                         .agg(F.count(F.lit(1)).alias("_n"), F.sum("_copies").alias("_rows"),
                              F.min("offset").alias("_lo"), F.max("offset").alias("_hi")))
    return (contents.groupBy("partition")
                    .agg(F.sum("_rows").alias("rows"), F.sum("_n").alias("records"),
                         F.sum(F.col("_n") - 1).alias("retry_copies"),
                         F.sum(F.when(F.col("key").isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
                         F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("tombstones"),
                         F.min("_lo").alias("min_offset"), F.max("_hi").alias("max_offset"))
                    .select(F.lit(topic).alias("topic"), "partition", "rows", "records",
                            (F.col("rows") - F.col("records")).alias("replayed"),
                            "retry_copies", "null_keys", "tombstones", "min_offset", "max_offset"))


def retry_groups(records: DataFrame, group: Column) -> DataFrame:
    """Groups of records sharing an id: copies, offset range, partitions and whether all are identical.

    Records are first counted per (id, partition, content), which collapses
    retries of equal content map-side; the id-level step then counts distinct
    partitions and distinct contents with hash aggregates.
    """
    per_content = (records.withColumn("_id", group)
                          .groupBy("_id", "partition", "key", "value", "ts")
                          .agg(F.count(F.lit(1)).alias("_n"), F.min("offset").alias("_lo"),
                               F.max("offset").alias("_hi")))
    return (per_content.groupBy("_id")
                       .agg(F.sum("_n").alias("copies"), F.min("_lo").alias("first_offset"),
                            F.max("_hi").alias("last_offset"),
                            F.countDistinct("partition").alias("partitions"),
                            (F.countDistinct(F.struct("key", "value", "ts")) == 1).alias("identical")))


def key_mismatches(records: DataFrame, value_key: Column) -> DataFrame:
    """Records with a value whose key is null or differs exactly from the id inside the value."""
    return records.where(F.col("value").isNotNull()
                         & (F.col("key").isNull() | (F.col("key") != value_key)))


def tap(df: DataFrame, name: str, metrics: list[Column]) -> tuple[DataFrame, Observation]:
    """Observe rows as they pass, publishing named metrics without changing them.

    Returns the observed DataFrame (the same rows) and the ``Observation``
    whose values are available once an action over the observed rows ends.
    """
    obs = Observation(name)
    return df.observe(obs, *metrics), obs


def order_metrics() -> list[Column]:
    """Count and range metrics of an order stream."""
    return [F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
            F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
            F.min("value.price").alias("min_price"), F.max("value.price").alias("max_price")]
