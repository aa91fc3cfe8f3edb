"""Operational jobs over all logs: quality report, restart positions and totals upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators import aggregates, quality
from keyflow.plans.common import Log, distinct_sql
from keyflow.plans.electronic import PRODUCT_PRICE_TOTALS_SQL
from keyflow.session import new_work_dir
from keyflow.sources.logs import read_table
from keyflow.sources.sinks import VersionedTable

LOGS = ("electronic_order_log", "appliance_order_log", "user_log", "order_text_log", "order_wire_log")

# Committed-offset tables above this many rows are joined with a shuffle instead of broadcast.
MAX_BROADCAST_OFFSETS = 100_000


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and partition: rows, records, replays, producer retries, null keys, tombstones, offsets."""
    parts = [quality.partition_quality(Log(spark, data_dir, t).raw, t) for t in LOGS]
    return reduce(DataFrame.unionByName, parts)


def _quality_sql(t: str) -> str:
    return f"""
SELECT '{t}' AS topic, a."partition", a.rows, b.records, a.rows - b.records AS replayed, b.retry_copies,
       b.null_keys, b.tombstones, a.min_offset, a.max_offset
FROM (SELECT "partition", count(*) AS rows, min("offset") AS min_offset, max("offset") AS max_offset
      FROM {t} GROUP BY 1) a
JOIN (SELECT "partition", CAST(sum(n) AS BIGINT) AS records, CAST(sum(n - 1) AS BIGINT) AS retry_copies,
             CAST(sum(CASE WHEN k_null THEN n ELSE 0 END) AS BIGINT) AS null_keys,
             CAST(sum(CASE WHEN v_null THEN n ELSE 0 END) AS BIGINT) AS tombstones
      FROM (SELECT "partition", count(*) AS n, bool_or("key" IS NULL) AS k_null, bool_or(value IS NULL) AS v_null
            FROM ({distinct_sql(t)}) GROUP BY "partition", "key", value, ts) GROUP BY 1) b
  ON a."partition" = b."partition"
"""


LOG_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_sql(t) for t in LOGS)


def committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed offsets, one row per group, topic and partition."""
    return read_table(spark, data_dir, "committed_offsets").dropDuplicates(
        ["consumer_group", "topic", "partition"])


def _small(df: DataFrame, limit: int) -> DataFrame:
    """Broadcast a table only after checking its row count; larger tables are shuffled."""
    return F.broadcast(df) if df.count() <= limit else df


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records each consumer group still has to process after a restart, from its committed offsets."""
    co = _small(committed_offsets(spark, data_dir).select(
        "consumer_group", F.col("topic").alias("_topic"), F.col("partition").alias("_partition"),
        "committed_offset"), MAX_BROADCAST_OFFSETS)
    logs = reduce(DataFrame.unionByName, [
        Log(spark, data_dir, t).rows("ts").select(F.lit(t).alias("topic"), "partition", "offset", "ts")
        for t in LOGS])
    cond = ((logs["topic"] == co["_topic"]) & (logs["partition"] == co["_partition"])
            & (co["committed_offset"].isNull() | (logs["offset"] >= co["committed_offset"])))
    return logs.join(co, cond).select("consumer_group", "topic", "partition", "offset", "ts")


RESUME_POSITIONS_SQL = f"""
WITH co AS (SELECT DISTINCT consumer_group, topic, "partition", committed_offset FROM committed_offsets),
l AS ({" UNION ALL ".join(f"SELECT DISTINCT '{t}' AS topic, \"partition\", \"offset\", ts FROM {t}" for t in LOGS)})
SELECT co.consumer_group, co.topic, co."partition", l."offset", l.ts
FROM co JOIN l ON co.topic = l.topic AND co."partition" = l."partition"
 AND (co.committed_offset IS NULL OR l."offset" >= co.committed_offset)
"""

TOTALS = T.StructType([T.StructField("key", T.StringType()), T.StructField("total", T.DoubleType())])


def upsert_totals(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge totals by key: keys in both add up, new keys are inserted, other keys stay."""
    e = existing.select("key", F.col("total").alias("_old"))
    c = changes.select("key", F.col("total").alias("_new"))
    merged = e.join(c, "key", "full_outer")
    return merged.select("key", (F.coalesce("_old", F.lit(0.0)) + F.coalesce("_new", F.lit(0.0))).alias("total"))


def product_totals_upsert(spark: SparkSession, data_dir: str, group: str = "order-totals",
                          path: str | None = None) -> DataFrame:
    """Totals of the committed part of the log, then the rest upserted into them as a new version."""
    log = Log(spark, data_dir, "electronic_order_log")
    co = committed_offsets(spark, data_dir).where(
        (F.col("consumer_group") == group) & (F.col("topic") == log.topic)).select(
        F.col("partition").alias("_partition"), "committed_offset")
    co = _small(co, MAX_BROADCAST_OFFSETS)
    keyed = log.keyed_rows("key", F.col("value.price").alias("price"))
    tagged = keyed.join(co, keyed["partition"] == co["_partition"], "left").withColumn(
        "_committed", F.coalesce(F.col("offset") < F.col("committed_offset"), F.lit(False)))
    table = VersionedTable(spark, path or new_work_dir(spark, "product_totals"), TOTALS)
    table.commit(aggregates.keyed_total(tagged.where(F.col("_committed")), price=F.col("price")), 0)
    changes = aggregates.keyed_total(tagged.where(~F.col("_committed")), price=F.col("price"))
    table.commit(upsert_totals(table.read(0), changes), 1)
    return table.read(1)


PRODUCT_TOTALS_UPSERT_SQL = PRODUCT_PRICE_TOTALS_SQL
