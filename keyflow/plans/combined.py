"""Joining appliance and electronic orders of a user and enriching them from the user table.

An appliance order pairs with every electronic order of the same user whose
record time lies within 30 minutes either way (bounds included); the pair's
time is the later of the two.  The user is looked up as of that time: the
user_log record with the user's key and the greatest ts at or before it
(then the highest offset).  A missing or deleted user nulls the whole
combined order, leaving only the key and the record ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import joins, scans, tables
from keyflow.plans.common import Log, distinct_sql
from keyflow.session import new_work_dir
from keyflow.sources import sinks

# Pairing window of the join: 30 minutes either way.
JOIN_WINDOW_SECONDS = 1800


def _time_chunking(spark: SparkSession, logs: list[Log],
                   rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> scans.Chunking:
    """Time chunks for as-of scans, from the record times of the raw logs involved."""
    times = logs[0].raw.select("ts")
    for log in logs[1:]:
        times = times.unionByName(log.raw.select("ts"))
    return scans.chunking_for(times, "ts", rows_per_chunk)


def pair_orders(appliance: DataFrame, electronic: DataFrame) -> DataFrame:
    """Pairs of distinct appliance and electronic order records, with the time of each pair."""
    left = appliance.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "key", F.col("partition").alias("appliance_partition"), F.col("offset").alias("appliance_offset"),
        F.col("ts").alias("appliance_ts"), F.col("value.order_id").alias("appliance_order_id"), "value.appliance_id")
    right = electronic.where(F.col("value").isNotNull()).select(
        F.col("value.user_id").alias("_user"), F.col("partition").alias("electronic_partition"), F.col("offset").alias("electronic_offset"),
        F.col("ts").alias("electronic_ts"), F.col("value.order_id").alias("electronic_order_id"))
    pairs = joins.interval_join(left, right, "key", "_user", "appliance_ts", "electronic_ts", JOIN_WINDOW_SECONDS)
    return pairs.withColumn("pair_ts", F.greatest("appliance_ts", "electronic_ts")).drop("_user")


def interval_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[Log]]:
    appliance = Log(spark, data_dir, "appliance_order_log")
    electronic = Log(spark, data_dir, "electronic_order_log")
    return pair_orders(appliance.rows("key", "ts", "value"), electronic.rows("ts", "value")), [appliance, electronic]


def order_interval_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appliance and electronic orders of the same user within 30 minutes of each other."""
    pairs, _ = interval_pairs(spark, data_dir)
    return pairs.select("key", "appliance_partition", "appliance_offset", "electronic_partition",
                        "electronic_offset", "appliance_ts", "electronic_ts", "pair_ts",
                        "appliance_order_id", "electronic_order_id")


_PAIRS_SQL = f"""
SELECT a."key", a."partition" AS appliance_partition, a."offset" AS appliance_offset,
       e."partition" AS electronic_partition, e."offset" AS electronic_offset,
       a.ts AS appliance_ts, e.ts AS electronic_ts, greatest(a.ts, e.ts) AS pair_ts,
       struct_extract(a.value, 'order_id') AS appliance_order_id,
       struct_extract(a.value, 'appliance_id') AS appliance_id,
       struct_extract(e.value, 'order_id') AS electronic_order_id
FROM ({distinct_sql('appliance_order_log', '"key" IS NOT NULL AND value IS NOT NULL')}) a
JOIN ({distinct_sql('electronic_order_log', 'value IS NOT NULL')}) e
  ON a."key" = struct_extract(e.value, 'user_id') AND abs(epoch_us(a.ts) - epoch_us(e.ts)) <= 1800000000
"""
ORDER_INTERVAL_PAIRS_SQL = f"""
SELECT "key", appliance_partition, appliance_offset, electronic_partition, electronic_offset,
       appliance_ts, electronic_ts, pair_ts, appliance_order_id, electronic_order_id FROM ({_PAIRS_SQL})
"""

# User versions with one row per (key, ts): the highest offset wins ties.
_USER_VERSIONS_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "key", ts ORDER BY "offset" DESC, "partition" DESC) AS rn
               FROM ({distinct_sql('user_log', '"key" IS NOT NULL')})) WHERE rn = 1
"""


def appliance_user_asof(spark: SparkSession, data_dir: str,
                        rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each appliance order with its user's record as it stood at the order's record time."""
    appliance = Log(spark, data_dir, "appliance_order_log")
    users = Log(spark, data_dir, "user_log")
    probes = appliance.keyed_rows("key", "ts", F.col("value.order_id").alias("order_id"))
    versions = users.rows("ts", "key", "value", where=F.col("key").isNotNull())
    looked = tables.as_of_lookup(probes, versions, "key", "ts", out="_user",
                                 chunking=_time_chunking(spark, [appliance, users], rows_per_chunk))
    found = F.col("_user.value").isNotNull()
    return looked.select("partition", "offset", "key", "ts", "order_id", found.alias("found"),
                         F.col("_user.value.name").alias("user_name"),
                         F.col("_user.value.address").alias("user_address"))


APPLIANCE_USER_ASOF_SQL = f"""
SELECT a."partition", a."offset", a."key", a.ts, struct_extract(a.value, 'order_id') AS order_id,
       coalesce(u.value IS NOT NULL, FALSE) AS found,
       struct_extract(u.value, 'name') AS user_name, struct_extract(u.value, 'address') AS user_address
FROM ({distinct_sql('appliance_order_log', '"key" IS NOT NULL AND value IS NOT NULL')}) a
ASOF LEFT JOIN ({_USER_VERSIONS_SQL}) u ON a."key" = u."key" AND a.ts >= u.ts
"""


def enriched_pairs(spark: SparkSession, data_dir: str,
                   rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Order pairs with the user version in force at the pair's time (column ``_user``)."""
    pairs, logs = interval_pairs(spark, data_dir)
    users = Log(spark, data_dir, "user_log")
    versions = users.rows("ts", "key", "value", where=F.col("key").isNotNull())
    return tables.as_of_lookup(pairs, versions, "key", "pair_ts", out="_user",
                               chunking=_time_chunking(spark, [*logs, users], rows_per_chunk))


POSITIONS = ("appliance_partition", "appliance_offset", "electronic_partition", "electronic_offset")
VALUE = ("electronic_order_id", "appliance_order_id", "appliance_id", "user_name", "time")


def combined_value(user_name: Column, clock_ms: int | None = None) -> Column:
    """The combined order of a pair; ``time`` is the processing clock unless ``clock_ms`` fixes it."""
    clock = F.unix_millis(F.current_timestamp()) if clock_ms is None else F.lit(clock_ms).cast("bigint")
    return F.struct(*VALUE[:3], user_name.alias("user_name"), clock.alias("time"))


def combined_orders(spark: SparkSession, data_dir: str, clock_ms: int | None = None,
                    rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK, path: str | None = None) -> DataFrame:
    """Combined orders keyed by user; the value is null when no user is known at the pair's time.

    They are appended to the output log folder ``path`` (a new one by default), null
    values included, and read back from it.  A record carries the positions of both
    its orders, which together identify it.  ``time`` is the processing clock in
    epoch milliseconds; pass ``clock_ms`` to fix it (for reproducible output).
    """
    path = path or new_work_dir(spark, "combined_orders")
    e = enriched_pairs(spark, data_dir, rows_per_chunk)
    value = F.when(F.col("_user.value").isNotNull(), combined_value(F.col("_user.value.name"), clock_ms))
    sinks.append_log(e.select("key", *POSITIONS, "pair_ts", value.alias("value")), path, batch_id=0)
    return sinks.read_output_log(spark, path).select("key", *POSITIONS, "pair_ts", *[f"value.{c}" for c in VALUE])


def combined_order_backfill(spark: SparkSession, data_dir: str, rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK,
                            path: str | None = None, batch_id: int = 1) -> DataFrame:
    """Combined orders that had no known user at the pair's time, re-issued with the user's first later state.

    ``known_ts`` is when that state began.  The re-issued orders are appended to the
    output log folder ``path`` as batch ``batch_id``; pass the folder of
    ``combined_orders`` to complete its log.
    """
    pairs, logs = interval_pairs(spark, data_dir)
    users = Log(spark, data_dir, "user_log")
    versions = users.rows("ts", "key", "value", where=F.col("key").isNotNull())
    chunking = _time_chunking(spark, [*logs, users], rows_per_chunk)
    looked = tables.as_of_lookup(pairs, versions, "key", "pair_ts", out="_user", chunking=chunking)
    lost = looked.where(F.col("_user.value").isNull()).drop("_user")
    # Seen with time running backwards, the first later state is the last one before the pair.
    states = versions.groupBy("key", "ts").agg(F.max_by(F.struct("offset", "value"), F.struct("offset", "partition")).alias("_s"))
    states = states.where(F.col("_s.value").isNotNull()).select("key", (-F.unix_micros("ts")).alias("_back"), "_s.*")
    later = tables.as_of_lookup(lost.withColumn("_after", -F.unix_micros("pair_ts") - 1), states, "key", "_after", version_ts="_back",
                                out="_user", chunking=scans.Chunking(-chunking.lo, chunking.width))
    issued = later.where(F.col("_user").isNotNull()).select(
        "key", *POSITIONS, "pair_ts", F.timestamp_micros(-F.col("_user.ts")).alias("known_ts"),
        combined_value(F.col("_user.value.name")).alias("value"))
    path = path or new_work_dir(spark, "combined_orders")
    sinks.append_log(issued, path, batch_id)
    return sinks.read_output_log(spark, path, batches=[batch_id]).select("key", *POSITIONS, "pair_ts", "known_ts", *[f"value.{c}" for c in VALUE])


# Without the processing-clock column, which no statement can predict.
COMBINED_ORDER_BACKFILL_WITHOUT_TIME_SQL = f"""
WITH p AS (SELECT p.* FROM ({_PAIRS_SQL}) p ASOF LEFT JOIN ({_USER_VERSIONS_SQL}) u ON p."key" = u."key" AND p.pair_ts >= u.ts
           WHERE u.value IS NULL)
SELECT p."key", appliance_partition, appliance_offset, electronic_partition, electronic_offset, pair_ts, u.ts AS known_ts,
       electronic_order_id, appliance_order_id, appliance_id, struct_extract(u.value, 'name') AS user_name
FROM p ASOF JOIN (SELECT * FROM ({_USER_VERSIONS_SQL}) WHERE value IS NOT NULL) u ON p."key" = u."key" AND p.pair_ts < u.ts
"""


# The combined orders without the processing-clock column, which no statement can predict.
COMBINED_ORDERS_WITHOUT_TIME_SQL = f"""
SELECT p."key", appliance_partition, appliance_offset, electronic_partition, electronic_offset, pair_ts,
       CASE WHEN u.value IS NOT NULL THEN electronic_order_id END AS electronic_order_id,
       CASE WHEN u.value IS NOT NULL THEN appliance_order_id END AS appliance_order_id,
       CASE WHEN u.value IS NOT NULL THEN appliance_id END AS appliance_id,
       struct_extract(u.value, 'name') AS user_name
FROM ({_PAIRS_SQL}) p ASOF LEFT JOIN ({_USER_VERSIONS_SQL}) u ON p."key" = u."key" AND p.pair_ts >= u.ts
"""


def combined_order_miss_rate(spark: SparkSession, data_dir: str,
                             rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per UTC day of the pair time: pairs, pairs without a known user, and distinct users."""
    e = enriched_pairs(spark, data_dir, rows_per_chunk)
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("pair_ts")) / 86400).cast("int"))
    return (e.groupBy(day.alias("day"))
             .agg(F.count(F.lit(1)).alias("pairs"),
                  F.count(F.when(F.col("_user.value").isNull(), 1)).alias("misses"),
                  F.countDistinct("key").alias("users")))


COMBINED_ORDER_MISS_RATE_SQL = f"""
SELECT CAST(timezone('UTC', p.pair_ts) AS DATE) AS day, count(*) AS pairs,
       count(*) FILTER (WHERE u.value IS NULL) AS misses, count(DISTINCT p."key") AS users
FROM ({_PAIRS_SQL}) p ASOF LEFT JOIN ({_USER_VERSIONS_SQL}) u ON p."key" = u."key" AND p.pair_ts >= u.ts
GROUP BY 1
"""
