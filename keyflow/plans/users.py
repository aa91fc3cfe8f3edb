"""Jobs over the user changelog: current table, change stream, versions and point-in-time reads.

``user_log`` is keyed by user id; its value holds name, address and the user
id again; a null value deletes the user.  Names and addresses are returned as
stored, with no trimming or case folding.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import scans, tables
from keyflow.plans.common import DEFAULT_AS_OF, Log, as_of_column, distinct_sql
from keyflow.session import new_work_dir
from keyflow.sources.schemas import LOG_SCHEMAS

TOPIC = "user_log"
USER_COLUMNS = ("name", "address", "user_id")
_LATEST_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "offset" DESC, "partition" DESC) AS rn
FROM ({distinct_sql(TOPIC, '"key" IS NOT NULL')})
"""


def _user_rows(spark: SparkSession, data_dir: str, rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK):
    log = Log(spark, data_dir, TOPIC, rows_per_chunk)
    return log, log.rows("ts", "key", "value", where=F.col("key").isNotNull())


def _user_fields():
    return [F.col(f"value.{c}").alias(c) for c in USER_COLUMNS]


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current user table: latest record per key, deleted users left out."""
    cur = tables.current_table(_user_rows(spark, data_dir)[1])
    return cur.select("key", *_user_fields(), "ts", "offset")


CURRENT_USERS_SQL = f"""
SELECT "key", struct_extract(value, 'name') AS name, struct_extract(value, 'address') AS address,
       struct_extract(value, 'user_id') AS user_id, ts, "offset"
FROM ({_LATEST_SQL}) WHERE rn = 1 AND value IS NOT NULL
"""


def user_changelog(spark: SparkSession, data_dir: str,
                   rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The user table as a change stream: an upsert per value, a delete when a present user is removed."""
    log, rows = _user_rows(spark, data_dir, rows_per_chunk)
    changes = tables.filtered_changelog(rows, F.col("value").isNotNull(), chunking=log.chunking)
    return changes.select("key", "partition", "offset", "ts",
                          F.when(F.col("_upsert"), F.lit("upsert")).otherwise(F.lit("delete")).alias("op"),
                          F.col("value.name").alias("name"), F.col("value.address").alias("address"))


USER_CHANGELOG_SQL = f"""
WITH c AS (SELECT *, lag(value IS NOT NULL) OVER (PARTITION BY "key" ORDER BY "offset", "partition") AS prev_present
           FROM ({distinct_sql(TOPIC, '"key" IS NOT NULL')}))
SELECT "key", "partition", "offset", ts, CASE WHEN value IS NOT NULL THEN 'upsert' ELSE 'delete' END AS op,
       struct_extract(value, 'name') AS name, struct_extract(value, 'address') AS address
FROM c WHERE value IS NOT NULL OR coalesce(prev_present, FALSE)
"""


def user_versions(spark: SparkSession, data_dir: str,
                  rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each user version with the time it took effect and the time the next record replaced it."""
    log, rows = _user_rows(spark, data_dir, rows_per_chunk)
    ranged = tables.validity_ranges(rows, chunking=log.chunking)
    return (ranged.where(F.col("value").isNotNull())
                  .select("key", "offset", *_user_fields(), F.col("ts").alias("valid_from"), "valid_to"))


USER_VERSIONS_SQL = f"""
WITH c AS (SELECT *, lead(ts) OVER (PARTITION BY "key" ORDER BY "offset", "partition") AS valid_to
           FROM ({distinct_sql(TOPIC, '"key" IS NOT NULL')}))
SELECT "key", "offset", struct_extract(value, 'name') AS name, struct_extract(value, 'address') AS address,
       struct_extract(value, 'user_id') AS user_id, ts AS valid_from, valid_to
FROM c WHERE value IS NOT NULL
"""


def users_as_of(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """The user table as it stood at ``as_of``."""
    t = tables.table_as_of(_user_rows(spark, data_dir)[1], as_of_column(as_of))
    return t.select("key", *_user_fields(), "ts")


USERS_AS_OF_SQL = f"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY ts DESC, "offset" DESC, "partition" DESC) AS rn
           FROM ({distinct_sql(TOPIC, '"key" IS NOT NULL')}) WHERE ts <= TIMESTAMPTZ '{DEFAULT_AS_OF}+00')
SELECT "key", struct_extract(value, 'name') AS name, struct_extract(value, 'address') AS address,
       struct_extract(value, 'user_id') AS user_id, ts
FROM l WHERE rn = 1 AND value IS NOT NULL
"""


def user_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """User records whose key is null or differs (exactly) from the user id in the value."""
    mismatch = F.col("value").isNotNull() & (F.col("key").isNull() | (F.col("key") != F.col("value.user_id")))
    bad = Log(spark, data_dir, TOPIC).rows("key", F.col("value.user_id").alias("value_user_id"), "ts",
                                          where=mismatch)
    return bad.select("partition", "offset", "key", "value_user_id", "ts")


USER_KEY_MISMATCHES_SQL = f"""
SELECT "partition", "offset", "key", struct_extract(value, 'user_id') AS value_user_id, ts
FROM ({distinct_sql(TOPIC)})
WHERE value IS NOT NULL AND ("key" IS NULL OR "key" <> struct_extract(value, 'user_id'))
"""


def user_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electronic spending per user id, with the user's current name (null if absent or deleted)."""
    orders = Log(spark, data_dir, "electronic_order_log").rows(
        F.col("value.user_id").alias("user_id"), F.col("value.price").alias("price"),
        where=F.col("value").isNotNull())
    spend = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("spend"))
    names = tables.current_table(_user_rows(spark, data_dir)[1]).select(
        F.col("key").alias("_user_key"), F.col("value.name").alias("current_name"))
    joined = spend.join(names, spend["user_id"] == names["_user_key"], "left")
    return joined.select("user_id", "orders", "spend", "current_name")


USER_SPEND_TOTALS_SQL = f"""
WITH s AS (SELECT struct_extract(value, 'user_id') AS user_id, count(*) AS orders,
                  sum(struct_extract(value, 'price')) AS spend
           FROM ({distinct_sql('electronic_order_log', 'value IS NOT NULL')}) GROUP BY 1),
u AS (SELECT "key", struct_extract(value, 'name') AS current_name FROM ({_LATEST_SQL})
      WHERE rn = 1 AND value IS NOT NULL)
SELECT s.user_id, s.orders, s.spend, u.current_name FROM s LEFT JOIN u ON s.user_id = u."key"
"""


def user_order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user id across both order logs: counts, electronic spend, first and last order time."""
    present = F.col("value").isNotNull()
    e = Log(spark, data_dir, "electronic_order_log").rows(
        F.col("value.user_id").alias("user_id"), F.col("value.price").alias("_price"), "ts", where=present)
    e = e.select("user_id", F.lit(1).alias("_e"), F.lit(0).alias("_a"), "_price", "ts")
    a = Log(spark, data_dir, "appliance_order_log").rows(
        F.col("value.user_id").alias("user_id"), "ts", where=present)
    a = a.select("user_id", F.lit(0).alias("_e"), F.lit(1).alias("_a"),
                 F.lit(None).cast("double").alias("_price"), "ts")
    return (e.unionByName(a).groupBy("user_id")
             .agg(F.sum("_e").cast("bigint").alias("electronic_orders"),
                  F.sum("_a").cast("bigint").alias("appliance_orders"),
                  F.coalesce(F.sum("_price"), F.lit(0.0)).alias("electronic_spend"),
                  F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


USER_ORDER_ACTIVITY_SQL = f"""
WITH u AS (SELECT struct_extract(value, 'user_id') AS user_id, 1 AS e, 0 AS a, struct_extract(value, 'price') AS price, ts
           FROM ({distinct_sql('electronic_order_log', 'value IS NOT NULL')})
           UNION ALL
           SELECT struct_extract(value, 'user_id'), 0, 1, NULL, ts
           FROM ({distinct_sql('appliance_order_log', 'value IS NOT NULL')}))
SELECT user_id, CAST(sum(e) AS BIGINT) AS electronic_orders, CAST(sum(a) AS BIGINT) AS appliance_orders,
       coalesce(sum(price), 0.0) AS electronic_spend, min(ts) AS first_ts, max(ts) AS last_ts
FROM u GROUP BY user_id
"""


def user_table_materialize(spark: SparkSession, data_dir: str, batches: int = 4,
                           path: str | None = None) -> DataFrame:
    """The current user table kept as a versioned table, built batch by batch and resumable."""
    from keyflow.plans.order_text import latest_store, materialize_latest
    from pyspark.sql import types as T

    log = Log(spark, data_dir, TOPIC)
    state_schema = T.StructType([
        T.StructField("key", T.StringType()), LOG_SCHEMAS[TOPIC]["value"],
        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType())])
    table = latest_store(spark, path or new_work_dir(spark, "user_table"), state_schema)
    rows = log.rows("ts", "key", "value", where=F.col("key").isNotNull())
    state = materialize_latest(rows, table, batches)
    return state.where(F.col("value").isNotNull()).select("key", *_user_fields(), "ts", "offset")


USER_TABLE_MATERIALIZE_SQL = CURRENT_USERS_SQL


def user_churn_daily(spark: SparkSession, data_dir: str,
                     rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per UTC day of record time: users created, changed, deleted and re-created.

    Each key's records are walked in offset order.  A value is a creation
    when the key has no earlier record, a re-creation when the previous
    record was a delete, and a change otherwise; a tombstone is a deletion
    when the previous record had a value (deleting an absent user is not
    counted).
    """
    log, rows = _user_rows(spark, data_dir, rows_per_chunk)
    with_prev = scans.previous_row(rows, ["key"], ["offset", "partition"],
                                   {"present": F.col("value").isNotNull()}, "_prev", log.chunking)
    present, had_prev = F.col("value").isNotNull(), F.col("_prev").isNotNull()
    prev_present = F.coalesce(F.col("_prev.present"), F.lit(False))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("ts")) / 86400).cast("int"))
    counted = with_prev.select(
        day.alias("day"),
        (present & ~had_prev).cast("int").alias("_created"),
        (present & prev_present).cast("int").alias("_changed"),
        (~present & prev_present).cast("int").alias("_deleted"),
        (present & had_prev & ~prev_present).cast("int").alias("_recreated"))
    sums = counted.groupBy("day").agg(*[F.sum(f"_{c}").cast("bigint").alias(c)
                                        for c in ("created", "changed", "deleted", "recreated")])
    return sums.where((F.col("created") + F.col("changed") + F.col("deleted") + F.col("recreated")) > 0)


USER_CHURN_DAILY_SQL = f"""
WITH c AS (SELECT ts, value IS NOT NULL AS present,
                  lag(value IS NOT NULL) OVER (PARTITION BY "key" ORDER BY "offset", "partition") AS prev_present
           FROM ({distinct_sql(TOPIC, '"key" IS NOT NULL')})),
d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
             CAST(sum(CASE WHEN present AND prev_present IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS created,
             CAST(sum(CASE WHEN present AND prev_present THEN 1 ELSE 0 END) AS BIGINT) AS changed,
             CAST(sum(CASE WHEN NOT present AND prev_present THEN 1 ELSE 0 END) AS BIGINT) AS deleted,
             CAST(sum(CASE WHEN present AND prev_present = FALSE THEN 1 ELSE 0 END) AS BIGINT) AS recreated
      FROM c GROUP BY 1)
SELECT * FROM d WHERE created + changed + deleted + recreated > 0
"""


SESSION_GAP_SECONDS = 1800


def user_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's shopping sessions over both order logs, parted by more than 30 minutes without an order.

    The user is the one in the payload.  Producer retries count again, replayed positions once.
    """
    electronic = Log(spark, data_dir, "electronic_order_log").rows("ts", "value", where=F.col("value").isNotNull())
    appliance = Log(spark, data_dir, "appliance_order_log").rows("ts", "value", where=F.col("value").isNotNull())
    orders = electronic.select("value.user_id", "ts", F.col("value.price").alias("price"), F.lit(1).alias("electronic")).unionByName(
        appliance.select("value.user_id", "ts", F.lit(0.0).alias("price"), F.lit(0).alias("electronic")))
    # An order at exactly the gap still belongs to the session, which ends one microsecond later.
    session = F.session_window("ts", f"{SESSION_GAP_SECONDS} seconds 1 microsecond")
    return orders.groupBy("user_id", session.alias("session")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.sum("electronic").cast("bigint").alias("electronic_orders"),
        F.sum(1 - F.col("electronic")).cast("bigint").alias("appliance_orders"),
        F.sum("price").alias("electronic_spend")).drop("session")


USER_ORDER_SESSIONS_SQL = f"""
WITH o AS (SELECT value.user_id AS user_id, ts, value.price AS price, 1 AS e FROM ({distinct_sql("electronic_order_log", "value IS NOT NULL")})
           UNION ALL SELECT value.user_id, ts, 0.0, 0 FROM ({distinct_sql("appliance_order_log", "value IS NOT NULL")})),
g AS (SELECT *, CASE WHEN ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL {SESSION_GAP_SECONDS} SECOND THEN 1 ELSE 0 END AS fresh FROM o),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts) AS n FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(sum(e) AS BIGINT) AS electronic_orders,
       CAST(sum(1 - e) AS BIGINT) AS appliance_orders, sum(price) AS electronic_spend
FROM s GROUP BY user_id, n
"""
