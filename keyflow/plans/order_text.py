"""Jobs over the raw order text log: separation, classification and the latest-order table.

Values are free text; an order is ``orderNumber-<n>`` with ``n`` a strict
integer above 1000 (see :mod:`keyflow.functions.orders`).  Keys are customer
ids and may be null; the table jobs ignore null keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions import orders
from keyflow.operators import scans, tables
from keyflow.operators.processor import beyond
from keyflow.plans.common import Log, distinct_sql
from keyflow.session import new_work_dir
from keyflow.sources import sinks
from keyflow.sources.sinks import MergeTable

TOPIC = "order_text_log"


def _suffix():
    return orders.order_suffix(F.col("value"))


def _stops() -> Column:
    """Whether strict separation cannot process a record: no value, or no valid number after the prefix."""
    return orders.order_status(F.col("value")).isin(orders.NULL_VALUE, orders.INVALID_NUMBER)


def order_separation(spark: SparkSession, data_dir: str, strict: bool = False, path: str | None = None) -> DataFrame:
    """Records whose text is the order prefix and a number above the cut-off; the number as text.

    They are appended as key, value and timestamp to the log ``<path>/orders`` and read
    back from it.  Prefixed records without a valid number go to ``<path>/rejected``, and
    ``<path>/counts`` tells how many records went to each.  A repeated run replaces its
    earlier output for readers.

    With ``strict``, a null value or an invalid number fails the job with an error
    that names the record's position.
    """
    path = path or new_work_dir(spark, "order_separation")
    taken = F.col("value").startswith(F.lit(orders.ORDER_PREFIX))
    if strict:
        where = F.concat(F.lit("cannot process the order text at partition "), F.col("partition").cast("string"),
                         F.lit(", offset "), F.col("offset").cast("string"))
        taken = F.when(_stops(), F.raise_error(where).cast("boolean")).otherwise(taken)
    status = orders.order_status(F.col("value"))
    rows = Log(spark, data_dir, TOPIC).rows("ts", "key", "value", status.alias("status"), where=taken)
    rows = rows.where(F.col("status").isin(orders.PASSED, orders.INVALID_NUMBER)).persist()
    try:
        kept = rows.where(F.col("status") == orders.PASSED)
        sinks.append_log(kept.select("partition", "offset", "key", _suffix().alias("value"), "ts"), f"{path}/orders", 0)
        sinks.append_log(rows.where(F.col("status") == orders.INVALID_NUMBER), f"{path}/rejected", 0)
        sinks.append_log(rows.groupBy("status").agg(F.count(F.lit(1)).alias("records")), f"{path}/counts", 0)
    finally:
        rows.unpersist()
    return sinks.read_output_log(spark, f"{path}/orders").select(
        "partition", "offset", "ts", "key", F.col("value").alias("order_number"))


_NUMBER_SQL = ("CASE WHEN regexp_full_match(suffix, '[+-]?\\p{Nd}+') THEN TRY_CAST("
               + orders.sql_digit_translation("suffix") + " AS BIGINT) END")
_CLASSIFIED_SQL = f"""
SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN suffix IS NULL THEN 'no_prefix'
               WHEN number IS NULL THEN 'invalid_number' WHEN number > 1000 THEN 'passed'
               ELSE 'below_cutoff' END AS status
FROM (SELECT *, {_NUMBER_SQL} AS number
      FROM (SELECT *, CASE WHEN starts_with(value, 'orderNumber-') THEN substr(value, 13) END AS suffix
            FROM ({distinct_sql(TOPIC)})))
"""

ORDER_SEPARATION_SQL = f"""
SELECT "partition", "offset", ts, "key", suffix AS order_number FROM ({_CLASSIFIED_SQL}) WHERE status = 'passed'
"""


def order_separation_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where strict separation stops in each log partition, what passed before and how much waits behind."""
    log = Log(spark, data_dir, TOPIC)
    at = F.struct("offset", "ts", "key", "value", orders.order_status(F.col("value")).alias("reason"))
    stops = log.raw.where(_stops()).groupBy("partition").agg(F.min_by(at, "offset").alias("_stop"))
    rows = log.rows(orders.passes_order_test(F.col("value")).alias("_passes"))
    behind = F.col("offset") >= F.col("_stop.offset")
    counts = rows.join(stops.select("partition", "_stop"), "partition").groupBy("partition").agg(
        F.count_if(~behind & F.col("_passes")).alias("passed"), F.count_if(behind).alias("waiting"))
    return stops.join(counts, "partition").select("partition", "_stop.*", "passed", "waiting")


ORDER_SEPARATION_STRICT_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL}),
s AS (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS rn
      FROM c WHERE status IN ('null_value', 'invalid_number'))
SELECT s."partition", s."offset", s.ts, s."key", s.value, s.status AS reason,
       (SELECT count(*) FROM c WHERE c."partition" = s."partition" AND c."offset" < s."offset" AND c.status = 'passed') AS passed,
       (SELECT count(*) FROM c WHERE c."partition" = s."partition" AND c."offset" >= s."offset") AS waiting
FROM s WHERE rn = 1
"""


def order_text_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its order-test status, suffix and parsed number."""
    r = Log(spark, data_dir, TOPIC).rows("key", "value")
    status = orders.order_status(F.col("value"))
    number = orders.order_number(F.col("value"))
    return (r.withColumn("status", status)
             .select("partition", "offset", "key", "status",
                     F.when(F.col("status").isin(orders.NULL_VALUE, orders.NO_PREFIX), F.lit(None))
                      .otherwise(_suffix()).cast("string").alias("suffix"),
                     F.when(F.col("status").isin(orders.PASSED, orders.BELOW_CUTOFF), number)
                      .cast("bigint").alias("number")))


ORDER_TEXT_CLASSIFY_SQL = f"""
SELECT "partition", "offset", "key", status,
       CASE WHEN status IN ('null_value', 'no_prefix') THEN NULL ELSE suffix END AS suffix,
       CASE WHEN status IN ('passed', 'below_cutoff') THEN number END AS number
FROM ({_CLASSIFIED_SQL})
"""


def latest_order_numbers(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Keys whose latest order text passes the order test, with that order number.

    The latest record is chosen first and filtered afterwards, so an older
    passing value never stands in for a failing or deleted latest one.  The raw
    texts are kept as the table ``<path>/table``, which a later run with the same
    ``path`` continues; each run appends the changes of the filtered table to the
    log ``<path>/changes``.
    """
    path = path or new_work_dir(spark, "latest_order_numbers")
    log = Log(spark, data_dir, TOPIC)
    table = latest_store(spark, f"{path}/table")
    rows = log.rows("ts", "key", "value", where=F.col("key").isNotNull())
    last = table.latest_version()
    if last is not None:
        rows = beyond(rows, table.read())
    take_in_latest(table, rows, 0 if last is None else last + 1, f"{path}/changes", log.chunking)
    return (table.read().where(orders.passes_order_test(F.col("value")))
                 .select("key", _suffix().alias("order_number"), "partition", "offset", "ts"))


LATEST_ORDER_NUMBERS_SQL = f"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "offset" DESC, "partition" DESC) AS rn
           FROM ({_CLASSIFIED_SQL}) WHERE "key" IS NOT NULL)
SELECT "key", suffix AS order_number, "partition", "offset", ts FROM l WHERE rn = 1 AND status = 'passed'
"""


def latest_order_changelog(spark: SparkSession, data_dir: str,
                           rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Change stream of the filtered order table: upserts, and deletes when a key leaves it."""
    log = Log(spark, data_dir, TOPIC, rows_per_chunk)
    rows = log.rows("ts", "key", "value", where=F.col("key").isNotNull())
    changes = tables.filtered_changelog(rows, orders.passes_order_test(F.col("value")),
                                        chunking=log.chunking)
    return changes.select("key", "partition", "offset", "ts",
                          F.when(F.col("_upsert"), _suffix()).alias("order_number"))


LATEST_ORDER_CHANGELOG_SQL = f"""
WITH c AS (SELECT *, lag(status = 'passed') OVER (PARTITION BY "key" ORDER BY "offset", "partition") AS prev_passed
           FROM ({_CLASSIFIED_SQL}) WHERE "key" IS NOT NULL)
SELECT "key", "partition", "offset", ts, CASE WHEN status = 'passed' THEN suffix END AS order_number
FROM c WHERE status = 'passed' OR coalesce(prev_passed, FALSE)
"""

LATEST_STATE = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])


def latest_store(spark: SparkSession, path: str, schema: T.StructType = LATEST_STATE,
                 compact_every: int = 16) -> MergeTable:
    """A latest-record-per-key table stored as per-batch deltas (tombstones kept)."""
    cols = schema.fieldNames()
    return MergeTable(spark, path, schema, lambda df: tables.latest_per_key(df, columns=cols), compact_every)


def take_in_latest(table: MergeTable, rows: DataFrame, version: int, changes: str,
                   chunking: scans.Chunking | None = None) -> None:
    """Write a batch of keyed order texts as ``version`` of the table, after the changes that it
    makes to the filtered table: order numbers, or null for a key that leaves it."""
    rows = rows.select(*table.schema.fieldNames())
    old = table.latest_version(before=version)
    both = rows.withColumn("_seed", F.lit(False))
    if old is not None:
        seeds = table.read(old).join(rows.select("key").distinct(), "key", "left_semi")
        both = both.unionByName(seeds.withColumn("_seed", F.lit(True)))
    log = tables.filtered_changelog(both, orders.passes_order_test(F.col("value")), chunking=chunking).where(~F.col("_seed"))
    sinks.append_log(log.select("key", "partition", "offset", "ts", F.when(F.col("_upsert"), _suffix()).alias("order_number")),
                     changes, version)
    table.commit(tables.latest_per_key(rows, columns=rows.columns), version)


def materialize_latest(records: DataFrame, table: MergeTable, batches: int) -> DataFrame:
    """Fold the records that the table has not taken in yet into new versions of it.

    The newest record of a log partition is also the newest of its key, so the
    table itself tells how far each partition has been read.  What lies beyond
    is cut into ``batches`` offset ranges, each written as one version with its
    own keys' latest records only.  A run that stops in between, or that meets
    a longer log, goes on from there; taking a record in twice changes nothing.
    """
    keyed = records.where(F.col("key").isNotNull())
    read_to = table.read().groupBy("partition").agg(F.max("offset").alias("_read_to"))
    fresh = keyed.join(read_to, "partition", "left").where("_read_to IS NULL OR offset > _read_to")
    ends = fresh.agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).first()
    if ends["lo"] is not None:
        done = table.latest_version()
        first = 0 if done is None else done + 1
        width = (ends["hi"] - ends["lo"]) // batches + 1
        cols = table.schema.fieldNames()
        for b in range(batches):
            lo = ends["lo"] + b * width
            part = fresh.where((F.col("offset") >= lo) & (F.col("offset") < lo + width))
            table.commit(tables.latest_per_key(part.select(*cols), columns=cols), first + b)
    return table.read()


def order_table_materialize(spark: SparkSession, data_dir: str, batches: int = 4,
                            path: str | None = None) -> DataFrame:
    """The latest raw order text per key, kept as a versioned table built batch by batch.

    A later run with the same ``path`` takes in what the log has gained since.
    """
    log = Log(spark, data_dir, TOPIC)
    table = latest_store(spark, path or new_work_dir(spark, "order_table"))
    rows = log.rows("ts", "key", "value", where=F.col("key").isNotNull())
    state = materialize_latest(rows, table, batches)
    return state.where(F.col("value").isNotNull()).select("key", "value", "partition", "offset", "ts")


ORDER_TABLE_MATERIALIZE_SQL = f"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "offset" DESC, "partition" DESC) AS rn
           FROM ({distinct_sql(TOPIC, '"key" IS NOT NULL')}))
SELECT "key", value, "partition", "offset", ts FROM l WHERE rn = 1 AND value IS NOT NULL
"""
