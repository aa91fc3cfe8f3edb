"""Jobs over the electronic order log: scans, checks, totals, windows and snapshots.

The log is keyed by product id; its value is an order with a price and an
order time (epoch milliseconds).  Every job counts a replayed position once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions import codecs
from keyflow.functions.orders import usable_time
from keyflow.operators import aggregates, quality, scans, snapshots, windows
from keyflow.operators.processor import beyond
from keyflow.plans.common import DEFAULT_AS_OF, Log, as_of_column, distinct_sql, sql_ts
from keyflow.session import new_work_dir
from keyflow.sources import sinks
from keyflow.sources.logs import read_table
from keyflow.sources.sinks import MergeTable

TOPIC = "electronic_order_log"

# Parameters of the order pipelines: hourly windows with five minutes of
# grace, snapshots every 30 seconds of stream time, a 2-second commit interval.
WINDOW_SECONDS = 3600
GRACE_SECONDS = 300
SNAPSHOT_SECONDS = 30
COMMIT_SECONDS = 2



def _price():
    return F.col("value.price")
ORDER_FIELDS = ("order_id", "electronic_id", "user_id", "price", "time")

_KEYED = distinct_sql(TOPIC, '"key" IS NOT NULL AND value IS NOT NULL')


def electronic_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log as a flat table, one row per position, schema-checked on read."""
    r = Log(spark, data_dir, TOPIC).records
    return r.select("partition", "offset", "ts", "key",
                    *[F.col(f"value.{f}").alias(f) for f in ORDER_FIELDS],
                    F.col("value").isNull().alias("is_tombstone"))


ELECTRONIC_LOG_SCAN_SQL = f"""
SELECT "partition", "offset", ts, "key",
       struct_extract(value, 'order_id') AS order_id, struct_extract(value, 'electronic_id') AS electronic_id,
       struct_extract(value, 'user_id') AS user_id, struct_extract(value, 'price') AS price,
       struct_extract(value, 'time') AS "time", value IS NULL AS is_tombstone
FROM ({distinct_sql(TOPIC)})
"""


def product_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key is null or differs (exactly) from the product id in the value."""
    mismatch = F.col("value").isNotNull() & (F.col("key").isNull() | (F.col("key") != F.col("value.electronic_id")))
    bad = Log(spark, data_dir, TOPIC).rows("key", F.col("value.electronic_id").alias("electronic_id"), "ts",
                                          where=mismatch)
    return bad.select("partition", "offset", "key", "electronic_id", "ts")


PRODUCT_KEY_MISMATCHES_SQL = f"""
SELECT "partition", "offset", "key", struct_extract(value, 'electronic_id') AS electronic_id, ts
FROM ({distinct_sql(TOPIC)})
WHERE value IS NOT NULL AND ("key" IS NULL OR "key" <> struct_extract(value, 'electronic_id'))
"""


def order_retry_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delivered more than once at different positions (producer retries)."""
    r = Log(spark, data_dir, TOPIC).rows("key", "value", "ts", where=F.col("value").isNotNull())
    groups = quality.retry_groups(r, F.col("value.order_id"))
    return (groups.where(F.col("copies") >= 2)
                  .select(F.col("_id").alias("order_id"), "copies", "first_offset", "last_offset",
                          "partitions", "identical"))


ORDER_RETRY_COPIES_SQL = f"""
SELECT struct_extract(value, 'order_id') AS order_id, count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "partition") AS partitions,
       count(DISTINCT ("key", value, ts)) = 1 AS identical
FROM ({distinct_sql(TOPIC, 'value IS NOT NULL')})
GROUP BY 1 HAVING count(*) >= 2
"""


PRODUCT_STORE = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("key", T.StringType()),
                              T.StructField("total", T.DoubleType()), T.StructField("records", T.LongType()),
                              T.StructField("last_offset", T.LongType()), T.StructField("last_ts", T.TimestampType())])


def product_store(spark: SparkSession, path: str) -> MergeTable:
    """The per-partition product store: total price, record count, last offset and last ts."""
    return MergeTable(spark, path, PRODUCT_STORE, lambda df: df.groupBy("partition", "key").agg(
        F.sum("total").alias("total"), F.sum("records").alias("records"),
        F.max("last_offset").alias("last_offset"), F.max("last_ts").alias("last_ts")))


def store_rows(records: DataFrame, price: Column) -> DataFrame:
    """What a batch of distinct keyed records adds to the product store."""
    return records.groupBy("partition", "key").agg(
        F.coalesce(F.sum(price), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("records"),
        F.max("offset").alias("last_offset"), F.max("ts").alias("last_ts"))


def _unseen(log: Log, store: MergeTable) -> tuple[DataFrame, int]:
    """The log's keyed records that the product store has not taken in, and the version they will make."""
    rows = log.keyed_rows("key", "ts", _price().alias("price"))
    last = store.latest_version()
    if last is None:
        return rows, 0
    return beyond(rows, store.read().select("partition", F.col("last_offset").alias("offset"))), last + 1


def continue_store(spark: SparkSession, data_dir: str, path: str) -> MergeTable:
    """Take the records that the product store at ``path`` has not seen into it, as a new version."""
    store = product_store(spark, path)
    rows, version = _unseen(Log(spark, data_dir, TOPIC), store)
    store.commit(store_rows(rows, F.col("price")), version)
    return store


def product_price_totals(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Total price per product key, from a store that a later run with the same ``path`` continues.

    Each run appends the totals that it changed to the log ``<path>/updates``, as UTF-8
    keys and 8-byte big-endian doubles.
    """
    path = path or new_work_dir(spark, "product_price_totals")
    store = continue_store(spark, data_dir, f"{path}/store")
    version = store.latest_version()
    totals = store.read().groupBy("key").agg(F.sum("total").alias("total"), F.max("last_offset").alias("_last"))
    before = store.before(version).groupBy("key").agg(F.max("last_offset").alias("_before"))
    changed = totals.join(before, "key", "left").where(F.col("_before").isNull() | (F.col("_last") > F.col("_before")))
    sinks.append_log(changed.select(codecs.utf8_bytes(F.col("key")).alias("key"), codecs.double_be_bytes(F.col("total")).alias("value")),
                     f"{path}/updates", version)
    return totals.select("key", "total")


PRODUCT_PRICE_TOTALS_SQL = f"""
SELECT "key", coalesce(sum(struct_extract(value, 'price')), 0.0) AS total
FROM ({_KEYED}) GROUP BY "key"
"""


def product_running_totals(spark: SparkSession, data_dir: str,
                           rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The product's new total after each order, in log order (the update stream)."""
    log = Log(spark, data_dir, TOPIC, rows_per_chunk)
    rows = log.keyed_rows("key", "ts", _price().alias("price"))
    rt = aggregates.running_totals(rows, "key", F.col("price"), chunking=log.chunking)
    return rt.select("key", "partition", "offset", "ts", "running_total")


_RUNNING_SQL = f"""
SELECT "key", "partition", "offset", ts,
       sum(struct_extract(value, 'price')) OVER (PARTITION BY "key" ORDER BY "offset", "partition"
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM ({_KEYED})
"""
PRODUCT_RUNNING_TOTALS_SQL = _RUNNING_SQL


def coalesced_total_updates(spark: SparkSession, data_dir: str,
                            interval_seconds: float = COMMIT_SECONDS,
                            rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each product's last running-total update per commit interval of record time."""
    updates = product_running_totals(spark, data_dir, rows_per_chunk)
    out = aggregates.coalesced_updates(updates, interval_seconds, "key", "ts", "running_total",
                                       ("offset", "partition"))
    return out.select("key", "interval_start", "offset", "running_total")


COALESCED_TOTAL_UPDATES_SQL = f"""
WITH rt AS ({_RUNNING_SQL}),
i AS (SELECT *, epoch_us(ts) - (epoch_us(ts) % 2000000) AS start_us,
             row_number() OVER (PARTITION BY "key", epoch_us(ts) - (epoch_us(ts) % 2000000)
                                ORDER BY "offset" DESC, "partition" DESC) AS rn
      FROM rt)
SELECT "key", {sql_ts('start_us')} AS interval_start, "offset", running_total FROM i WHERE rn = 1
"""


def product_total_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact integer cents per product and its order count."""
    rows = Log(spark, data_dir, TOPIC).keyed_rows("key", _price().alias("price"))
    return aggregates.total_cents(rows, "key", F.col("price"))


PRODUCT_TOTAL_CENTS_SQL = f"""
SELECT "key", CAST(sum(CAST(round(struct_extract(value, 'price') * 100) AS BIGINT)) AS BIGINT) AS total_cents,
       count(*) AS orders
FROM ({_KEYED}) GROUP BY "key"
"""


def product_totals_as_of(spark: SparkSession, data_dir: str,
                         as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product totals and order counts counting only records with ts <= as_of."""
    log = Log(spark, data_dir, TOPIC)
    k = log.rows("key", _price().alias("price"), where=F.col("key").isNotNull() & F.col("value").isNotNull()
                 & (F.col("ts") <= as_of_column(as_of)))
    return k.groupBy("key").agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("orders"))


PRODUCT_TOTALS_AS_OF_SQL = f"""
SELECT "key", sum(struct_extract(value, 'price')) AS total, count(*) AS orders
FROM ({_KEYED}) WHERE ts <= TIMESTAMPTZ '{DEFAULT_AS_OF}+00' GROUP BY "key"
"""


def top_products_per_day(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The five products with the largest total price per UTC day (ties by key)."""
    k = Log(spark, data_dir, TOPIC).keyed_rows("key", "ts", _price().alias("price"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("ts")) / 86400).cast("int"))
    daily = k.groupBy(day.alias("day"), "key").agg(F.sum("price").alias("total"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("total").desc(), F.col("key").asc()))
    return (daily.withColumn("rank", rank).where(F.col("rank") <= top)
                 .select("day", F.col("rank").cast("int").alias("rank"), "key", "total"))


TOP_PRODUCTS_PER_DAY_SQL = f"""
WITH d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, "key", sum(struct_extract(value, 'price')) AS total
           FROM ({_KEYED}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY total DESC, "key" ASC) AS rank FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, "key", total FROM r WHERE rank <= 5
"""


def hourly_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals and counts per product for every window, late records included."""
    rows = Log(spark, data_dir, TOPIC).keyed_rows("key", "ts", _price().alias("price"))
    return windows.window_totals(rows, "ts", F.col("price"), "key", WINDOW_SECONDS)


HOURLY_WINDOW_TOTALS_SQL = f"""
WITH w AS (SELECT *, epoch_us(ts) - (epoch_us(ts) % 3600000000) AS ws FROM ({_KEYED}))
SELECT "key", {sql_ts('ws')} AS window_start, {sql_ts('ws + 3600000000')} AS window_end,
       sum(struct_extract(value, 'price')) AS total, count(*) AS orders
FROM w GROUP BY "key", ws
"""


def _usable_time():
    return F.col("value").isNotNull() & usable_time(F.col("value.time"))


def _event_time():
    """Event time taken from the payload's order time (epoch milliseconds)."""
    return F.timestamp_millis(F.col("value.time"))


def final_totals(log: Log, by_order_time: bool = False) -> DataFrame:
    """Final hourly totals per product by record time or by the payload's order time, not written anywhere."""
    event_time = _event_time() if by_order_time else F.col("ts")
    usable = _usable_time() if by_order_time else F.col("value").isNotNull()
    rows = log.rows("key", event_time.alias("event_time"), _price().alias("price"), where=F.col("key").isNotNull() & usable)
    return windows.final_window_totals(rows, "event_time", F.col("price"), "key",
                                       WINDOW_SECONDS, GRACE_SECONDS, chunking=log.chunking)


def _through_log(totals: DataFrame, path: str) -> DataFrame:
    """Write final totals to an output log and read them back.

    The key is the product alone, in UTF-8, the value the total as an 8-byte big-endian
    double; the record's timestamp is the end of its window.
    """
    sinks.append_log(totals.select(codecs.utf8_bytes(F.col("key")).alias("key"), codecs.double_be_bytes(F.col("total")).alias("value"),
                                   F.col("window_end").alias("ts")), path, batch_id=0)
    return sinks.read_output_log(totals.sparkSession, path).select(
        codecs.utf8_text(F.col("key")).alias("key"), windows.plus(F.col("ts"), -WINDOW_SECONDS).alias("window_start"),
        F.col("ts").alias("window_end"), codecs.double_from_be_bytes(F.col("value")).alias("total"))


def hourly_final_totals(spark: SparkSession, data_dir: str,
                        rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK, path: str | None = None) -> DataFrame:
    """Final hourly totals per product by record time: closed windows only, late records dropped.

    They are written to the output log ``path`` and read back from it.
    """
    totals = final_totals(Log(spark, data_dir, TOPIC, rows_per_chunk))
    return _through_log(totals, path or new_work_dir(spark, "hourly_final_totals"))


def hourly_final_totals_by_order_time(spark: SparkSession, data_dir: str,
                                      rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK, path: str | None = None) -> DataFrame:
    """Final hourly totals per product using the payload's order time as event time.

    They are written to the output log ``path`` and read back from it.
    """
    totals = final_totals(Log(spark, data_dir, TOPIC, rows_per_chunk), by_order_time=True)
    return _through_log(totals, path or new_work_dir(spark, "hourly_final_totals_by_order_time"))


def _final_sql(event_us: str, where: str) -> str:
    return f"""
WITH c AS (SELECT *, {event_us} AS t, {event_us} - ({event_us} % 3600000000) AS ws,
                  max({event_us}) OVER (PARTITION BY "partition" ORDER BY "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock,
                  max({event_us}) OVER (PARTITION BY "partition") AS final_clock
           FROM ({_KEYED}) WHERE {where}),
k AS (SELECT * FROM c WHERE (clock IS NULL OR ws + 3900000000 > clock) AND final_clock >= ws + 3900000000)
SELECT "key", {sql_ts('ws')} AS window_start, {sql_ts('ws + 3600000000')} AS window_end,
       sum(struct_extract(value, 'price')) AS total
FROM k GROUP BY "key", ws
"""


HOURLY_FINAL_TOTALS_SQL = _final_sql("epoch_us(ts)", "TRUE")
HOURLY_FINAL_TOTALS_BY_ORDER_TIME_SQL = _final_sql("(struct_extract(value, 'time') * 1000)",
                                                   "struct_extract(value, 'time') >= 0")


def window_rekey(spark: SparkSession, data_dir: str,
                 rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Final hourly totals with the window dropped from the key: (product, total) records."""
    return final_totals(Log(spark, data_dir, TOPIC, rows_per_chunk)).select("key", "total")


WINDOW_REKEY_SQL = f"SELECT \"key\", total FROM ({HOURLY_FINAL_TOTALS_SQL})"


def _late(spark: SparkSession, data_dir: str, rows_per_chunk: int) -> DataFrame:
    log = Log(spark, data_dir, TOPIC, rows_per_chunk)
    rows = log.keyed_rows("key", "ts", _price().alias("price"))
    marked = windows.with_lateness(rows, "ts", WINDOW_SECONDS, GRACE_SECONDS,
                                   chunking=log.chunking)
    return marked.where(F.col("late"))


def late_order_records(spark: SparkSession, data_dir: str,
                       rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK, path: str | None = None) -> DataFrame:
    """Records dropped as late by hourly record-time windows, with the clock that rejected them.

    They are written to the side folder ``path`` (a new one by default) and read back from it.
    """
    path = path or new_work_dir(spark, "late_orders")
    late = _late(spark, data_dir, rows_per_chunk).select("partition", "offset", "key", "ts", "window_start", "clock")
    sinks.append_log(late, path, batch_id=0)
    return sinks.read_output_log(spark, path)


_LATE_SQL = f"""
WITH c AS (SELECT *, epoch_us(ts) - (epoch_us(ts) % 3600000000) AS ws,
                  max(epoch_us(ts)) OVER (PARTITION BY "partition" ORDER BY "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
           FROM ({_KEYED}))
SELECT * FROM c WHERE clock IS NOT NULL AND ws + 3900000000 <= clock
"""
LATE_ORDER_RECORDS_SQL = f"""
SELECT "partition", "offset", "key", ts, {sql_ts('ws')} AS window_start, {sql_ts('clock')} AS clock
FROM ({_LATE_SQL})
"""


def late_record_counts(spark: SparkSession, data_dir: str,
                       rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Late records per partition and window: how many and their total price."""
    late = _late(spark, data_dir, rows_per_chunk)
    return late.groupBy("partition", "window_start").agg(F.count(F.lit(1)).alias("late_records"),
                                                         F.sum("price").alias("late_price"))


LATE_RECORD_COUNTS_SQL = f"""
SELECT "partition", {sql_ts('ws')} AS window_start, count(*) AS late_records,
       sum(struct_extract(value, 'price')) AS late_price
FROM ({_LATE_SQL}) GROUP BY "partition", ws
"""


def _batch_of(rows: DataFrame, batches: DataFrame, chunking: scans.Chunking) -> DataFrame:
    """Add ``_batch``: the first micro-batch that reaches beyond the record's offset; null if none does.

    Batch ends and records are scanned together from the highest offset down, so
    the smallest batch seen so far is the answer.  A record comes before an end at
    its own offset, which does not reach beyond it.
    """
    ends = batches.select("partition", (-F.col("end_offset")).alias("_down"), F.lit(1).alias("_end"),
                          (-F.col("batch_id")).alias("_minus"))
    both = rows.withColumn("_down", -F.col("offset")).withColumn("_end", F.lit(0)).unionByName(ends, allowMissingColumns=True)
    seen = scans.running_max_before(both, ["partition"], ["_down", "_end"], "_minus", "_least",
                                    scans.Chunking(-chunking.lo, chunking.width))
    return seen.where(F.col("_end") == 0).withColumn("_batch", -F.col("_least")).drop("_down", "_end", "_minus", "_least")


def window_drop_comparison(spark: SparkSession, data_dir: str,
                           rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per hourly window: totals by per-record lateness, by a watermark that moves per micro-batch, and what only the latter loses.

    The watermark follows the greatest record time of all earlier micro-batches, as
    ``stream_batches`` lists them; records beyond the last one form a batch of their own.
    """
    log = Log(spark, data_dir, TOPIC, rows_per_chunk)
    batches = read_table(spark, data_dir, "stream_batches")
    rows = log.keyed_rows("key", "ts", _price().alias("price"))
    marked = windows.with_lateness(rows, "ts", WINDOW_SECONDS, GRACE_SECONDS, chunking=log.chunking)
    dealt = _batch_of(marked, batches, log.chunking).withColumn("_batch", F.coalesce("_batch", F.lit(1 << 62)))
    newest = dealt.groupBy("_batch").agg(F.max("ts").alias("_newest")).withColumn("_all", F.lit(0))
    clocks = scans.running_max_before(newest, ["_all"], ["_batch"], "_newest", "_watermark",
                                      scans.chunking_for(batches, "batch_id", rows_per_chunk))
    judged = dealt.join(clocks.select("_batch", "_watermark"), "_batch").withColumn("_dropped", F.coalesce(
        windows.plus(F.col("window_end"), GRACE_SECONDS) <= F.col("_watermark"), F.lit(False)))

    def count_and_total(these, count: str, total: str) -> list:
        return [F.count_if(these).alias(count), F.coalesce(F.sum(F.when(these, F.col("price"))), F.lit(0.0)).alias(total)]

    late, dropped = F.col("late"), F.col("_dropped")
    return judged.groupBy("window_start", "window_end").agg(
        *count_and_total(~late, "record_orders", "record_total"),
        *count_and_total(~dropped, "watermark_orders", "watermark_total"),
        *count_and_total(dropped & ~late, "lost_orders", "lost_price"))


WINDOW_DROP_COMPARISON_SQL = f"""
WITH r AS (SELECT *, epoch_us(ts) - (epoch_us(ts) % 3600000000) AS ws,
                  max(epoch_us(ts)) OVER (PARTITION BY "partition" ORDER BY "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
           FROM ({_KEYED})),
b AS (SELECT r."partition", r."offset", coalesce(min(b.batch_id), 1000000000) AS batch
      FROM r LEFT JOIN stream_batches b ON b."partition" = r."partition" AND b.end_offset > r."offset" GROUP BY 1, 2),
n AS (SELECT batch, max(epoch_us(ts)) AS newest FROM r JOIN b USING ("partition", "offset") GROUP BY batch),
w AS (SELECT batch, max(newest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM n),
j AS (SELECT ws, struct_extract(value, 'price') AS price, coalesce(ws + 3900000000 <= clock, FALSE) AS late,
             coalesce(ws + 3900000000 <= mark, FALSE) AS dropped
      FROM r JOIN b USING ("partition", "offset") JOIN w USING (batch))
SELECT {sql_ts('ws')} AS window_start, {sql_ts('ws + 3600000000')} AS window_end,
       count(*) FILTER (NOT late) AS record_orders, coalesce(sum(price) FILTER (NOT late), 0.0) AS record_total,
       count(*) FILTER (NOT dropped) AS watermark_orders, coalesce(sum(price) FILTER (NOT dropped), 0.0) AS watermark_total,
       count(*) FILTER (dropped AND NOT late) AS lost_orders, coalesce(sum(price) FILTER (dropped AND NOT late), 0.0) AS lost_price
FROM j GROUP BY ws
"""


def order_time_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time from the payload's order time; records without a usable time are dropped."""
    rows = Log(spark, data_dir, TOPIC).rows(
        "key", _event_time().alias("event_ts"), F.col("ts").alias("record_ts"),
        (F.unix_millis(F.col("ts")) - F.col("value.time")).alias("delay_ms"), where=_usable_time())
    return rows.select("partition", "offset", "key", "event_ts", "record_ts", "delay_ms")


ORDER_TIME_ASSIGNMENT_SQL = f"""
SELECT "partition", "offset", "key", {sql_ts("struct_extract(value, 'time') * 1000")} AS event_ts,
       ts AS record_ts, epoch_us(ts) // 1000 - struct_extract(value, 'time') AS delay_ms
FROM ({distinct_sql(TOPIC, "value IS NOT NULL AND struct_extract(value, 'time') >= 0")})
"""


def processor_store_totals(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per partition and product: total price, record count, last offset and last ts.

    The store is kept in a folder; a later run with the same ``path`` continues it.
    """
    return continue_store(spark, data_dir, path or new_work_dir(spark, "processor_store")).read()


PROCESSOR_STORE_TOTALS_SQL = f"""
SELECT "partition", "key", coalesce(sum(struct_extract(value, 'price')), 0.0) AS total, count(*) AS records,
       max("offset") AS last_offset, max(ts) AS last_ts
FROM ({_KEYED}) GROUP BY "partition", "key"
"""


def periodic_price_snapshots(spark: SparkSession, data_dir: str,
                             interval_seconds: float = SNAPSHOT_SECONDS,
                             rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK, path: str | None = None) -> DataFrame:
    """Every product's running total at each 30-second tick of each partition's stream time.

    The totals are kept in the product store ``<path>/store``, so a later run with the
    same ``path`` goes on where the last one ended.  Each run appends its snapshots to
    the log ``<path>/snapshots``, as UTF-8 keys and 8-byte big-endian doubles; all
    snapshots written so far are read back from it.
    """
    path = path or new_work_dir(spark, "periodic_price_snapshots")
    log = Log(spark, data_dir, TOPIC, rows_per_chunk)
    store = product_store(spark, f"{path}/store")
    rows, version = _unseen(log, store)
    saved = store.read() if version else None
    snaps = snapshots.periodic_snapshots(
        rows, F.col("price"), "key", "ts", "partition", "offset", interval_seconds,
        max_ticks=snapshots.tick_bound(log.raw, "ts", "partition", interval_seconds), chunking=log.chunking,
        seed_totals=saved,
        seed_clocks=None if saved is None else saved.groupBy("partition").agg(F.max("last_ts").alias("clock")),
        encoded={"key_bytes": codecs.utf8_bytes(F.col("key")), "value": codecs.double_be_bytes(F.col("total"))})
    # The store moves on only after the snapshots are committed; a run that stops in between is repeated whole.
    sinks.append_log(snaps.select("partition", F.col("tick_ts").alias("ts"), F.col("key_bytes").alias("key"), "value"),
                     f"{path}/snapshots", version)
    store.commit(store_rows(rows, F.col("price")), version)
    return sinks.read_output_log(spark, f"{path}/snapshots").select(
        "partition", F.col("ts").alias("tick_ts"), codecs.utf8_text(F.col("key")).alias("key"),
        codecs.double_from_be_bytes(F.col("value")).alias("total"))


PERIODIC_PRICE_SNAPSHOTS_SQL = f"""
WITH r AS ({_KEYED}),
c AS (SELECT "partition", "offset", epoch_us(ts) AS t,
             max(epoch_us(ts)) OVER (PARTITION BY "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r),
t AS (SELECT "partition", "offset" AS tick_at, CASE WHEN before IS NULL OR t > before THEN t ELSE before END AS tick_us
      FROM c
      WHERE before IS NULL OR floor((CASE WHEN t > before THEN t ELSE before END) / 30000000) > floor(before / 30000000)),
rt AS (SELECT "partition", "key", "offset",
              sum(struct_extract(value, 'price')) OVER (PARTITION BY "partition", "key" ORDER BY "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total FROM r),
keys AS (SELECT DISTINCT "partition", "key" FROM r),
sk AS (SELECT t."partition", t.tick_at, t.tick_us, keys."key" FROM t JOIN keys ON t."partition" = keys."partition")
SELECT sk."partition", {sql_ts('sk.tick_us')} AS tick_ts, sk."key", rt.total
FROM sk ASOF JOIN rt ON sk."partition" = rt."partition" AND sk."key" = rt."key" AND sk.tick_at >= rt."offset"
"""


def tap_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and range metrics observed on the order stream as it passes, as one row.

    The records flow through a named observation into a sink; here the
    ``noop`` sink, which consumes every row without storing it (a pipeline
    passes the observed rows to its own output instead).  The observation's
    values, published when the write ends, are returned.
    """
    records = Log(spark, data_dir, TOPIC).rows("ts", "key", "value")
    observed, obs = quality.tap(records, "electronic_orders", quality.order_metrics())
    observed.write.format("noop").mode("overwrite").save()
    return metrics_frame(spark, obs.get)


def metrics_frame(spark: SparkSession, values: dict) -> DataFrame:
    """One-row DataFrame of observed order metrics."""
    schema = ("records bigint, null_keys bigint, tombstones bigint, min_ts timestamp, "
              "max_ts timestamp, min_price double, max_price double")
    names = ["records", "null_keys", "tombstones", "min_ts", "max_ts", "min_price", "max_price"]
    return spark.createDataFrame([tuple(values.get(n) for n in names)], schema)


TAP_METRICS_SQL = f"""
SELECT count(*) AS records, count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS tombstones, min(ts) AS min_ts, max(ts) AS max_ts,
       min(struct_extract(value, 'price')) AS min_price, max(struct_extract(value, 'price')) AS max_price
FROM ({distinct_sql(TOPIC)})
"""


def partition_clock_lag(spark: SparkSession, data_dir: str,
                        rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per log partition and hour of record time: how far records trail the partition's stream clock.

    The clock at a record is the greatest ts among the partition's earlier
    records (by offset).  A record is behind when its ts is before that clock;
    producers that stamp records late show up here before their records are
    dropped by windowing.  ``behind`` counts such records, ``max_lag_ms`` and
    ``mean_lag_ms`` measure how far behind they are.
    """
    log = Log(spark, data_dir, TOPIC, rows_per_chunk)
    rows = log.keyed_rows("key", "ts")
    clocked = windows.with_stream_clock(rows, "ts", chunking=log.chunking)
    lag = F.when(F.col("clock") > F.col("ts"), F.unix_millis("clock") - F.unix_millis("ts"))
    hour = windows.window_start(F.col("ts"), WINDOW_SECONDS)
    return (clocked.withColumn("_lag", lag)
                   .groupBy("partition", hour.alias("hour"))
                   .agg(F.count(F.lit(1)).alias("records"), F.count("_lag").alias("behind"),
                        F.max("_lag").alias("max_lag_ms"), F.avg("_lag").alias("mean_lag_ms")))


PARTITION_CLOCK_LAG_SQL = f"""
WITH c AS (SELECT "partition", epoch_us(ts) AS t,
                  max(epoch_us(ts)) OVER (PARTITION BY "partition" ORDER BY "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
           FROM ({_KEYED})),
l AS (SELECT *, CASE WHEN clock > t THEN clock // 1000 - t // 1000 END AS lag FROM c)
SELECT "partition", {sql_ts('t - t % 3600000000')} AS hour, count(*) AS records, count(lag) AS behind,
       max(lag) AS max_lag_ms, avg(lag) AS mean_lag_ms
FROM l GROUP BY "partition", t - t % 3600000000
"""


def product_order_gaps(spark: SparkSession, data_dir: str,
                       rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per product: orders, and the longest quiet spell between consecutive orders in log order.

    ``longest_gap_ms`` is the largest ts difference between an order and the
    product's previous order (null for a single order); ``gap_start`` is the
    ts of the order that opened it (the earliest such gap on ties).
    """
    log = Log(spark, data_dir, TOPIC, rows_per_chunk)
    rows = log.keyed_rows("key", "ts")
    with_prev = scans.previous_row(rows, ["key"], ["offset", "partition"], {"ts": F.col("ts")}, "_prev",
                                   log.chunking)
    gaps = with_prev.withColumn("_gap", F.unix_millis("ts") - F.unix_millis("_prev.ts"))
    best = F.max_by(F.struct(F.col("_gap").alias("gap"), F.col("_prev.ts").alias("start")),
                    F.when(F.col("_gap").isNotNull(), F.struct(F.col("_gap"), -F.col("offset"), -F.col("partition"))))
    return (gaps.groupBy("key")
                .agg(F.count(F.lit(1)).alias("orders"), best.alias("_best"))
                .select("key", "orders", F.col("_best.gap").alias("longest_gap_ms"),
                        F.col("_best.start").alias("gap_start")))


PRODUCT_ORDER_GAPS_SQL = f"""
WITH g AS (SELECT "key", "offset", "partition", ts,
                  lag(ts) OVER (PARTITION BY "key" ORDER BY "offset", "partition") AS prev_ts
           FROM ({_KEYED})),
d AS (SELECT *, epoch_us(ts) // 1000 - epoch_us(prev_ts) // 1000 AS gap FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY gap DESC NULLS LAST, "offset", "partition") AS rn,
             count(*) OVER (PARTITION BY "key") AS orders FROM d)
SELECT "key", orders, gap AS longest_gap_ms, prev_ts AS gap_start FROM r WHERE rn = 1
"""
