"""The streaming jobs run end to end over a data folder, returning their final output.

Each function lets the log export arrive segment by segment, in offset order, and
runs the streaming job after each until it has caught up; every run but the first
restarts the job from its checkpoint.  The returned DataFrame is the job's output
(or final table) after the last run, so it shows that stops and restarts change
nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions import codecs, orders
from keyflow.operators import quality, windows
from keyflow.operators.processor import ProcessorStore
from keyflow.plans.codecs import WIRE_SUBJECT, ingested_records, newest_schema, registry
from keyflow.plans.combined import POSITIONS, VALUE
from keyflow.plans.idle import IDLE_PRODUCTS
from keyflow.plans.milestones import SALES_MILESTONES
from keyflow.session import new_work_dir
from keyflow.sources.logs import read_log
from keyflow.sources.schemas import LOG_SCHEMAS
from keyflow.sources.sinks import read_output_log
from keyflow.streaming import jobs, pairing
from keyflow.streaming.sources import segment_count, segment_ranges, write_segment


def _replay(spark: SparkSession, data_dir: str, topics: list[str], work: str,
            start: Callable[[dict[str, str]], StreamingQuery | None], segments: int | None = None, newest_first: bool = False) -> None:
    """Let logs arrive a segment at a time, running the job to completion after each (a stop and a restart)."""
    sources = {t: f"{work}/source/{t}" for t in topics}
    raws = {t: read_log(spark, data_dir, t) for t in topics}
    segments = segments or max(segment_count(raw) for raw in raws.values())
    ranges = {t: segment_ranges(raw, segments) for t, raw in raws.items()}
    for s in range(segments)[::-1 if newest_first else 1]:
        for t in topics:
            write_segment(raws[t], sources[t], s, ranges[t][s])
        query = start(sources)
        if query:
            query.awaitTermination()


def streaming_order_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers kept by the continuous order separation, read back from its output log."""
    w = new_work_dir(spark, "streaming_order_separation")
    _replay(spark, data_dir, ["order_text_log"], w,
                 lambda s: jobs.order_separation(spark, s["order_text_log"], f"{w}/out", f"{w}/checkpoint"))
    return read_output_log(spark, f"{w}/out")


def streaming_latest_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filtered latest-order table maintained continuously, after the whole log."""
    w = new_work_dir(spark, "streaming_latest_order_numbers")
    _replay(spark, data_dir, ["order_text_log"], w,
                 lambda s: jobs.latest_table(spark, s["order_text_log"], "order_text_log", f"{w}/state",
                                             f"{w}/checkpoint", changes=f"{w}/changes"))
    state = jobs.latest_store(spark, f"{w}/state").read()
    return (state.where(orders.passes_order_test(F.col("value")))
                 .select("key", orders.order_suffix(F.col("value")).alias("order_number"),
                         "partition", "offset", "ts"))


def streaming_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current user table maintained continuously from the user changelog."""
    w = new_work_dir(spark, "streaming_user_table")
    user_type = LOG_SCHEMAS["user_log"]["value"].dataType
    _replay(spark, data_dir, ["user_log"], w,
                 lambda s: jobs.latest_table(spark, s["user_log"], "user_log", f"{w}/state",
                                             f"{w}/checkpoint", value_type=user_type))
    state = jobs.latest_store(spark, f"{w}/state", jobs.latest_schema(user_type)).read()
    return state.where(F.col("value").isNotNull()).select(
        "key", *[F.col(f"value.{c}").alias(c) for c in ("name", "address", "user_id")], "ts", "offset")


def _totals(spark: SparkSession, data_dir: str, name: str, stop_in_batch: int | None) -> DataFrame:
    w = new_work_dir(spark, name)
    stops: list[int] = []
    done: list[bool] = []

    def start(s):
        return jobs.product_totals(spark, s["electronic_order_log"], f"{w}/state", f"{w}/out",
                                   f"{w}/checkpoint", stop_in_batch=stops.pop() if stops else None)

    def resilient(s):
        stops[:] = [] if stop_in_batch is None or done else [stop_in_batch]
        query = start(s)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            done.append(True)
            return start(s)
        return query

    _replay(spark, data_dir, ["electronic_order_log"], w, resilient)
    return jobs.totals_store(spark, f"{w}/state").read()


def streaming_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product totals maintained continuously as a versioned table."""
    return _totals(spark, data_dir, "streaming_product_totals", None)


def streaming_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product totals after the stream is stopped inside a micro-batch's write and restarted."""
    return _totals(spark, data_dir, "streaming_restart_recovery", stop_in_batch=1)


def streaming_running_totals(spark: SparkSession, data_dir: str, segments: int | None = None) -> DataFrame:
    """Per-record running totals of the continuous job, read back from its output log."""
    w = new_work_dir(spark, "streaming_running_totals")
    _replay(spark, data_dir, ["electronic_order_log"], w,
                 lambda s: jobs.running_totals(spark, s["electronic_order_log"], f"{w}/state", f"{w}/out", f"{w}/checkpoint"),
                 segments)
    return read_output_log(spark, f"{w}/out")


def _windows(spark: SparkSession, data_dir: str, name: str, payload_time: bool) -> DataFrame:
    w = new_work_dir(spark, name)
    _replay(spark, data_dir, ["electronic_order_log"], w,
                 lambda s: jobs.hourly_final_totals(spark, s["electronic_order_log"], f"{w}/out",
                                                    f"{w}/checkpoint", payload_time=payload_time))
    schema = "key string, window_start timestamp, window_end timestamp, total double"
    return spark.read.schema(schema).parquet(f"{w}/out")


def streaming_hourly_final_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hourly totals by record time under the engine's watermark (5 minutes of delay)."""
    return _windows(spark, data_dir, "streaming_hourly_final_totals", payload_time=False)


def streaming_order_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hourly totals by payload order time under the engine's watermark."""
    return _windows(spark, data_dir, "streaming_order_time_windows", payload_time=True)


def _snapshot_run(spark: SparkSession, data_dir: str, name: str, segments: int | None = None) -> str:
    w = new_work_dir(spark, name)
    _replay(spark, data_dir, ["electronic_order_log"], w,
                 lambda s: jobs.periodic_snapshots(spark, s["electronic_order_log"], f"{w}/state",
                                                   f"{w}/out", f"{w}/checkpoint"), segments)
    return w


def streaming_periodic_snapshots(spark: SparkSession, data_dir: str, segments: int | None = None) -> DataFrame:
    """Snapshot rows of the continuous periodic report, read back from its output log."""
    w = _snapshot_run(spark, data_dir, "streaming_periodic_snapshots", segments)
    return read_output_log(spark, f"{w}/out").select("partition", "tick_ts", "key", "total")


def streaming_processor_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persistent product store left by the continuous periodic report after a stop and restart."""
    w = _snapshot_run(spark, data_dir, "streaming_processor_store")
    return jobs.product_store(spark, f"{w}/state/totals").read()


def streaming_wire_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wire record with its decode status, from the typed table and the quarantine folder."""
    w = new_work_dir(spark, "streaming_wire_ingest")
    rows = registry(spark, data_dir)
    writers = {int(r["schema_id"]): r["schema_text"] for r in rows}
    _, reader = newest_schema(rows, WIRE_SUBJECT)
    _replay(spark, data_dir, ["order_wire_log"], w,
                 lambda s: jobs.wire_ingest(spark, s["order_wire_log"], f"{w}/out", f"{w}/checkpoint",
                                            writers, reader))
    return ingested_records(spark, f"{w}/out")


def streaming_coalesced_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals flushed per trigger: each changed product's latest total, once per micro-batch."""
    w = new_work_dir(spark, "streaming_coalesced_updates")
    _replay(spark, data_dir, ["electronic_order_log"], w,
                 lambda s: jobs.coalesced_updates(spark, s["electronic_order_log"], f"{w}/state", f"{w}/out", f"{w}/checkpoint"))
    return read_output_log(spark, f"{w}/out").select("key", "total", "flush")


def streaming_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records routed to the late side output by the streaming hourly windows."""
    w = new_work_dir(spark, "streaming_late_records")
    _replay(spark, data_dir, ["electronic_order_log"], w,
                 lambda s: jobs.late_records(spark, s["electronic_order_log"], f"{w}/state", f"{w}/out",
                                             f"{w}/late", f"{w}/checkpoint"))
    return read_output_log(spark, f"{w}/late").select("partition", "offset", "key", "ts", "window_start",
                                                     "clock", "price")


def streaming_tap_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-micro-batch record counts and time ranges observed on the order stream."""
    w = new_work_dir(spark, "streaming_tap_metrics")
    rows: list[tuple] = []
    names = ["records", "null_keys", "tombstones", "min_ts", "max_ts", "min_price", "max_price"]

    def start(s):
        query = jobs.tapped_orders(spark, s["electronic_order_log"], f"{w}/out", f"{w}/checkpoint",
                                   "orders", quality.order_metrics())
        query.awaitTermination()
        for p in query.recentProgress:
            m = p.observedMetrics.get("orders")
            if m is not None:
                rows.append((p.batchId, *[_timestamp(m[n]) if n.endswith("_ts") else m[n] for n in names]))
        return query

    _replay(spark, data_dir, ["electronic_order_log"], w, start)
    schema = ("batch_id bigint, records bigint, null_keys bigint, tombstones bigint, min_ts timestamp, "
              "max_ts timestamp, min_price double, max_price double")
    return spark.createDataFrame(rows, schema)


def _timestamp(value):
    """Progress reports carry observed timestamps as text; read them back as datetimes (UTC)."""
    if value is None or not isinstance(value, str):
        return value
    from datetime import datetime, timezone
    parsed = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return parsed


def _archive(spark: SparkSession, sources: dict[str, str], w: str) -> None:
    """Bring the archive of each log up to date with what has arrived."""
    for topic, source in sources.items():
        jobs.archive_log(spark, source, topic, f"{w}/archive/{topic}", f"{w}/checkpoint-{topic}").awaitTermination()


def streaming_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an archive of all five logs, written continuously, holds per topic, partition and day."""
    w = new_work_dir(spark, "streaming_log_archive")
    _replay(spark, data_dir, list(LOG_SCHEMAS), w, lambda s: _archive(spark, s, w))
    parts = [read_output_log(spark, f"{w}/archive/{topic}", schema, split=True).select(F.lit(topic).alias("topic"), "partition", windows.utc_day(F.col("ts")).alias("day"), "offset", "ts",
                                                                          F.col("value").isNull().alias("tombstone"))
             for topic, schema in LOG_SCHEMAS.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("topic", "partition", "day").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("tombstone").alias("tombstones"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


STREAMING_LOG_ARCHIVE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{topic}' AS topic, "partition", CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (value IS NULL) AS tombstones, min("offset") AS first_offset, max("offset") AS last_offset,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT "partition", "offset", ts, "key", value FROM {topic}) GROUP BY 2, 3
""" for topic in LOG_SCHEMAS)


def streaming_combined_orders(spark: SparkSession, data_dir: str, newest_first: bool = False) -> DataFrame:
    """Combined orders of the three logs read as streams; the users are those known once all logs are in.

    ``newest_first`` lets the segments arrive in the opposite order, which changes nothing.
    """
    w = new_work_dir(spark, "streaming_combined_orders")

    def start(sources: dict[str, str]) -> None:
        _archive(spark, sources, w)
        pairing.combine_archived(spark, f"{w}/archive", f"{w}/out", user_delay=None)

    _replay(spark, data_dir, list(pairing.TOPICS), w, start, newest_first=newest_first)
    pairing.combine_archived(spark, f"{w}/archive", f"{w}/out", complete=True)
    return read_output_log(spark, f"{w}/out/orders").select("key", *POSITIONS, "pair_ts", *[f"value.{c}" for c in VALUE])


def streaming_product_milestones(spark: SparkSession, data_dir: str, segments: int | None = None) -> DataFrame:
    """Sales milestones of the continuously running processor, read back from its output log."""
    w = new_work_dir(spark, "streaming_product_milestones")
    _replay(spark, data_dir, ["electronic_order_log"], w,
            lambda s: jobs.product_milestones(spark, s["electronic_order_log"], f"{w}/store", f"{w}/checkpoint"), segments)
    return ProcessorStore(spark, f"{w}/store", SALES_MILESTONES).outputs()


def streaming_idle_products(spark: SparkSession, data_dir: str, segments: int | None = None) -> DataFrame:
    """Products that got no order for six hours, reported by the continuously running processor."""
    w = new_work_dir(spark, "streaming_idle_products")
    _replay(spark, data_dir, ["electronic_order_log"], w,
            lambda s: jobs.idle_products(spark, s["electronic_order_log"], f"{w}/store", f"{w}/checkpoint"), segments)
    return ProcessorStore(spark, f"{w}/store", IDLE_PRODUCTS).outputs()


def _exact_windows(spark: SparkSession, data_dir: str, name: str, payload_time: bool) -> DataFrame:
    w = new_work_dir(spark, name)
    _replay(spark, data_dir, ["electronic_order_log"], w,
                 lambda s: jobs.exact_final_totals(spark, s["electronic_order_log"], f"{w}/state", f"{w}/out",
                                                   f"{w}/checkpoint", payload_time=payload_time))
    emitted = read_output_log(spark, f"{w}/out", jobs.OPEN_WINDOWS)
    return emitted.groupBy("key", "window_start", "window_end").agg(F.sum("total").alias("total"))


def streaming_exact_final_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hourly totals by record time from the stream, with the batch job's per-record lateness."""
    return _exact_windows(spark, data_dir, "streaming_exact_final_totals", payload_time=False)


def streaming_exact_order_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hourly totals by payload order time from the stream, with per-record lateness."""
    return _exact_windows(spark, data_dir, "streaming_exact_order_time_totals", payload_time=True)


__all__ = [n for n in dir() if n.startswith("streaming_")]
