"""Streaming jobs over log streams.

Every job takes its input folder(s), output folder(s) and a checkpoint folder
and returns the started query.  ``available_now=True`` processes what is
there and stops (a catch-up run); otherwise ``processing_time`` sets the
trigger interval of a continuous run.

Exactly-once output comes from two mechanisms:

* file sinks and stateful operators (de-duplication, aggregation, joins) keep
  their progress in the checkpoint;
* ``foreachBatch`` jobs read the state version written by an earlier batch
  and write the state and outputs of the current batch id as new committed
  attempts, so a replayed batch supersedes rather than adds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions import codecs, orders, wire
from keyflow.operators import aggregates, scans, snapshots, tables, windows
from keyflow.operators.processor import ProcessorStore
from keyflow.plans.codecs import write_ingest_batch
from keyflow.plans.electronic import product_store, store_rows
from keyflow.plans.idle import IDLE_PRODUCTS, orders_with_prices
from keyflow.plans.milestones import SALES_MILESTONES, priced_orders
from keyflow.plans.operations import TOTALS, upsert_totals
from keyflow.plans.order_text import LATEST_STATE, latest_store, take_in_latest
from keyflow.sources import sinks
from keyflow.sources.positions import SeenPositions
from keyflow.sources.sinks import MergeTable, VersionedTable
from keyflow.streaming.sources import read_log_stream

POSITION = ["partition", "offset"]
ARCHIVE_ROWS = 1 << 20  # records of a batch for each file that a day of it is archived in


def _start(writer, checkpoint: str, available_now: bool = True,
           processing_time: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def totals_store(spark: SparkSession, path: str, keys: tuple[str, ...] = ("key",),
                 schema: T.StructType = TOTALS) -> MergeTable:
    """Totals per key stored as per-batch partial sums."""
    return MergeTable(spark, path, schema,
                      lambda df: df.groupBy(*keys).agg(F.sum("total").alias("total")))


def clocks_store(spark: SparkSession, path: str) -> MergeTable:
    """Each log partition's stream clock stored as per-batch maxima."""
    return MergeTable(spark, path, CLOCKS,
                      lambda df: df.groupBy("partition").agg(F.max("clock").alias("clock")))


def _start_batches(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, **trigger) -> StreamingQuery:
    """Run ``fn`` on every micro-batch, each log position once, in whatever order files arrive.

    The positions taken in are kept beside the checkpoint.
    """
    seen = SeenPositions(stream.sparkSession, f"{checkpoint}-positions")

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.fresh(batch, batch_id).persist()
        try:
            fn(fresh, batch_id)
            seen.commit(fresh, batch_id)
        finally:
            fresh.unpersist()

    return _start(stream.writeStream.foreachBatch(run), checkpoint, **trigger)


def order_separation(spark: SparkSession, source: str, out: str, checkpoint: str,
                     **trigger) -> StreamingQuery:
    """Append kept order numbers to an output log folder."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(orders.passes_order_test(F.col("value"))).select(
            "partition", "offset", "ts", "key", orders.order_suffix(F.col("value")).alias("order_number"))
        sinks.append_log(kept, out, batch_id)

    return _start_batches(read_log_stream(spark, source, "order_text_log"), per_batch, checkpoint, **trigger)


def latest_schema(value_type: T.DataType | None = None) -> T.StructType:
    """Schema of a latest-record table for a value type (order text by default)."""
    if value_type is None:
        return LATEST_STATE
    return T.StructType([T.StructField("key", T.StringType()), T.StructField("value", value_type),
                         *LATEST_STATE.fields[2:]])


def latest_table(spark: SparkSession, source: str, topic: str, state: str, checkpoint: str,
                 changes: str | None = None, value_type: T.DataType | None = None, **trigger) -> StreamingQuery:
    """Maintain a latest-record-per-key table, one version per micro-batch.

    With ``changes``, the values are order texts, and each batch's upserts and deletes
    of the table of valid order numbers are appended to that log folder.
    """
    table = latest_store(spark, state, latest_schema(value_type))
    cols = ["key", "value", "partition", "offset", "ts"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("key").isNotNull()).select(*cols)
        if changes is not None:
            take_in_latest(table, rows, batch_id, changes)
        else:
            table.commit(tables.latest_per_key(rows, columns=cols), batch_id)

    s = read_log_stream(spark, source, topic)
    return _start_batches(s, per_batch, checkpoint, **trigger)


class StopRequested(RuntimeError):
    """Raised inside a micro-batch to stop a job part-way through a write."""


def product_totals(spark: SparkSession, source: str, state: str, out: str, checkpoint: str,
                   stop_in_batch: int | None = None, **trigger) -> StreamingQuery:
    """Product totals as a versioned table; each batch's changed totals go to an output log.

    The output log carries UTF-8 keys and totals as 8-byte big-endian doubles.
    ``stop_in_batch`` makes the job fail in that batch after writing its
    state but before the batch commits, as a crash during a write would; the
    restarted job replays the batch, and its new attempt supersedes what the
    failed attempt wrote.
    """
    table = totals_store(spark, state)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        totals = aggregates.keyed_total(_keyed(batch)).persist()
        prev = table.before(batch_id).join(totals.select("key"), "key", "left_semi")
        changed = upsert_totals(prev, totals)
        table.commit(totals, batch_id)
        sinks.append_log(changed.select("key", "total",
                                        codecs.utf8_bytes(F.col("key")).alias("key_bytes"),
                                        codecs.double_be_bytes(F.col("total")).alias("value_bytes")),
                         out, batch_id)
        totals.unpersist()
        if stop_in_batch is not None and batch_id == stop_in_batch:
            raise StopRequested(f"stopped in batch {batch_id}")

    s = read_log_stream(spark, source, "electronic_order_log")
    return _start_batches(s, per_batch, checkpoint, **trigger)


def running_totals(spark: SparkSession, source: str, state: str, out: str, checkpoint: str,
                   **trigger) -> StreamingQuery:
    """Append each product's new total after every order to an output log.

    A batch's running totals are scanned in chunks, so a busy product is spread over
    tasks, and start from the totals that earlier batches saved.
    """
    table = totals_store(spark, state)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        k = _keyed(batch).select("key", "partition", "offset", "ts", F.col("value.price").alias("price"))
        running = aggregates.running_totals(k, "key", F.col("price"), chunking=scans.chunking_for(k, "offset"))
        saved = table.before(batch_id).select("key", F.col("total").alias("_saved"))
        total = F.col("running_total") + F.coalesce("_saved", F.lit(0.0))
        sinks.append_log(running.join(saved, "key", "left").select(
            "key", "partition", "offset", "ts", total.alias("running_total")), out, batch_id)
        table.commit(aggregates.keyed_total(k, price=F.col("price")), batch_id)

    return _start_batches(read_log_stream(spark, source, "electronic_order_log"), per_batch, checkpoint, **trigger)


CLOCKS = T.StructType([T.StructField("partition", T.IntegerType()),
                       T.StructField("clock", T.TimestampType())])


def periodic_snapshots(spark: SparkSession, source: str, state: str, out: str, checkpoint: str,
                       interval_seconds: float = 30.0, **trigger) -> StreamingQuery:
    """Snapshots of every product's total at each tick of stream time.

    The product store (total, count, last offset and ts per partition and
    key, see :func:`product_store`) and each partition's clock are saved
    after every batch and seed the next one, so a restart continues them.  Snapshot rows are appended to an
    output log with UTF-8 keys and 8-byte big-endian totals.
    """
    totals = product_store(spark, f"{state}/totals")
    clocks = clocks_store(spark, f"{state}/clocks")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        seed_totals, seed_clocks = totals.before(batch_id), clocks.before(batch_id)
        k = _keyed(batch)
        chunking = scans.chunking_for(k, "offset")
        # Each record ticks at most once, and each partition at most once per interval.
        max_ticks = min(chunking.rows, snapshots.tick_bound(k, interval_seconds=interval_seconds))
        snaps = snapshots.periodic_snapshots(k, F.col("value.price"), interval_seconds=interval_seconds,
                                             max_ticks=max_ticks, chunking=chunking,
                                             seed_totals=seed_totals.select("partition", "key", "total"),
                                             seed_clocks=seed_clocks,
                                             encoded={"key_bytes": codecs.utf8_bytes(F.col("key")),
                                                      "value_bytes": codecs.double_be_bytes(F.col("total"))})
        sinks.append_log(snaps.select("partition", "tick_ts", "key", "total", "key_bytes", "value_bytes"), out, batch_id)
        totals.commit(store_rows(k, F.col("value.price")), batch_id)
        clocks.commit(k.groupBy("partition").agg(F.max("ts").alias("clock")), batch_id)

    s = read_log_stream(spark, source, "electronic_order_log")
    return _start_batches(s, per_batch, checkpoint, **trigger)


def wire_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                writers: dict[int, str], reader: str, **trigger) -> StreamingQuery:
    """Decode the wire feed per batch: ok records to a typed table, the rest to quarantine."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.withColumn("_d", wire.decode_wire(F.col("value"), writers, reader))
        write_ingest_batch(decoded, out, batch_id)

    s = read_log_stream(spark, source, "order_wire_log")
    return _start_batches(s, per_batch, checkpoint, **trigger)


def hourly_final_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                        payload_time: bool = False, size: str = "60 minutes", delay: str = "5 minutes",
                        **trigger) -> StreamingQuery:
    """Final windowed totals with the engine's watermark, appended once each window closes.

    Spark's watermark is global to the query and moves between micro-batches, so
    which records count as late differs from the per-partition, per-record rule of
    the batch job.  A record counts as long as its window is open.  Repeats are
    recognised per window, whose positions are forgotten when it closes.
    """
    s = _keyed(read_log_stream(spark, source, "electronic_order_log"))
    if payload_time:
        s = s.where(orders.usable_time(F.col("value.time"))).withColumn("event_time", F.timestamp_millis("value.time"))
    else:
        s = s.withColumn("event_time", F.col("ts"))
    once = s.withWatermark("event_time", delay).groupBy("key", F.window("event_time", size), *POSITION).agg(
        F.first("value.price").alias("price"))
    agg = once.groupBy("key", F.window(F.window_time("window"), size)).agg(F.sum("price").alias("total"))
    final = agg.select("key", F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), "total")
    return _start(final.writeStream.outputMode("append").format("parquet").option("path", out),
                  checkpoint, **trigger)


def late_records(spark: SparkSession, source: str, state: str, out: str, late_out: str,
                 checkpoint: str, size_seconds: float = windows.HOUR,
                 grace_seconds: float = windows.GRACE, **trigger) -> StreamingQuery:
    """Route records late under the per-partition stream clock to a side folder.

    Each partition's clock (greatest record time so far) is saved per batch,
    so lateness is decided record by record as in the batch job.
    """
    clocks = clocks_store(spark, state)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        seed = clocks.before(batch_id)
        k = _keyed(batch).select("partition", "offset", "key", "ts", F.col("value.price").alias("price"),
                                 F.lit(False).alias("_seed"))
        seeds = seed.select("partition", F.lit(snapshots.SEED_ORDER).cast("long").alias("offset"),
                            F.lit(None).cast("string").alias("key"), F.col("clock").alias("ts"),
                            F.lit(None).cast("double").alias("price"), F.lit(True).alias("_seed"))
        marked = windows.with_lateness(k.unionByName(seeds), "ts", size_seconds, grace_seconds)
        marked = marked.where(~F.col("_seed")).drop("_seed")
        sinks.append_log(marked.where(F.col("late")).select("partition", "offset", "key", "ts",
                                                            "window_start", "clock", "price"),
                         late_out, batch_id)
        sinks.append_log(marked.where(~F.col("late")).select("partition", "offset", "key", "ts",
                                                             "window_start", "price"), out, batch_id)
        clocks.commit(k.groupBy("partition").agg(F.max("ts").alias("clock")), batch_id)

    s = read_log_stream(spark, source, "electronic_order_log")
    return _start_batches(s, per_batch, checkpoint, **trigger)


def coalesced_updates(spark: SparkSession, source: str, state: str, out: str, checkpoint: str,
                      **trigger) -> StreamingQuery:
    """Each trigger flushes only the changed products' latest totals, marked with the flush's number."""
    table = totals_store(spark, state)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        totals = aggregates.keyed_total(_keyed(batch))
        changed = upsert_totals(table.before(batch_id).join(totals.select("key"), "key", "left_semi"), totals)
        sinks.append_log(changed.withColumn("flush", F.lit(batch_id).cast("long")), out, batch_id)
        table.commit(totals, batch_id)

    return _start_batches(read_log_stream(spark, source, "electronic_order_log"), per_batch, checkpoint, **trigger)


def product_milestones(spark: SparkSession, source: str, store: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Run the sales milestone processor on every micro-batch."""
    kept = ProcessorStore(spark, store, SALES_MILESTONES)
    s = read_log_stream(spark, source, "electronic_order_log")
    return _start_batches(priced_orders(s), kept.advance, checkpoint, **trigger)


def idle_products(spark: SparkSession, source: str, store: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Report products that got no order for hours, by a processor with timers."""
    kept = ProcessorStore(spark, store, IDLE_PRODUCTS)
    s = read_log_stream(spark, source, "electronic_order_log")
    return _start_batches(orders_with_prices(s), kept.advance, checkpoint, **trigger)


def tapped_orders(spark: SparkSession, source: str, out: str, checkpoint: str, name: str,
                  metrics: list, **trigger) -> StreamingQuery:
    """Pass the order stream through a named observation to an output folder.

    The metrics of each micro-batch appear in the query's progress reports
    (``observedMetrics``) and reach any registered ``StreamingQueryListener``.
    """
    s = read_log_stream(spark, source, "electronic_order_log").dropDuplicates(POSITION)
    return _start(s.observe(name, *metrics).writeStream.format("parquet").option("path", out),
                  checkpoint, **trigger)


def archive_log(spark: SparkSession, source: str, topic: str, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append every record of a log, unchanged and once, to an archive folder split by the UTC day of its ts.

    A batch's day is written by as many tasks as the batch has :data:`ARCHIVE_ROWS`, so the
    number of files follows the records, not the tasks times the days.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        share = F.pmod(F.xxhash64(*POSITION), F.lit(batch.count() // ARCHIVE_ROWS + 1))
        days = batch.withColumn("day", windows.utc_day(F.col("ts"))).repartition("day", share)
        sinks.append_log(days, out, batch_id, split_by=("day",))

    return _start_batches(read_log_stream(spark, source, topic), per_batch, checkpoint, **trigger)


OPEN_WINDOWS = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("key", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("total", T.DoubleType())])


def exact_final_totals(spark: SparkSession, source: str, state: str, out: str, checkpoint: str,
                       payload_time: bool = False, size_seconds: float = windows.HOUR,
                       grace_seconds: float = windows.GRACE, **trigger) -> StreamingQuery:
    """Final windowed totals with the per-partition, per-record lateness rule of the batch job.

    Each partition's clock and the totals of its open windows are saved per
    micro-batch.  Records are checked against the clock as of their arrival
    (seeded from the saved clock); a window is appended to the output once
    its partition's clock reaches its end plus the grace period, and leaves
    the open-window state.  Open windows are few per key (those near the
    clock), so the state is rewritten whole each batch.
    """
    clocks = clocks_store(spark, f"{state}/clocks")
    open_windows = VersionedTable(spark, f"{state}/open", OPEN_WINDOWS)
    grace = F.expr(f"INTERVAL {int(round(grace_seconds * 1_000_000))} MICROSECONDS")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        seed_clock = clocks.before(batch_id)
        still = open_windows.before(batch_id)
        k = _keyed(batch)
        if payload_time:
            k = k.where(orders.usable_time(F.col("value.time"))).withColumn("_event", F.timestamp_millis("value.time"))
        else:
            k = k.withColumn("_event", F.col("ts"))
        rows = k.select("partition", "offset", "key", F.col("_event").alias("ts"),
                        F.col("value.price").alias("price"), F.lit(False).alias("_seed"))
        seeds = seed_clock.select("partition", F.lit(snapshots.SEED_ORDER).cast("long").alias("offset"),
                                  F.lit(None).cast("string").alias("key"), F.col("clock").alias("ts"),
                                  F.lit(None).cast("double").alias("price"), F.lit(True).alias("_seed"))
        marked = windows.with_lateness(rows.unionByName(seeds), "ts", size_seconds, grace_seconds)
        sums = (marked.where(~F.col("_seed") & ~F.col("late"))
                      .groupBy("partition", "key", "window_start", "window_end")
                      .agg(F.sum("price").alias("total")))
        merged = (still.unionByName(sums).groupBy("partition", "key", "window_start", "window_end")
                       .agg(F.sum("total").alias("total")))
        batch_clock = rows.groupBy("partition").agg(F.max("ts").alias("clock"))
        clock_now = (seed_clock.unionByName(batch_clock).groupBy("partition")
                               .agg(F.max("clock").alias("_clock")))
        judged = merged.join(clock_now, "partition", "left").withColumn(
            "_closed", F.coalesce(F.col("_clock") >= F.col("window_end") + grace, F.lit(False))).persist()
        try:
            sinks.append_log(judged.where(F.col("_closed")).select(
                "partition", "key", "window_start", "window_end", "total"), out, batch_id)
            open_windows.commit(judged.where(~F.col("_closed")), batch_id)
        finally:
            judged.unpersist()
        clocks.commit(batch_clock, batch_id)

    s = read_log_stream(spark, source, "electronic_order_log")
    return _start_batches(s, per_batch, checkpoint, **trigger)
