"""Periodic snapshots of keyed running totals, driven by stream time.

Each clock group (log partition) is processed in offset order with a clock,
the greatest record time so far.  After a record is added to its key's total,
a tick fires when the record is the group's first or it moved the clock into a
later epoch-aligned interval; skipped intervals are not replayed.  A tick
reports every key seen so far in the group with its total (totals never
reset), stamped with the clock.  Records after the last tick go unreported.

The output is ticks x keys rows, far more than there are records; it is generated
by expanding each key's running total over the range of ticks it holds for, without
sorting, shuffling or joining the expanded rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators import scans
from keyflow.session import checkpoint_root

# Largest tick table broadcast to the executors; above it the tick join is a shuffle join.
MAX_BROADCAST_TICKS = 2_000_000


def tick_bound(raw: DataFrame, ts: str = "ts", clock_by: str = "partition",
               interval_seconds: float = 30.0) -> int:
    """Upper bound on the number of ticks: groups x intervals spanned by the log's times.

    Computed from the minimum and maximum of two columns of the raw log, so it
    is cheap and holds before any record is processed.
    """
    row = raw.agg(F.unix_millis(F.min(ts)).alias("lo"), F.unix_millis(F.max(ts)).alias("hi"),
                  F.min(clock_by).alias("g0"), F.max(clock_by).alias("g1")).first()
    if row is None or row["lo"] is None:
        return 0
    step = int(interval_seconds * 1000)
    intervals = (row["hi"] // step) - (row["lo"] // step) + 1
    return int((row["g1"] - row["g0"] + 1) * intervals)


# Order value given to saved state rows so they sort before every record (offsets are >= 0).
SEED_ORDER = -1


def periodic_snapshots(records: DataFrame, price: Column, key: str = "key", ts: str = "ts",
                       clock_by: str = "partition", order: str = "offset",
                       interval_seconds: float = 30.0, max_ticks: int | None = None,
                       chunking: scans.Chunking | None = None,
                       rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK,
                       seed_totals: DataFrame | None = None,
                       seed_clocks: DataFrame | None = None,
                       checkpoint_records: bool = True,
                       encoded: dict[str, Column] | None = None) -> DataFrame:
    """Rows ``(clock_by, tick_ts, key, total)``: every stored key's total at every tick.

    Each record gets a tick index: the number of ticks of its group before
    it, so it first counts in the tick with that index.  Prices are summed
    per (group, key, tick index) - at most one row per record - and turned
    into running totals over the tick index.  A total holds from its tick
    index until the key's next change (or the group's last tick).  The tick
    times are kept as short arrays of :data:`TICK_BLOCK` consecutive ticks;
    each total is joined to the blocks it touches and expanded over its part
    of them, so the ticks x keys output is generated directly.

    ``max_ticks`` is a proven upper bound on the tick count (see
    :func:`tick_bound`); when it is at most :data:`MAX_BROADCAST_TICKS` the
    tick blocks are broadcast, otherwise they are joined by a shuffle
    on (group, block).

    ``encoded`` adds columns computed from ``key`` and ``total``; they are
    computed once per change of a total, not once per output row.

    ``seed_totals`` (``clock_by, key, total``) and ``seed_clocks``
    (``clock_by, clock``) carry state saved after earlier records, so a
    stream can process its log one micro-batch at a time: seeded keys are
    reported at every tick and the saved clock decides which records tick.
    ``checkpoint_records`` writes the per-record stage to the checkpoint
    folder (see below).
    """
    spark = records.sparkSession
    r = records.select(F.col(clock_by), F.col(order).cast("long").alias(order), F.col(key), F.col(ts),
                       price.cast("double").alias("_price"), F.lit(False).alias("_seed"))
    if seed_clocks is not None:
        r = r.unionByName(seed_clocks.select(
            F.col(clock_by), F.lit(SEED_ORDER).cast("long").alias(order), F.lit(None).cast("string").alias(key),
            F.col("clock").alias(ts), F.lit(0.0).alias("_price"), F.lit(True).alias("_seed")))
    stamped = scans.running_max_before(r, [clock_by], [order], ts, "_before", chunking, rows_per_chunk)
    stamped = stamped.where(~F.col("_seed"))
    step = int(interval_seconds * 1000)
    after = F.greatest(F.col("_before"), F.col(ts))
    fires = F.col("_before").isNull() | (
        F.floor(F.unix_millis(after) / F.lit(step)) > F.floor(F.unix_millis(F.col("_before")) / F.lit(step)))
    stamped = stamped.withColumn("_fire", fires.cast("long")).withColumn("_after", after)
    stamped = scans.running_sum(stamped, [clock_by], [order], "_fire", "_fired", chunking, rows_per_chunk)
    stamped = stamped.withColumn("_idx", F.col("_fired") - F.col("_fire"))
    stamped = stamped.select(clock_by, order, key, "_price", "_fire", "_fired", "_idx", "_after")
    if checkpoint_records:
        # The per-record clock and tick index feed three branches below; a
        # reliable checkpoint (in the shared checkpoint folder) computes them
        # once and cuts the lineage, so a lost executor does not replay the
        # scans.  Measured on micro-batches too, it beats recomputing.
        checkpoint_root(spark)
        stamped = stamped.checkpoint()
    ticks = stamped.where(F.col("_fire") == 1).select(
        F.col(clock_by), F.col("_idx").alias("_tick"), F.col("_after").alias("tick_ts"))
    counts = stamped.groupBy(clock_by).agg(F.max("_fired").alias("_ticks"))

    amounts = stamped.groupBy(clock_by, key, "_idx").agg(F.sum("_price").alias("_amount"))
    if seed_totals is not None:
        seeded = seed_totals.select(F.col(clock_by), F.col(key), F.lit(0).cast("long").alias("_idx"),
                                    F.col("total").cast("double").alias("_amount"))
        amounts = (amounts.unionByName(seeded).groupBy(clock_by, key, "_idx")
                          .agg(F.sum("_amount").alias("_amount")))
    # A key has at most one row per tick interval, so a fixed width in tick
    # indexes bounds each (key, chunk) window partition.
    per_tick = scans.Chunking(0, TICK_CHUNK)
    totals = scans.running_sum(amounts, [clock_by, key], ["_idx"], "_amount", "total", per_tick)
    totals = scans.next_row(totals, [clock_by, key], ["_idx"], {"idx": F.col("_idx")}, "_next", per_tick)
    totals = totals.join(F.broadcast(counts), clock_by)
    end = F.least(F.coalesce(F.col("_next.idx"), F.col("_ticks")), F.col("_ticks"))
    extra = encoded or {}
    spans = totals.withColumn("_end", end).where(F.col("_idx") < F.col("_end")).select(
        clock_by, key, "total", *[c.alias(n) for n, c in extra.items()], "_idx", "_end",
        F.explode(F.sequence(_block(F.col("_idx")), _block(F.col("_end") - 1))).alias("_block"))
    blocks = ticks.groupBy(clock_by, _block(F.col("_tick")).alias("_block")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_tick", "tick_ts"))), lambda t: t["tick_ts"]).alias("_times"))
    if max_ticks is not None and max_ticks <= MAX_BROADCAST_TICKS:
        # The few bytes of a total become many rows, so the size of the data before the
        # expansion does not tell how many tasks the work needs.
        tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        spans, blocks = spans.repartition(tasks, clock_by, key, "_block"), F.broadcast(blocks)
    start = F.col("_block") * TICK_BLOCK
    first, last = F.greatest(F.col("_idx"), start), F.least(F.col("_end"), start + TICK_BLOCK)
    held = F.slice("_times", (first - start + 1).cast("int"), (last - first).cast("int"))
    return spans.join(blocks, [clock_by, "_block"]).select(clock_by, F.explode(held).alias("tick_ts"), key, "total", *extra)


# Width, in tick indexes, of the chunks of the per-key running totals.
TICK_CHUNK = 4096
# Consecutive ticks whose times are kept in one array.
TICK_BLOCK = 256
# Tasks that the expansion is spread over, per core.
TASKS_PER_CORE = 3


def _block(tick: Column) -> Column:
    return F.floor(tick / F.lit(TICK_BLOCK)).cast("long")
