"""Ordered scans that stay parallel when one group holds much of the data.

Changelogs, running totals, stream clocks and as-of lookups all need a scan
over a group's rows in log order.  A plain ``Window.partitionBy(group)`` puts
each group in one task, so a hot key (or a whole log partition) would be
processed by a single core.  Here each scan is split in two levels:

1. rows are cut into *chunks*: contiguous ranges of the ordering column,
   sized from the column's range and row count so that a chunk holds about
   ``rows_per_chunk`` rows of the whole input (hence at most that many of any
   one group);
2. a per ``(group, chunk)`` summary (sum, max, last value, ...) is computed with
   a partial aggregate, scanned over the chunks of each group - a table whose
   size is the number of chunks, not rows - and joined back;
3. the remaining scan runs inside ``(group, chunk)`` window partitions.

The rows themselves are shuffled once, on ``(group, chunk)``; the window and the
join back share that partitioning and its order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ROWS_PER_CHUNK = 1 << 20
CHUNK = "_chunk"
PART = "_part"


@dataclass(frozen=True)
class Chunking:
    """Cut points of an ordering column: chunk = floor((x - lo) / width).

    ``rows`` is the row count the cut points were sized from, when known.
    """

    lo: int
    width: int
    rows: int | None = None

    def column(self, ordinal: Column) -> Column:
        return F.floor((ordinal - F.lit(self.lo)) / F.lit(self.width)).cast("long")


def _ordinal(df: DataFrame, name: str) -> Column:
    """The ordering column as a number (timestamps as epoch microseconds)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    return F.col(name).cast("long")


def chunking_for(df: DataFrame, name: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> Chunking:
    """Chunk cut points for a column, from its minimum, maximum and row count.

    Pass the raw source (before de-duplication and filters): only one column
    is read, and the minimum, maximum and count can be answered from Parquet
    footers.  The result is one small row.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        lo_c = F.unix_micros(F.min(F.col(name).cast("timestamp")))
        hi_c = F.unix_micros(F.max(F.col(name).cast("timestamp")))
    else:
        lo_c, hi_c = F.min(name).cast("long"), F.max(name).cast("long")
    row = df.agg(lo_c.alias("lo"), hi_c.alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if row is None or row["n"] == 0 or row["lo"] is None:
        return Chunking(0, 1, 0)
    chunks = max(1, -(-int(row["n"]) // max(1, rows_per_chunk)))
    width = max(1, (int(row["hi"]) - int(row["lo"])) // chunks + 1)
    return Chunking(int(row["lo"]), width, int(row["n"]))


def _with_part(df: DataFrame, group: list[str], order: list[str], chunking: Chunking | None,
               rows_per_chunk: int) -> DataFrame:
    """Add the (group, chunk) of each row as one struct.

    Structs with null fields equal each other, so windows, sums and joins can all
    use this one key, and the rows are shuffled by it once.
    """
    first = order[0]
    if chunking is None:
        chunking = chunking_for(df, first, rows_per_chunk)
    return df.withColumn(PART, F.struct(*group, chunking.column(_ordinal(df, first)).alias(CHUNK)))


def _across_chunks(group: list[str]):
    """Window over the summaries of one group, in chunk order."""
    return Window.partitionBy(*[F.col(PART)[g] for g in group]).orderBy(F.col(PART)[CHUNK])


def _join_back(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Attach per-(group, chunk) summary columns to the rows; their order in a window partition is kept."""
    return rows.join(summary, PART, "left").drop(PART)


def running_sum(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                chunking: Chunking | None = None,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows up to and including this one."""
    d = _with_part(df, group, order, chunking, rows_per_chunk)
    sums = d.groupBy(PART).agg(F.sum(value).alias("_chunk_sum"))
    before = _across_chunks(group).rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(PART, F.sum("_chunk_sum").over(before).alias("_carry"))
    inside = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    d = d.withColumn("_within", F.sum(value).over(inside))
    d = _join_back(d, carry)
    zero = F.lit(0).cast(d.schema["_within"].dataType)
    total = F.when(F.col("_carry").isNull(), F.col("_within")).otherwise(
        F.col("_carry") + F.coalesce(F.col("_within"), zero))
    return d.withColumn(out, total).drop("_carry", "_within")


def running_max_before(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                       chunking: Chunking | None = None,
                       rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the group's rows strictly before this one."""
    d = _with_part(df, group, order, chunking, rows_per_chunk)
    maxes = d.groupBy(PART).agg(F.max(value).alias("_chunk_max"))
    before = _across_chunks(group).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxes.select(PART, F.max("_chunk_max").over(before).alias("_carry"))
    inside = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_within", F.max(value).over(inside))
    d = _join_back(d, carry)
    return d.withColumn(out, F.greatest(F.col("_carry"), F.col("_within"))) \
            .drop("_carry", "_within")


def previous_row(df: DataFrame, group: list[str], order: list[str], values: dict[str, Column],
                 out: str, chunking: Chunking | None = None,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``out``: a struct of ``values`` taken from the group's previous row, null for the first.

    The struct is never null for a row that has a predecessor, even when all
    of its fields are null.
    """
    return _neighbour(df, group, order, values, out, chunking, rows_per_chunk, previous=True)


def next_row(df: DataFrame, group: list[str], order: list[str], values: dict[str, Column],
             out: str, chunking: Chunking | None = None,
             rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``out``: a struct of ``values`` taken from the group's next row, null for the last."""
    return _neighbour(df, group, order, values, out, chunking, rows_per_chunk, previous=False)


def _neighbour(df, group, order, values, out, chunking, rows_per_chunk, previous: bool) -> DataFrame:
    d = _with_part(df, group, order, chunking, rows_per_chunk)
    d = d.withColumn("_cur", F.struct(*[c.alias(n) for n, c in values.items()]))
    sort = F.struct(*order)
    if previous:
        edges = d.groupBy(PART).agg(F.max_by("_cur", sort).alias("_edge"))
        across = F.lag("_edge").over(_across_chunks(group))
    else:
        edges = d.groupBy(PART).agg(F.min_by("_cur", sort).alias("_edge"))
        across = F.lead("_edge").over(_across_chunks(group))
    edges = edges.select(PART, across.alias("_across"))
    inside = Window.partitionBy(PART).orderBy(*order)
    d = (d.withColumn("_near", (F.lag if previous else F.lead)("_cur").over(inside))
          .withColumn("_edge_row", (F.lag if previous else F.lead)(F.lit(1)).over(inside).isNull()))
    d = _join_back(d, edges)
    return (d.withColumn(out, F.when(F.col("_edge_row"), F.col("_across")).otherwise(F.col("_near")))
             .drop("_cur", "_near", "_edge_row", "_across"))


def last_known(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
               chunking: Chunking | None = None,
               rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among the group's rows up to and including this one.

    This is the as-of lookup: rows carrying a value (table versions) and rows
    asking for one (probes) are interleaved in order, and each probe sees the
    latest version before it.
    """
    d = _with_part(df, group, order, chunking, rows_per_chunk)
    present = F.col(value).isNotNull()
    tails = d.groupBy(PART).agg(
        F.max_by(F.col(value), F.when(present, F.struct(*order))).alias("_tail"))
    before = _across_chunks(group).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(PART, F.last("_tail", ignorenulls=True).over(before).alias("_carry"))
    inside = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    d = d.withColumn("_within", F.last(value, ignorenulls=True).over(inside))
    d = _join_back(d, carry)
    return d.withColumn(out, F.coalesce(F.col("_within"), F.col("_carry"))) \
            .drop("_carry", "_within")
