"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a budget of words.  Whole passes over the source come first; what
is left of the budget is filled with a weighted sample without replacement: every
document draws an exponential key -ln(u) / weight from a uniform hash u, and the
smallest keys are taken until the budget is reached.  The code keeps minus the
key's logarithm, which spreads evenly at every weight; so the largest come first.

No source is ever sorted in one task.  Keys are counted into ranges, the running
sums over the ranges find the one in which the budget ends, and only the distinct
keys of that range are put in order.  What comes out is one cut-off key per source, so
the choice itself is a comparison on the document's own row.  Repeated rows share a
key; where the budget ends among them, that share of them is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.common import SPACE, free_name
from keyflow.session import checkpoint_root

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
RANGES_PER_UNIT = 256  # of a key; none holds more than about 0.15% of a source's distinct documents
BROADCAST_SOURCES = 100_000  # sources up to which their cut-offs are sent to every executor


def size_of(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for clean text, falling towards 0 with the symbols per word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))
    return F.greatest(F.lit(0.05), 1 / (1 + 4 * symbols / F.greatest(size, F.lit(1))))


def sampling_key(doc_id: Column, text: Column, size: Column, seed: int) -> Column:
    """-ln(-ln(u) / weight) with u in (0, 1) from a hash of the row; larger keys are taken first."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 12) + 0.5) / float(1 << 52)
    return -F.ln(-F.ln(u) / quality_weight(text, size))


def _turn() -> Column:
    """A number in [0, 1) per row; among any rows, about a share s of them lies below s."""
    row = F.monotonically_increasing_id()  # the partition's number in the high bits, the row's in the low 33
    return F.pmod((row.bitwiseAND(F.lit((1 << 33) - 1)) + F.shiftright(row, 33)) * F.lit((5 ** 0.5 - 1) / 2), F.lit(1.0))


def _targets(sizes: DataFrame) -> DataFrame:
    """Budgets per source (one row each): shares of all words by weight, capped, the excess reshared.

    With sources in the order in which they reach their cap, the common level is what
    remains after the capped ones, over the remaining weights; the largest level that
    leaves its own source uncapped is the one at which nothing is left to reshare.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS))
    df = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", (MAX_EPOCHS * F.col("source_size")).cast("double"))
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    df = df.withColumn("level", (F.sum("source_size").over(everything) - capped) / open_weight)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return df.select("source", "source_size", F.least("cap", F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def cut_offs(keyed: DataFrame) -> DataFrame:
    """(source, source_size, target, epochs, cut, share) from rows (source, size, key).

    A source gives ``epochs`` whole passes and one more for documents whose key is above
    ``cut``, and for a ``share`` of those whose key equals it.
    """
    ranged = keyed.withColumn("range", F.floor(F.col("key") * RANGES_PER_UNIT).cast("int"))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("words")).checkpoint()
    budget = _targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")))
    epochs = F.coalesce(F.least(F.lit(MAX_EPOCHS), F.floor(F.try_divide("target", "source_size"))), F.lit(0))
    budget = budget.withColumn("epochs", epochs).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size"))).checkpoint()
    above = Window.partitionBy("source").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.withColumn("above", F.coalesce(F.sum("words").over(above), F.lit(0)))
    ends = _beside(before, budget, "source").where("above < rest and above + words >= rest").select(
        "source", "range", (F.col("rest") - F.col("above")).alias("room")).checkpoint()
    last = _beside(ranged, ends, "source", "range").groupBy("source", "range", "room", "key").agg(
        F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("source").orderBy(F.desc("key")).rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("room") - F.coalesce(F.sum("words").over(earlier), F.lit(0))
    # A single document at the budget's end is taken if that ends nearer to the budget.
    whole = (room >= F.col("words") / 2).cast("double")
    part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(room, F.col("words"))))
    shares = last.withColumn("share", F.when((F.col("rows") == 1) | (F.col("words") == 0), whole).otherwise(part))
    cuts = shares.groupBy("source", "range").agg(F.min(F.when(F.col("share") > 0, F.struct("key", "share"))).alias("end"))
    cuts = cuts.select("source", F.coalesce("end.key", (F.col("range") + 1) / float(RANGES_PER_UNIT)).alias("cut"), "end.share")
    return _beside(budget, cuts, "source", how="left").select(
        "source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(float("inf"))).alias("cut"),
        F.coalesce("share", F.lit(1.0)).alias("share")).checkpoint()


def _small(rows: DataFrame) -> DataFrame:
    """Rows per source, sent to every executor if they are few; else Spark joins them by a shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_SOURCES else rows


def _beside(rows: DataFrame, per_source: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on keys that may be null, keeping one copy of them."""
    other = per_source.select(*[F.col(c).alias(f"{c}_2" if c in keys else c) for c in per_source.columns])
    same = [F.col(k).eqNullSafe(F.col(f"{k}_2")) for k in keys]
    return rows.join(_small(other), same, how).drop(*[f"{k}_2" for k in keys])


def _apply(rows: DataFrame, cuts: DataFrame, source: str, size: Column, key: Column, result: str) -> DataFrame:
    names = {c: free_name(rows, f"cut_{c}", [result]) for c in cuts.columns}
    cuts = cuts.select(*[F.col(c).alias(n) for c, n in names.items()])
    joined = rows.join(_small(cuts), F.col(source).eqNullSafe(F.col(names["source"])))
    cut, turn = F.col(names["cut"]), free_name(joined, "turn", [result])
    joined = joined.withColumn(turn, _turn())
    copies = F.col(names["epochs"]) + ((key > cut) | ((key == cut) & (F.col(turn) < F.col(names["share"])))).cast("long")
    return joined.withColumn(result, F.struct(
        size.alias("size"), F.col(names["source_size"]).alias("source_size"), F.col(names["target"]).alias("target"),
        copies.alias("copies"), (size * copies).alias("taken"))).drop(turn, *names.values())


def _keyed(docs: DataFrame, id_column: str, source_column: str, text_column: str, seed: int) -> DataFrame:
    """The columns that decide, without the texts."""
    text = F.col(text_column)
    sized = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), text.alias("text"),
                        size_of(text).alias("size"))
    return sized.select("id", "source", "size", sampling_key(F.col("id"), F.col("text"), F.col("size"), seed).alias("key"))


def mix_sizes(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
              seed: int = 17) -> DataFrame:
    """(id, size, source_size, target, taken), one row per input row.

    ``taken`` counts the words the mix takes of the document, repeats included.  A null
    source is a source of its own, last in order; null and empty texts have size 0 and
    add nothing.  Of equal rows, as many are taken as the budget holds.  The same input
    gives the same mix.
    """
    checkpoint_root(docs.sparkSession)
    keyed = _keyed(docs, id_column, source_column, text_column, seed).checkpoint()
    out = _apply(keyed, cut_offs(keyed), "source", F.col("size"), F.col("key"), "mix")
    return out.select(F.col("id").alias(id_column), "mix.size", "mix.source_size", "mix.target", "mix.taken")


def mix_documents(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                  seed: int = 17) -> DataFrame:
    """The mixed corpus: the documents it takes, all their columns, and ``copies``, how often each is taken.

    An input column named ``copies`` is kept; the new one then gets a trailing underscore.
    """
    checkpoint_root(docs.sparkSession)
    cuts = cut_offs(_keyed(docs, id_column, source_column, text_column, seed).checkpoint())
    mix, copies, size = free_name(docs, "mix"), free_name(docs, "copies"), free_name(docs, "size")
    sized = docs.withColumn(size, size_of(F.col(text_column)))
    key = sampling_key(F.col(id_column), F.col(text_column), F.col(size), seed)
    out = _apply(sized, cuts, source_column, F.col(size), key, mix)
    return out.withColumn(copies, F.col(mix)["copies"]).where(F.col(copies) > 0).drop(mix, size)
