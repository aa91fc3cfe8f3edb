"""Combined orders from continuously archived logs.

Each run pairs what the archives of both order logs have gained since the last one with
all they hold, so a pair appears once, whichever of its orders arrives later.  Pairs wait
until the user log's clock has passed them, and only then is the user of their time
looked up.  Every run is one version of the job's tables and of its output log; a run
that stops half-way is repeated under the same number.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators import tables
from keyflow.plans.combined import JOIN_WINDOW_SECONDS, POSITIONS, combined_value, pair_orders
from keyflow.sources import sinks
from keyflow.sources.schemas import LOG_SCHEMAS
from keyflow.sources.sinks import VersionedTable

APPLIANCE, ELECTRONIC, USERS = TOPICS = ("appliance_order_log", "electronic_order_log", "user_log")

_PROGRESS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("batch", T.LongType())])
_WAITING = T.StructType([T.StructField("key", T.StringType()),
                         *(T.StructField(c, T.LongType() if c.endswith("offset") else T.IntegerType()) for c in POSITIONS),
                         T.StructField("pair_ts", T.TimestampType()),
                         *(T.StructField(c, T.StringType()) for c in ("electronic_order_id", "appliance_order_id", "appliance_id"))])


def _near(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old records that may pair with new ones by their time, so that only their days are read."""
    ends = new.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).first()
    window = timedelta(seconds=JOIN_WINDOW_SECONDS)
    if ends["first"] is None:
        return old.limit(0)
    return old.where(F.col("ts").between(F.lit(ends["first"] - window), F.lit(ends["last"] + window)))


def combine_archived(spark: SparkSession, archive: str, out: str, user_delay: timedelta | None = timedelta(days=1),
                     complete: bool = False) -> None:
    """Append the combined orders that have become certain to the log ``<out>/orders``.

    ``user_delay`` is how long after its ts a user record may still arrive; None means
    any time, so that all pairs wait.  ``complete`` says that the logs have ended and
    publishes all that is left.
    """
    progress, waiting = VersionedTable(spark, f"{out}/progress", _PROGRESS), VersionedTable(spark, f"{out}/waiting", _WAITING)
    last = progress.latest_version()
    version = 0 if last is None else last + 1
    done = {row["topic"]: row["batch"] for row in progress.before(version).collect()}
    ends = {topic: sinks.last_batch(spark, f"{archive}/{topic}") for topic in TOPICS}

    def batches(topic: str, first: int, end: int) -> DataFrame:
        schema = LOG_SCHEMAS[topic]
        return sinks.read_output_log(spark, f"{archive}/{topic}", schema, range(first, end), split=True).select(schema.fieldNames())

    def split(topic: str) -> tuple[DataFrame, DataFrame]:
        new = done.get(topic, -1) + 1
        return batches(topic, 0, new), batches(topic, new, ends[topic] + 1)

    (old_a, new_a), (old_e, new_e) = split(APPLIANCE), split(ELECTRONIC)
    pairs = pair_orders(new_a, _near(old_e, new_a).unionByName(new_e)).unionByName(pair_orders(_near(old_a, new_e), new_e))
    pairs = pairs.select(_WAITING.fieldNames()).unionByName(waiting.before(version)).persist()
    users = batches(USERS, 0, ends[USERS] + 1)
    certain = F.lit(complete)
    if user_delay is not None and not complete:
        clock = users.groupBy("partition").agg(F.max("ts").alias("clock")).agg(F.min("clock")).first()[0]
        certain = F.lit(False) if clock is None else F.col("pair_ts") <= F.lit(clock - user_delay)
    try:
        found = tables.as_of_lookup(pairs.where(certain), users, "key", "pair_ts", out="_user")
        value = F.when(F.col("_user.value").isNotNull(), combined_value(F.col("_user.value.name")))
        sinks.append_log(found.select("key", *POSITIONS, "pair_ts", value.alias("value")), f"{out}/orders", version)
        waiting.commit(pairs.where(~certain), version)
        progress.commit(spark.createDataFrame(list(ends.items()), _PROGRESS), version)
    finally:
        pairs.unpersist()
