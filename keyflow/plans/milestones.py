"""Sales milestones: a custom processor over the electronic order log.

Every product gets a record for each further 1,000 of sales it reaches, stamped with
the order that reached it.  The running total and the last milestone are the
processor's state, so the job continues where its last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.aggregates import cents
from keyflow.operators.processor import ROWS_PER_BATCH, Processor, ProcessorStore
from keyflow.plans.common import Log, distinct_sql
from keyflow.session import new_work_dir

TOPIC = "electronic_order_log"
MILESTONE = 1000  # whole currency units


def _step(state: dict | None, record: dict) -> tuple[dict, list[dict]]:
    total = (state["total_cents"] if state else 0) + (record["cents"] or 0)
    reached = state["reached"] if state else 0
    now = max(reached, total // (100 * MILESTONE))
    return {"total_cents": total, "reached": now}, [
        {"milestone": MILESTONE * m, "offset": record["offset"], "ts": record["ts"], "total_cents": total}
        for m in range(reached + 1, now + 1)]


SALES_MILESTONES = Processor(
    state=T.StructType([T.StructField("total_cents", T.LongType()), T.StructField("reached", T.LongType())]),
    output=T.StructType([T.StructField("milestone", T.LongType()), T.StructField("offset", T.LongType()),
                         T.StructField("ts", T.TimestampType()), T.StructField("total_cents", T.LongType())]),
    step=_step)


def priced_orders(orders: DataFrame) -> DataFrame:
    """What the processor reads of each keyed order: its position, time and price in cents."""
    return orders.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "partition", "offset", "key", "ts", cents(F.col("value.price")).alias("cents"))


def product_sales_milestones(spark: SparkSession, data_dir: str, path: str | None = None,
                             rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """The first order at which each product's sales reached 1000, 2000, 3000 and so on.

    A later run with the same ``path`` takes in what the log has gained since.
    """
    store = ProcessorStore(spark, path or new_work_dir(spark, "milestones"), SALES_MILESTONES)
    store.catch_up(priced_orders(Log(spark, data_dir, TOPIC).raw), rows_per_batch)
    return store.outputs()


_KEYED = distinct_sql(TOPIC, '"key" IS NOT NULL AND value IS NOT NULL')
PRODUCT_SALES_MILESTONES_SQL = f"""
WITH t AS (SELECT "partition", "key", "offset", ts,
                  CAST(sum(CAST(round(struct_extract(value, 'price') * 100) AS BIGINT)) OVER (
                      PARTITION BY "partition", "key" ORDER BY "offset") AS BIGINT) AS total_cents
           FROM ({_KEYED})),
m AS (SELECT *, greatest(0, coalesce(max(total_cents) OVER (PARTITION BY "partition", "key" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS most FROM t)
SELECT "partition", "key", 1000 * unnest(range(most // 100000 + 1, greatest(0, total_cents) // 100000 + 1)) AS milestone,
       "offset", ts, total_cents
FROM m WHERE total_cents > most
"""
