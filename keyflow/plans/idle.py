"""Idle products: a processor with timers over the electronic order log.

A product that gets no order for six hours of its log partition's time is reported once,
with the run of orders that ended there, and forgotten.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.processor import Processor
from keyflow.plans.common import distinct_sql, sql_ts

IDLE = timedelta(hours=6)

_REPORT = [T.StructField("first_offset", T.LongType()), T.StructField("last_offset", T.LongType()),
           T.StructField("idle_since", T.TimestampType()), T.StructField("orders", T.LongType()), T.StructField("total", T.DoubleType())]


def _step(state: dict | None, record: dict) -> tuple[dict, list[dict]]:
    run = state or {"first_offset": record["offset"], "orders": 0, "total": 0.0}
    return {**run, "last_offset": record["offset"], "idle_since": record["clock"], "due": record["clock"] + IDLE,
            "orders": run["orders"] + 1, "total": run["total"] + record["price"]}, []


IDLE_PRODUCTS = Processor(state=T.StructType([*_REPORT, T.StructField("due", T.TimestampType())]),
                          output=T.StructType(_REPORT), step=_step, expire=lambda state: [state])


def orders_with_prices(orders: DataFrame) -> DataFrame:
    """What the processor reads of each keyed order."""
    return orders.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "partition", "offset", "key", "ts", F.col("value.price").alias("price"))


IDLE_PRODUCTS_SQL = f"""
WITH c AS (SELECT "partition", "offset", "key", struct_extract(value, 'price') AS price,
                  max(epoch_us(ts)) OVER (PARTITION BY "partition" ORDER BY "offset") AS clock,
                  max(epoch_us(ts)) OVER (PARTITION BY "partition") AS final_clock
           FROM ({distinct_sql("electronic_order_log", '"key" IS NOT NULL AND value IS NOT NULL')})),
s AS (SELECT *, CASE WHEN clock - lag(clock) OVER k < 21600000000 THEN 0 ELSE 1 END AS starts FROM c
      WINDOW k AS (PARTITION BY "partition", "key" ORDER BY "offset")),
r AS (SELECT *, sum(starts) OVER (PARTITION BY "partition", "key" ORDER BY "offset") AS run FROM s)
SELECT "partition", "key", min("offset") AS first_offset, max("offset") AS last_offset, {sql_ts('max(clock)')} AS idle_since,
       count(*) AS orders, sum(price) AS total
FROM r GROUP BY "partition", "key", run HAVING max(clock) + 21600000000 <= any_value(final_clock)
"""
