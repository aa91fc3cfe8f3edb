"""Daily price bars of products: an aggregate that depends on the order of the records."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators import scans
from keyflow.operators.folds import Fold, folded
from keyflow.operators.windows import utc_day
from keyflow.plans.common import Log, distinct_sql

TOPIC = "electronic_order_log"


def _bar(records: pa.Table) -> dict:
    prices, offsets = records["price"].to_numpy(), records["offset"].to_numpy()
    bar = {"orders": len(prices), "open": prices[0], "high": prices.max(), "low": prices.min(), "close": prices[-1],
           "largest_jump": None, "jump_offset": None, "first_offset": offsets[0]}
    if len(prices) > 1:
        jumps = np.abs(np.diff(prices))
        bar |= {"largest_jump": jumps.max(), "jump_offset": offsets[1:][jumps.argmax()]}
    return bar


def _joined(a: dict, b: dict) -> dict:
    """The bar of two stretches; the step from one to the other may be the largest jump, and of equal ones the first counts."""
    jumps = [(a["largest_jump"], a["jump_offset"]), (abs(b["open"] - a["close"]), b["first_offset"]), (b["largest_jump"], b["jump_offset"])]
    jump, offset = max((j for j in jumps if j[0] is not None), key=lambda j: j[0])
    return {"orders": a["orders"] + b["orders"], "open": a["open"], "high": max(a["high"], b["high"]), "low": min(a["low"], b["low"]),
            "close": b["close"], "largest_jump": jump, "jump_offset": offset, "first_offset": a["first_offset"]}


PRICE_BARS = Fold(T.StructType([T.StructField(c, T.LongType() if c in ("orders", "jump_offset", "first_offset") else T.DoubleType())
                                for c in ("orders", "open", "high", "low", "close", "largest_jump", "jump_offset", "first_offset")]), _bar, _joined)


def daily_price_bars(spark: SparkSession, data_dir: str, rows_per_chunk: int = scans.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each product's first, greatest, least and last price per UTC day, and the largest step between consecutive orders.

    Prices of 0 or less stand for missing ones and are left out.
    """
    log, price = Log(spark, data_dir, TOPIC, rows_per_chunk), F.col("value.price")
    rows = log.rows("key", utc_day(F.col("ts")).alias("day"), price.alias("price"),
                    where=F.col("key").isNotNull() & (price > 0) & ~F.isnan(price))
    return folded(rows, ["key", "day"], PRICE_BARS, chunking=log.chunking).drop("first_offset")


DAILY_PRICE_BARS_SQL = f"""
WITH r AS (SELECT "key", "offset", CAST(timezone('UTC', ts) AS DATE) AS day, struct_extract(value, 'price') AS price
           FROM ({distinct_sql(TOPIC, '"key" IS NOT NULL AND value IS NOT NULL')})),
j AS (SELECT *, abs(price - lag(price) OVER (PARTITION BY "key", day ORDER BY "offset")) AS jump
      FROM r WHERE price > 0 AND NOT isnan(price))
SELECT "key", day, count(*) AS orders, arg_min(price, "offset") AS open, max(price) AS high, min(price) AS low,
       arg_max(price, "offset") AS close, max(jump) AS largest_jump,
       (list("offset" ORDER BY jump DESC, "offset") FILTER (jump IS NOT NULL))[1] AS jump_offset
FROM j GROUP BY "key", day
"""
