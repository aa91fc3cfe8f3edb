"""A custom keyed fold on a stream gives the same rows as the ordered batch computation."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.plans import electronic
from keyflow.sources.logs import read_log
from keyflow.streaming.sources import read_log_stream, segment_ranges, write_segment
from keyflow.streaming.state import keyed_fold
from tests.conftest import compare_with_sql

OUT = T.StructType([T.StructField("key", T.StringType()), T.StructField("partition", T.IntegerType()),
                    T.StructField("offset", T.LongType()), T.StructField("ts", T.TimestampType()),
                    T.StructField("running_total", T.DoubleType())])


def _add_price(state, record):
    total = state[0] + record["price"]
    return (total,), [{"key": record["key"], "partition": record["partition"], "offset": record["offset"],
                       "ts": record["ts"], "running_total": total}]


def test_keyed_fold_matches_running_totals(spark, small_dir):
    work = tempfile.mkdtemp(prefix="keyflow-fold-")
    raw = read_log(spark, small_dir, "electronic_order_log")
    for number, offsets in enumerate(segment_ranges(raw, 4)):
        write_segment(raw, f"{work}/src", number, offsets)
        _run(spark, work)
    compare_with_sql(spark.read.schema(OUT).parquet(f"{work}/out"), electronic.PRODUCT_RUNNING_TOTALS_SQL,
                     small_dir, rel=1e-9)


def _run(spark, work):
    s = read_log_stream(spark, f"{work}/src", "electronic_order_log").dropDuplicates(["partition", "offset"])
    s = s.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "key", "partition", "offset", "ts", F.col("value.price").alias("price"))
    folded = keyed_fold(s, "key", ["offset", "partition"], T.StructType([T.StructField("t", T.DoubleType())]),
                        OUT, lambda: (0.0,), _add_price)
    q = (folded.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
