"""One clean order table from all order feeds: typed, wire-format and appliance orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.orders import usable_time
from keyflow.plans.codecs import wire_ingest_job
from keyflow.plans.common import Log
from keyflow.session import new_work_dir
from keyflow.sources import sinks


def _feed(orders: DataFrame, name: str, product: Column, price: Column) -> DataFrame:
    """Orders (partition, offset, order_id, user_id, time, ...) in the table's columns."""
    order_ts = F.when(usable_time(F.col("time")), F.timestamp_millis("time"))
    return orders.select(F.lit(name).alias("feed"), "order_id", "partition", "offset", product.alias("product_id"),
                         "user_id", price.cast("double").alias("price"), order_ts.alias("order_ts"))


def unified_order_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One row per feed and order id, with the fields of its newest record and the number of its copies.

    Producer retries share an order id and are merged.  Wire records that cannot be
    decoded are set aside in ``<path>/wire/quarantine`` with their status and bytes;
    the table itself is written to ``<path>/orders`` and read back from there.
    """
    path = path or new_work_dir(spark, "unified_orders")
    wire = sinks.read_output_log(spark, f"{wire_ingest_job(spark, data_dir, f'{path}/wire')}/orders")
    present = F.col("value").isNotNull()
    electronic = Log(spark, data_dir, "electronic_order_log").rows("value", where=present).select("partition", "offset", "value.*")
    appliance = Log(spark, data_dir, "appliance_order_log").rows("value", where=present).select("partition", "offset", "value.*")
    orders = _feed(electronic, "electronic", F.col("electronic_id"), F.col("price")).unionByName(
        _feed(wire, "wire", F.col("electronic_id"), F.col("price"))).unionByName(
        _feed(appliance, "appliance", F.col("appliance_id"), F.lit(None)))
    newest = F.max_by(F.struct("product_id", "user_id", "price", "order_ts"), F.struct("offset", "partition"))
    merged = orders.groupBy("feed", "order_id").agg(newest.alias("_newest"), F.count(F.lit(1)).alias("copies"))
    sinks.append_log(merged.select("feed", "order_id", "_newest.*", "copies"), f"{path}/orders", 0)
    return sinks.read_output_log(spark, f"{path}/orders")
