"""Jobs that write an output log or table: what they write, set aside and refuse."""

from __future__ import annotations

import os
import struct

import pytest
from pyspark.sql import functions as F

from keyflow.functions.codecs import double_be_bytes, double_from_be_bytes
from keyflow.plans import codecs, combined, electronic, milestones, order_text, unified
from keyflow.session import new_work_dir
from keyflow.sources.logs import read_log
from keyflow.sources.sinks import read_output_log
from tests.conftest import compare_with_sql, data_root
from tests.logs import at, write_logs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request) -> str:
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def test_combined_orders_and_their_backfill_share_a_log(spark, folder):
    log = new_work_dir(spark, "log")
    issued = combined.combined_orders(spark, folder, path=log)
    compare_with_sql(issued.drop("time"), combined.COMBINED_ORDERS_WITHOUT_TIME_SQL, folder)
    again = combined.combined_order_backfill(spark, folder, path=log)
    compare_with_sql(again.drop("time"), combined.COMBINED_ORDER_BACKFILL_WITHOUT_TIME_SQL, folder)
    first = read_output_log(spark, log, batches=[0])
    assert first.select(*combined.POSITIONS).distinct().count() == first.count() == issued.count()
    assert read_output_log(spark, log).count() == issued.count() + again.count()


def test_unified_order_table(spark, folder):
    """Against a plain walk over every feed's records."""
    path, expected = new_work_dir(spark, "unified"), {}

    def add(feed, r, product, price):
        time = r["time"] if r["time"] is not None and r["time"] >= 0 else None
        expected.setdefault((feed, r["order_id"]), {})[(r["offset"], r["partition"])] = (product, r["user_id"], price, time)

    for topic, feed, product in (("electronic_order_log", "electronic", "electronic_id"), ("appliance_order_log", "appliance", "appliance_id")):
        for r in read_log(spark, folder, topic).where("value IS NOT NULL").select("partition", "offset", "value.*").collect():
            add(feed, r, r[product], r["price"] if feed == "electronic" else None)
    ingested = codecs.wire_order_ingest(spark, folder)
    for r in ingested.where("status = 'ok'").collect():
        add("wire", r, r["electronic_id"], r["price"])
    rows = unified.unified_order_table(spark, folder, path).withColumn("time", F.unix_millis("order_ts")).collect()
    assert {(r["feed"], r["order_id"]): (r["product_id"], r["user_id"], r["price"], r["time"], r["copies"]) for r in rows} == {
        k: (*v[max(v)], len(v)) for k, v in expected.items()}
    assert len(rows) == len(expected)
    assert read_output_log(spark, f"{path}/wire/quarantine").count() == ingested.where("status <> 'ok'").count()


def test_strict_separation_names_the_record_that_stops_it(spark):
    good, bad = ("ann", "orderNumber-2000", at(0)), ("bob", "orderNumber-12x", at(1))
    rows = [(3, i, t, k, v) for i, (k, v, t) in enumerate([good, bad, good])]
    folder = write_logs(spark, order_text_log=rows)
    with pytest.raises(Exception, match="partition 3, offset 1"):
        order_text.order_separation(spark, folder, strict=True).collect()
    stop, = order_text.order_separation_strict(spark, folder).collect()
    assert (stop["offset"], stop["reason"], stop["passed"], stop["waiting"]) == (1, "invalid_number", 1, 2)
    fine = write_logs(spark, order_text_log=rows[:1])
    assert order_text.order_separation(spark, fine, strict=True).count() == 1
    assert order_text.order_separation_strict(spark, fine).count() == 0


def test_milestones_in_small_batches(spark, folder):
    out = milestones.product_sales_milestones(spark, folder, rows_per_batch=700)
    compare_with_sql(out, milestones.PRODUCT_SALES_MILESTONES_SQL, folder)


def test_separated_orders_and_what_is_set_aside(spark, folder):
    path = new_work_dir(spark, "separation")
    out = order_text.order_separation(spark, folder, path=path)
    compare_with_sql(out, order_text.ORDER_SEPARATION_SQL, folder)
    kept, rejected = (read_output_log(spark, f"{path}/{part}") for part in ("orders", "rejected"))
    assert {"key", "value", "ts"} <= set(kept.columns) and kept.count() == out.count() > 0
    texts = order_text.order_text_classify(spark, folder)
    assert rejected.count() == texts.where("status = 'invalid_number'").count() > 0
    assert all(r["value"].startswith("orderNumber-") for r in rejected.collect())
    counts = {r["status"]: r["records"] for r in read_output_log(spark, f"{path}/counts").collect()}
    assert counts == {"passed": kept.count(), "invalid_number": rejected.count()}
    order_text.order_separation(spark, folder, path=path)
    assert read_output_log(spark, f"{path}/orders").count() == kept.count()


@pytest.mark.parametrize("job", ["hourly_final_totals", "hourly_final_totals_by_order_time"])
def test_final_totals_log(spark, folder, job):
    """The log's records are keyed by product alone and carry doubles."""
    path = new_work_dir(spark, "finals")
    out = getattr(electronic, job)(spark, folder, path=path)
    compare_with_sql(out, getattr(electronic, f"{job.upper()}_SQL"), folder)
    written = sorted((r["key"].decode(), r["ts"], struct.unpack(">d", r["value"])[0]) for r in read_output_log(spark, path).collect())
    assert written == sorted((r["key"], r["window_end"], r["total"]) for r in out.collect())


def test_wire_logs(spark, folder):
    path = new_work_dir(spark, "wire")
    out = codecs.wire_order_export(spark, folder, f"{path}/export")
    log = read_output_log(spark, f"{path}/export")
    assert log.count() == electronic.electronic_log_scan(spark, folder).count()
    assert sorted(map(str, log.select("ts", "key", "value").collect())) == sorted(
        map(str, out.selectExpr("ts", "key_bytes AS key", "value_bytes AS value").collect()))
    ingested = codecs.wire_order_ingest(spark, folder, path)
    orders, bad = read_output_log(spark, f"{path}/orders"), read_output_log(spark, f"{path}/quarantine")
    assert orders.count() == ingested.where("status = 'ok'").count() > 0
    raw = {(r["partition"], r["offset"]): r["value"] for r in read_log(spark, folder, "order_wire_log").collect()}
    rows = bad.collect()
    assert rows and all(r["status"] != "ok" and r["value"] == raw[r["partition"], r["offset"]] for r in rows)
    assert orders.count() + len(rows) == len(raw)


def test_double_bytes(spark):
    values = [(0.0,), (-0.0,), (None,), (1.5,), (float("inf"),), (-2.25e-300,)]
    for rows in (values, [(None,)], values[3:]):
        df = spark.createDataFrame(rows, "d double").coalesce(1).select("d", double_be_bytes(F.col("d")).alias("b"))
        got = df.select("d", "b", double_from_be_bytes(F.col("b")).alias("back")).collect()
        assert [r["b"] and bytes(r["b"]) for r in got] == [None if d is None else struct.pack(">d", d) for d, in rows]
        assert [r["back"] for r in got] == [d for d, in rows]
    odd = spark.createDataFrame([(b"",), (b"1234567",), (struct.pack(">d", 3.0),), (b"123456789",)], "b binary").coalesce(1)
    assert [r[0] for r in odd.select(double_from_be_bytes(F.col("b"))).collect()] == [None, None, 3.0, None]
