"""Tables kept over several runs take in what a log gained since, and equal one pass over all of it."""

from __future__ import annotations

import struct

import pytest

from keyflow.functions.avro import AvroDecodeError, Field, decode_record
from keyflow.plans import electronic, milestones, order_text, users
from keyflow.session import new_work_dir
from keyflow.sources.sinks import last_batch, read_output_log
from tests.conftest import compare_with_sql
from tests.logs import at, log_rows, order, write_logs


@pytest.mark.parametrize(("topic", "job"), [("user_log", users.user_table_materialize),
                                            ("order_text_log", order_text.order_table_materialize),
                                            ("electronic_order_log", milestones.product_sales_milestones)])
def test_restart_on_a_longer_log(spark, small_dir, topic, job):
    folder, table = new_work_dir(spark, "half"), new_work_dir(spark, "table")
    log = spark.read.parquet(f"{small_dir}/{topic}.parquet")
    middle = log.approxQuantile("offset", [0.5], 0.0)[0]
    log.where(log["offset"] <= middle).write.parquet(f"{folder}/{topic}.parquet")
    half = sorted(map(str, job(spark, folder, path=table).collect()))
    whole = sorted(map(str, job(spark, small_dir).collect()))
    assert half and half != whole
    assert sorted(map(str, job(spark, small_dir, path=table).collect())) == whole
    assert sorted(map(str, job(spark, small_dir, path=table).collect())) == whole


def test_totals_continue_on_a_longer_log(spark):
    """Half a log and then all of it give the totals of one pass; each run publishes only the totals it changed."""
    records = log_rows([(k, order(k, p, at(i)), at(i)) for i, (k, p) in enumerate([("a", 1.5), ("b", 2.0), ("a", 4.0), ("c", 8.0), (None, 3.0), ("c", -1.0)])])
    path = new_work_dir(spark, "totals")
    for end, totals, published in ((2, {"a": 1.5, "b": 2.0}, {"a": 1.5, "b": 2.0}), (6, {"a": 5.5, "b": 2.0, "c": 7.0}, {"a": 5.5, "c": 7.0}),
                                   (6, {"a": 5.5, "b": 2.0, "c": 7.0}, {})):
        folder = write_logs(spark, electronic_order_log=records[:end])
        assert {r["key"]: r["total"] for r in electronic.product_price_totals(spark, folder, path).collect()} == totals
        batch = last_batch(spark, f"{path}/updates")
        log = read_output_log(spark, f"{path}/updates", batches=[batch]).collect()
        assert {r["key"].decode(): struct.unpack(">d", r["value"])[0] for r in log} == published
        store = electronic.processor_store_totals(spark, folder, f"{path}-processor").collect()
        assert {r["key"]: r["total"] for r in store} == totals and sum(r["records"] for r in store) == min(end, 5)


@pytest.mark.parametrize(("topic", "job", "log", "sql"), [
    ("electronic_order_log", electronic.periodic_price_snapshots, "snapshots", electronic.PERIODIC_PRICE_SNAPSHOTS_SQL),
    ("order_text_log", order_text.latest_order_numbers, "changes", order_text.LATEST_ORDER_NUMBERS_SQL)])
def test_output_logs_continue(spark, small_dir, topic, job, log, sql):
    """Half a log and then all of it: the result and the log equal those of one pass, and a further run adds nothing."""
    folder, path, once = (new_work_dir(spark, name) for name in ("half", "continued", "once"))
    records = spark.read.parquet(f"{small_dir}/{topic}.parquet")
    records.where(records["offset"] <= records.approxQuantile("offset", [0.5], 0.0)[0]).write.parquet(f"{folder}/{topic}.parquet")
    half = job(spark, folder, path=path).count()
    compare_with_sql(job(spark, small_dir, path=once), sql, small_dir)
    for _ in range(2):
        compare_with_sql(job(spark, small_dir, path=path), sql, small_dir)
        continued, whole = (read_output_log(spark, f"{p}/{log}").drop("value") for p in (path, once))
        assert sorted(map(str, continued.collect())) == sorted(map(str, whole.collect()))
    assert 0 < half and last_batch(spark, f"{path}/{log}") == 2


def test_number_beyond_64_bits_is_an_error():
    with pytest.raises(AvroDecodeError):
        decode_record([Field("n", "long")], b"\xff" * 9 + b"\x7f")
