"""Streaming jobs end in the same rows as the batch jobs, across a stop and a restart."""

from __future__ import annotations

from datetime import timedelta

import pytest

from keyflow.plans import codecs, combined, electronic, idle, milestones, order_text, users
from keyflow.session import new_work_dir
from keyflow.sources.schemas import LOG_SCHEMAS
from keyflow.sources.sinks import append_log, read_output_log
from keyflow.streaming import jobs, pairing
from keyflow.streaming import queries as streaming
from tests.conftest import assert_same_rows, compare_with_sql
from tests.logs import at, order

EXACT = [
    ("streaming_order_separation", order_text.ORDER_SEPARATION_SQL),
    ("streaming_latest_order_numbers", order_text.LATEST_ORDER_NUMBERS_SQL),
    ("streaming_product_totals", electronic.PRODUCT_PRICE_TOTALS_SQL),
    ("streaming_restart_recovery", electronic.PRODUCT_PRICE_TOTALS_SQL),
    ("streaming_running_totals", electronic.PRODUCT_RUNNING_TOTALS_SQL),
    ("streaming_periodic_snapshots", electronic.PERIODIC_PRICE_SNAPSHOTS_SQL),
    ("streaming_user_table", users.CURRENT_USERS_SQL),
    ("streaming_processor_store", electronic.PROCESSOR_STORE_TOTALS_SQL),
    ("streaming_exact_final_totals", electronic.HOURLY_FINAL_TOTALS_SQL),
    ("streaming_exact_order_time_totals", electronic.HOURLY_FINAL_TOTALS_BY_ORDER_TIME_SQL),
    ("streaming_product_milestones", milestones.PRODUCT_SALES_MILESTONES_SQL),
    ("streaming_idle_products", idle.IDLE_PRODUCTS_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_stream_equals_batch(spark, small_dir, name, sql):
    compare_with_sql(getattr(streaming, name)(spark, small_dir), sql, small_dir, rel=1e-6)


def test_stream_wire_ingest_equals_batch(spark, small_dir):
    expected = codecs.wire_order_ingest(spark, small_dir).toPandas()
    actual = streaming.streaming_wire_ingest(spark, small_dir).toPandas()[list(expected.columns)]
    assert_same_rows(actual, expected)


def test_stream_late_records_match_batch_rule(spark, small_dir):
    late = streaming.streaming_late_records(spark, small_dir).select(
        "partition", "offset", "key", "ts", "window_start", "clock")
    compare_with_sql(late, electronic.LATE_ORDER_RECORDS_SQL, small_dir)


def test_stream_windows_only_emit_closed_windows(spark, small_dir):
    out = streaming.streaming_hourly_final_totals(spark, small_dir).toPandas()
    batch = electronic.hourly_window_totals(spark, small_dir).toPandas()
    assert len(out) > 0
    assert set(zip(out["key"], out["window_start"])) <= set(zip(batch["key"], batch["window_start"]))
    assert (out["window_end"] - out["window_start"]).dt.total_seconds().eq(3600).all()


def test_stream_coalesced_updates_end_in_final_totals(spark, small_dir):
    flushed = streaming.streaming_coalesced_updates(spark, small_dir).toPandas()
    last = flushed.sort_values("flush").groupby("key").tail(1).set_index("key")["total"]
    totals = electronic.product_price_totals(spark, small_dir).toPandas().set_index("key")["total"]
    assert set(last.index) == set(totals.index)
    for k, v in totals.items():
        assert last[k] == pytest.approx(v, rel=1e-9)
    assert not flushed.duplicated(["key", "flush"]).any()


def test_stream_tap_metrics_add_up(spark, small_dir):
    per_batch = streaming.streaming_tap_metrics(spark, small_dir).toPandas()
    whole = electronic.tap_metrics(spark, small_dir).collect()[0]
    assert per_batch["records"].sum() == whole["records"]
    assert per_batch["tombstones"].sum() == whole["tombstones"]
    assert per_batch["min_price"].min() == whole["min_price"]


@pytest.mark.parametrize("newest_first", [False, True])
def test_stream_combined_orders_equal_batch(spark, small_dir, newest_first):
    """Whatever the order of arrival, each pair appears once, with the user version of its time."""
    expected = combined.combined_orders(spark, small_dir).drop("time").toPandas()
    out = streaming.streaming_combined_orders(spark, small_dir, newest_first).drop("time").toPandas()
    assert len(out) > 0
    assert_same_rows(out, expected)


def test_pairs_wait_for_the_user_log(spark):
    """A pair is published once the user log's clock has passed it by the delay, with the version that came last."""
    w = new_work_dir(spark, "pairs")

    def arrive(topic: str, batch: int, rows: list[tuple]) -> None:
        append_log(spark.createDataFrame(rows, LOG_SCHEMAS[topic]), f"{w}/archive/{topic}", batch)

    def published() -> list[tuple]:
        pairing.combine_archived(spark, f"{w}/archive", f"{w}/out", user_delay=timedelta(minutes=10))
        rows = read_output_log(spark, f"{w}/out/orders").collect()
        return sorted((r["appliance_offset"], r["value"] and r["value"]["user_name"]) for r in rows)

    arrive("user_log", 0, [(0, 1, at(0), "ann", ("Ann", "x", "ann"))])
    arrive("appliance_order_log", 0, [(0, 1, at(20), "ann", ("a1", "oven", "ann", 0)), (0, 2, at(200), "ann", ("a2", "oven", "ann", 0))])
    arrive("electronic_order_log", 0, [(0, 1, at(30), "tv", order("tv", 5, at(30), user="ann"))])
    assert published() == []
    arrive("user_log", 1, [(0, 2, at(25), "ann", ("Ann B", "x", "ann")), (0, 3, at(41), "bob", ("Bob", "x", "bob"))])
    assert published() == [(1, "Ann B")]
    arrive("electronic_order_log", 1, [(0, 9, at(190), "tv", order("tv", 5, at(190), user="ann"))])
    assert published() == published() == [(1, "Ann B")]
    pairing.combine_archived(spark, f"{w}/archive", f"{w}/out", complete=True)
    assert published() == [(1, "Ann B"), (2, "Ann B")]


def test_archive_holds_every_record(spark, small_dir):
    compare_with_sql(streaming.streaming_log_archive(spark, small_dir), streaming.STREAMING_LOG_ARCHIVE_SQL, small_dir)


@pytest.mark.parametrize("name,sql", [
    ("streaming_running_totals", electronic.PRODUCT_RUNNING_TOTALS_SQL),
    ("streaming_periodic_snapshots", electronic.PERIODIC_PRICE_SNAPSHOTS_SQL),
    ("streaming_idle_products", idle.IDLE_PRODUCTS_SQL),
])
def test_stream_result_ignores_batch_boundaries(spark, small_dir, name, sql):
    """Cutting the log into other micro-batches (five segments, not three) changes nothing."""
    compare_with_sql(getattr(streaming, name)(spark, small_dir, segments=5), sql, small_dir, rel=1e-6)


def test_late_record_of_an_open_window_counts(spark):
    """A record half an hour behind the clock still counts while its hour is open, and a repeat counts once."""
    def rows(*orders):
        return spark.createDataFrame([(0, i, t, "tv", order("tv", price, t)) for i, price, t in orders],
                                     LOG_SCHEMAS["electronic_order_log"])

    w = new_work_dir(spark, "late")
    for number, batch in enumerate((rows((0, 1, at(50))), rows((1, 10, at(20)), (0, 1, at(50))), rows((2, 5, at(180))))):
        batch.write.parquet(f"{w}/source/segment={number:06d}")
        jobs.hourly_final_totals(spark, f"{w}/source", f"{w}/out", f"{w}/checkpoint").awaitTermination()
    assert [(r["key"], r["total"]) for r in spark.read.parquet(f"{w}/out").collect()] == [("tv", 11.0)]


def test_repeated_positions_change_no_output(spark):
    """A batch that delivers old positions again adds nothing to the change log."""
    w = new_work_dir(spark, "repeats")
    for number, offsets in enumerate(((0, 1), (1, 2))):
        spark.createDataFrame([(0, i, at(i), "ann", f"orderNumber-{2000 + i}") for i in offsets],
                              LOG_SCHEMAS["order_text_log"]).write.parquet(f"{w}/source/segment={number:06d}")
        jobs.order_separation(spark, f"{w}/source", f"{w}/out", f"{w}/checkpoint").awaitTermination()
    assert sorted(r["offset"] for r in read_output_log(spark, f"{w}/out").collect()) == [0, 1, 2]


def test_files_may_arrive_in_any_order(spark):
    """Higher offsets first, a file that fills the gaps between them, and one that repeats: each record counts once."""
    w = new_work_dir(spark, "unordered")
    arrivals = (range(10, 20, 2), range(10), range(5, 20), range(100, 103))
    for number, offsets in enumerate(arrivals):
        rows = [(p, i, at(i), "tv", order("tv", 2 ** (p + 1), at(i))) for i in offsets for p in (0, 1)]
        spark.createDataFrame(rows, LOG_SCHEMAS["electronic_order_log"]).write.parquet(f"{w}/source/segment={number:06d}")
        jobs.product_totals(spark, f"{w}/source", f"{w}/state", f"{w}/out", f"{w}/checkpoint").awaitTermination()
    assert [r["total"] for r in jobs.totals_store(spark, f"{w}/state").read().collect()] == [23 * (2 + 4)]
