"""Small hand-built logs with known results: the order pipelines' example cases and edge cases."""

from __future__ import annotations

import pytest

from keyflow.functions import orders
from keyflow.plans import combined, electronic, operations, order_text, users
from tests.logs import at, epoch_ms, log_rows, order, write_logs


def _values(df, col):
    return sorted(r[col] for r in df.collect())


def test_order_separation_keeps_numbers_above_cutoff(spark):
    texts = ["orderNumber-20450", "bogus-4", "orderNumber-1000", "orderNumber-1001", "orderNumber-77"]
    d = write_logs(spark, order_text_log=log_rows([(None, t, at(0)) for t in texts]))
    out = order_text.order_separation(spark, d)
    assert _values(out, "order_number") == ["1001", "20450"]
    assert all(r["key"] is None for r in out.collect())


def test_order_number_is_strict(spark):
    suffixes = ["1000", "01001", "+1001", " 1001", "abc", "", "9223372036854775808", "1001 ",
                "10.01", "-5000", "orderNumber-2000", "١٠٠٢"]
    entries = [("k%d" % i, "orderNumber-" + s, at(0)) for i, s in enumerate(suffixes)]
    entries += [("null", None, at(0)), ("case", "ordernumber-5000", at(0))]
    d = write_logs(spark, order_text_log=log_rows(entries))
    out = order_text.order_separation(spark, d)
    assert _values(out, "order_number") == ["+1001", "01001", "١٠٠٢"]
    status = {r["key"]: r["status"] for r in order_text.order_text_classify(spark, d).collect()}
    assert status["k0"] == orders.BELOW_CUTOFF and status["k9"] == orders.BELOW_CUTOFF
    assert status["k3"] == orders.INVALID_NUMBER and status["k6"] == orders.INVALID_NUMBER
    assert status["null"] == orders.NULL_VALUE and status["case"] == orders.NO_PREFIX


def test_table_filter_takes_latest_first(spark):
    values = ["orderNumber-12", "orderNumber-1500", "bogus-7", "bogus-8", "orderNumber-4100"]
    d = write_logs(spark, order_text_log=log_rows([("cust-9", v, at(0)) for v in values]))
    table = order_text.latest_order_numbers(spark, d).collect()
    assert [(r["key"], r["order_number"]) for r in table] == [("cust-9", "4100")]
    changes = order_text.latest_order_changelog(spark, d).orderBy("offset").collect()
    assert [(r["offset"], r["order_number"]) for r in changes] == [
        (1, "1500"), (2, None), (4, "4100")]


def test_deleted_or_failing_latest_value_removes_the_key(spark):
    entries = [("a", "orderNumber-5000", at(1)), ("a", "orderNumber-999", at(2)),
               ("b", "orderNumber-5000", at(3)), ("b", None, at(4)),
               ("c", "orderNumber-2000", at(10)), ("c", "orderNumber-3000", at(5)),
               (None, "orderNumber-7000", at(6))]
    d = write_logs(spark, order_text_log=log_rows(entries))
    table = order_text.latest_order_numbers(spark, d).collect()
    assert [(r["key"], r["order_number"]) for r in table] == [("c", "3000")]
    changes = order_text.latest_order_changelog(spark, d).collect()
    last = {}
    for r in sorted(changes, key=lambda r: r["offset"]):
        last[r["key"]] = r["order_number"]
    assert last == {"a": None, "b": None, "c": "3000"}


def test_keyed_totals(spark):
    prices = [12.50, 0.99, 7.01, 30.25]
    d = write_logs(spark, electronic_order_log=log_rows(
        [("lamp-3", order("lamp-3", p, at(i)), at(i)) for i, p in enumerate(prices)]))
    assert electronic.product_price_totals(spark, d).collect()[0]["total"] == pytest.approx(50.75)
    running = electronic.product_running_totals(spark, d).orderBy("offset").collect()
    assert [round(r["running_total"], 2) for r in running] == [12.5, 13.49, 20.5, 50.75]
    cents = electronic.product_total_cents(spark, d).collect()[0]
    assert (cents["total_cents"], cents["orders"]) == (5075, 4)


def test_refunds_lower_a_total(spark):
    prices = [3.5, -1.0, 8.0]
    d = write_logs(spark, electronic_order_log=log_rows([("radio-9", order("radio-9", p, at(5)), at(5)) for p in prices]))
    running = electronic.product_running_totals(spark, d).orderBy("offset").collect()
    assert [r["running_total"] for r in running] == [3.5, 2.5, 10.5]


# Orders of two hours and a bit: the first hour closes with the sixth order, the second with the last.
WINDOW_ROWS = [(4, "lamp-3", "ann", 12.50), (9, "kettle-7", "bob", 30.00), (21, "lamp-3", "bob", 7.25), (58, "kettle-7", "cy", 1.10),
               (61, "radio-9", "ann", 99.00), (67, "lamp-3", "dee", 3.00), (119, "kettle-7", "ann", 20.40), (126, "radio-9", "cy", 5.00)]
FIRST_HOUR = [("kettle-7", 0, 31.10), ("lamp-3", 0, 19.75)]
BOTH_HOURS = [("kettle-7", 0, 31.10), ("kettle-7", 60, 20.40), ("lamp-3", 0, 19.75), ("lamp-3", 60, 3.00), ("radio-9", 60, 99.00)]


def _window_log(rows, record_minute=None):
    return log_rows([(k, order(k, p, at(m), user=u), at(m if record_minute is None else record_minute))
                     for m, k, u, p in rows])


def _finals(df):
    return sorted((r["key"], int((epoch_ms(r["window_start"].replace(tzinfo=at(0).tzinfo))
                                  - epoch_ms(at(0))) // 60000), round(r["total"], 2)) for r in df.collect())


def test_final_windows_withhold_open_windows(spark):
    for n, expected in ((5, []), (6, FIRST_HOUR), (8, BOTH_HOURS)):
        d = write_logs(spark, electronic_order_log=_window_log(WINDOW_ROWS[:n]))
        assert _finals(electronic.hourly_final_totals(spark, d)) == expected
    assert sorted((r["key"], round(r["total"], 2)) for r in electronic.window_rekey(spark, d).collect()) == sorted(
        (key, total) for key, _, total in BOTH_HOURS)


def test_any_key_advances_stream_time(spark):
    rows = [(10, "A", "u", 1.0), (60, "A", "u", 4.0), (65, "B", "u", 2.0)]
    d = write_logs(spark, electronic_order_log=_window_log(rows))
    assert _finals(electronic.hourly_final_totals(spark, d)) == [("A", 0, 1.0)]
    rows[2] = (64, "B", "u", 2.0)
    d = write_logs(spark, electronic_order_log=_window_log(rows))
    assert _finals(electronic.hourly_final_totals(spark, d)) == []


def test_late_records_follow_arrival_order(spark):
    rows = [(10, "A", "u", 1.0), (64, "B", "u", 2.0), (20, "A", "u", 10.0), (66, "B", "u", 2.0),
            (30, "A", "u", 100.0), (40, "A", "u", 1000.0)]
    d = write_logs(spark, electronic_order_log=_window_log(rows))
    assert _finals(electronic.hourly_final_totals(spark, d)) == [("A", 0, 11.0)]
    late = electronic.late_order_records(spark, d).orderBy("offset").collect()
    assert [r["offset"] for r in late] == [4, 5]
    counts = electronic.late_record_counts(spark, d).collect()
    assert [(r["late_records"], r["late_price"]) for r in counts] == [(2, 1100.0)]


def test_payload_time_replaces_record_time(spark):
    d = write_logs(spark, electronic_order_log=_window_log(WINDOW_ROWS, record_minute=0))
    assert _finals(electronic.hourly_final_totals_by_order_time(spark, d)) == BOTH_HOURS
    assert _finals(electronic.hourly_final_totals(spark, d)) == []


def test_order_times_beyond_the_calendar_are_unusable(spark):
    rows = [("tv", order("tv", 1.0, at(0), time_ms=t), at(0)) for t in (5, -1, 2 ** 62)]
    d = write_logs(spark, electronic_order_log=log_rows(rows))
    assert [r["offset"] for r in electronic.order_time_assignment(spark, d).collect()] == [0]
    assert electronic.hourly_final_totals_by_order_time(spark, d).collect() == []


def _snapshots(df):
    return sorted((int((epoch_ms(r["tick_ts"].replace(tzinfo=at(0).tzinfo)) - epoch_ms(at(0))) // 1000),
                   r["key"], round(r["total"], 2)) for r in df.collect())


def test_snapshots_report_every_key_at_each_tick(spark):
    rows = [("A", 0, 1.0), ("B", 10, 2.0), ("A", 95, 4.0), ("B", 100, 8.0)]
    d = write_logs(spark, electronic_order_log=log_rows(
        [(k, order(k, p, at(0, s)), at(0, s)) for k, s, p in rows]))
    assert _snapshots(electronic.periodic_price_snapshots(spark, d)) == [
        (0, "A", 1.0), (95, "A", 5.0), (95, "B", 2.0)]


def test_snapshot_totals_never_reset(spark):
    rows = [(3, 10.0), (14, 2.5), (31, 4.0), (45, 1.5), (95, 2.0)]
    d = write_logs(spark, electronic_order_log=log_rows(
        [("kettle-7", order("kettle-7", p, at(0, s)), at(0, s)) for s, p in rows]))
    assert _snapshots(electronic.periodic_price_snapshots(spark, d)) == [
        (3, "kettle-7", 10.0), (31, "kettle-7", 16.5), (95, "kettle-7", 20.0)]


def _user(name, address, uid):
    return (name, address, uid)


def test_combined_orders_join_and_enrich(spark):
    # Made-up users and orders for the test; nobody is known as "eve".
    d = write_logs(spark,
                   user_log=log_rows([("ann", _user("Ann Sorel", "3 Quay", "ann"), at(1)), ("bob", _user("Bob Ilves", "8 Lea", "bob"), at(2))]),
                   electronic_order_log=log_rows([("phone-4", ("e7", "phone-4", u, 9.0, 0), at(m)) for u, m in (("ann", 12), ("eve", 13), ("bob", 90))]),
                   appliance_order_log=log_rows([(u, ("a7", "fridge-1", u, 0), at(m)) for u, m in (("ann", 40), ("eve", 14), ("bob", 15))]))
    out = combined.combined_orders(spark, d, clock_ms=123).collect()
    got = sorted((r["key"], r["electronic_order_id"], r["appliance_order_id"], r["appliance_id"], r["user_name"], r["time"]) for r in out)
    assert got == [("ann", "e7", "a7", "fridge-1", "Ann Sorel", 123), ("eve", None, None, None, None, None)]


def test_interval_join_bounds_are_inclusive(spark):
    appliance_rows = log_rows([("u", ("a1", "stove", "u", 0), at(60))])
    electronic_rows = log_rows([
        ("p", ("e30", "p", "u", 1.0, 0), at(30)), ("p", ("e90", "p", "u", 1.0, 0), at(90)),
        ("p", ("e90x", "p", "u", 1.0, 0), at(90, 0.001)), ("p", ("enull", "p", None, 1.0, 0), at(60)),
        (None, None, at(60))])
    d = write_logs(spark, appliance_order_log=appliance_rows, electronic_order_log=electronic_rows)
    pairs = combined.order_interval_pairs(spark, d).collect()
    assert sorted(r["electronic_order_id"] for r in pairs) == ["e30", "e90"]


def test_user_lookup_is_as_of_the_order_time(spark):
    user_rows = log_rows([("u", _user("old", "x", "u"), at(10)), ("u", _user("new", "x", "u"), at(20)),
                          ("u", None, at(30))])
    appliance_rows = log_rows([("u", ("o%d" % m, "stove", "u", 0), at(m)) for m in (5, 10, 25, 35)])
    d = write_logs(spark, user_log=user_rows, appliance_order_log=appliance_rows)
    out = combined.appliance_user_asof(spark, d).collect()
    got = sorted((r["order_id"], r["found"], r["user_name"]) for r in out)
    assert got == [("o10", True, "old"), ("o25", True, "new"), ("o35", False, None), ("o5", False, None)]


def test_user_changelog_and_versions(spark):
    rows = log_rows([("u", _user("a", "x", "u"), at(1)), ("u", None, at(2)), ("u", None, at(3)),
                     ("u", _user("b", "y", "u"), at(4)), ("v", None, at(5)), (None, _user("n", "z", "n"), at(6))])
    d = write_logs(spark, user_log=rows)
    ops = [(r["key"], r["offset"], r["op"]) for r in users.user_changelog(spark, d).orderBy("offset").collect()]
    assert ops == [("u", 0, "upsert"), ("u", 1, "delete"), ("u", 3, "upsert")]
    versions = users.user_versions(spark, d).orderBy("offset").collect()
    assert [(r["offset"], r["valid_to"] is None) for r in versions] == [(0, False), (3, True)]
    current = users.current_users(spark, d).collect()
    assert [(r["key"], r["name"]) for r in current] == [("u", "b")]


def test_replayed_positions_count_once(spark):
    row = ("tv", order("tv", 10.0, at(0)), at(0))
    rows = log_rows([row, row])
    d = write_logs(spark, electronic_order_log=rows + [rows[0]])
    assert electronic.product_price_totals(spark, d).collect()[0]["total"] == 20.0
    logs = write_logs(spark, electronic_order_log=rows + [rows[0]], appliance_order_log=[], user_log=[],
                      order_text_log=[], order_wire_log=[])
    report = {r["topic"]: r for r in operations.log_quality_report(spark, logs).collect()}
    r = report["electronic_order_log"]
    assert (r["rows"], r["records"], r["replayed"], r["retry_copies"]) == (3, 2, 1, 1)


def test_scan_fails_on_schema_mismatch(spark):
    import os
    import tempfile

    from keyflow.sources.logs import SchemaMismatchError

    folder = tempfile.mkdtemp(prefix="keyflow-logs-")
    bad = spark.createDataFrame(
        [(0, 1, at(0), "tv", ("o", "tv", "u", "12.50", 1))],
        "partition int, offset bigint, ts timestamp, key string, "
        "value struct<order_id:string,electronic_id:string,user_id:string,price:string,time:bigint>")
    bad.write.parquet(os.path.join(folder, "electronic_order_log.parquet"))
    with pytest.raises(SchemaMismatchError, match="price"):
        electronic.electronic_log_scan(spark, folder)
