"""Physical plans: pruned scans, built-in expressions only, and the chunked shuffle layout."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from keyflow.operators import snapshots
from keyflow.plans import electronic, order_text
from keyflow.plans.common import Log


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_totals_scan_reads_only_needed_fields(spark, small_dir):
    plan = _plan(electronic.product_price_totals(spark, small_dir))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("order_id" not in line and "user_id" not in line for line in read)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_order_test_runs_in_the_jvm(spark, small_dir):
    df = order_text.order_text_classify(spark, small_dir)
    df.collect()
    plan = _plan(df)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "codegen id" in plan


def test_windows_and_clock_use_no_python(spark, small_dir):
    plan = _plan(electronic.window_rekey(spark, small_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "_chunk" in plan


def test_interval_join_is_an_equi_join_on_time_buckets(spark, small_dir):
    from keyflow.plans import combined

    plan = _plan(combined.order_interval_pairs(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    left_keys = [line for line in plan.splitlines() if line.startswith("Left keys")]
    assert any("_lbucket" in line and "key" in line for line in left_keys)


def test_snapshots_do_not_sort_the_report(spark, small_dir):
    """The ticks x keys rows come from an explode over tick ranges, not from a window over them."""
    rows = Log(spark, small_dir, electronic.TOPIC).keyed_rows("key", "ts", F.col("value.price").alias("price"))
    plan = _plan(snapshots.periodic_snapshots(rows, F.col("price")))
    assert "Generate" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
