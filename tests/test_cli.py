"""The command line lists the jobs and runs one over a data folder."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from keyflow.catalog import JOBS


def _run(*args: str) -> subprocess.CompletedProcess:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    return subprocess.run([sys.executable, "-m", "keyflow", *args], capture_output=True, text=True,
                          env=env, cwd=tempfile.mkdtemp(prefix="keyflow-cli-"), timeout=600)


def test_catalog_has_every_plan_job():
    assert {"hourly_final_totals", "combined_orders", "streaming_product_totals",
            "user_churn_daily", "wire_order_ingest"} <= set(JOBS)


def test_list_and_run(small_dir):
    listed = _run("list")
    assert listed.returncode == 0 and "hourly_final_totals" in listed.stdout
    out = os.path.join(tempfile.mkdtemp(prefix="keyflow-cli-"), "totals")
    ran = _run("run", "product_price_totals", small_dir, "--out", out)
    assert ran.returncode == 0, ran.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
    assert _run("run", "no_such_job", small_dir).returncode == 2
