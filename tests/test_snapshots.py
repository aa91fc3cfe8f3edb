"""Large outputs: snapshots over more ticks than one block of tick times holds, and the files of an archive."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from keyflow.functions import codecs
from keyflow.operators import snapshots
from keyflow.plans import electronic
from keyflow.sources.schemas import LOG_SCHEMAS
from keyflow.streaming import jobs
from keyflow.streaming.sources import write_segment
from tests.logs import at, log_rows, order, write_logs

TICKS = 2 * snapshots.TICK_BLOCK + 50


def _orders():
    """One order per 30 seconds: product b every 300th, product a all others."""
    return [("b" if i % 300 == 5 else "a", 1.0 + i % 7, at(seconds=30 * i)) for i in range(TICKS)]


def _expected():
    totals, rows = {}, []
    for key, price, ts in _orders():
        totals[key] = totals.get(key, 0.0) + price
        rows += [(ts.replace(tzinfo=None), k, total) for k, total in totals.items()]
    return sorted(rows)


@pytest.mark.parametrize("max_ticks", [TICKS, None])
def test_totals_hold_over_blocks_of_ticks(spark, max_ticks):
    records = spark.createDataFrame([(0, i, *r) for i, r in enumerate(_orders())],
                                    "partition int, offset long, key string, price double, ts timestamp")
    found = snapshots.periodic_snapshots(records, F.col("price"), max_ticks=max_ticks,
                                         encoded={"value": codecs.double_be_bytes(F.col("total"))})
    rows = found.select(F.date_format("tick_ts", "yyyy-MM-dd HH:mm:ss"), "key", "total", "value").collect()
    assert sorted(r[:3] for r in rows) == [(str(t), k, total) for t, k, total in _expected()]
    assert all(struct.unpack(">d", r["value"]) == (r["total"],) for r in rows)


def test_totals_are_encoded_before_they_are_repeated(spark, monkeypatch):
    """A total is encoded once per change, however many ticks report it."""
    folder = write_logs(spark, electronic_order_log=log_rows([(k, order(k, p, t), t) for k, p, t in _orders()]))
    written, append = [], electronic.sinks.append_log
    monkeypatch.setattr(electronic.sinks, "append_log", lambda df, *to: written.append(df) or append(df, *to))
    electronic.periodic_price_snapshots(spark, folder)
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate explode") < plan.index("ArrowEvalPython")


def test_archive_files_follow_the_records(spark, tmp_path):
    """A batch of few records is archived in one file per day, however many tasks hold them."""
    records = log_rows([("a", order("a", 1, at(i)), at(i * 60)) for i in range(200)])
    rows = spark.createDataFrame(records, LOG_SCHEMAS["electronic_order_log"])
    write_segment(rows, f"{tmp_path}/source", 0, (0, len(records)))
    jobs.archive_log(spark, f"{tmp_path}/source", "electronic_order_log", f"{tmp_path}/archive",
                     f"{tmp_path}/checkpoint").awaitTermination()
    days = list((tmp_path / "archive").glob("batch=*/attempt=*/day=*"))
    assert len(days) == 9 and all(len(list(day.glob("*.parquet"))) == 1 for day in days)
