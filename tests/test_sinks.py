"""Output logs and table stores: idempotent batch writes, versions, merge-on-read with compaction."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from keyflow.sources.sinks import MergeTable, VersionedTable, append_log, read_output_log

TOTALS = "key string, total double"


def _sums(df):
    return {r["key"]: r["total"] for r in df.collect()}


def test_retried_batch_replaces_its_output(spark):
    path = tempfile.mkdtemp(prefix="keyflow-log-")
    a = spark.createDataFrame([("x", 1.0), ("y", 2.0)], TOTALS)
    append_log(a, path, 0)
    append_log(a, path, 0)
    append_log(spark.createDataFrame([("z", 3.0)], TOTALS), path, 1)
    assert sorted(r["key"] for r in read_output_log(spark, path).collect()) == ["x", "y", "z"]


def test_versioned_table_keeps_each_version(spark):
    t = VersionedTable(spark, tempfile.mkdtemp(prefix="keyflow-vt-"), spark.createDataFrame([], TOTALS).schema)
    assert t.latest_version() is None and t.read().count() == 0
    t.commit(spark.createDataFrame([("x", 1.0)], TOTALS), 0)
    t.commit(spark.createDataFrame([("x", 5.0)], TOTALS), 1)
    assert t.latest_version() == 1 and t.latest_version(before=1) == 0
    assert _sums(t.read(0)) == {"x": 1.0} and _sums(t.read()) == {"x": 5.0}


def test_merge_table_compacts_and_replays(spark):
    schema = spark.createDataFrame([], TOTALS).schema
    t = MergeTable(spark, tempfile.mkdtemp(prefix="keyflow-mt-"), schema,
                   lambda df: df.groupBy("key").agg(F.sum("total").alias("total")), compact_every=2)
    deltas = [[("x", 1.0)], [("x", 2.0), ("y", 1.0)], [("z", 4.0)], [("y", 3.0)], [("x", 10.0)]]
    expected, running = [], {}
    for v, rows in enumerate(deltas):
        t.commit(spark.createDataFrame(rows, TOTALS), v)
        for k, x in rows:
            running[k] = running.get(k, 0.0) + x
        expected.append(dict(running))
    for v in range(len(deltas)):
        assert _sums(t.read(v)) == expected[v]
    t.commit(spark.createDataFrame(deltas[3], TOTALS), 3)
    t.compact(3)
    assert _sums(t.read(3)) == expected[3]
    assert _sums(t.read()) == expected[-1]
    assert t.latest_version(before=3) == 2
