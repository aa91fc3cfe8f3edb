"""Chunked ordered scans against a plain Python walk over the same rows."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators import scans

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 10_000),
                          st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=60, unique_by=lambda r: r[1])


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, o bigint, v bigint")


def _walk(rows):
    groups: dict = {}
    for g, o, v in sorted(rows, key=lambda r: r[1]):
        groups.setdefault(g, []).append((o, v))
    return groups


@settings(max_examples=4, deadline=None)
@given(rows=ROWS, per_chunk=st.integers(1, 9))
def test_running_sum_and_max(spark, rows, per_chunk):
    df = _frame(spark, rows)
    got_sum = {r["o"]: r["s"] for r in scans.running_sum(df, ["g"], ["o"], "v", "s",
                                                         rows_per_chunk=per_chunk).collect()}
    got_max = {r["o"]: r["m"] for r in scans.running_max_before(df, ["g"], ["o"], "v", "m",
                                                                rows_per_chunk=per_chunk).collect()}
    for _, items in _walk(rows).items():
        total, best = None, None
        for o, v in items:
            assert got_max[o] == best
            if v is not None:
                total = v if total is None else total + v
                best = v if best is None else max(best, v)
            assert got_sum[o] == total


@settings(max_examples=4, deadline=None)
@given(rows=ROWS, per_chunk=st.integers(1, 9))
def test_neighbours_and_last_known(spark, rows, per_chunk):
    df = _frame(spark, rows)
    prev = {r["o"]: r["p"] for r in scans.previous_row(df, ["g"], ["o"], {"v": F.col("v")}, "p",
                                                       rows_per_chunk=per_chunk).collect()}
    nxt = {r["o"]: r["n"] for r in scans.next_row(df, ["g"], ["o"], {"o": F.col("o")}, "n",
                                                  rows_per_chunk=per_chunk).collect()}
    last = {r["o"]: r["l"] for r in scans.last_known(df, ["g"], ["o"], "v", "l",
                                                     rows_per_chunk=per_chunk).collect()}
    for _, items in _walk(rows).items():
        known = None
        for i, (o, v) in enumerate(items):
            assert (prev[o] is None) == (i == 0)
            if i:
                assert prev[o]["v"] == items[i - 1][1]
            assert (nxt[o]["o"] if nxt[o] is not None else None) == (items[i + 1][0] if i + 1 < len(items) else None)
            known = v if v is not None else known
            assert last[o] == known


def test_hot_key_spreads_over_chunks(spark):
    """One key holding most rows is split into many (key, chunk) partitions."""
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randrange(20)}", o, rng.randrange(100)) for o in range(5000)]
    df = _frame(spark, rows)
    chunking = scans.chunking_for(df, "o", rows_per_chunk=250)
    chunks = df.where(F.col("g") == "hot").select(chunking.column(F.col("o")).alias("c")).distinct().count()
    assert chunks >= 15
    expected, total = {}, {}
    for g, o, v in rows:
        total[g] = total.get(g, 0) + v
        expected[o] = total[g]
    got = {r["o"]: r["s"] for r in scans.running_sum(df, ["g"], ["o"], "v", "s", chunking).collect()}
    assert got == expected


def test_rows_are_shuffled_once(spark):
    """With broadcasts off, the join with the chunks' sums reuses the layout and order of the window."""
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        out = scans.running_sum(_frame(spark, [("a", 1, 2), (None, 3, 4)]), ["g"], ["o"], "v", "s", rows_per_chunk=1)
        plan = out._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    join = next(i for i, line in enumerate(plan) if "SortMergeJoin" in line)
    rows = [line for line in plan[join + 1:] if line.lstrip().startswith(":")]
    assert "Window" in rows[0] and sum("Exchange" in line for line in rows) == 1
