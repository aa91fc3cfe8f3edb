from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from keyflow.llm.mixing import RANGES_PER_UNIT, mix_documents, mix_sizes, sampling_key
from tests.llm.texts import frame, odd_texts, prose


def targets(sizes: dict) -> dict:
    """Shares by weight 1, 2, 3 in name order; what exceeds three times a source's size is shared out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    out: dict = {}
    while len(out) < len(names):
        rest = [s for s in names if s not in out]
        share = (sum(sizes.values()) - sum(out.values())) / sum(weight[s] for s in rest)
        full = {s: 3.0 * sizes[s] for s in rest if share * weight[s] > 3 * sizes[s]}
        out |= full or {s: share * weight[s] for s in rest}
    return out


def test_budgets_are_met(spark):
    names = ["big"] * 300 + ["small"] * 20 + ["mid"] * 80 + [None] * 40 + ["tiny"]
    texts = [prose(k, 20 + k % 50) for k in range(len(names))]
    docs = frame(spark, texts + odd_texts(), names + ["odd"] * len(odd_texts()))
    rows = mix_sizes(docs).collect()
    source = dict(enumerate(names + ["odd"] * len(odd_texts()), 1))
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        s = source[r["doc_id"]]
        size[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    wanted = targets(size)
    for s in wanted:
        assert abs(target[s] - wanted[s]) < 1e-6 * max(1, wanted[s])
        assert abs(taken[s] - wanted[s]) <= (80 if s != "odd" else 20_000)
    assert sorted(rows) == sorted(mix_sizes(docs.repartition(7)).collect())
    copies = {r["doc_id"]: r["copies"] for r in mix_documents(docs).collect()}
    assert all(r["taken"] == r["size"] * copies.get(r["doc_id"], 0) for r in rows)


def test_empty_table_and_native_plan(spark):
    df = mix_sizes(frame(spark, ["x"]).limit(0))
    assert df.collect() == []
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_are_shared_out(spark):
    """A budget that ends among equal rows takes a part of them, however they are spread over partitions."""
    docs = spark.createDataFrame([(1, "a", prose(1, 10))] * 100 + [(2, "b", prose(2, 10))] * 100, "doc_id long, source string, text string")
    for parts in (1, 7, 100):
        rows = mix_sizes(docs.repartition(parts)).collect()
        for i in (1, 2):
            mine = [r for r in rows if r["doc_id"] == i]
            assert len(mine) == 100 and abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 50
        copies = [r["copies"] for r in mix_documents(docs.repartition(parts)).collect() if r["doc_id"] == 1]
        assert abs(10 * sum(copies) - 2000 / 3) <= 50


def test_no_range_of_keys_is_hot(spark):
    """Texts full of symbols, which have the least weight, spread over the ranges like any others."""
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('## $$ %% ', id) AS text")
    key = sampling_key(F.col("doc_id"), F.col("text"), F.lit(4), 17)
    most = docs.groupBy(F.floor(key * RANGES_PER_UNIT)).count().agg(F.max("count")).first()[0]
    assert most < 20_000 * 0.005
