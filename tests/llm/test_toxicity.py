from __future__ import annotations

import random
import zlib

from keyflow.llm.toxicity import BlockMaxIndex, Example, score_toxicity, train
from tests.llm.texts import frame, odd_texts, prose


def test_index_finds_the_exact_nearest_examples():
    r = random.Random(2)

    def vector() -> dict[int, float]:
        v = {t: r.random() for t in sorted(r.sample(range(30), r.randint(1, 5)))}
        norm = sum(w * w for w in v.values()) ** 0.5
        return {t: w / norm for t, w in v.items()}

    examples = [Example(i, i % 2, vector()) for i in range(500)]
    index = BlockMaxIndex(examples, 30, block=16)
    for _ in range(100):
        q = vector()
        every = sorted((-sum(w * e.vector.get(t, 0) for t, w in q.items()) for e in examples))
        got = index.nearest(q, 7)
        assert [round(s, 9) for s, _ in got] == [round(-s, 9) for s in every[:7] if s < 0]


def test_held_out_accuracy(spark):
    # Invented texts; "blorf" and "snarg" stand for abusive words.
    texts = [prose(k, 60) + (f" you {('blorf', 'snarg')[k % 2]}! " + prose(k + 900, 9) + " blorf" if k % 4 == 0 else "") for k in range(240)]
    labels = spark.createDataFrame([(k + 1, 1, int(k % 4 == 0)) for k in range(240)] + [(999, 0, None)], "doc_id long, quality int, toxic int")
    docs = frame(spark, texts + odd_texts())
    rows = {r["doc_id"]: r for r in score_toxicity(docs, labels).collect()}
    assert len(rows) == 240 + len(odd_texts())
    held = [k for k in range(240) if zlib.crc32(str(k + 1).encode()) % 4 == 2]
    assert held and all(rows[k + 1]["held_out"] for k in held)
    assert all(rows[k + 1]["predicted"] == int(k % 4 == 0) for k in held)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in rows.values())
    learnt = {i for r in rows.values() for i in r["evidence"]}
    assert learnt and not learnt & {k + 1 for k in held}


def test_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in score_toxicity(frame(spark, ["a b", None]), labels).collect()} == {0.0}


def test_a_repeated_document_is_learnt_from_once(spark):
    # Invented texts; "blorf" stands for an abusive word.
    texts = [prose(k, 30) + " blorf" * (k % 2) for k in range(40)]
    labels = spark.createDataFrame([(k + 1, k % 2) for k in range(40)], "doc_id long, toxic int")
    docs = frame(spark, texts)
    more = docs.union(docs.where("doc_id = 1").crossJoin(spark.range(50).toDF("copy")).select(docs.columns))
    once, repeated = train(docs, labels), train(more, labels)
    assert repeated.vocabulary.idf == once.vocabulary.idf
