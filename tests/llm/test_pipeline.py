from __future__ import annotations

import corpus_pipeline
from keyflow.session import new_work_dir
from tests.llm.texts import frame, odd_texts, prose

# Made up for the test.
SECRET = "q7Rz0pLx9Tn4VbW2mKc8"


def test_stages_keep_clean_documents(spark):
    abusive = [prose(k, 50) + " blorf snarg blorf" for k in range(40)]
    clean = [prose(1000 + k, 80) for k in range(60)]
    copies = [prose(1000, 80)] * 3
    passage = prose(500, 40)
    texts = abusive + clean + copies + [passage, f"password={SECRET} " + prose(2000, 60)] + odd_texts()
    folder = new_work_dir(spark, "test")
    docs = frame(spark, texts)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k + 1, int(k < 40)) for k in range(100)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.schema == before.schema
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not kept["toxicity"].keys() & set(range(1, 41)) and kept["toxicity"].keys() >= set(range(41, 106))
    assert 41 in kept["near_duplicates"] and not kept["near_duplicates"].keys() & {101, 102, 103}
    assert kept["near_duplicates"].keys() - kept["decontamination"].keys() == {104}
    assert kept["secrets"][105].startswith("password=[SECRET] ")
    assert kept["secrets"].keys() == kept["decontamination"].keys()
    mixed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in mixed.collect()} <= kept["secrets"].keys()


def test_one_document_stays_of_each_group_whatever_the_ids(spark):
    a, b, c, d = (prose(k, 80) for k in (1, 2, 3, 4))
    rows = [(7, a), (7, a), (7, a), (None, b), (None, b), (5, c), (6, c), (6, d), (None, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted([(a, 7), (b, None), (c, 5), (d, 6)])
