"""Cleaning and mixing a text corpus: toxic texts, near copies and benchmark passages out, secrets masked, sources mixed.

Each stage takes (spark, docs, data folder) and returns a DataFrame; ``run`` writes
every stage's result as Parquet and reads it back as the next one's input, so a
stage is computed once and a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import decontaminate, mixing, secret_scan, simhash, toxicity
from keyflow.llm.common import free_name, read_table
from keyflow.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    score = toxicity.toxicity(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))
    found = free_name(docs, "toxicity")
    return docs.withColumn(found, score(F.col("text"))).where(F.col(found)["score"] < toxicity.THRESHOLD).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; ids may be missing or repeat.

    Every row gets a number, written down so that it stays the same, and groups are told apart by it.
    """
    row, key = free_name(docs, "row"), free_name(docs, "key")
    path = f"{new_work_dir(spark, 'numbered')}/documents"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    groups = simhash.near_duplicates(numbered.select(order.alias(key), "text"), key)
    copies = groups.where(F.col(key) != F.col("component_id")).select(F.col(key)["row"].alias(row))
    return numbered.join(copies, row, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't largely repeat benchmark passages."""
    found = free_name(docs, "contamination")
    marked = decontaminate.with_contamination(docs, read_table(spark, data_dir, "benchmark"), found)
    return marked.where(~F.col(found)["contaminated"]).drop(found)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, credentials in their texts replaced and ``n_chars`` counted anew where they were."""
    masked = free_name(docs, "masked")
    changed = ~F.col(masked).eqNullSafe(F.col("text"))
    out = docs.withColumn(masked, secret_scan.mask_secrets(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length(masked)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.withColumn("text", F.col(masked)).drop(masked)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the final mix, with the number of copies of each."""
    return mixing.mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
