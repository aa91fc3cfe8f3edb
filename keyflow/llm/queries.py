"""Named corpus jobs over a data folder's tables; each is ``fn(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (chat, decontaminate, html_text, importance, mixing, pii, quality, secret_scan, simhash, token_counts,
                         token_files, toxicity)
from keyflow.llm.common import read_table
from keyflow.session import new_work_dir

PIECES = "piece_bpe_32k.model"
BYTE_PAIRS = "byte_bpe_50k.json"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based quality counts and verdict of every document."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document; the vocabulary is taken from TOKENIZER_DIR unless a file is given."""
    scores = token_counts.piece_scores(model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), scores)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples it rests on."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontaminate.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, payment cards and phone numbers in every document."""
    return pii.find_personal_data(read_table(spark, data_dir, "documents"))


def chat_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as seen by each of its speakers, one row per message."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix at the sources' target weights takes."""
    return mixing.mix_sizes(read_table(spark, data_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble the benchmark's."""
    return importance.importance_sample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_token_ids(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents' token ids as packed files and list what they hold for each document.

    The tokenizer is taken from TOKENIZER_DIR unless a file is given.
    """
    folder = new_work_dir(spark, "token_ids")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIRS), folder)
    rows = token_files.read_token_files(spark, folder)
    return rows.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
