from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from keyflow.llm.id_file import BLOCK, IdFile, IdFileWriter
from keyflow.llm.token_files import PieceEncoder, read_rows, read_token_files, write_token_files
from tests.llm.texts import frame, odd_texts, prose

LOCAL = fs.LocalFileSystem()


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_numbers_come_back(tmp_path):
    r = np.random.default_rng(1)
    for n, top in ((0, 9), (1, 9), (BLOCK, 1), (BLOCK + 1, 50_000), (300 * BLOCK + 7, 1 << 32), (5000, 300)):
        numbers = r.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
        numbers[r.random(n) < 0.05] = 2 ** 32 - 1  # outliers
        writer = IdFileWriter(LOCAL, f"{tmp_path}/{n}.ids")
        for part in np.array_split(numbers, 7):
            writer.append(part)
        writer.close()
        file = IdFile(LOCAL, f"{tmp_path}/{n}.ids")
        assert file.size == n and (file.read(0, n) == numbers).all()
        for _ in range(20):
            a, b = sorted(r.integers(0, n + 1, 2).tolist())
            assert (file.read(a, b) == numbers[a:b]).all()


def test_outliers_leave_a_block_narrow(tmp_path):
    sizes = []
    for outliers in (0, 50):
        numbers = np.arange(BLOCK) % 16
        numbers[:outliers] = 40_000
        writer = IdFileWriter(LOCAL, f"{tmp_path}/{outliers}.ids")
        writer.append(numbers)
        writer.close()
        sizes.append(os.path.getsize(f"{tmp_path}/{outliers}.ids"))
    assert sizes[0] < BLOCK // 2 + 50 and sizes[1] == sizes[0] + 50 * 4


def test_unfinished_file_is_refused(tmp_path):
    (tmp_path / "cut.ids").write_bytes(bytes(100))
    with pytest.raises(ValueError):
        IdFile(LOCAL, f"{tmp_path}/cut.ids")


def test_pieces_encode_like_the_whole_text(tokenizer_file):
    r = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "\r\n", " ", "　", " ", "\x85", "\x1c", "​", "it's", "don't", "'ll", "'", "a1b2", "Ünï", "日本語",
             "😀", "...", "<|endoftext|>", "x" * 200, "é", "é", "٣٤", "word", "\0", "﻿"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 30))) for _ in range(3000)]
    whole = Tokenizer.from_file(tokenizer_file)
    whole.encode_special_tokens = True
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = PieceEncoder(f.read())
    for a in range(0, 3000, 1000):
        ids, sizes = encoder.encode(pa.array(texts[a:a + 1000]), 0)
        wanted = whole.encode_batch(texts[a:a + 1000], add_special_tokens=False)
        for text, got, want in zip(texts[a:a + 1000], np.split(ids, np.cumsum(sizes)), wanted):
            assert got.tolist() == [*want.ids, 0], text


def test_words_are_encoded_alike_whatever_was_seen_before(tokenizer_file, monkeypatch):
    monkeypatch.setattr("keyflow.llm.token_files._KEPT", 100)
    r = random.Random(3)
    parts = [" ", "\n", "\n\n", "Ab", "ab", "12", "é", "ж", "中", ",", ".)", "'s", "_", "-", "|", "\u00a0", "\u3000", "\u2003", "x" * 70]
    whole = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = PieceEncoder(f.read())
    for _ in range(40):
        texts = [None, "", *("".join(r.choices(parts, k=r.randint(0, 25))) for _ in range(50)), ""]
        ids, sizes = encoder.encode(pa.array(["left out", *texts])[1:], 0)
        wanted = [[*e.ids, 0] for e in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == wanted


def test_read_ids_leave_memory(tmp_path):
    numbers = np.arange(1_000_000, dtype=np.uint32)
    writer = IdFileWriter(LOCAL, f"{tmp_path}/a.ids")
    writer.append(numbers)
    writer.close()
    first = np.arange(0, len(numbers), 1000)
    rows = pa.record_batch([pa.array(first), pa.array(["a.ids"] * 1000), pa.array(first), pa.array([1000] * 1000), pa.array(first)],
                           names=["id", "file", "first", "n_tokens", "start"])
    tracemalloc.start()
    try:
        read = sum(batch["ids"].nbytes for batch in read_rows(str(tmp_path), [rows]))
        left = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert read >= numbers.nbytes and left < numbers.nbytes / 10


def test_documents_round_trip(spark, tmp_path, tokenizer_file):
    texts = [*odd_texts(), *[prose(k, 50) for k in range(200)]]
    docs = frame(spark, texts)
    docs = docs.union(docs.where("doc_id = 5")).union(docs.where("doc_id = 6").selectExpr("cast(null as long)", *docs.columns[1:]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several tasks write, small as the table is
    try:
        write_token_files(docs, tokenizer_file, f"{tmp_path}/ids", ids_per_file=5000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = sorted(read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r["start"])
    order = [r["id"] for r in rows]
    assert order == [*sorted([*range(1, len(texts) + 1), 5]), None]
    whole, start = Tokenizer.from_file(tokenizer_file), 0
    for row in rows:
        want = [*whole.encode(texts[(row["id"] or 6) - 1] or "", add_special_tokens=False).ids, 0]
        assert (row["start"], row["n_tokens"]) == (start, len(want)) and np.frombuffer(row["ids"], "<u4").tolist() == want
        start += len(want)
    assert len(list((tmp_path / "ids").glob("*.ids"))) > 3


def test_no_documents(spark, tmp_path, tokenizer_file):
    write_token_files(frame(spark, ["a"]).limit(0), tokenizer_file, f"{tmp_path}/ids")
    assert read_token_files(spark, f"{tmp_path}/ids").collect() == []
