from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from keyflow.llm.crc_ngrams import ngram_crcs, shifted
from keyflow.llm.importance import importance_sample
from tests.llm.texts import frame, odd_texts, prose


def test_shift_appends_zero_bytes():
    r = random.Random(4)
    texts = [r.randbytes(r.randint(0, 9)) for _ in range(60)]
    lengths = [r.choice((0, 1, 7, 255, 256, 300, 65_536, 70_001)) for _ in texts]
    got = shifted(np.array([zlib.crc32(t) for t in texts], dtype=np.uint32), np.array(lengths))
    zeros = [zlib.crc32(bytes(n)) for n in lengths]
    assert [int(g) ^ z for g, z in zip(got, zeros)] == [zlib.crc32(t + bytes(n)) for t, n in zip(texts, lengths)]


def test_ngram_checksums():
    texts = [[], [b"a"], "the Ünï 日本 the x y".encode().split(), [b"w" * 70_000, b"b", b"c"], []]
    got = Counter((int(t), int(c)) for ts, cs in ngram_crcs(texts, 3) for t, c in zip(ts, cs))
    want = Counter((t, zlib.crc32(b" ".join(ws[i:i + n]))) for t, ws in enumerate(texts) for n in (1, 2, 3) for i in range(len(ws) - n + 1))
    assert got == want


def features(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(g.encode()) % 10_000 for g in [*words, *map(" ".join, zip(words, words[1:]))]]


def by_definition(docs: dict[int, str | None], target: list[str | None]) -> dict[int, tuple]:
    s, t = Counter(f for d in docs.values() for f in features(d)), Counter(f for d in target for f in features(d))
    gain = {f: math.floor(1000 * math.log((t[f] + 1) * (s.total() + 10_000) / ((s[f] + 1) * (t.total() + 10_000)))) for f in s}
    rows, order = {}, []
    for i, d in docs.items():
        fs = features(d)
        weight = sum(gain[f] for f in fs) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows[i] = (len(fs), weight, score)
        if len(fs) >= 39:  # 20 words and 19 pairs
            order.append((-score, i))
    rank = {i: r for r, (_, i) in enumerate(sorted(order)[:25 * len(order) // 100], 1)}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


def test_draw_matches_its_definition(spark):
    texts = [*odd_texts(), *[prose(k, 5 + k % 60) for k in range(300)]]
    target = [None, "", "alpha beta gamma", "Omega, sigma! alpha BETA", "1 2 3"]
    rows = importance_sample(frame(spark, texts), frame(spark, target)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == by_definition(dict(enumerate(texts, 1)), target)
    assert len(rows) == len(texts)


def test_repeated_unnamed_and_no_rows(spark):
    docs = frame(spark, [prose(1, 30), prose(2, 30)])
    again = docs.union(docs).union(docs.selectExpr("cast(null as long)", "text", "lang", "source", "n_chars", "m", "found", "id"))
    rows = importance_sample(again, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4, 5, 6]
    assert importance_sample(docs.limit(0), docs).collect() == []
