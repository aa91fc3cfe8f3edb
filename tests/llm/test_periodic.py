from __future__ import annotations

import random

import numpy as np
import pytest

from keyflow.llm.periodic import find_runs, periodic_runs, run_digests
from tests.llm.texts import frame, odd_texts


def by_definition(words: list[int], rounds: int = 4, min_words: int = 6) -> list[tuple[int, int, int]]:
    """Maximal stretches of each period, kept where no smaller period fits them."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // rounds + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                found.setdefault((start, i + q), q)
                start = None
    def smallest(s, e):
        return next(p for p in range(1, e - s + 1) if words[s:e - p] == words[s + p:e])
    return sorted(((s, e - s, q) for (s, e), q in found.items() if e - s >= max(min_words, rounds * q) and smallest(s, e) == q),
                  key=lambda r: (r[0], r[2]))


def test_runs_match_their_definition():
    r = random.Random(3)
    for _ in range(600):
        words: list[int] = []
        while len(words) < r.randint(0, 90):
            words += [r.randint(0, r.choice((1, 2, 5))) for _ in range(r.randint(1, 7))] * r.choice((1, 1, 3, 4, 5, 9))
        for rounds, least in ((4, 6), (3, 1), (5, 20)):
            assert periodic_runs(np.array(words, dtype=np.int64), rounds, least) == by_definition(words, rounds, least), words


def test_fewer_than_three_rounds_are_refused():
    with pytest.raises(ValueError):
        periodic_runs(np.zeros(9, dtype=np.int64), rounds=2)


def test_documents(spark):
    texts = [*odd_texts(), "so a b c a b c a b c a b c end", "x x x x x", "x  x\nx x x x", "a b " * 60_000]
    docs = frame(spark, texts)
    rows = {r["doc_id"]: r for r in find_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:-1], 1):
        words = (text or "").encode().split()
        numbers = {w: n for n, w in enumerate(dict.fromkeys(words))}
        runs = [tuple(run) for run in rows[i]["runs"]]
        assert runs == (by_definition([numbers[w] for w in words]) if len(words) < 1000 else runs)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert rows[i]["collapsed"] == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
    n = len(odd_texts())
    assert rows[n + 1]["collapsed"] == "so a b c end" and rows[n + 2]["runs"] == [] and rows[n + 3]["collapsed"] == "x"
    assert [tuple(run) for run in rows[n + 4]["runs"]] == [(0, 120_000, 2)] and rows[n + 4]["collapsed"] == "a b"

    flat = {r["doc_id"]: r for r in run_digests(find_runs(docs)).collect()}
    assert tuple(flat[n + 1])[1:6] == (1, 1, 12, 3, 4000)
    assert flat[1]["n_runs"] == 0 and flat[1]["start"] is flat[1]["exponent_milli"] is None and flat[1]["runs_sha256"]


def test_no_documents(spark):
    assert find_runs(frame(spark, ["a"]).limit(0)).collect() == []
