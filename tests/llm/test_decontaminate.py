from __future__ import annotations

import hashlib
import re

import pytest

from keyflow.llm.decontaminate import WindowIndex, with_contamination
from tests.llm.texts import frame, odd_texts, prose


def words(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text: str | None, items: list[tuple[str, str | None]]) -> tuple:
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item_words = words(item)
        for i in range(max(1, len(item_words) - 12) if item_words else 0):
            window = item_words[i:i + 13]
            for k in range(len(doc) - len(window) + 1):
                if doc[k:k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(name)
    names = ",".join(sorted(found))
    return len(doc), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(doc)


@pytest.mark.parametrize("block_words", [1_000_000, 40])
def test_matches_a_direct_search(spark, block_words):
    items = [("1", prose(50, 30)), ("2", prose(51, 13)), ("10", "Short Item"), ("11", None), ("12", "!!!"), ("13", prose(50, 30)), ("14", "the the the the")]
    passage = prose(50, 30)
    texts = [*[t for t in odd_texts() if len(t or "") < 40_000], passage.upper(), "start " + passage + " end", " ".join(passage.split()[3:17]), " ".join(passage.split()[3:15]),
             prose(60, 400) + " " + prose(51, 13) + " " + prose(61, 400), "a short item", "the the the the the the", passage + " x " + passage]
    bench = spark.createDataFrame([(int(k), t) for k, t in items], "item_id long, text string")
    docs = frame(spark, texts)
    out = with_contamination(docs, bench, "result", block_words=block_words)
    assert out.columns == [*docs.columns, "result"]
    rows = {r["doc_id"]: tuple(r["result"]) for r in out.collect()}
    assert rows == {i + 1: expected(t, items) for i, t in enumerate(texts)}


def test_empty_benchmark(spark):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [r["result"]["n_hit"] for r in with_contamination(frame(spark, ["a b"]), bench, "result").collect()] == [0]


def test_repeated_words_cost_one_look_up_each():
    """An item and a text of one word over and over: one place to compare, one stretch found."""
    index = WindowIndex([("a", [b"no"] * 500), ("b", [b"no", b"yes"] * 250)], {})
    assert sum(map(len, index.places.values())) <= 4
    stretches, items = index.hits([b"x", *[b"no"] * 200_000, b"x"])
    assert stretches == [(1, 200_001)] and items == {"a"}
