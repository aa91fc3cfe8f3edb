from __future__ import annotations

import re

import pytest
import xxhash

from keyflow.llm import simhash
from keyflow.llm.components import components
from tests.llm.texts import frame, odd_texts, prose


def fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] if len(w) >= 3 else [" ".join(w)] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int]) -> dict[int, int]:
    root = {f: f for f in prints.values()}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x
    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    return {i: min(j for j, g in prints.items() if find(g) == find(f)) for i, f in prints.items()}


@pytest.mark.parametrize("crowd", [48, 1])
def test_matches_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    long = prose(7, 900)
    texts = [*odd_texts(), *[long.replace("omega", f"o{k}", 1) for k in range(12)], long, long, *[prose(k, 40) for k in range(30)]]
    prints = {i + 1: fingerprint(t) for i, t in enumerate(texts)}
    wanted = groups(prints)
    rows = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert rows == {i: (f"{f:016x}", wanted[i]) for i, f in prints.items()}
    assert len(set(wanted.values())) < len(wanted)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 101), (7, 3), (5, 5)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert roots == {**{k: 1 for k in range(1, 61)}, 100: 100, 101: 100}
    assert components(links.limit(0)).collect() == []
