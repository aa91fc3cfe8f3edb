from __future__ import annotations

import math
import random
from functools import lru_cache

from keyflow.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.texts import frame, odd_texts

SCORES = {p: -math.log(k + 2) for k, p in enumerate(["▁", "a", "b", "ab", "ba", "▁a", "aab", "bab", "▁abba", "c", "ca", "cab"])}


def by_all_segmentations(counter: UnigramCounter, word: str) -> tuple[float, set[int]]:
    """(best score, token counts that reach it) over every way to cut the word."""
    @lru_cache(None)
    def best(i: int) -> list[tuple[float, int]]:
        if i == len(word):
            return [(0.0, 0)]
        size = len(word[i].encode())
        ways = [(s + size * counter.byte, n + size) for s, n in best(i + 1)]
        for j in range(i + 1, len(word) + 1):
            if word[i:j] in SCORES:
                ways += [(s + SCORES[word[i:j]], n + 1) for s, n in best(j)]
        return ways
    ways = best(0)
    top = max(s for s, _ in ways)
    return top, {n for s, n in ways if s > top - 1e-9}


def test_counts_match_every_segmentation():
    r = random.Random(1)
    counter = UnigramCounter(SCORES)
    words = ["▁" + "".join(r.choices("abcé", k=r.randint(0, 8))) for _ in range(300)]
    for word, n in counter.count(words).items():
        assert n in by_all_segmentations(counter, word)[1], word


def test_documents(spark):
    texts = odd_texts()
    rows = {r["doc_id"]: r for r in count_tokens(frame(spark, texts), SCORES).collect()}
    assert len(rows) == len(texts)
    assert rows[1]["n_tokens"] == rows[2]["n_tokens"] == rows[3]["n_tokens"] == 0
    assert rows[6]["n_tokens"] == rows[7]["n_tokens"] > rows[6]["n_words"]
    assert rows[12]["n_tokens"] == 50_001
