from __future__ import annotations

import re
from collections import Counter

from keyflow.llm.quality import quality_verdicts
from tests.llm.texts import frame, odd_texts, prose


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    n = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if n[w] > 1 for k in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_counts_match_a_direct_walk(spark):
    texts = [*odd_texts(), *[prose(k, 60) for k in range(20)], "a b c d e f a b c d e g", "same line here\n" * 5]
    rows = {r["doc_id"]: r for r in quality_verdicts(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        r = rows[i + 1]
        assert tuple(r[1:7]) == expected(t), (t or "")[:50]
        assert not (r["base_failed"] and r["kept"])


def test_rules_reject_symbols_and_keep_prose(spark):
    texts = [prose(3, 100), " ".join(w + "$$$" for w in prose(3, 100).split()), "zzz " + " ".join(f"w{i}" for i in range(80))]
    kept = {r["doc_id"]: r["kept"] for r in quality_verdicts(frame(spark, texts)).collect()}
    assert kept == {1: True, 2: False, 3: False}


def test_empty_table(spark):
    assert quality_verdicts(frame(spark, ["x"]).limit(0)).collect() == []


def test_runs_without_python(spark):
    assert "Python" not in quality_verdicts(frame(spark, ["x"]))._jdf.queryExecution().executedPlan().toString()
