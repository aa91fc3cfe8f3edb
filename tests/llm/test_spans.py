"""Secrets and personal data.  All credentials, numbers and addresses here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

from keyflow.llm import pii, secret_scan
from keyflow.llm.spans import Span, apart_from, mask, render
from tests.llm.texts import frame, odd_texts

KEY = "q7Rz0pLx9Tn4VbW2mKc8"


def test_entropy_of_the_sliding_window():
    r = random.Random(3)
    for _ in range(200):
        s = "".join(r.choices("abcd0123", k=r.randint(1, 60)))
        w = min(20, len(s))
        h = [-sum(n / w * math.log2(n / w) for n in Counter(s[i:i + w]).values()) for i in range(len(s) - w + 1)]
        assert math.isclose(secret_scan.peak_entropy(s), max(h), abs_tol=1e-9)


def test_secret_patterns():
    text = f'é Password = "hunter22!" api_key:{KEY} token=ab {"0a1b2c3d" * 4} AKIA{"A1" * 8} AKIA123'
    kinds = [(s.kind, text[s.value:s.end]) for s in secret_scan.base_spans(text)]
    assert kinds == [("assign", "hunter22"), ("assign", KEY), ("access", "AKIA" + "A1" * 8), ("hex", "0a1b2c3d" * 4)]


def test_entropy_finds_keys_and_leaves_words():
    found = lambda t: [t[s.start:s.end] for s in secret_scan.secret_spans(t)[1]]
    assert found(f"use {KEY}Zq5 now") == [KEY + "Zq5"]
    for plain in ("/usr/share/doc/readme/index", "internationalisation_of_things", "123456789012345678901234567890", "MyVeryLongCamelCaseClassName12",
                  "123e4567-e89b-12d3-a456-426614174000", "=" * 40, "donaudampfschifffahrtsgesellschaft"):
        assert found(f"see {plain} there") == [], plain


def test_masked_secrets_are_gone(spark):
    texts = [f"password={KEY} and {KEY}", None, "clean text", *odd_texts()]
    docs = frame(spark, texts)
    out = {r["doc_id"]: r["t"] for r in docs.select("doc_id", secret_scan.mask_secrets(docs["text"]).alias("t")).collect()}
    assert out[1] == "password=[SECRET] and [SECRET]"
    assert [out[i + 2] for i in range(len(texts) - 1)] == texts[1:]
    assert len(secret_scan.find_secrets(docs).collect()) == len(texts)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def by_pattern(text: str) -> list[tuple]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            ok = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                  "card": 12 <= len(digits) <= 19 and pii.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if ok:
                out.append((kind, m.start(), m.end()))
    return sorted(out)


def test_personal_data_patterns():
    r = random.Random(4)
    texts = ["a@b.c_d@e.f", "x@@y.com", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", *["".join(r.choices("a1.@+- 2%_(", k=50)) for _ in range(3000)]]
    for t in texts:
        assert sorted(s[:3] for s in pii.base_spans(t)) == by_pattern(t), t
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_tagger_on_held_out_text():
    r = random.Random(5)
    samples = [pii.practice_text(r) for _ in range(150)]
    found = pii.tagged_spans([t for t, _ in samples], pii.train())
    right = sum(len({s[:3] for s in a} & {s[:3] for s in b}) for (_, a), b in zip(samples, found, strict=True))
    assert right > 0.95 * sum(map(len, found)) and right > 0.75 * sum(len(a) for _, a in samples)


def test_tagger_finds_addresses_wherever_they_lie():
    addresses = ["long.first-name.long-surname @ example.org", "jane [at] example [dot] org", "karo(at)sten(dot)com", "mila at rosten dot net"]
    texts = [f"{'the river rises and ' * k}{'x' * (k % 7)} write to {a} for the rest of it" for a in addresses for k in range(12)]
    found = pii.tagged_spans(texts, pii.train())
    whole = [any(t[s.start:s.end] == addresses[i // 12] for s in spans) for i, (t, spans) in enumerate(zip(texts, found, strict=True))]
    assert sum(whole) >= 0.9 * len(texts)
    assert pii.tagged_spans(["we meet at the river (at noon) and look at it"] * 2, pii.train()) == [[], []]


def test_tagged_cards_are_valid():
    """Of digit groups that look like cards, only valid numbers count, each by itself."""
    good, bad = "4111 1111 1111 1111 5500 0000 0000 0004", "4111.1111.1111.1112"
    cut = lambda t: [t[s.start:s.end] for s in pii.card_spans(t, Span("card", 0, len(t), 0))]
    assert cut(good) == ["4111 1111 1111 1111", "5500 0000 0000 0004"] and cut(bad) == [] and cut(bad[:-1] + "1") == ["4111.1111.1111.1111"]
    texts = [f"paid with {t} on the river " * 3 for t in (good, bad)]
    for text, spans in zip(texts, pii.tagged_spans(texts, pii.train()), strict=True):
        assert all(pii.luhn(re.sub("[^0-9]", "", text[s.start:s.end])) for s in spans if s.kind == "card")


def test_long_phone_lists_take_linear_time():
    line, seconds = "call (555) 010-9999 now\n", []
    for n in (20_000, 40_000):
        spans = [Span("phone", len(line) * i + a, len(line) * i + 19, len(line) * i + a) for i in range(n) for a in (5, 6)]
        start = time.process_time()
        assert len(pii.reconciled(line * n, spans)) == n
        seconds.append(time.process_time() - start)
    assert seconds[1] < 3 * seconds[0]


def test_personal_data_of_documents(spark):
    texts = ["write to jo.doe@mail.example.com or +1 (555) 010-9999", "no numbers here", *odd_texts()]
    rows = {r["doc_id"]: r for r in pii.find_personal_data(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[1]["spans"] == "email:9:32,phone:36:53" and rows[2]["spans"] == ""


def test_span_helpers():
    a, b = Span("x", 2, 5, 3), Span("y", 4, 8, 4)
    assert apart_from([b], [a]) == [] and apart_from([Span("y", 5, 8, 5)], [a]) != []
    assert mask("0123456789", [a, b], "_") == "012_89"
    assert render([b, a], ("x", "y")) == "x:2:5,y:4:8"
