"""Small invented documents, with the odd rows every operator has to take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, m string, found string, id long"
WORDS = "alpha beta gamma delta the of and to omega sigma kappa tau rho pi nu mu".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(("", "", "", ",", ".\n")) for _ in range(n))


def frame(spark, texts: list[str | None], sources: list[str | None] | None = None):
    """Documents numbered from 1; the last three columns only clash with names that operators may use."""
    sources = sources or ["web"] * len(texts)
    rows = [(i + 1, t, "en", s, len(t or ""), "x", "y", None) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts() -> list[str | None]:
    return [None, "", "   \n\t ", "one", "Ünï çødé — 日本語 テキスト 😀 text", prose(1, 30), prose(1, 30), "word " * 40, prose(2, 20_000),
            "a\x0bb\x0cc\rd", "### $$$ %%% |||", "x" * 50_000]
