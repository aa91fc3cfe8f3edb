"""Finding credentials in texts: key patterns plus sliding-window entropy.

Patterns catch assignments, access keys and long hexadecimal strings.  Any other
token-like string is judged by the Shannon entropy of a window that slides over
it: the window's character counts are updated by one character in and one out,
so a string of any length costs one pass.  Strings that an allow-list explains
(words, paths, numbers, dates, identifiers) are not reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from keyflow.llm.common import LONG, STRING, struct_of
from keyflow.llm.spans import Span, apart_from, digest, mask, render

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS = 6, 20

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Character classes, narrowest first, with the entropy (bits per character) a window must reach.
CLASSES = ((re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.9), (re.compile(r"[A-Za-z0-9]+"), 3.6),
           (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7))
ALLOWED = (
    re.compile(r"[0-9_=+/-]+"),                                # numbers, dates, rules
    re.compile(r"[A-Za-z]?[a-z]*|[A-Z]+"),                     # a word in one case
    re.compile(r"[/_=+-]*(?:(?:[A-Za-z][a-z]*+|[A-Z]++|[0-9]{1,4})(?:[/_=+-]++|$))++"),  # paths and joined words
    re.compile(r"[a-z]*+(?:[A-Z][a-z]++)*+[0-9]{0,4}"),        # identifiers in camel case
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUIDs
)


def peak_entropy(s: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy (bits per character) of any ``window`` characters in a row.

    H = log2(w) - sum(n log2 n) / w over the window's character counts n; moving the
    window changes two of them.  A shorter string counts as one window of its length.
    """
    window = min(window, len(s))
    if not window:
        return 0.0
    n_log = [0.0] + [n * math.log2(n) for n in range(1, window + 2)]
    counts: dict[str, int] = {}
    total, least = 0.0, math.inf
    for i, c in enumerate(s):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += n_log[n + 1] - n_log[n]
        if i >= window:
            old = s[i - window]
            n = counts[old]
            counts[old] = n - 1
            total += n_log[n - 1] - n_log[n]
        if i >= window - 1:
            least = min(least, total)
    return math.log2(window) - least / window


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each key pattern that are long enough."""
    found = []
    if "=" in text or ":" in text:
        found += [Span("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [Span("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)
                  if m.end() - m.start() >= MIN_ACCESS]
    return found + [Span("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]


def entropy_spans(text: str) -> list[Span]:
    """Token-like strings whose peak entropy reaches their character class's limit and no allow-list entry explains."""
    found = []
    for m in CANDIDATE.finditer(text):
        s = m[0]
        if any(a.fullmatch(s) for a in ALLOWED):
            continue
        limit = next(bits for kind, bits in CLASSES if kind.fullmatch(s))
        if peak_entropy(s) >= limit:
            found.append(Span("entropy", m.start(), m.end(), m.start()))
    return found


def secret_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(pattern spans, further spans found by entropy alone)."""
    base = base_spans(text)
    return base, apart_from(entropy_spans(text), base)


@pandas_udf(struct_of(n_assign=LONG, n_access=LONG, n_hex=LONG, base_sha256=STRING, spans=STRING))
def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            base, more = secret_spans(text or "")
            n = [sum(s.kind == k for s in base) for k in KINDS[:3]]
            rows.append((*n, digest(base, KINDS), render(base + more, KINDS)))
        yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])


@pandas_udf(STRING)
def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([t if t is None else mask(t, sum(secret_spans(t), []), "[SECRET]") for t in batch], dtype=object)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every text, one row per input row; a null text counts as empty.

    ``spans`` lists ``kind:start:end`` in code points; ``base_sha256`` is the digest
    of the pattern spans alone.  Other columns of the input are ignored.
    """
    found = scan(F.col(text_column))
    return docs.select(id_column, found.alias("found")).select(id_column, "found.*")


def mask_secrets(text: Column) -> Column:
    """The text with every secret's value replaced by ``[SECRET]``; null stays null."""
    return masked(text)
