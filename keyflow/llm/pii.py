"""Personal data in texts: exact patterns, extended by a character tagger.

The patterns find the regular forms of e-mail addresses, IP addresses, payment
cards and phone numbers.  A bidirectional LSTM with CRF transitions, trained here
on invented labelled strings, adds the irregular ones (addresses that are spaced
out or spelled with "at" and "dot", numbers without a country code).  Overlapping
windows slide over the whole text; those without a digit, an at sign or a spelled
one can hold no span that counts and are passed over.  The windows' spans are then
reconciled: a span cut by a window's edge gives way to the neighbouring window that
holds it entire, and of crossing spans the longest stays.
"""

from __future__ import annotations

import random
import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from keyflow.llm.common import LONG, STRING, struct_of
from keyflow.llm.spans import Span, apart_from, digest, render
from keyflow.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
ANY_SIGN = re.compile(r"[0-9@]")

# An e-mail address has an at sign or a spelled one, and then every window that holds the address has a SIGN.
AT = re.compile(r"@|[\[({<]\s*at\s*[\])}>]|\bat\b.*\bdot\b", re.IGNORECASE | re.DOTALL)
SIGN = re.compile(r"[0-9@]+|[\[({<]\s*at\s*[\])}>]|\bdot\b", re.IGNORECASE)

PRACTICE = 96  # characters of a practice window
WINDOW, STRIDE = 192, 96  # of the windows read; each span of up to 94 characters lies inside one
SAMPLES, STEPS = 3000, 600
# With every letter, as the tagger learns nothing of those it never sees.
SYLLABLES = ("ka", "the", "ro", "en", "st", "mi", "é", "und", "la", "or", "wi", "ju", "ver", "by", "ex", "qu", "pho", "ge", "fi", "za", "to", "is", "ut", "cha")


def luhn(digits: str) -> bool:
    """The payment-card checksum."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Matches of ``[A-Za-z0-9._%+-]+@domain``, found from their at signs so that long words cost one pass."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            yield Span("email", start, m.end(), start)
        free = m.end() if m else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass the kind's check."""
    if not ANY_SIGN.search(text):
        return list(_emails(text)) if "@" in text else []
    found = list(_emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append(Span("ip", m.start(), m.end(), m.start()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(Span("card", m.start(), m.end(), m.start()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(Span("phone", m.start(), m.end(), m.start()))
    return found


# Symbols: 1-26 letters, 27 any other letter, 28 digits, 29 white space, then ASCII signs; 0 lies outside the text.
_SIGNS = "@.+-_()[]/:,;#%&=\"'!?*$<>|"
_SYMBOLS = np.full(128, 30 + len(_SIGNS), dtype=np.int64)
for _i, _c in enumerate(_SIGNS):
    _SYMBOLS[ord(_c)] = 30 + _i
_SYMBOLS[48:58] = 28
_SYMBOLS[65:91] = _SYMBOLS[97:123] = np.arange(1, 27)
_SYMBOLS[[9, 10, 11, 12, 13, 32]] = 29
N_SYMBOLS = 31 + len(_SIGNS)


def symbols_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.where(codes < 128, _SYMBOLS[np.minimum(codes, 127)], 27)


def practice_text(r: random.Random) -> tuple[str, list[Span]]:
    """An invented stretch of text with labelled personal data, or with numbers that are none."""
    digits = lambda n: "".join(r.choices("0123456789", k=n))
    word = lambda: "".join(r.choices(SYLLABLES, k=r.randint(1, 4)))
    sep = r.choice((" ", "-", ".", "/"))

    def email() -> str:
        a, b, c = word(), word(), r.choice(("com", "org", "net", "de", "example", "co.uk"))
        if r.random() < 0.3:
            a = r.choice(".-_").join(word() for _ in range(r.randint(2, 5)))
        if r.random() < 0.3:
            left, right = r.choice(("[]", "()", "{}", "<>", ("", ""), ("", ""), ("", "")))
            gap = r.choice((" ", " ", "")) if left else " "
            dot = r.choice((f"{gap}{left}dot{right}{gap}", f"{gap}{left}dot{right}{gap}", "." if left else " dot "))
            return f"{a}{gap}{left}at{right}{gap}{b}{dot}{c}"
        at = r.choice(("@", "@", " @ ", "@ ", " @"))
        return f"{a}{r.choice(('', '.' + word(), digits(2), '.' + digits(2)))}{at}{b}{r.choice(('.', '.', ' . ' if ' ' in at else '.'))}{c}"

    def card() -> str:
        number = digits(15)
        number += next(d for d in "0123456789" if luhn(number + d))
        return r.choice(("", " ", "-", ".")).join(number[i:i + 4] for i in range(0, 16, 4))

    makers = {
        "email": email,
        "ip": lambda: ".".join(str(r.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: r.choice((f"+{digits(2)} {digits(3)}{sep}{digits(7)}", f"({digits(3)}) {digits(3)}-{digits(4)}", f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}",
                                   f"0{digits(3)}{sep}{digits(3)}{sep}{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"+{digits(11)}")),
    }
    plain = (lambda: digits(r.randint(1, 6)), lambda: f"{digits(1)}.{digits(1)}", lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}",
             lambda: f"{digits(2)}.{digits(2)}.20{digits(2)}", lambda: f"{digits(2)}:{digits(2)}", lambda: f"{digits(1)},{digits(3)}.{digits(2)}",
             lambda: "".join(r.choices("0123456789abcdef", k=r.randint(16, 40))), lambda: "".join(r.choices("ABCDEFGHKLMNPQ0123456789", k=r.randint(8, 24))),
             lambda: f"{word()}{digits(r.randint(1, 4))}", lambda: f"20{digits(2)}-20{digits(2)}", lambda: f"{digits(1)}.{digits(1)}.{digits(2)}", lambda: f"@{word()}",
             lambda: f"{word()} at {word()}", lambda: f"(at {word()}) {word()} dot {word()}")
    text, spans = "", []
    while len(text) < 2 * PRACTICE:
        kind = r.choice((*KINDS, None, None, None, None))
        if kind:
            piece = makers[kind]()
            spans.append(Span(kind, len(text), len(text) + len(piece), len(text)))
            text += piece
        else:
            text += r.choice(plain)()
        text += r.choice((" ", ". ", ", ", "\n", " ")) + " ".join(word() for _ in range(r.randint(1, 9))) + r.choice((" ", ": ", " "))
    return text, spans


def tags_of(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside; 2k + 1 at the start and 2k + 2 inside a span of the k-th kind."""
    tags = np.zeros(length, dtype=np.int64)
    for s in spans:
        k = KINDS.index(s.kind)
        tags[s.start:s.end] = 2 * k + 2
        tags[s.start] = 2 * k + 1
    return tags


@lru_cache(maxsize=1)
def train(samples: int = SAMPLES, steps: int = STEPS) -> Tagger:
    r = random.Random(11)
    xs, ys = [], []
    for _ in range(samples):
        text, spans = practice_text(r)
        a = r.randint(0, len(text) - PRACTICE)
        xs.append(symbols_of(text)[a:a + PRACTICE])
        ys.append(tags_of(len(text), spans)[a:a + PRACTICE])
    return Tagger(N_SYMBOLS, 2 * len(KINDS) + 1).fit(np.stack(xs), np.stack(ys), steps)


def _windows(text: str) -> list[int]:
    """Starts of the windows, one every ``STRIDE`` characters, that hold a sign or a part of one."""
    starts: list[int] = []
    after = 0
    for m in SIGN.finditer(text):
        first = max(after, (m.start() - WINDOW) // STRIDE + 1)
        starts += range(first * STRIDE, m.end(), STRIDE)
        after = max(after, (m.end() - 1) // STRIDE + 1)
    return starts


def _spans_in(tags: np.ndarray, start: int, length: int) -> Iterator[Span]:
    """Spans of one window that its edges do not cut."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    i = 0
    while i < len(edges):
        a = int(edges[i])
        if a < len(tags) and tags[a] % 2 == 1:
            inside = tags[a] + 1
            end = a + 1
            while end < len(tags) and tags[end] == inside:
                end += 1
            if (a > 0 or start == 0) and (end < len(tags) or start + end >= length):
                yield Span(KINDS[(int(tags[a]) - 1) // 2], start + a, min(start + end, length), start + a)
        i += 1


def card_spans(text: str, span: Span) -> Iterator[Span]:
    """The valid card numbers in a stretch of digit groups, from the left and as long as possible."""
    groups = list(DIGITS.finditer(text, span.start, span.end))
    i = 0
    while i < len(groups):
        digits, end = "", 0
        for j in range(i, len(groups)):
            digits += groups[j][0]
            if len(digits) > 19:
                break
            if len(digits) >= 12 and luhn(digits):
                end = j + 1
        if end:
            yield Span("card", groups[i].start(), groups[end - 1].end(), groups[i].start())
        i = max(end, i + 1)


MIN_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 7}


def reconciled(text: str, spans: list[Span]) -> list[Span]:
    """The likely ones of a text's tagged spans, by place; of crossing spans the longest stays."""
    kept: list[Span] = []
    likely = {c for s in spans for c in (card_spans(text, s) if s.kind == "card" else (s,))}
    for s in sorted(likely, key=lambda s: (s.start - s.end, s.start, s.kind)):
        part = text[s.start:s.end]
        if sum(c.isdigit() for c in part) >= MIN_DIGITS[s.kind] and (s.kind != "email" or AT.search(part)):
            i = bisect(kept, s.start, key=lambda k: k.start)
            if (i == 0 or kept[i - 1].end <= s.start) and (i == len(kept) or kept[i].start >= s.end):
                kept.insert(i, s)
    return kept


def tagged_spans(texts: list[str], model: Tagger) -> list[list[Span]]:
    """The tagger's spans of every text, reconciled over its windows."""
    places = [(k, a) for k, t in enumerate(texts) for a in _windows(t)]
    found: list[list[Span]] = [[] for _ in texts]
    for i in range(0, len(places), 1024):
        part = places[i:i + 1024]
        grid = np.zeros((len(part), WINDOW), dtype=np.int64)
        for row, (k, a) in zip(grid, part, strict=True):
            own = symbols_of(texts[k][a:a + WINDOW])
            row[:len(own)] = own
        for (k, a), tags in zip(part, model.tag(grid), strict=True):
            found[k] += _spans_in(tags, a, len(texts[k]))
    return [reconciled(text, spans) for text, spans in zip(texts, found, strict=True)]


def personal_spans(texts: list[str], model: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """(pattern spans, further spans found by the tagger alone) of every text."""
    base = [base_spans(t) for t in texts]
    return [(b, apart_from(more, b)) for b, more in zip(base, tagged_spans(texts, model), strict=True)]


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every text, one row per input row; a null text counts as empty.

    ``spans`` lists ``kind:start:end`` in code points; ``base_sha256`` is the digest
    of the pattern spans alone.  Other columns of the input are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(train())

    @pandas_udf(struct_of(n_email=LONG, n_ip=LONG, n_card=LONG, n_phone=LONG, base_sha256=STRING, spans=STRING))
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*[sum(s.kind == k for s in base) for k in KINDS], digest(base, KINDS), render(base + more, KINDS))
                    for base, more in personal_spans([t or "" for t in batch], model.value)]
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select(id_column, scan(F.col(text_column)).alias("found")).select(id_column, "found.*")

