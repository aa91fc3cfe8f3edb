"""Character spans found in texts and their digests."""

from __future__ import annotations

import hashlib
from typing import NamedTuple


class Span(NamedTuple):
    """``kind`` at code points ``start`` to ``end`` (exclusive); the confidential part begins at ``value``."""

    kind: str
    start: int
    end: int
    value: int


def render(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end``, comma-joined, by start and then by the order of ``kinds``."""
    order = {k: i for i, k in enumerate(kinds)}
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (s.start, order[s.kind], s.end)))


def digest(spans: list[Span], kinds: tuple[str, ...]) -> str:
    return hashlib.sha256(render(spans, kinds).encode()).hexdigest()


def apart_from(found: list[Span], others: list[Span]) -> list[Span]:
    """The spans of ``found`` that share no character with any of ``others``."""
    taken = sorted((s.start, s.end) for s in others)
    out, i = [], 0
    for s in sorted(found, key=lambda s: s.start):
        while i < len(taken) and taken[i][1] <= s.start:
            i += 1
        if not any(a < s.end and b > s.start for a, b in taken[i:i + 8]):
            out.append(s)
    return out


def mask(text: str, spans: list[Span], token: str) -> str:
    """The text with the confidential part of every span replaced by ``token``; overlapping parts merge."""
    out, at = [], 0
    for a, b in sorted((s.value, s.end) for s in spans):
        if a >= at:
            out += [text[at:a], token]
        at = max(at, b)
    return "".join([*out, text[at:]])
