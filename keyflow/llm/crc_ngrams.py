"""CRC-32 of every word n-gram of a text, from one scan.

A text's words, joined by single blanks, are read once, and the running CRC at every
word's start and end is kept.  For bytes A followed by B,

    crc(AB) = shift(crc(A), len(B)) ^ crc(B)

where ``shift`` appends zero bytes: a linear map over GF(2).  So the CRC of any n-gram
follows from the two running values around it, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain
from zlib import crc32

import numpy as np

POLYNOMIAL = 0xEDB88320  # CRC-32, bits reversed


def _mapped(crcs: np.ndarray, table: np.ndarray, first: np.ndarray | int = 0) -> np.ndarray:
    """Apply linear maps, stored as the images of all byte values at each of four places, to CRCs."""
    out = table[first + (crcs & 255)]
    for place in range(1, 4):
        out = out ^ table[first + place * 256 + (crcs >> np.uint32(8 * place) & 255)]
    return out


@cache
def _shift_tables() -> list[np.ndarray]:
    """For each base-256 digit of a length: the maps that append 0 to 255 units of zero bytes."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, byte >> 1 ^ np.uint32(POLYNOMIAL), byte >> 1)
    values = np.concatenate([np.arange(256, dtype=np.uint32) << np.uint32(8 * place) for place in range(4)])
    unit = values >> 8 ^ byte[values & 255]
    tables = []
    for _ in range(4):
        maps = [values]
        for _ in range(256):
            maps.append(_mapped(maps[-1], unit))
        tables.append(np.concatenate(maps[:256]))
        unit = maps[256]
    return tables


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC with that many zero bytes appended to its text."""
    for table in _shift_tables():
        if not lengths.any():
            break
        crcs = _mapped(crcs, table, (lengths & 255) * 1024)
        lengths = lengths >> 8
    return crcs


def ngram_crcs(texts: list[list[bytes]], max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, CRC) of every n-gram of up to ``max_words`` words, given each text's words."""
    words = list(chain.from_iterable(texts))
    pieces = [b" "] * (2 * len(words))
    pieces[1::2] = words
    running = np.fromiter(accumulate(pieces, lambda crc, piece: crc32(piece, crc), initial=0), np.uint32, len(pieces) + 1)
    starts, ends = running[1::2], running[2::2]
    place = np.cumsum([len(w) + 1 for w in words], dtype=np.int64)  # where each word ends
    before = place - np.fromiter(map(len, words), np.int64, len(words))
    text = np.repeat(np.arange(len(texts)), [len(ws) for ws in texts])
    for more in range(min(max_words, len(words))):
        last = len(words) - more
        inside = np.flatnonzero(text[:last] == text[more:])
        yield text[inside], ends[inside + more] ^ shifted(starts[inside], place[inside + more] - before[inside])
