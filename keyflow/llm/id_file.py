"""A binary file of 32-bit numbers in patched frame-of-reference blocks.

Numbers lie in blocks of 1,024.  A block holds its minimum and each number's distance
from it, packed at the width that suffices for a given percentage of them.  Distances
that need more bits have the rest of them in the block's exception list, from where
they are patched in on reading.
An index of block starts at the end of the file lets a reader fetch any range.

Layout, all little-endian:

    block    minimum u32, exceptions u16, width u8, bytes per exception u8, packed distances (128 * width bytes),
             places of the exceptions u16 each, their higher bits 1, 2 or 4 bytes each
    ...
    index    start of each block and of the index itself, u64 each
    trailer  numbers in the file u64, "IDS1"
"""

from __future__ import annotations

import struct

import numpy as np
from pyarrow import fs

BLOCK = 1024
PERCENT = 90
_HEAD, _TRAILER, _MARK = "<IHBB", "<Q4s", b"IDS1"
_HEAD_SIZE, _TRAILER_SIZE = struct.calcsize(_HEAD), struct.calcsize(_TRAILER)


def pack(numbers: np.ndarray, percent: int = PERCENT) -> list[bytes]:
    """Blocks for the numbers; the last one is filled up by repeating the last number."""
    blocks = np.pad(numbers.astype("<u4"), (0, -len(numbers) % BLOCK), "edge").reshape(-1, BLOCK)
    low = blocks.min(axis=1)
    rest = blocks - low[:, None]
    place = BLOCK * percent // 100 - 1
    widths = np.frexp(np.partition(rest, place, axis=1)[:, place].astype(float))[1]  # bits of a whole number
    packed: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[rows].view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2, count=width, bitorder="little")
        for row, data in zip(rows.tolist(), np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")):
            high = rest[row] >> width if width < 32 else np.zeros(BLOCK, dtype="<u4")
            over = np.flatnonzero(high)
            size = np.min_scalar_type(high.max()).itemsize
            packed[row] = b"".join((struct.pack(_HEAD, low[row], len(over), width, size), data.tobytes(),
                                    over.astype("<u2").tobytes(), high[over].astype(f"<u{size}").tobytes()))
    return packed


def unpack(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The numbers of consecutive blocks that begin at ``starts`` in ``data``."""
    out = np.empty((len(starts), BLOCK), dtype="<u4")
    heads = [struct.unpack_from(_HEAD, data, at) for at in starts.tolist()]
    widths = np.array([h[2] for h in heads])
    raw = np.frombuffer(data, np.uint8)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        size = BLOCK * width // 8
        payload = raw[starts[rows][:, None] + _HEAD_SIZE + np.arange(size)]
        bits = np.zeros((len(rows), BLOCK, 32), dtype=np.uint8)
        bits[:, :, :width] = np.unpackbits(payload, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
        out[rows] = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little").view("<u4")
    for row, (low, exceptions, width, size) in enumerate(heads):
        if exceptions:
            at = int(starts[row]) + _HEAD_SIZE + BLOCK * width // 8
            places = np.frombuffer(data, "<u2", exceptions, at)
            out[row, places] |= np.frombuffer(data, f"<u{size}", exceptions, at + 2 * exceptions).astype("<u4") << width
        out[row] += np.uint32(low)
    return out.reshape(-1)


class IdFileWriter:
    """Writes numbers as they come; whole blocks leave memory at once."""

    def __init__(self, files: fs.FileSystem, path: str, percent: int = PERCENT):
        self._out, self._percent = files.open_output_stream(path), percent
        self._waiting: list[np.ndarray] = []
        self._n_waiting, self._starts, self.size = 0, [0], 0

    def append(self, numbers: np.ndarray) -> None:
        self._waiting.append(numbers)
        self._n_waiting += len(numbers)
        self.size += len(numbers)
        if self._n_waiting >= 256 * BLOCK:
            self._flush(self._n_waiting - self._n_waiting % BLOCK)

    def _flush(self, n: int) -> None:
        numbers = np.concatenate(self._waiting)
        for a in range(0, n, 256 * BLOCK):
            for block in pack(numbers[a:min(a + 256 * BLOCK, n)], self._percent):
                self._out.write(block)
                self._starts.append(self._starts[-1] + len(block))
        self._waiting, self._n_waiting = [numbers[n:]], len(numbers) - n

    def close(self) -> None:
        if self._n_waiting:
            self._flush(self._n_waiting)
        self._out.write(np.array(self._starts, dtype="<u8").tobytes() + struct.pack(_TRAILER, self.size, _MARK))
        self._out.close()


class IdFile:
    """Reads any range of a file's numbers."""

    def __init__(self, files: fs.FileSystem, path: str):
        self._in = files.open_input_file(path)
        end = self._in.size() - _TRAILER_SIZE
        self.size, mark = struct.unpack(_TRAILER, self._in.read_at(_TRAILER_SIZE, end))
        if mark != _MARK:
            raise ValueError(f"{path} is not a complete file of packed numbers")
        index = 8 * (-(-self.size // BLOCK) + 1)
        self._starts = np.frombuffer(self._in.read_at(index, end - index), "<u8").astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        """The numbers from ``start`` up to, but not including, ``stop``."""
        if start >= stop:
            return np.empty(0, dtype="<u4")
        first, last = start // BLOCK, -(-stop // BLOCK)
        begin = self._starts[first]
        data = self._in.read_at(int(self._starts[last] - begin), int(begin))
        return unpack(data, self._starts[first:last] - begin)[start - first * BLOCK:stop - first * BLOCK]

    def close(self) -> None:
        self._in.close()
