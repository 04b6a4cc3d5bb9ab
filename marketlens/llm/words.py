"""Words and their hashes over whole Arrow batches, as flat arrays.

Texts stay in the UTF-8 buffer that Arrow delivers. Word limits come from one
byte lookup and hashes from prefix sums, so no Python object is made per word.
Batches are worked on in pieces of about ``PIECE_BYTES`` of text, which bounds
memory; a single longer text is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xC2B2AE3D27D4EB4F

#: Bytes that separate words: space and the controls from tab to carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])


def byte_values(separators: bytes, lower: bool = False) -> np.ndarray:
    """Value of each byte inside a word; 0 for a separator. ``lower`` makes A-Z equal a-z."""
    values = np.arange(1, 257, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


AS_WRITTEN = byte_values(BLANKS)
LOWER_CASED = byte_values(BLANKS, lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base modulo 2^64 and of its inverse, extended on demand."""

    def __init__(self, base: int) -> None:
        self.base = base
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES + 1)
            for name, base in (("up", self.base), ("down", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_powers = {base: Powers(base) for base in (BASE, SECOND_BASE)}


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """Hash of ``values[start:end]`` for each start and end, independent of the position."""
    up, down = _powers[base].upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of consecutive texts: byte limits, and the first word of each text (one more at the end)."""

    data: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, base: int = BASE) -> np.ndarray:
        return run_hashes(self.values, self.starts, self.ends, base)


def find_words(data: np.ndarray, limits: np.ndarray, values: np.ndarray) -> Words:
    """Words of the texts ``data[limits[i]:limits[i + 1]]``."""
    found = values[data]
    inside = found != 0
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[limits] = False
    after[:-1] = inside
    after[limits] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, found, starts, ends, np.searchsorted(starts, limits))


def text_pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``lo`` to ``hi`` of a string column with their bytes and limits; NULL is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, limits, data = column.buffers()
    limits = np.frombuffer(limits, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(limits, limits[lo] + piece_bytes, "right")) - 1)
        yield lo, hi, data[limits[lo]:limits[hi]], limits[lo:hi + 1] - limits[lo]
        lo = hi


def sequence_hashes(hashes: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    starts = np.arange(n)
    return run_hashes(hashes, starts, starts + length, base)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling; none if there are fewer values."""
    if len(values) < width:
        return values[:0]
    reach, out = 1, values
    while reach * 2 <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out
