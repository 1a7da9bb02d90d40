"""Whole texts as byte arrays: words, lines and hashes of a block of documents at once.

A block is a run of neighbouring rows of an Arrow column, small enough that the working
arrays of a task stay bounded; only a single text larger than the block limit makes a larger
one.  Hashes are 64-bit polynomials over a byte table, so the hash of any byte range follows
from two entries of one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]

# Space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True

_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, from 0 to n."""
    global _powers
    if _powers.shape[1] <= n:
        table = np.empty((2, max(n, BLOCK_BYTES) + 1), np.uint64)
        table[:, 0] = 1
        table[0, 1:] = _BASE
        table[1, 1:] = _BASE_INVERSE
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class TextBlock:
    """Texts of rows ``first_row`` onward; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def running_hash(self, codes: np.ndarray) -> np.ndarray:
        """Sum of the weighted codes before each position; see ``range_hash``."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes[self.data] * _power_table(len(self.data))[0, : len(self.data)], out=out[1:])
        return out

    def words(self, separators: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the number of words before each text (and in all)."""
        inside = ~separators[self.data]
        if not len(inside):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(self.offsets), np.int64)
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        first, last = self.offsets[:-1][full], self.offsets[1:][full] - 1
        starts[first] = inside[first]
        ends[last] = inside[last]
        at = np.flatnonzero(starts)
        return at, np.flatnonzero(ends) + 1, np.searchsorted(at, self.offsets)

    def count_per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many byte positions of each text are flagged."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])

    @cached_property
    def line_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end (without the line feed) of every line that holds a byte."""
        starts = np.union1d(self.offsets[:-1], np.flatnonzero(self.data == 10) + 1)
        starts = starts[starts < len(self.data)]
        ends = np.append(starts[1:], len(self.data))
        return starts, ends - (self.data[ends - 1] == 10) if len(ends) else ends


def range_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range, the same wherever the bytes stand."""
    return mix((running[ends] - running[starts]) * _power_table(len(running))[1, starts]
               + (ends - starts).astype(np.uint64))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The column's texts in blocks of at most ``limit`` bytes, or of one text; null is empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    if not len(column):
        return
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield TextBlock(row, raw[at[row] : at[end]], at[row : end + 1] - at[row])
        row = end
