"""Text columns as byte arrays: whole Arrow batches handled with numpy, in pieces of bounded size.

The helpers split the bytes into words and hash any span of them without creating one Python object per word. A
null text is an empty text. A piece never cuts a document, so it is larger than its limit only when one document is.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 512 << 10

#: Every byte, with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end only at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x8DA6B343D8163F7B
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class Piece(NamedTuple):
    """Documents ``first`` to ``first + rows - 1`` of a column; document i has the bytes bounds[i] to bounds[i + 1]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def release_memory() -> None:
    """Return freed memory to the system; an idle Python worker would otherwise hold the peak of its last task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def pieces(column: pa.Array, limit: int = PIECE_BYTES, rows: int = 1 << 30) -> Iterator[Piece]:
    """The column's documents in order, in runs of about ``limit`` bytes and ``rows`` documents at most."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + rows)
        yield Piece(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last
    release_memory()


def words(piece: Piece, inside: np.ndarray, data: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every run of ``inside`` bytes, and for each document the number of its first word.

    The third array has one more entry, the number of all words. Words never cross documents.
    """
    within = inside[piece.data if data is None else data]
    if not len(within):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(piece.rows + 1, np.int64)
    edge = np.zeros(len(within) + 1, bool)
    edge[piece.bounds] = True
    begins, ends = within.copy(), within.copy()
    begins[1:] &= ~within[:-1] | edge[1:-1]
    ends[:-1] &= ~within[1:] | edge[1:-1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return begin, end, np.searchsorted(begin, piece.bounds)


class SpanHashes:
    """64-bit hashes of arbitrary byte spans, each from two entries of one running sum."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power(_BASE, self.size), out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * _power(pow(_BASE, -1, 2**64), self.size + 1)[begin])

    def grams(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position on."""
        n = max(0, self.size - length + 1)
        return mix((self.sums[length:length + n] - self.sums[:n]) * _power(pow(_BASE, -1, 2**64), self.size + 1)[:n])


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive word hashes; empty when there are fewer."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = (out + hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return mix(out)


def repeat_ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """begin[i], begin[i] + 1, ... for count[i] numbers each, one after the other."""
    total = int(count.sum())
    return np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(total)
