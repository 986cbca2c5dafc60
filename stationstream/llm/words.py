"""Words of whole Arrow text columns as numpy arrays.

A text's words are its runs of bytes that are not separators.  Their
positions and 64-bit hashes are computed for many texts at once from the
column's own buffer, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Space and the control characters from tab to carriage return.
WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
#: Bytes handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 21
#: The same for steps that hold dozens of numbers for each byte.
SMALL_CHUNK_BYTES = 1 << 19

_RNG = np.random.default_rng(20)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=U64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM_BASE = U64(0xD1342543DE82EF95)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


class _Powers:
    """Powers of one odd number modulo 2^64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, dtype=U64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = U64(pow(self.base, len(self.values), 1 << 64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values."""
    out = np.zeros(len(values) + 1, dtype=values.dtype if values.dtype == U64 else np.int64)
    np.cumsum(values, out=out[1:])
    return out


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each byte span, the same wherever the span stands."""
    sums = span_sums(data) if sums is None else sums
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(data) + 1)[starts] + (ends - starts).astype(U64))


def span_sums(data: np.ndarray) -> np.ndarray:
    """What ``hash_spans`` needs of a buffer, to hash several sets of spans."""
    return prefix_sums(_BYTE_CODES[data] * _UP.upto(len(data) + 1)[: len(data)])


@dataclass
class Words:
    """The words of some texts: byte positions in ``data``, and for text i the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends, self.sums)

    def bytes(self, word: int) -> bytes:
        return self.data[self.starts[word]:self.ends[word]].tobytes()


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE) -> Words:
    inside = ~separators[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(data, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets), span_sums(data))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts and ends; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``size`` bytes together: their rows, bytes and offsets.

    Memory of earlier batches goes back to the system first: Arrow would keep
    it, and Spark keeps a Python worker for the tasks of later stages.
    """
    pa.default_memory_pool().release_unused()
    if not len(column):
        return
    data, offsets = text_buffer(column)
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield slice(at, to), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, across text boundaries too."""
    count = max(0, len(hashes) - n + 1)
    out = hashes[:count].copy()
    for i in range(1, n):
        out *= _GRAM_BASE
        out += hashes[i:i + count]
    return mix(out)


def gram_starts(first: np.ndarray, n: int, count: int) -> np.ndarray:
    """Which of ``count`` consecutive-word windows lie within one text."""
    inside = np.ones(count, dtype=bool)
    for back in range(1, n):
        edge = first[1:-1] - back
        inside[edge[(edge >= 0) & (edge < count)]] = False
    return inside


def among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values are in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def covered(marks: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a marked window of ``n`` words; ``marks`` are window starts."""
    steps = np.zeros(total + 1, dtype=np.int64)
    np.add.at(steps, marks, 1)
    np.subtract.at(steps, marks + n, 1)
    return np.cumsum(steps[:-1]) > 0
