"""Vectorised word and window hashing over Arrow text columns.

The UTF-8 bytes of many texts are handled as one array. A polynomial prefix hash gives the hash of any
byte range in constant time, from which word, line and word-window hashes follow without a Python loop
over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in pieces of about this many bytes, so that the work arrays stay small.
PIECE_BYTES = 1 << 20
# No piece has more texts than this: a text's place in its piece fits in 12 bits.
PIECE_TEXTS = 1 << 12

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x + np.uint64(seed * 0x632BE59BD9B4E019 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer piece comes."""

    up = _powers(_BASE, PIECE_BYTES + 1)
    down = _powers(_INVERSE, PIECE_BYTES + 1)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            return _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Texts:
    """The bytes of some texts, one after the other; ``offsets`` has one entry more than there are texts."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.n = len(column)

    def spans(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest byte runs without a separator; no run crosses two texts."""
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        before = np.ones(len(self.data), bool)
        before[1:] = separators[:-1]
        before[edges] = True
        after = np.ones(len(self.data), bool)
        after[:-1] = separators[1:]
        after[edges - 1] = True
        inside = ~separators
        return np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words: runs without a space, tab or line break."""
        return self.spans(_IS_SPACE[self.data])

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """The text that holds each position."""
        return np.searchsorted(self.offsets, starts, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hashes of byte ranges; with ``lower``, A-Z count as a-z."""
        up, down = _Powers.upto(len(self.data) + 1)
        prefix = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[self.data] * up[:len(self.data)], out=prefix[1:])
        return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(marked, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def windows(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of each run's first word."""
    if len(words) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= _BASE
        total += words[k:k + n]
    first = np.flatnonzero(owner[:n] == owner[size - 1:])
    return mix(total[first], size), first


def pieces(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into runs of rows whose texts are small together; a long text comes alone."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + PIECE_BYTES, side="right")))
            stop = min(stop, start + PIECE_TEXTS, batch.num_rows)
            yield batch.slice(start, stop - start), Texts(column.slice(start, stop - start))
            start = stop
