"""Elias-Fano coding of ascending whole numbers, with selection of the k-th number."""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QBQ")  # how many numbers, low bits of each, bytes of high bits
_GROUP = 64  # bytes of high bits that one directory entry covers


class EliasFano:
    """Numbers ``0 <= x[0] <= x[1] <= ...`` in about 2 + log2(largest / count) bits each.

    The low bits of each number are stored as they are. The high bits are a bit string in which the k-th
    one stands at position ``high(x[k]) + k``. ``select`` finds that one through a small directory of ones
    per group of bytes, without decoding the rest.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        ones = np.bitwise_count(high).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), _GROUP)))]
                                     if len(ones) else [[0]])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        marks = np.zeros((top >> low_bits) + n, np.uint8)
        marks[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, low_bits, low, np.packbits(marks, bitorder="little"))

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.n, self.low_bits, len(self.high)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """The sequence at the start of ``data``, and how many bytes it takes."""
        n, low_bits, n_high = _HEAD.unpack_from(data)
        at = _HEAD.size + (n * low_bits + 7) // 8
        low = np.frombuffer(data[_HEAD.size:at], np.uint8)
        return cls(n, low_bits, low, np.frombuffer(data[at:at + n_high], np.uint8)), at + n_high

    def _low(self, first: int, count: int) -> np.ndarray:
        """The low parts of ``count`` numbers from ``first`` on."""
        bit = first * self.low_bits
        bits = np.unpackbits(self.low[bit // 8:(bit + count * self.low_bits + 7) // 8], bitorder="little")
        bits = bits[bit % 8:bit % 8 + count * self.low_bits].reshape(count, self.low_bits).astype(np.uint64)
        return (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def select(self, k: int) -> int:
        """The k-th number, counted from 0."""
        if not 0 <= k < self.n:
            raise IndexError(k)
        group = int(np.searchsorted(self.before, k, side="right")) - 1
        bits = np.unpackbits(self.high[group * _GROUP:(group + 1) * _GROUP], bitorder="little")
        place = group * _GROUP * 8 + int(np.flatnonzero(bits)[k - self.before[group]])
        return ((place - k) << self.low_bits) | int(self._low(k, 1)[0])

    def all(self) -> np.ndarray:
        """Every number, as 64-bit integers."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        high = (places - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)
        return (high | self._low(0, self.n)).astype(np.int64)
