"""Wavelet matrices: a token sequence as bit planes that answer queries without unpacking.

Plane by plane, from the highest bit of the ids to the lowest, tokens with a 0 bit are
moved before those with a 1 bit, keeping their order. With the number of ones before
every block of a plane stored beside it, any token, the count of an id in a range and
the place of its n-th occurrence cost one or two bit counts per plane.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_BITS = 512


@dataclass
class WaveletMatrix:
    """``planes`` holds packed bits, ``ranks`` the ones before each block, one row a plane."""

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        size = len(ids)
        blocks = size // BLOCK_BITS + 1
        planes = np.zeros((bits, blocks * BLOCK_BITS // 8), dtype=np.uint8)
        order = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for plane in range(bits):
            ones = (order >> (bits - 1 - plane) & 1).astype(bool)
            packed = np.packbits(ones)
            planes[plane, : len(packed)] = packed
            order = np.concatenate([order[np.flatnonzero(~ones)], order[np.flatnonzero(ones)]])
        counts = np.bitwise_count(planes.view(np.uint64)).reshape(bits, blocks, -1).sum(axis=2)
        ranks = np.zeros((bits, blocks + 1), dtype=np.uint32)
        np.cumsum(counts, axis=1, out=ranks[:, 1:])
        return cls(size, planes, ranks)

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> WaveletMatrix:
        blocks = length // BLOCK_BITS + 1
        return cls(
            length,
            np.frombuffer(planes, np.uint8).reshape(-1, blocks * BLOCK_BITS // 8),
            np.frombuffer(ranks, "<u4").reshape(-1, blocks + 1),
        )

    def _ones_before(self, plane: int, place: int) -> int:
        block = place // BLOCK_BITS
        start = block * BLOCK_BITS // 8
        bits = np.unpackbits(self.planes[plane, start : start + BLOCK_BITS // 8])
        return int(self.ranks[plane, block]) + int(bits[: place - block * BLOCK_BITS].sum())

    def _zeros(self, plane: int) -> int:
        return self.length - int(self.ranks[plane, -1])

    def access(self, place: int) -> int:
        """The id at ``place``."""
        value = 0
        for plane in range(len(self.planes)):
            ones = self._ones_before(plane, place)
            bit = self._ones_before(plane, place + 1) - ones
            value = value << 1 | bit
            place = self._zeros(plane) + ones if bit else place - ones
        return value

    def _interval(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` from ``start`` to ``end`` lie below the last plane."""
        for plane in range(len(self.planes)):
            ones = self._ones_before(plane, start), self._ones_before(plane, end)
            if value >> (len(self.planes) - 1 - plane) & 1:
                start, end = self._zeros(plane) + ones[0], self._zeros(plane) + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, value: int, start: int, end: int) -> int:
        """How often ``value`` occurs from ``start`` up to, not including, ``end``."""
        first, last = self._interval(value, start, end)
        return last - first

    def find(self, value: int, number: int) -> int:
        """The place of occurrence ``number`` (from 0) of ``value``, or -1."""
        first, last = self._interval(value, 0, self.length)
        if not 0 <= number < last - first:
            return -1
        place = first + number
        for plane in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - plane) & 1
            place = self._select(plane, bit, place - bit * self._zeros(plane))
        return place

    def _select(self, plane: int, bit: int, number: int) -> int:
        """The place of the bit ``number`` (from 0) among those equal to ``bit``."""
        before = self.ranks[plane].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK_BITS - before
        block = int(np.searchsorted(before, number, side="right")) - 1
        start = block * BLOCK_BITS // 8
        bits = np.unpackbits(self.planes[plane, start : start + BLOCK_BITS // 8])
        return block * BLOCK_BITS + int(np.flatnonzero(bits == bit)[number - before[block]])

    def decode(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest plane up."""
        bits = len(self.planes)
        values = np.zeros(self.length, dtype=np.uint16 if bits <= 16 else np.uint32)
        for plane in reversed(range(bits)):
            ones = np.unpackbits(self.planes[plane], count=self.length).view(bool)
            zeros = self._zeros(plane)
            merged = np.empty_like(values)
            merged[np.flatnonzero(~ones)] = values[:zeros]
            merged[np.flatnonzero(ones)] = values[zeros:] | values.dtype.type(1 << (bits - 1 - plane))
            values = merged
        return values
