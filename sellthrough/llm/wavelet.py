"""A sequence of token ids as a wavelet matrix: bit planes with counts of the ones before them.

Plane 0 holds the highest bit of every token in order.  Each further plane holds the next bit,
with the tokens stably sorted by the bit before: those with a 0 first, then those with a 1.  The
planes take as many bits as the plain ids, and give any token, the number of times a token occurs
before a position, and the position of its n-th occurrence in one step per plane.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PLANES = 16
WORD_BITS = 512       # a stored count covers this many bits of a plane


@dataclass
class WaveletMatrix:
    """Packed planes, ones before each ``WORD_BITS`` bits, and each plane's number of zeros."""

    size: int
    planes: np.ndarray      # uint8, PLANES x bytes
    ones: np.ndarray        # uint32, PLANES x (words + 1)
    zeros: np.ndarray       # int64, PLANES

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        order = tokens.astype(np.uint16)
        width = -(-len(order) // WORD_BITS) * WORD_BITS
        planes = np.zeros((PLANES, width // 8), np.uint8)
        zeros = np.zeros(PLANES, np.int64)
        for k in range(PLANES):
            bits = (order >> (PLANES - 1 - k) & 1).view(np.uint16).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            planes[k, :len(packed)] = packed
            low = order[~bits]
            zeros[k] = len(low)
            order = np.concatenate([low, order[bits]])
        words = np.bitwise_count(planes.view(np.uint64)).reshape(PLANES, -1, WORD_BITS // 64).sum(axis=2)
        ones = np.zeros((PLANES, words.shape[1] + 1), np.uint32)
        np.cumsum(words, axis=1, out=ones[:, 1:])
        return cls(len(order), planes, ones, zeros)

    @classmethod
    def from_bytes(cls, size: int, data: bytes) -> WaveletMatrix:
        words = -(-size // WORD_BITS)
        planes, ones = PLANES * words * WORD_BITS // 8, PLANES * (words + 1) * 4
        return cls(size, np.frombuffer(data, np.uint8, planes).reshape(PLANES, -1),
                   np.frombuffer(data, "<u4", ones // 4, planes).reshape(PLANES, -1),
                   np.frombuffer(data, "<i8", PLANES, planes + ones))

    def to_bytes(self) -> bytes:
        return self.planes.tobytes() + self.ones.astype("<u4").tobytes() + self.zeros.astype("<i8").tobytes()

    def _ones_before(self, k: int, position: int) -> int:
        word = position // WORD_BITS
        start = word * WORD_BITS // 8
        part = np.unpackbits(self.planes[k, start:position // 8 + 1], bitorder="little")
        return int(self.ones[k, word]) + int(part[:position - word * WORD_BITS].sum())

    def token(self, position: int) -> int:
        """The token at a position."""
        value = 0
        for k in range(PLANES):
            bit = int(self.planes[k, position // 8] >> (position % 8) & 1)
            ones = self._ones_before(k, position)
            position = int(self.zeros[k]) + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _group(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie in the order after the last plane."""
        start = 0
        for k in range(PLANES):
            a, b = self._ones_before(k, start), self._ones_before(k, end)
            if token >> (PLANES - 1 - k) & 1:
                start, end = int(self.zeros[k]) + a, int(self.zeros[k]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before a position, by default in the whole sequence."""
        start, stop = self._group(token, self.size if end is None else end)
        return stop - start

    def find(self, token: int, nth: int) -> int:
        """The position of a token's occurrence number ``nth``, from 0; -1 if there are fewer."""
        start, end = self._group(token, self.size)
        if not 0 <= nth < end - start:
            return -1
        position = start + nth
        for k in reversed(range(PLANES)):
            bit = token >> (PLANES - 1 - k) & 1
            position = self._select(k, bit, position - int(self.zeros[k]) * bit)
        return position

    def _select(self, k: int, bit: int, nth: int) -> int:
        before = self.ones[k].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * WORD_BITS - before
        word = int(np.searchsorted(before, nth, side="right")) - 1
        start = word * WORD_BITS // 8
        bits = np.unpackbits(self.planes[k, start:start + WORD_BITS // 8], bitorder="little")
        return word * WORD_BITS + int(np.flatnonzero(bits == bit)[nth - int(before[word])])

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        order = np.zeros(self.size, np.uint16)
        for k in reversed(range(PLANES)):
            bits = np.unpackbits(self.planes[k], count=self.size, bitorder="little").view(bool)
            above = np.empty_like(order)
            above[~bits] = order[:self.zeros[k]]
            above[bits] = order[self.zeros[k]:] | np.uint16(1 << PLANES - 1 - k)
            order = above
        return order
