"""Wavelet matrix: a sequence of token ids as bit planes with rank and select.

The matrix takes one bit per token and plane, plus a running count per block. It answers which
token stands at a place, how often a token occurs before a place, and where its n-th occurrence
is, each in one step per plane and without decoding the rest.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 64


class WaveletMatrix:
    """Planes run from the highest bit to the lowest; zeros[p] counts the zero bits of plane p."""

    def __init__(self, length: int, planes: np.ndarray, ones_before: np.ndarray):
        self.length, self.planes, self.ones_before = length, planes, ones_before
        self.zeros = [length - int(row[-1]) for row in ones_before]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        length = len(tokens)
        depth = max(1, int(tokens.max()).bit_length() if length else 1)
        rest = tokens.astype(np.uint16 if depth <= 16 else np.uint32)
        blocks = -(-length // (8 * BLOCK_BYTES))
        planes = np.zeros((depth, blocks * BLOCK_BYTES), dtype=np.uint8)
        for plane in range(depth):
            ones = (rest >> (depth - 1 - plane) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[plane, :len(packed)] = packed
            rest = np.concatenate([rest[~ones], rest[ones]])
        counts = np.bitwise_count(planes.view(np.uint64)).reshape(depth, blocks, BLOCK_BYTES // 8).sum(axis=2, dtype=np.uint32)
        ones_before = np.zeros((depth, blocks + 1), dtype=np.uint32)
        np.cumsum(counts, axis=1, out=ones_before[:, 1:])
        return cls(length, planes, ones_before)

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane], count=self.length, bitorder="little").astype(bool)

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        depth = len(self.planes)
        values = np.zeros(self.length, dtype=np.uint16 if depth <= 16 else np.uint32)
        for plane in reversed(range(depth)):
            ones = self._bits(plane)
            above = np.empty_like(values)
            above[~ones] = values[:self.zeros[plane]]
            above[ones] = values[self.zeros[plane]:] | values.dtype.type(1 << (depth - 1 - plane))
            values = above
        return values

    def _ones(self, plane: int, end: int) -> int:
        """One bits of a plane before ``end``."""
        block, rest = divmod(end, 8 * BLOCK_BYTES)
        if not rest:
            return int(self.ones_before[plane, block])
        start = block * BLOCK_BYTES
        bits = int.from_bytes(self.planes[plane, start:start + BLOCK_BYTES].tobytes(), "little")
        return int(self.ones_before[plane, block]) + (bits & ((1 << rest) - 1)).bit_count()

    def _find(self, plane: int, bit: int, nth: int) -> int:
        """The place of the nth (from 0) bit of that value in a plane."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(plane, middle + 1)
            if (ones if bit else middle + 1 - ones) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, place: int) -> int:
        """The token at a place."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        token = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._ones(plane, place)
            bit = self._ones(plane, place + 1) - ones
            place = zeros + ones if bit else place - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand below the lowest plane."""
        depth = len(self.planes)
        if token >> depth:
            return 0, 0
        start = 0
        for plane, zeros in enumerate(self.zeros):
            before, until = self._ones(plane, start), self._ones(plane, end)
            if token >> (depth - 1 - plane) & 1:
                start, end = zeros + before, zeros + until
            else:
                start, end = start - before, end - until
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often the token occurs before ``end``, or in all."""
        low, high = self._range(token, self.length if end is None else end)
        return high - low

    def select(self, token: int, nth: int) -> int:
        """The place of the token's nth occurrence, from 0."""
        low, high = self._range(token, self.length)
        if not 0 <= nth < high - low:
            raise IndexError(nth)
        place = low + nth
        for plane in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            place = self._find(plane, bit, place - self.zeros[plane] if bit else place)
        return place
