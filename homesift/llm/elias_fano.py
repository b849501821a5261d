"""Elias-Fano coding of ascending numbers: near-minimal space, and any of them can be read alone."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EVERY = 64


@dataclass
class Ascending:
    """Ascending non-negative numbers: lower bits side by side, upper bits as gaps in unary."""

    count: int
    low_bits: int
    low: bytes
    high: bytes
    marks: bytes  # where every 64th one bit stands in ``high``

    @classmethod
    def of(cls, values: np.ndarray) -> Ascending:
        values = np.asarray(values, np.uint64)
        n = len(values)
        bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, bits, np.packbits(low).tobytes(), np.packbits(high).tobytes(), ones[::EVERY].astype("<u4").tobytes())

    def _low(self, first: int, count: int) -> np.ndarray:
        begin = first * self.low_bits
        end = begin + count * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[begin // 8:(end + 7) // 8])[begin % 8:][:end - begin]
        return bits.reshape(count, self.low_bits).astype(np.uint64) @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))
        return ((ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)) | self._low(0, self.count)

    def select(self, k: int) -> int:
        """The k-th number, read from the nearest mark on."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        start = int(np.frombuffer(self.marks, "<u4")[k // EVERY])
        high, width = np.frombuffer(self.high, np.uint8), EVERY
        while True:
            ones = np.flatnonzero(np.unpackbits(high[start // 8:start // 8 + width])[start % 8:])
            if len(ones) > k % EVERY:
                upper = start + int(ones[k % EVERY]) - k
                return upper << self.low_bits | int(self._low(k, 1)[0])
            width *= 2
