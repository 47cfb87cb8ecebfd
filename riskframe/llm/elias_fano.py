"""Elias-Fano encoding of a non-decreasing sequence, using at most 2 + ceil(log2(max / count)) bits per value.

The low bits of each value are bit-packed. The high bits are unary-encoded: value ``i`` sets bit ``high + i`` of a
bit array, so it is decoded by selecting the ``i``-th set bit. The position of every 64th set bit is sampled, at a
cost of half a bit per value, so that a select scans only a few bytes instead of the whole array.
"""

from typing import NamedTuple, Self

import numpy as np

SAMPLE_INTERVAL = 64

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Lookup table: entry [b, k] is the position of the k-th set bit in byte b.
_SELECT_IN_BYTE = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable")


class EliasFano(NamedTuple):
    """An Elias-Fano encoded sequence. Bits are stored LSB first; select samples are little-endian uint32 values."""

    count: int
    low_width: int
    low_bits: bytes
    high_bits: bytes
    select_samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        values = np.asarray(values, np.int64)
        if not len(values):
            return cls(0, 0, b"", b"", b"")
        if (np.diff(values, prepend=0) < 0).any():
            raise ValueError("The numbers must not be negative and must not decrease.")
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(low_width)) & 1
        positions = (values >> low_width) + np.arange(len(values))
        high = np.zeros(positions[-1] + 1, bool)
        high[positions] = True
        low_bits, high_bits = (
            np.packbits(bits, axis=None, bitorder="little").tobytes()
            for bits in (low, high)
        )
        return cls(
            len(values),
            low_width,
            low_bits,
            high_bits,
            positions[::SAMPLE_INTERVAL].astype("<u4").tobytes(),
        )

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes`` without decoding the rest of the sequence."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"The sequence has {self.count} numbers.")
        shifts = np.arange(self.low_width)
        positions = indexes[:, None] * self.low_width + shifts
        low = (
            np.frombuffer(self.low_bits, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1
        return (self._select(indexes) - indexes) << self.low_width | (
            low << shifts
        ).sum(axis=1)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit at each rank, scanning byte by byte from the preceding sample."""
        high = np.frombuffer(self.high_bits, np.uint8)
        sample_positions = np.frombuffer(self.select_samples, "<u4")[
            ranks // SAMPLE_INTERVAL
        ].astype(np.int64)
        byte_index = sample_positions >> 3
        to_skip = ranks % SAMPLE_INTERVAL
        byte = high[byte_index] & (0xFF << (sample_positions & 7))
        while len(pending := np.flatnonzero(np.bitwise_count(byte) <= to_skip)):
            to_skip[pending] -= np.bitwise_count(byte[pending])
            byte_index[pending] += 1
            byte[pending] = high[byte_index[pending]]
        return 8 * byte_index + _SELECT_IN_BYTE[byte, to_skip]
