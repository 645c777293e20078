"""Elias-Fano encoding of sorted integer sequences, with random access via select.

Encoding n values below u takes about n (2 + log2(u / n)) bits. The low bits of each value are stored verbatim.
Value i also sets bit (i + its high part) in a bit vector, so the position of the i-th set bit recovers the high part.
"""

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: number of values, low bits per value, and number of bit vector blocks.
_HEADER_FORMAT = "<III"
_BLOCK_BYTES = 32


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. `ones_before` is the select index: the number of set bits before each block of `high`."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode unsigned 64-bit integers sorted in ascending order. Duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The numbers must ascend.")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)

        low_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8), 1, low_width, "little"
        )
        high_bits = np.zeros(
            (
                ((max_value >> low_width) + count) // (8 * _BLOCK_BYTES) + 1,
                8 * _BLOCK_BYTES,
            ),
            bool,
        )
        high_bits.flat[(values >> low_width).astype(np.int64) + np.arange(count)] = True
        popcounts = high_bits.sum(axis=1)
        return cls(
            count,
            low_width,
            np.packbits(low_bits, bitorder="little"),
            np.packbits(high_bits, axis=1, bitorder="little"),
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, encoded: bytes) -> "EliasFano":
        """Deserialize a sequence written by `to_bytes`."""
        count, low_width, num_blocks = struct.unpack_from(_HEADER_FORMAT, encoded)
        body = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        ones_before, high, low = np.split(
            body, [4 * num_blocks, (4 + _BLOCK_BYTES) * num_blocks]
        )
        return cls(
            count,
            low_width,
            low,
            high.reshape(num_blocks, _BLOCK_BYTES),
            ones_before.view("<u4"),
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, select index, bit vector and low bits, in that order."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_width, len(self.high))
        return (
            header
            + self.ones_before.tobytes()
            + self.high.tobytes()
            + self.low.tobytes()
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"The list has {self.count} numbers.")
        bit_positions = indices[:, None] * self.low_width + np.arange(self.low_width)
        low_bits = (self.low[bit_positions // 8] >> (bit_positions % 8) & 1).astype(
            np.uint64
        )
        low = (low_bits << np.arange(self.low_width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (self._select(indices) - indices).astype(
            np.uint64
        ) << self.low_width | low

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of the i-th set bit in the bit vector for each index i."""
        block_indices = np.searchsorted(self.ones_before, indices, side="right") - 1
        cumulative_ones = np.unpackbits(
            self.high[block_indices], axis=1, bitorder="little"
        ).cumsum(axis=1, dtype=np.int16)
        bit_offsets = (
            cumulative_ones > (indices - self.ones_before[block_indices])[:, None]
        ).argmax(axis=1)
        return block_indices * 8 * _BLOCK_BYTES + bit_offsets
