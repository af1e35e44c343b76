"""Compressed integer sequences with vectorized access and search directly on the encoded data."""

from functools import cached_property

import numpy as np

# A value is read with one 64-bit load, which may start up to seven bits before it.
_MAX_BIT_WIDTH = 56
_HEADER_BYTES = 24


class PackedInts:
    """Integers bit-packed as offsets from their minimum, in the fewest bits that fit (frame-of-reference encoding)."""

    def __init__(self, buffer: np.ndarray):
        self._count, self._width, self._least = (
            buffer[:_HEADER_BYTES].view("<i8").tolist()
        )
        self._loads = np.ndarray(
            len(buffer) - _HEADER_BYTES - 7, "<i8", buffer, _HEADER_BYTES, strides=1
        )

    @staticmethod
    def pack(values: np.ndarray) -> np.ndarray:
        min_value, max_value = (
            (int(values.min()), int(values.max())) if len(values) else (0, 0)
        )
        width = (max_value - min_value).bit_length()
        if width > _MAX_BIT_WIDTH:
            raise ValueError(f"The values span more than {_MAX_BIT_WIDTH} bits")
        value_bytes = (values.astype("<i8") - min_value).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        body = np.packbits(bits.reshape(-1), bitorder="little")
        return np.concatenate(
            [_encode_header(len(values), width, min_value), body, np.zeros(8, np.uint8)]
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._loads[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1
        ) + self._least


class EliasFano:
    """A non-decreasing sequence of n integers from 0 to u, encoded in about 2 + log2(u / n) bits each.

    The low bits of the values are bit-packed. The high bits are unary-coded: value i sets bit ``high + i``.
    Only an index over the high bits is built in memory, lazily on first use.
    """

    def __init__(self, buffer: np.ndarray):
        self._count, self._low_bits, high_bytes = (
            buffer[:_HEADER_BYTES].view("<i8").tolist()
        )
        self._high = buffer[_HEADER_BYTES : _HEADER_BYTES + high_bytes]
        self._low = PackedInts(buffer[_HEADER_BYTES + high_bytes :])

    @staticmethod
    def pack(values: np.ndarray) -> np.ndarray:
        if np.any(np.diff(values, prepend=0) < 0):
            raise ValueError("The values must not be negative or decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = min((max_value // max(count, 1) >> 1).bit_length(), _MAX_BIT_WIDTH)
        unary = np.zeros((max_value >> low_bits) + count + 1, bool)
        unary[(values >> low_bits) + np.arange(count)] = True
        high = np.packbits(unary, bitorder="little")
        low = PackedInts.pack(values & (1 << low_bits) - 1)
        return np.concatenate([_encode_header(count, low_bits, len(high)), high, low])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._highs[indices] << self._low_bits | self._low[indices]

    def successor(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """For each range, return the index of the first value >= its target, or the range end if there is none.

        The target's high bits locate the small bucket of values that share them, which is then
        binary searched on the low bits.
        """
        high = targets >> self._low_bits
        low = targets & (1 << self._low_bits) - 1
        indices = np.clip(self._high_starts.take(high, mode="clip"), starts, ends)
        bucket_ends = np.clip(
            self._high_starts.take(high + 1, mode="clip"), starts, ends
        )
        active = np.flatnonzero(indices < bucket_ends)
        left = indices[active]
        right = bucket_ends[active]
        low = low[active]
        while len(active):
            middle = (left + right) >> 1
            below_target = self._low[middle] < low
            left = np.where(below_target, middle + 1, left)
            right = np.where(below_target, right, middle)
            indices[active] = left
            remaining = np.flatnonzero(left < right)
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
            low = low[remaining]
        return indices

    @cached_property
    def _highs(self) -> np.ndarray:
        return np.flatnonzero(
            np.unpackbits(self._high, bitorder="little").view(bool)
        ) - np.arange(self._count)

    @cached_property
    def _high_starts(self) -> np.ndarray:
        """Bucket offsets: entry h counts the values with high bits below h, and the last entry is the total."""
        return np.concatenate([[0], np.cumsum(np.bincount(self._highs))])


def _encode_header(*fields: int) -> np.ndarray:
    return np.array(fields, "<i8").view(np.uint8)
