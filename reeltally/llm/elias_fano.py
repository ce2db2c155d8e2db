"""Elias-Fano encoding of non-decreasing integers, with random access and search on encoded data.

Given n values up to u, the lowest log2(u / n) bits of each are stored verbatim. The remaining high
part h of the i-th value sets bit h + i of a bit vector, which takes two to three bits per value.
The i-th set bit thus gives a value's high part, and zeros separate buckets of equal high parts.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    axis=1,
    kind="stable",
)

# A value's low bits must fit in an 8-byte read at any bit offset within the first byte.
_MAX_BIT_WIDTH = 56


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. Its byte arrays may be memory-mapped and are never fully decoded."""

    size: int
    width: int
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode non-negative, non-decreasing 64-bit integers."""
        size = len(values)
        max_value = int(values[-1]) if size else 0
        width = min(
            max((max_value // max(size, 1)).bit_length() - 1, 0), _MAX_BIT_WIDTH
        )
        value_bytes = values.astype("<i8").view(np.uint8).reshape(size, 8)
        low_bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        lows = np.append(
            np.packbits(low_bits, bitorder="little"), np.zeros(8, np.uint8)
        )
        high_bits = np.zeros(((max_value >> width) + size) // 64 * 64 + 64, bool)
        high_bits[(values >> width) + np.arange(size)] = True
        return cls(size, width, lows, np.packbits(high_bits, bitorder="little"))

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (self._ones.select(indices) - indices) << self.width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        Locates the two zeros that delimit the target's bucket, then binary searches its low bits.
        """
        bucket = targets >> self.width
        low_bits = targets & (1 << self.width) - 1
        out_of_range = bucket >= self._zeros.total
        bucket = np.minimum(bucket, self._zeros.total - 1)
        end = self._zeros.select(bucket) - bucket
        start = self._zeros.select(np.maximum(bucket - 1, 0)) - bucket + 1
        start = np.where(out_of_range, end, np.where(bucket > 0, start, 0))

        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        lo = start[active]
        hi = end[active]
        keys = low_bits[active]
        while len(active):
            mid = (lo + hi) >> 1
            mid_values = self._low(mid)
            is_match[active[mid_values == keys]] = True
            too_small = mid_values < keys
            lo = np.where(too_small, mid + 1, lo)
            hi = np.where(too_small, hi, mid)
            start[active] = lo
            remaining = np.flatnonzero(lo < hi)
            active = active[remaining]
            lo = lo[remaining]
            hi = hi[remaining]
            keys = keys[remaining]
        return start, is_match

    def _low(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(len(self.lows) - 7, "<i8", self.lows, strides=(1,))
        bit_offsets = indices * self.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )

    @cached_property
    def _ones(self) -> "_SetBits":
        return _SetBits(self.highs.view("<u8"), 0)

    @cached_property
    def _zeros(self) -> "_SetBits":
        return _SetBits(self.highs.view("<u8"), 2**64 - 1)


class _SetBits:
    """Finds the n-th set bit of a bit vector XORed with `xor_mask`, using 64-bit word popcounts."""

    def __init__(self, words: np.ndarray, xor_mask: int) -> None:
        self._words = words
        self._flip = np.uint64(xor_mask)
        self._before = np.append(
            0, np.cumsum(np.bitwise_count(words ^ self._flip), dtype=np.int64)
        )
        self.total = int(self._before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._before, ranks, "right") - 1
        bits = self._words[word_idx] ^ self._flip
        ranks = (ranks - self._before[word_idx]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_count = np.bitwise_count(bits & np.uint64((1 << half_width) - 1))
            in_upper = ranks >= lower_count
            shift = in_upper * np.uint8(half_width)
            ranks -= lower_count * in_upper
            bit_offsets += shift
            bits >>= shift
        return (
            word_idx * 64
            + bit_offsets
            + _SET_BIT_POSITIONS[bits.astype(np.uint8), ranks]
        )
