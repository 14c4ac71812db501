"""Elias-Fano encoding of a non-decreasing sequence, searchable without decompression.

The low bits of each value are bit-packed. For the high bits, the value at index i sets the bit
``high + i + 1`` of a bit vector, so ones mark values and zeros mark increments of the high part.
This takes about 2 + log2(max_value / length) bits per value. All lookups are vectorised.
"""

from typing import NamedTuple, Self

import numpy as np

from playledger.llm.common.arrays import read_64bit_at

# Ensures that the low bits of a value always fit in a single eight-byte read.
_MAX_LOW_BITS = 56

# Row b lists the positions of the set bits in byte b.
_ONES_IN_BYTE = np.argsort(
    np.arange(256)[:, None] >> np.arange(8) & 1 == 0, kind="stable"
)


class EliasFano(NamedTuple):
    """An encoded sequence. ``ones`` and ``zeros`` count the bits before each word of ``high``."""

    low_bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode non-negative, non-decreasing 64-bit integers."""
        length = len(values)
        max_value = int(values.max(initial=0))
        low_bits = min(
            max((max_value // max(length, 1)).bit_length() - 1, 0), _MAX_LOW_BITS
        )

        lows = np.zeros(-(-length // 64) * 64, np.uint64)
        lows[:length] = values & (1 << low_bits) - 1
        # Each block of 64 values fills ``low_bits`` words with the same layout.
        words = np.zeros((low_bits + 2, len(lows) // 64), "<u8")
        for i, column in enumerate(lows.reshape(-1, 64).T):
            word, shift = divmod(i * low_bits, 64)
            words[word] |= column << shift
            if shift + low_bits > 64:
                words[word + 1] |= column >> 64 - shift
        low = np.pad(words[:low_bits].T.ravel(), (0, 2))[: length * low_bits // 64 + 2]

        bits = np.zeros(((max_value >> low_bits) + length + 2) // 64 * 64 + 64, bool)
        bits[(values >> low_bits) + np.arange(length) + 1] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.cumulative_sum(
            np.bitwise_count(high), dtype="<i4", include_initial=True
        )
        zeros = 64 * np.arange(len(ones), dtype="<i4") - ones
        return cls(np.array(low_bits), low, high, ones, zeros)

    def length(self) -> int:
        """Return the number of values."""
        return int(self.ones[-1])

    def values_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return self._select(
            indices, ones=True
        ) - indices - 1 << self.low_bits | self._lows(indices)

    def successors(
        self,
        values: np.ndarray,
        start: np.ndarray | int = 0,
        stop: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match.

        Only indices in the range ``[start, stop)`` are searched.
        """
        highs = np.minimum(values >> self.low_bits, self.zeros[-1] - 2)
        lows = values & (1 << int(self.low_bits)) - 1
        zero_ranks = np.append(highs, highs + 1)
        bounds = (self._select(zero_ranks, ones=False) - zero_ranks).reshape(2, -1)
        first, end = np.clip(bounds, start, stop, out=bounds)

        # Binary search the values with the same high part until one candidate remains.
        active = np.flatnonzero(end - first > 1)
        left, targets = first[active], lows[active]
        sizes = end[active] - left
        while len(active):
            # Extra steps are no-ops for finished searches and cost less than filtering them out.
            for _ in range(3):
                halves = sizes >> 1
                left += halves * (self._lows(left + halves - 1) < targets)
                sizes -= halves
            first[active] = left
            unfinished = np.flatnonzero(sizes > 1)
            active, left, targets, sizes = (
                a[unfinished] for a in (active, left, targets, sizes)
            )
        candidates = self._lows(first)
        in_range = first < end
        return first + (in_range & (candidates < lows)), in_range & (candidates == lows)

    def _lows(self, indices: np.ndarray) -> np.ndarray:
        if not (low_bits := int(self.low_bits)):
            return np.zeros_like(indices)
        bit_offsets = indices * low_bits
        lows = read_64bit_at(self.low, bit_offsets >> 3)
        lows >>= bit_offsets & 7
        lows &= (1 << low_bits) - 1
        return lows

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the bit vector positions of the ones (or zeros) with the given ranks."""
        if len(ranks) > len(self.high):
            # With this many queries, one scan of the bit vector is cheaper than a search for each.
            octets = (self.high if ones else ~self.high).view(np.uint8)
            return np.flatnonzero(np.unpackbits(octets, bitorder="little").view(bool))[
                ranks
            ]
        counts = self.ones if ones else self.zeros
        word = np.searchsorted(counts, ranks.astype(counts.dtype), "right") - 1
        bits = self.high[word] if ones else ~self.high[word]
        remaining = (ranks - counts[word]).astype(np.uint8)
        offset = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_count = np.bitwise_count(bits.astype(half_dtype))
            in_upper_half = remaining >= lower_count
            shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            remaining -= lower_count * in_upper_half
            offset += shift
            bits = (bits >> shift).astype(half_dtype)
        return 64 * word + offset + _ONES_IN_BYTE[bits, remaining]
