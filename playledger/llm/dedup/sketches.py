"""Shingle sets, MinHash LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

Every MinHash sample flips one bit of a bitmap. Samples that two sets share cancel out when their
bitmaps are XORed, so the remaining bits estimate how many samples differ. More similar sets have
fewer collisions among those bits, which makes the estimate most accurate for high similarities.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa

from playledger.llm.common.arrays import (
    lengths_to_offsets,
    factorize,
    pad_lists,
    concat_ranges,
)
from playledger.llm.common.words import TokenizedTexts, chained

SKETCH_BITS = 1024

# Probability that a pair exactly at the threshold shares no band. Lower for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-6

_BAND_BUDGET = 48
_MAX_BAND_SAMPLES = 16
_NO_WORD = -1


@dataclass(frozen=True)
class Similarity:
    """A minimum Jaccard similarity, ``threshold``, over shingles of ``shingle_words`` words.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold in (0, 1]"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of LSH bands and samples per band, using the longest bands within budget."""
        for band_size in range(_MAX_BAND_SAMPLES, 0, -1):
            mismatch_prob = max(1 - self.threshold**band_size, FALSE_NEGATIVE_RATE)
            num_bands = math.ceil(math.log(FALSE_NEGATIVE_RATE, mismatch_prob))
            if num_bands <= _BAND_BUDGET:
                break
        return num_bands, band_size

    def summarise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct shingle count, LSH band keys and odd sketch of each text."""
        words = TokenizedTexts.of(texts)
        columns, counts = self._shingles(words.hashes(), words.lengths)
        hashes = reduce(chained, columns, 0)
        sizes = np.array(
            [len(_sorted_unique(group)) for group in _split_by_text(hashes, counts)]
        )
        signatures = self._min_hashes(hashes.astype(np.uint32), counts)

        salted = chained(np.arange(1, signatures.shape[1] + 1), signatures)
        band_keys = np.bitwise_xor.reduce(
            salted.reshape(len(texts), *self.banding), axis=2
        )
        parity = np.zeros((len(texts), SKETCH_BITS), np.uint8)
        np.bitwise_xor.at(
            parity, (np.arange(len(texts))[:, None], salted % SKETCH_BITS), 1
        )
        return sizes, band_keys, np.packbits(parity, axis=1).view(np.uint64)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity between the ``left`` and ``right`` odd sketches."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for left_bits, right_bits in zip(left.T, right.T):
            distances += np.bitwise_count(left_bits[:, None] ^ right_bits)
        parity_bias = (
            np.maximum(SKETCH_BITS - 2 * np.arange(SKETCH_BITS + 1), 1) / SKETCH_BITS
        )
        similarities = 1 + SKETCH_BITS * np.log(parity_bias) / (
            4 * math.prod(self.banding)
        )
        return np.maximum(similarities, 0)[distances]

    def may_reach(self, estimates: np.ndarray) -> np.ndarray:
        """Return whether each estimate is at least the threshold minus six standard errors."""
        variance = self.threshold * (1 - self.threshold) / math.prod(self.banding)
        return estimates >= self.threshold - 6 * math.sqrt(variance)

    def full_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle ids, which are collision-free within this batch."""
        words = TokenizedTexts.of(texts)
        columns, counts = self._shingles(words.numbers, words.lengths)
        radix = len(words.vocabulary) + 1
        shingle_ids = reduce(
            lambda acc, word: factorize(acc * radix + word)[0], columns, 0
        )
        return [_sorted_unique(group) for group in _split_by_text(shingle_ids, counts)]

    def reaches(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each Jaccard similarity meets the threshold, using exact arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )

    def _shingles(
        self, words: np.ndarray, lengths: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return all shingles as one array per word position, and the shingle count per text."""
        padded, offsets = pad_lists(
            words, lengths, [], [_NO_WORD] * (self.shingle_words - 1)
        )
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        shingle_starts = concat_ranges(offsets, counts)
        return [padded[shingle_starts + i] for i in range(self.shingle_words)], counts

    def _min_hashes(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute each text's MinHash signature, which is all zeros if it has no shingles."""
        multipliers = (
            chained(1, np.arange(math.prod(self.banding))).astype(np.uint32) | 1
        )
        starts = lengths_to_offsets(counts)[:-1][counts > 0]
        permuted = np.empty_like(hashes)
        mins = [
            np.minimum.reduceat(np.multiply(hashes, m, permuted), starts)
            for m in multipliers
        ]
        signatures = np.zeros((len(counts), len(multipliers)), np.uint32)
        signatures[counts > 0] = np.transpose(mins)
        return signatures


def _split_by_text(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    return np.split(values, np.cumsum(counts))[:-1]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
