"""Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, 2010), with escapes for outliers.

The top 4 bits of a 64-bit word select how many equal-width slots its other 60 bits hold, least
significant first. A slot stores an id plus one. A value of 0 is an escape: the id is the next entry
in a separate array, so one large id does not widen the adjacent slots. Words never span blocks of
``BLOCK_IDS`` ids, and the block offsets allow any range to be decoded independently.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

BLOCK_IDS = 1024

# Number of slots per word, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS_PER_SLOT = 60 // SLOTS

# Candidate bit widths above which values are escaped; the last disables escaping.
_ESCAPE_BITS = (8, 10, 12, 15, 20, 60)
_SAMPLE_IDS = 16 * BLOCK_IDS


class EncodedIds(NamedTuple):
    """Encoded ids. Row b of ``offsets`` counts the ids, words and escapes before block b."""

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        """Encode all ids using the escape threshold that best compresses the first blocks."""
        trials = {bits: _encode(ids[:_SAMPLE_IDS], bits) for bits in _ESCAPE_BITS}
        sizes = {
            bits: trial.words.nbytes + trial.escapes.nbytes
            for bits, trial in trials.items()
        }
        return _encode(ids, min(sizes, key=sizes.get))

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        """Concatenate encoded parts without re-encoding them."""
        words, escapes, offsets = zip(*parts)
        block_sizes = np.concatenate([np.diff(part, axis=0) for part in offsets])
        return cls(
            np.concatenate(words),
            np.concatenate(escapes),
            _compute_offsets(block_sizes),
        )

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)``, reading only the blocks containing them."""
        start_offsets = self.offsets[
            np.searchsorted(self.offsets[:, 0], start, "right") - 1
        ]
        end_offsets = self.offsets[np.searchsorted(self.offsets[:, 0], stop)]
        words = self.words[start_offsets[1] : end_offsets[1]]
        selectors = (words >> 60).astype(np.uint8)
        word_starts = np.cumsum(SLOTS[selectors]) - SLOTS[selectors]
        values = np.empty(end_offsets[0] - start_offsets[0], np.uint64)
        for word_indices, num_slots, bits in _group_by_selector(selectors):
            group_words = words[word_indices]
            starts = word_starts[word_indices]
            for slot in range(num_slots):
                values[starts + slot] = (group_words >> slot * bits) & ((1 << bits) - 1)
        ids = (values - 1).astype("<u4")
        ids[values == 0] = self.escapes[start_offsets[2] : end_offsets[2]]
        return ids[start - start_offsets[0] : stop - start_offsets[0]]


def _encode(ids: np.ndarray, escape_bits: int) -> EncodedIds:
    values = ids.astype(np.uint64) + 1
    escaped = np.flatnonzero(values >= 1 << escape_bits)
    values[escaped] = 0
    word_starts, selectors = _select_word_layouts(np.frexp(values)[1])
    words = selectors.astype("<u8") << 60
    for word_indices, num_slots, bits in _group_by_selector(selectors):
        starts = word_starts[word_indices]
        words[word_indices] |= sum(
            values[starts + slot] << slot * bits for slot in range(num_slots)
        )
    bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    offsets = [
        bounds,
        np.searchsorted(word_starts, bounds),
        np.searchsorted(escaped, bounds),
    ]
    return EncodedIds(
        words, ids[escaped].astype("<u4"), np.column_stack(offsets).astype("<i8")
    )


def _select_word_layouts(bit_widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily assign values to words and return each word's start index and selector."""
    num_blocks = -(-len(bit_widths) // BLOCK_IDS)
    sentinel_width = 64
    padded_widths = np.full(num_blocks * BLOCK_IDS, sentinel_width, np.uint8)
    padded_widths[: len(bit_widths)] = bit_widths
    max_widths = padded_widths.reshape(num_blocks, BLOCK_IDS)

    # Find the best selector at every position. Each slot count is at most twice the previous one,
    # so the sliding maximum width can be computed from two overlapping shorter windows.
    best_selectors = np.full(max_widths.shape, len(SLOTS) - 1, np.uint8)
    for selector in reversed(range(len(SLOTS) - 1)):
        extra_slots = SLOTS[selector] - SLOTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_slots], max_widths[:, extra_slots:]
        )
        best_selectors[:, : max_widths.shape[1]] -= max_widths <= int(
            BITS_PER_SLOT[selector]
        )
    best_selectors = best_selectors.ravel()

    # Advance one word at a time, vectorized across all blocks.
    is_word_start = np.zeros(len(bit_widths), bool)
    cursors = np.arange(0, len(bit_widths), BLOCK_IDS)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SLOTS[best_selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_IDS > 0) & (cursors < len(bit_widths))]
    word_starts = np.flatnonzero(is_word_start)
    return word_starts, best_selectors[word_starts]


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return the word indices, slot count and bits per slot for each selector in use."""
    return [
        (
            np.flatnonzero(selectors == selector),
            int(SLOTS[selector]),
            int(BITS_PER_SLOT[selector]),
        )
        for selector in np.flatnonzero(np.bincount(selectors)).tolist()
    ]


def _compute_offsets(block_sizes: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(block_sizes, axis=0, include_initial=True).astype("<i8")
