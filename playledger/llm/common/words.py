"""Tokenization of text batches into word ids, and hashing of word sequences."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from playledger.llm.common.arrays import read_64bit_at, from_binary, segment_sums

# Sentinel word hashes that mark the start and end of a text.
START, END = (1 << 62) + 1, (1 << 62) + 2

# The odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB

_EIGHT_SPACES = 0x2020202020202020

# Words longer than this many bytes are hashed individually instead of on the vectorized path.
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts tokenized on ASCII whitespace, with ASCII letters lowercased.

    ``numbers`` holds each word's index into ``vocabulary``, concatenated across texts, and
    ``lengths`` holds the word count of each text.
    """

    numbers: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize ``texts``, which must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = pc.dictionary_encode(tokens.filter(is_word))
        lengths = segment_sums(is_word, pc.list_value_length(token_lists).to_numpy())
        return cls(
            encoded.indices.to_numpy().astype(np.int64), lengths, encoded.dictionary
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a non-negative 63-bit hash of each distinct word, stable across tasks."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return (hashes >> 1).view(np.int64)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, concatenated across texts."""
        return self.vocabulary_hashes()[self.numbers]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of non-negative 63-bit word hashes, and the word count of each text.

    Tokenization matches :class:`TokenizedTexts`, but the hashes differ. They are computed directly
    from the bytes, eight at a time, which is much cheaper when no vocabulary is needed.
    """
    empty = pa.scalar("", texts.type)
    padding = pa.scalar(" " * 8, texts.type)
    padded = pc.binary_join_element_wise(empty, pc.ascii_lower(texts), empty, padding)
    data, text_offsets = from_binary(padded)
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]

    def read_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        # Only a space XORs to a zero byte, so a word's last block can safely be zero-padded.
        return (read_64bit_at(data, offsets) ^ _EIGHT_SPACES) << 8 * np.maximum(
            8 - remaining, 0
        )

    hashes = chained(0, read_blocks(starts, sizes))
    pending = np.flatnonzero(sizes > 8)
    for consumed in range(8, _SHORT_WORD_BYTES, 8):
        remaining = sizes[pending] - consumed
        hashes[pending] = chained(
            hashes[pending], read_blocks(starts[pending] + consumed, remaining)
        )
        pending = pending[remaining > 8]
    hashes = hashes.view(np.uint64)
    buffer = memoryview(data)
    spans = zip(starts[pending].tolist(), sizes[pending].tolist())
    hashes[pending] = [
        xxh3_64_intdigest(buffer[start : start + size]) for start, size in spans
    ]
    hashes >>= 1
    return hashes.view(np.int64), np.diff(np.searchsorted(starts, text_offsets))


def chained(sequences: np.ndarray | int, words: np.ndarray) -> np.ndarray:
    """Extend each sequence hash by one word. The empty sequence has hash 0."""
    mixed = np.array(sequences, np.int64, copy=None, ndmin=1).view(np.uint64) * _GOLDEN
    mixed = mixed + words.astype(np.int64, copy=False).view(np.uint64)
    for shift, multiplier in ((30, _MIX_FIRST), (27, _MIX_SECOND)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row as a sequence of words."""
    return reduce(chained, rows.T, np.zeros(len(rows), np.int64))
