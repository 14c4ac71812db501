"""Encode batches of texts as token ids, using a ``tokenizers`` vocabulary file."""

import json
import os
import string
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playledger.llm.common.arrays import from_binary, pad_lists, to_binary

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_REMEMBERED_BYTES = 12 << 20
_IDS_TYPE = pa.large_list(pa.uint32())

# Byte lookup tables for ASCII whitespace and possible lead bytes of any UTF-8 whitespace.
_IS_WHITESPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def default_vocabulary() -> str:
    """Return the path of the default byte-level vocabulary under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def encode_texts(
    texts: pa.Array, vocabulary: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text lengths, with ``end_id`` appended to each text.

    No other special tokens are added, and special token strings in the input are encoded as plain
    text. The vocabulary file must be at the same path on every executor.
    """
    ids, lengths = _get_encoder(vocabulary).encode(texts)
    return (
        pad_lists(ids, lengths, [], [end_id])[0].astype("<u4", copy=False),
        lengths + 1,
    )


class _CachingEncoder:
    """A tokenizer wrapper with an LRU cache of token ids per word.

    A byte-level tokenizer never merges across word boundaries, so a text's ids are the
    concatenation of its words' ids. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _splits_at_words(self.tokenizer)
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], _IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_words:
            ids = self._tokenize(texts)
            return ids.values.to_numpy(), np.diff(ids.offsets)
        data, text_offsets = from_binary(texts)
        word_offsets = _word_boundaries(data, text_offsets)
        words = pc.dictionary_encode(to_binary(data, word_offsets))
        ids = self._recall(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids.values.to_numpy(), np.diff(token_offsets)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return ids for distinct words, tokenizing cache misses and evicting LRU entries."""
        positions = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        is_hit = positions >= 0
        misses = np.setdiff1d(
            np.arange(len(words)), positions[is_hit], assume_unique=True
        )
        ids = pa.concat_arrays(
            [self.ids.filter(is_hit), self._tokenize(words.take(misses))]
        )
        ids = ids.take(
            pc.inverse_permutation(np.concatenate([positions[is_hit], misses]))
        )
        words_by_recency = pa.concat_arrays([words, self.words.filter(~is_hit)])
        capacity = np.searchsorted(
            from_binary(words_by_recency)[1][1:], _REMEMBERED_BYTES
        )
        self.words = words_by_recency[:capacity]
        self.ids = pa.concat_arrays([ids, self.ids.filter(~is_hit)])[:capacity]
        return ids

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        id_batches = [pa.array([], _IDS_TYPE)]
        for batch in batched(
            texts.cast(pa.large_string()).to_numpy(zero_copy_only=False), 256
        ):
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)
            )
        return pa.concat_arrays(id_batches)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: str) -> _CachingEncoder:
    """Return this Python worker's encoder, single-threaded as Spark runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(vocabulary)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    return (
        expected.items() <= config.items()
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the texts can safely be split into words.

    A word includes its leading space, but no other whitespace or trailing punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    non_letters = np.flatnonzero(data[:-1] < ord("A"))
    spaces = non_letters[_IS_WHITESPACE[data[non_letters]]]
    spaces = spaces[~_MAY_START_WHITESPACE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
    is_boundary[spaces] = True
    is_boundary[spaces[data[spaces] != ord(" ")] + 1] = True
    is_boundary[non_letters[_IS_LETTER[data[non_letters - 1]]]] = True
    return np.flatnonzero(is_boundary)
