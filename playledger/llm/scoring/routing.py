"""Shard assignment and word encoding for the n-grams of a trie model.

N-grams are partitioned by first word, so one shard holds that word's entire subtree. A *hot*
prefix, one covering a sizeable fraction of a shard's tokens, is split by adding the next word to
the partition key. Frequent words are encoded by rank and all others by hash. Neither the
partitioning nor the encoding affects scores.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from playledger.llm.common.arrays import (
    factorize,
    pad_lists,
    lookup_indices,
    concat_ranges,
)
from playledger.llm.common.tasks import Columns, map_texts
from playledger.llm.common.words import END, START, chained, hash_words

# Limits on what is collected to the driver: ranked words, and hot prefixes of each length.
MAX_RANKED_WORDS = 1 << 19
MAX_HOT_PREFIXES = 1 << 22

# A prefix is hot if fewer than this many prefixes of its size would fill a shard.
_PREFIXES_PER_SHARD = 8

_SLOTS_PER_WORD = 4


@dataclass(frozen=True)
class NGrams:
    """The n-grams starting at each token of a chunk, as positions in a flat array of word hashes.

    An n-gram consists of the ``words`` at the offsets ``steps`` from its position.

    The same boundary token marks the start and end of a text, so a text of n words has n + 1
    n-grams: one starting at the leading boundary and one at each word, padded with boundary tokens.
    Counting their first words therefore counts every word once, plus one end token per text.
    """

    words: np.ndarray
    places: np.ndarray
    steps: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Self:
        """Extract the n-grams of length ``order``."""
        hashes, lengths = hash_words(texts)
        words, starts = pad_lists(hashes, lengths, [END], [END] * (order - 1))
        return cls(
            words, concat_ranges(starts, lengths + 1), np.arange(order), lengths + 1
        )

    @classmethod
    def backwards(cls, texts: pa.Array, order: int) -> Self:
        """Extract the n-gram ending at each token, in reverse word order.

        N-grams are padded with start tokens, which here are distinct from the end token. Each text
        begins with one extra n-gram consisting only of start tokens.
        """
        hashes, lengths = hash_words(texts)
        words, starts = pad_lists(hashes, lengths, [START] * order, [END])
        return cls(
            words,
            concat_ranges(starts + order - 1, lengths + 2),
            -np.arange(order),
            lengths + 1,
        )

    def prefix_keys(self) -> list[np.ndarray]:
        """Return the n-grams' prefix hashes, one array per prefix length, shortest first."""
        hashes = (self.words[self.places + offset] for offset in self.steps)
        return list(accumulate(hashes, chained, initial=0))[1:]


class Routing(NamedTuple):
    """Lookup tables of frequent word hashes by rank, their ranks in hash order, and hot prefixes.

    ``ranks_by_slot`` maps a hash's low bits to the lowest rank in that slot, or -1 if it is empty.
    """

    ranked_words: np.ndarray
    ranks_by_hash: np.ndarray
    ranks_by_slot: np.ndarray
    hot_keys: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, n_tokens: int, shards: int) -> Self:
        """Build the routing from the :func:`prefix_counts` of a corpus of ``n_tokens`` tokens."""
        # Both filters bound the result size, as counts of one length sum to at most ``n_tokens``.
        hot_threshold = n_tokens // min(shards * _PREFIXES_PER_SHARD, MAX_HOT_PREFIXES)
        hot = counts.filter(col("count") > max(hot_threshold, 1))
        frequent = counts.filter("is_word").filter(
            col("count") > n_tokens // MAX_RANKED_WORDS // 32
        )
        ranked = frequent.orderBy(desc("count"), "hash").limit(MAX_RANKED_WORDS)

        hot = hot.toArrow()
        words = ranked.select("hash").toArrow()["hash"].to_numpy()
        hashes = hot["hash"].to_numpy()
        hot_keys = np.where(hot["is_word"].to_numpy(), chained(0, hashes), hashes)
        words = words if len(words) else np.array([END])
        return cls.ranking(words, hot_keys)

    @classmethod
    def ranking(cls, words: np.ndarray, hot_keys: np.ndarray) -> Self:
        """Build the routing from a non-empty array of distinct word hashes in rank order."""
        by_slot = np.full(
            _SLOTS_PER_WORD << (len(words) - 1).bit_length(), -1, np.int32
        )
        slots, ranks = np.unique(words & len(by_slot) - 1, return_index=True)
        by_slot[slots] = ranks
        return cls(words, np.argsort(words), by_slot, hot_keys)

    def is_hot(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the prefixes that are split across shards."""
        return lookup_indices(self.hot_keys, keys) >= 0

    def address(
        self, grams: NGrams, shards: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct n-grams as rows of word codes, their shard IDs and inverse indices."""
        prefixes = grams.prefix_keys()
        inverse, first_indices = factorize(prefixes[-1])
        partition_keys = prefixes[0][first_indices]
        rows = np.arange(len(first_indices))
        for next_keys in prefixes[1:]:
            rows = rows[self.is_hot(partition_keys[rows])]
            partition_keys[rows] = next_keys[first_indices[rows]]

        codes = self.word_codes(grams.words).take(
            np.add.outer(grams.steps, grams.places[first_indices])
        )
        return codes.T, partition_keys % shards, inverse

    def word_codes(self, hashes: np.ndarray) -> np.ndarray:
        """Encode each word as its rank, falling back to its hash if it is unranked."""
        codes = self.ranks_by_slot.take(hashes & len(self.ranks_by_slot) - 1).astype(
            np.int64
        )
        misses = np.flatnonzero(self.ranked_words.take(codes) != hashes)
        collisions = misses[codes[misses] >= 0]
        collisions = collisions[np.argsort(hashes[collisions])]
        indices = np.searchsorted(
            self.ranked_words, hashes[collisions], sorter=self.ranks_by_hash
        )
        codes[collisions] = self.ranks_by_hash.take(indices, mode="clip")
        rare = misses[self.ranked_words[codes[misses]] != hashes[misses]]
        codes[rare] = hashes[rare]
        return codes

    def word_hashes(self, codes: np.ndarray) -> np.ndarray:
        """Decode the output of :meth:`word_codes` back to word hashes."""
        is_rank = codes < len(self.ranked_words)
        return np.where(is_rank, self.ranked_words.take(codes, mode="clip"), codes)


def prefix_counts(
    texts: DataFrame,
    order: int,
    grams_of: Callable[[pa.Array, int], NGrams] = NGrams.of,
) -> DataFrame:
    """Return the ``count`` per ``hash`` for every word and every potentially hot context.

    Word counts are exact. A longer context is counted only in chunks where it occurs more than
    once, which is enough to detect whether it is hot.
    """
    count_chunk = partial(_count_chunk_prefixes, grams_of, order)
    partial_counts = map_texts(
        texts, count_chunk, "is_word boolean, hash long, count long"
    )
    return partial_counts.groupBy("is_word", "hash").agg(F.sum("count").alias("count"))


def _count_chunk_prefixes(
    grams_of: Callable[[pa.Array, int], NGrams], order: int, chunk: pa.RecordBatch
) -> Columns:
    contexts = grams_of(chunk["text"], order - 1)
    vocabulary, count = np.unique(contexts.words[contexts.places], return_counts=True)
    hashes, counts = [vocabulary], [count]
    for keys in contexts.prefix_keys()[1:]:
        unique_keys, count = np.unique(keys, return_counts=True)
        hashes.append(unique_keys[count > 1])
        counts.append(count[count > 1])
    hashes = np.concatenate(hashes)
    counts = np.concatenate(counts)
    is_word = np.arange(len(hashes)) < len(vocabulary)
    return {"is_word": is_word, "hash": hashes, "count": counts}
