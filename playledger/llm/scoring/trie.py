"""One shard of an n-gram model as an Elias-Fano trie (Pibiri and Venturini, 2017).

A frequent word's ID is its rank; the shard's rare words get the subsequent IDs in hash order. On
each level, monotone *pointers* give every parent its range of children. A child is stored as its
word ID plus the last value before that range, which makes the whole level monotone as well, so
finding a child takes one successor search relative to its context. Probabilities and backoff
weights are quantised to one byte each.

A shard has only a partial count for each hot prefix. A trie is therefore first built with counts,
then finalised by replacing them with probabilities once the partial counts have been aggregated.
"""

from collections.abc import Mapping
from typing import NamedTuple, Self

import numpy as np

from playledger.llm.common.array_files import Arrays
from playledger.llm.common.arrays import (
    lengths_to_offsets,
    downcast,
    lookup_indices,
    argsort_rows,
)
from playledger.llm.common.words import chained
from playledger.llm.scoring import varints
from playledger.llm.scoring.elias_fano import EliasFano
from playledger.llm.scoring.routing import Routing

# Codes are evenly spaced in sqrt(-log10(value)), so common values get the highest precision.
_MIN_LOG10 = -12
BACKOFF_CODEBOOK = 10.0 ** (_MIN_LOG10 * (np.arange(256) / 255) ** 2)
PROBABILITY_CODEBOOK = np.append(0, BACKOFF_CODEBOOK[1:])

HOT_COUNT_COLUMNS = ("hot", "context", "occurrences", "followers")


class Level(NamedTuple):
    """A shard's sorted n-grams of one length. ``hot`` is an index into the hot keys, or -1."""

    parents: np.ndarray
    words: np.ndarray
    occurrences: np.ndarray
    followers: np.ndarray
    hot: np.ndarray


class Counts(NamedTuple):
    """All distinct prefixes of a shard's n-grams, and the sorted hashes of its rare words."""

    levels: list[Level]
    rare_words: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, occurrences: np.ndarray, routing: Routing) -> Self:
        """Aggregate rows of word codes and their occurrence counts by prefix."""
        words = grams.T.copy()
        rare = np.flatnonzero(words >= len(routing.ranked_words))
        rare_words, inverse = np.unique(words.take(rare), return_inverse=True)
        words.put(rare, len(routing.ranked_words) + inverse)
        prefixes, group_ids = _prefixes(words)

        hashes = np.append(routing.ranked_words, rare_words)
        keys = np.zeros(1, np.int64)
        hot = []
        for parents, last_words in prefixes[:-1]:
            keys = chained(keys[parents], hashes[last_words])
            hot.append(lookup_indices(routing.hot_keys, keys))
        hot.append(np.full(len(prefixes[-1][0]), -1, np.int32))

        levels = []
        child_to_parent = np.empty(0, np.int64)
        for (parents, last_words), hot_indices in zip(prefixes[::-1], hot[::-1]):
            occurrences = np.bincount(group_ids, occurrences).astype(np.int64)
            followers = np.bincount(child_to_parent, minlength=len(parents))
            levels.append(
                Level(parents, last_words, occurrences, followers, hot_indices)
            )
            group_ids = child_to_parent = parents
        return cls(levels[::-1], rare_words)

    def hot_shares(self) -> dict[str, np.ndarray]:
        """Return the shard's partial counts for hot prefixes, keyed by ``HOT_COUNT_COLUMNS``."""
        parts, contexts = [], np.array([-1])
        for level, next_level in zip(self.levels, self.levels[1:]):
            nodes = np.flatnonzero(level.hot >= 0)
            # A child that is itself hot appears in many shards, so it is counted after aggregation.
            hot_followers = np.bincount(
                next_level.parents[next_level.hot >= 0], minlength=len(level.hot)
            )
            counts = (
                level.occurrences[nodes],
                level.followers[nodes] - hot_followers[nodes],
            )
            parts.append(
                np.stack([level.hot[nodes], contexts[level.parents[nodes]], *counts])
            )
            contexts = level.hot
        return dict(zip(HOT_COUNT_COLUMNS, np.hstack(parts)))


class HotPrefixes(NamedTuple):
    """Global counts and quantised weights of the hot prefixes, aligned with the hot keys."""

    occurrences: np.ndarray
    followers: np.ndarray
    probabilities: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(cls, totals: Mapping[str, np.ndarray], n_keys: int, discount: float) -> Self:
        """Build from :meth:`Counts.hot_shares` summed across all shards."""
        hot_indices = totals["hot"]
        contexts = totals["context"]
        children = hot_indices[contexts >= 0]
        contexts = contexts[contexts >= 0]
        occurrences = np.zeros(n_keys, np.int64)
        followers = np.bincount(contexts, minlength=n_keys)
        occurrences[hot_indices] = totals["occurrences"]
        followers[hot_indices] += totals["followers"]
        prob_codes = np.zeros(n_keys, np.uint8)
        prob_codes[children] = _probabilities(
            occurrences[children], occurrences[contexts], discount
        )
        return cls(
            occurrences,
            followers,
            prob_codes,
            _backoffs(occurrences, followers, discount),
        )


def build_count_trie(counts: Counts, discount: float) -> Arrays:
    """Build a trie of counts, pruning n-grams with no probability mass left after discounting."""
    arrays, keep_mask = _encode_sequence("vocabulary", counts.rare_words), np.ones(
        1, bool
    )
    for depth, level in enumerate(counts.levels, 1):
        parent_mask = keep_mask
        keep_mask = (level.occurrences > discount) | (level.hot >= 0) | (depth == 1)
        if not keep_mask.all():
            level = Level(*(field[keep_mask] for field in level))
        pointers = lengths_to_offsets(
            np.bincount(level.parents, minlength=len(parent_mask))[parent_mask]
        )
        gaps = np.diff(level.words, prepend=0)
        first_children = pointers[pointers < len(level.words)]
        gaps[first_children] = level.words[first_children] + 1
        arrays |= {
            **_encode_sequence(f"pointers{depth}", pointers),
            **_encode_sequence(f"words{depth}", lengths_to_offsets(gaps)),
            f"draft.occurrences{depth}": varints.encode(level.occurrences)[0],
        }
        if depth < len(counts.levels):
            nodes = np.flatnonzero(level.hot >= 0)
            arrays[f"draft.followers{depth}"] = varints.encode(level.followers)[0]
            arrays[f"draft.hot{depth}"] = np.stack([nodes, level.hot[nodes]])
    return arrays


def finalise_trie(
    count_trie: Arrays, hot: HotPrefixes, order: int, discount: float
) -> Arrays:
    """Convert a trie's counts to probabilities and backoff weights using absolute discounting."""
    arrays = {
        name: array
        for name, array in count_trie.items()
        if not name.startswith("draft.")
    }
    counts = [
        varints.decode(count_trie[f"draft.occurrences{n}"]) for n in range(1, order + 1)
    ]
    for depth, occurrences in enumerate(counts[:-1], 1):
        followers = varints.decode(count_trie[f"draft.followers{depth}"])
        nodes, indices = count_trie[f"draft.hot{depth}"]
        occurrences[nodes], followers[nodes] = (
            hot.occurrences[indices],
            hot.followers[indices],
        )
        arrays[f"backoffs{depth}"] = _backoffs(occurrences, followers, discount)
    for depth, (context_counts, occurrences) in enumerate(zip(counts, counts[1:]), 2):
        pointers = _load_sequence(count_trie, f"pointers{depth}").values_at(
            np.arange(len(context_counts) + 1)
        )
        totals = np.repeat(context_counts, np.diff(pointers))
        arrays[f"probabilities{depth}"] = _probabilities(occurrences, totals, discount)
    return arrays | {"occurrences": downcast(counts[0])}


def walk_trie(
    trie: Arrays, hot: HotPrefixes, routing: Routing, grams: np.ndarray
) -> np.ndarray:
    """Match the longest prefix of each row of word codes, searching once per distinct prefix.

    Returns one row per n-gram: the count of its first word, followed by quantised codes for the
    unigram backoff weight, the bigram probability, the bigram backoff weight, and so on. All values
    beyond the longest match are 0.
    """
    words = grams.T.copy()
    vocabulary = _load_sequence(trie, "vocabulary")
    rare = np.flatnonzero(words >= len(routing.ranked_words))
    indices, is_known = vocabulary.successors(words.take(rare))
    words.put(
        rare,
        len(routing.ranked_words) + np.where(is_known, indices, vocabulary.length()),
    )
    prefixes, prefix_ids = _prefixes(words)

    levels, nodes = [], np.zeros(1, np.int64)
    for depth, (parents, last_words) in enumerate(prefixes, 1):
        found, children = _children(trie, depth, nodes, parents, last_words)
        nodes = np.full(len(parents), -1)
        nodes[found] = children
        levels.append((depth, parents, found, children))

    results = np.zeros((2 * len(words) - 1, len(grams)), np.int64)
    for depth, parents, found, children in reversed(levels):
        names = (
            f"probabilities{depth}" if depth > 1 else "occurrences"
        ), f"backoffs{depth}"
        for column, name in zip(results[2 * depth - 2 :], names):
            values = np.zeros(len(parents), trie[name].dtype)
            values[found] = trie[name][children]
            column[:] = values.take(prefix_ids)
        prefix_ids = parents[prefix_ids]

    # A traversal may have stopped at a hot prefix that has no n-grams in this shard.
    rows = np.flatnonzero(results[-1] == 0)
    keys = np.zeros(len(rows), np.int64)
    for position, codes in enumerate(grams.T[:-1]):
        keys = chained(keys, routing.word_hashes(codes[rows]))
        indices = lookup_indices(routing.hot_keys, keys)
        hot_matches = np.flatnonzero(indices >= 0)
        rows = rows[hot_matches]
        keys = keys[hot_matches]
        indices = indices[hot_matches]
        results[2 * position, rows] = (
            hot.probabilities if position else hot.occurrences
        )[indices]
        results[2 * position + 1, rows] = hot.backoffs[indices]
    return results.T


def _prefixes(
    columns: np.ndarray,
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return the parents and last words of the rows' sorted, distinct prefixes of each length.

    Also returns each row's index into the full-length prefixes.
    """
    sort_order = argsort_rows(columns)
    levels = []
    is_new = np.zeros(len(sort_order), bool)
    is_new[:1] = True
    for column in columns:
        words = column[sort_order]
        is_new_parent = is_new.copy()
        is_new[1:] |= words[1:] != words[:-1]
        first_indices = np.flatnonzero(is_new)
        levels.append(
            (np.cumsum(is_new_parent[first_indices]) - 1, words[first_indices])
        )
    prefix_ids = np.empty_like(sort_order)
    prefix_ids[sort_order] = np.cumsum(is_new) - 1
    return levels, prefix_ids


def _children(
    trie: Arrays, depth: int, nodes: np.ndarray, parents: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each word under ``nodes[parents]``; return the matching indices and child nodes.

    A node of -1 denotes a prefix that is not in the trie.
    """
    pointers = _load_sequence(trie, f"pointers{depth}")
    level = _load_sequence(trie, f"words{depth}")
    candidates = np.flatnonzero((nodes >= 0)[parents])
    parents = parents[candidates]
    nodes = np.maximum(nodes, 0)
    if not len(candidates):
        return candidates, candidates
    starts, ends = np.split(pointers.values_at(np.append(nodes, nodes + 1)), 2)
    # The level starts with a 0 as the first range's base, so child i is stored at index i + 1.
    targets = (level.values_at(starts) + 1)[parents] + words[candidates]
    indices, is_equal = level.successors(
        targets, (starts + 1)[parents], (ends + 1)[parents]
    )
    found = np.flatnonzero(is_equal)
    return candidates[found], indices[found] - 1


def _probabilities(
    occurrences: np.ndarray, totals: np.ndarray, discount: float
) -> np.ndarray:
    return np.maximum(_quantise((occurrences - discount) / totals), 1)


def _backoffs(
    occurrences: np.ndarray, followers: np.ndarray, discount: float
) -> np.ndarray:
    return _quantise(
        np.where(followers > 0, discount * followers / np.maximum(occurrences, 1), 1)
    )


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(255 * np.sqrt(np.clip(np.log10(values) / _MIN_LOG10, 0, 1))).astype(
        np.uint8
    )


def _encode_sequence(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    return {
        f"{name}.{field}": array
        for field, array in EliasFano.of(values)._asdict().items()
    }


def _load_sequence(trie: Arrays, name: str) -> EliasFano:
    return EliasFano(*(trie[f"{name}.{field}"] for field in EliasFano._fields))
