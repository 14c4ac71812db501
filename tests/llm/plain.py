"""Brute-force reference implementations shared by several tests."""

import struct
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from tests.llm.corpus import split_words


def encode_text(text: str | None, vocabulary: str, eos_id: int) -> list[int]:
    """Encode the text to token ids without chunking, and append ``eos_id``."""
    return [
        *_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def ids_to_bytes(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def shingles(text: str | None, size: int) -> set[tuple]:
    """Return the distinct ``size``-word shingles. A shorter, non-empty text is a single shingle."""
    words = split_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def expected_near_duplicate_rows(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    """Cluster near-duplicates by all-pairs Jaccard similarity.

    Returns, per row, its id, its shingle count, the smallest id in its connected component, and
    whether the two ids are equal.
    """
    shingle_sets = [shingles(row[1], shingle_size) for row in rows]
    min_similarity = Fraction(threshold)
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    min_ids = [
        min({rows[m][0] for m in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer
