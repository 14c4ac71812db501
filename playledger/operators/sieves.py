"""Bloom filters that avoid shuffling wide rows when only some of their keys need the shuffle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from playledger.operators.lineage import checkpoint

# Maximum number of 64-bit words in a filter, which keeps it small enough to broadcast.
_WORDS = 1 << 19
_BIT_SHIFTS = (32, 40, 48)

_HASH, _WORD, _BITS = "_hash", "_word", "_bits"


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over a set of key values. ``key`` maps each key column to its data type.

    There are no false negatives, even for null keys. False positives increase as the filter fills
    up; they cost time but do not change the result of an exact downstream step.
    """

    key: dict[str, str]
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame) -> Self:
        """Build a filter from all keys in ``keys_df``."""
        return cls._marking(
            keys_df, keys_df.select(xxhash64(*keys_df.columns).alias(_HASH))
        )

    @classmethod
    def of_repeated(cls, keys_df: DataFrame) -> Self:
        """Build a filter from the duplicate keys in ``keys_df``. Only hashes are shuffled."""
        counts_df = keys_df.groupBy(xxhash64(*keys_df.columns).alias(_HASH)).count()
        return cls._marking(keys_df, counts_df.filter(col("count") > 1))

    @classmethod
    def _marking(cls, keys_df: DataFrame, hashes_df: DataFrame) -> Self:
        words_df = hashes_df.groupBy(_word().alias(_WORD)).agg(
            bit_or(_bloom_bit_mask()).alias(_BITS)
        )
        return cls(dict(keys_df.dtypes), checkpoint(words_df))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sifted(rows, True)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sifted(rows, False)

    def _sifted(self, rows: DataFrame, keep_candidates: bool) -> DataFrame:
        if dict(rows.select(*self.key).dtypes) != self.key:
            raise TypeError(f"the rows must have the key columns {self.key}")
        is_candidate = (
            col(_BITS).bitwiseAND(_bloom_bit_mask()).eqNullSafe(_bloom_bit_mask())
        )
        return (
            rows.withColumn(_HASH, xxhash64(*self.key))
            .join(broadcast(self.words), _word() == col(_WORD), "left")
            .filter(is_candidate == keep_candidates)
            .drop(_HASH, _WORD, _BITS)
        )


def resolve_duplicates(
    rows: DataFrame, key: Sequence[str], deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``deduplicate(rows)``, skipping the shuffle for nearly all rows with a unique key.

    ``deduplicate`` must process each key independently and leave rows with a unique key unchanged.
    ``rows`` is read three times, once for the key columns only, and must be deterministic.
    """
    duplicate_filter = BloomFilter.of_repeated(rows.select(*key))
    return duplicate_filter.others(rows).unionByName(
        deduplicate(duplicate_filter.candidates(rows))
    )


def _word() -> Column:
    return col(_HASH).bitwiseAND(_WORDS - 1)


def _bloom_bit_mask() -> Column:
    positions = (
        shiftright(_HASH, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
