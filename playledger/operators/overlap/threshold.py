"""Set similarity join with a Jaccard threshold."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least

from playledger.operators.joins import lookup_join, tiled_join
from playledger.operators.lineage import checkpoint
from playledger.operators.overlap import sets


def similar_pairs(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs, with ``a < b``, whose Jaccard similarity is at least ``threshold``.

    Two similar sets must share an item that has a long suffix in both, so joining on those rare
    items finds every pair (prefix filtering; Xiao, Wang, Lin and Yu, WWW 2008).
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    members = sets.with_set_sizes(members, min_size, sets.fingerprint())
    overlap = col("shared")
    return (
        sets.count_shared(
            _candidates(_filter_to_prefixes(members, threshold), threshold), members
        )
        .filter(_meets_threshold(overlap, threshold))
        .select(
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            overlap,
            sets.jaccard(overlap).alias("jaccard"),
        )
    )


def _filter_to_prefixes(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the members whose suffix is long enough to be a similar pair's rarest shared item.

    The best case for the larger set of a pair is a subset of itself. For the smaller set it is a
    set of equal size, which gives a shorter prefix; ``serves_smaller`` flags the items in it.
    """
    suffix_length = col("reach")
    return checkpoint(
        sets.with_suffix_length(
            lookup_join(members, sets.count_item_frequencies(members), ["item"])
        )
        .rows.drop("rarity")
        .filter(_meets_threshold(suffix_length, threshold, "size", "reach"))
        .withColumn(
            "serves_smaller", _meets_threshold(suffix_length, threshold, "size", "size")
        )
    )


def _candidates(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share a prefix item and pass the overlap bounds; ``a`` is the smaller set."""
    smaller = sets.rename_for_side(prefixes.filter("serves_smaller"), "a")
    larger = sets.rename_for_side(prefixes, "b")
    size_a, size_b = col("size_a"), col("size_b")
    max_overlap = least("reach_a", "reach_b", sets.most_shared("size_a", "size_b"))
    return (
        tiled_join(smaller, larger, "item")
        .filter((size_a < size_b) | ((size_a == size_b) & (col("a") < col("b"))))
        .filter(_meets_threshold(max_overlap, threshold))
    )


def _meets_threshold(
    overlap: Column, threshold: Fraction, size_a: str = "size_a", size_b: str = "size_b"
) -> Column:
    """Check whether sets with these sizes and this overlap meet the Jaccard threshold."""
    union_size = col(size_a) + col(size_b) - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator
