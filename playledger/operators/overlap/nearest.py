"""Exact top-k set similarity search.

A *rare* item has few owners and is counted towards their overlaps directly, at a bounded cost per
input row. That would be quadratic for a *frequent* item, so frequent items are counted only for
pairs that could enter a top-k list. The similarity of an owner's current k-th best match is its
*cutoff* (``bar``); a pair is pruned only if its upper bound is below the cutoff.

The most frequent items form the *core*. Each owner's core items are stored as an exact bitmap, so
a pair's core overlap is computed within the join that generates the pair.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from playledger.functions.columns import all_of, zero_if_null, int_div
from playledger.operators.graphs import symmetrize_pairs
from playledger.operators.joins import LookupTable, lookup_join, tiled_join
from playledger.operators.lineage import checkpoint
from playledger.operators.overlap import sets
from playledger.operators.overlap.sets import PAIR_COLUMNS
from playledger.operators.ranking import top_per_group


def nearest_sets(
    members: DataFrame,
    limit: int,
    min_overlap: int = 1,
    max_rare_frequency: int = 256,
    max_core_items: int = 1_024,
) -> DataFrame:
    """Return the ``limit`` most similar owners for each ``a``, with ``rank`` ties broken by ``b``.

    Items with more than ``max_rare_frequency`` owners are frequent, and the top ``max_core_items``
    of those form the core. Neither setting affects the result.
    """
    top_k = _TopKCriteria(limit, min_overlap)
    members = sets.with_set_sizes(members, min_overlap)
    frequent_items = LookupTable.of(
        sets.count_item_frequencies(members).filter(col("spread") > max_rare_frequency)
    )
    overlaps = _count_rare_item_overlaps(
        frequent_items.join_to(members, ["item"], "anti")
    )
    if frequent_items.row_count:
        frequent = _FrequentItems.of(members, frequent_items, max_core_items)
        overlaps = _add_frequent_item_overlaps(checkpoint(overlaps), frequent, top_k)
        if frequent_items.row_count >= min_overlap:
            overlaps = _add_frequent_only_pairs(
                checkpoint(top_k.of(overlaps)), frequent, top_k
            )
    return top_k.of(overlaps).select("a", "rank", "b", "shared", "jaccard")


@dataclass(frozen=True)
class _TopKCriteria:
    """The criteria a pair must meet to enter an owner's top-k list."""

    limit: int
    fewest_shared: int

    def of(self, overlaps: DataFrame) -> DataFrame:
        """Return each owner's top-k pairs, with their ``jaccard`` and ``rank``."""
        eligible = overlaps.filter(col("shared") >= self.fewest_shared)
        scored = eligible.withColumn("jaccard", sets.jaccard(col("shared")))
        return top_per_group(scored, ["a"], [desc("jaccard"), "b"], self.limit, "rank")

    def bars(self, top_pairs: DataFrame) -> DataFrame:
        """Return the similarity cutoff (``bar``) of each ``owner`` whose top-k list is full."""
        kth_pairs = top_pairs.filter(col("rank") == self.limit)
        return kth_pairs.select(col("a").alias("owner"), col("jaccard").alias("bar"))

    def could_enter(self, overlap: Column, size_b: str = "size_b") -> Column:
        """Check whether a pair with this overlap meets the minimum overlap and the cutoff ``bar_a``."""
        return (overlap >= self.fewest_shared) & (
            sets.jaccard(overlap, size_b) >= zero_if_null("bar_a")
        )


@dataclass(frozen=True)
class _FrequentItems:
    """Member rows with a frequent item. Core items have a bitmap ``slot``, 0 for the most frequent."""

    members: DataFrame
    words: int
    all_in_core: bool

    @classmethod
    def of(cls, members: DataFrame, items: LookupTable, max_core_items: int) -> Self:
        frequency_order = [desc("spread"), "item"]
        slot = row_number().over(Window.orderBy(*frequency_order)) - 1
        core = (
            items.rows.orderBy(*frequency_order)
            .limit(max_core_items)
            .select("item", slot.alias("slot"))
        )
        frequent_members = items.join_to(members, ["item"], "inner").join(
            broadcast(core), "item", "left"
        )
        num_words = -(-min(items.row_count, max_core_items) // 64)
        return cls(
            checkpoint(frequent_members), num_words, items.row_count <= max_core_items
        )

    def owners(self) -> DataFrame:
        """Return each owner's core bitmap, plus its non-core item count (``outer``) and fingerprint."""
        slot = col("slot")
        bit = sets.shift_bits_left(col("slot"))
        bitmap = (
            zero_if_null(bit_or(when(int_div(slot, 64) == n, bit))).alias(f"core{n}")
            for n in range(self.words)
        )
        non_core_aggs = count_if(slot.isNull()).alias("outer"), sets.fingerprint(
            slot.isNull()
        )
        return self.members.groupBy("owner").agg(*bitmap, *non_core_aggs)

    def shared_in_core(self) -> Column:
        """Count the core items that a pair shares."""
        return sum(map(bit_count, self._shared_words()), lit(0).cast("long"))

    def most_shared(self) -> Column:
        """Return an upper bound on a pair's shared frequent items, exact if all are in the core."""
        return self.shared_in_core() + sets.most_shared("outer_a", "outer_b")

    def is_rarest_shared(self, slot: Column) -> Column:
        """Check that a pair shares no core item with a higher slot."""

        def higher_slots_mask(word_index: int) -> Column:
            partial_mask = when(
                slot < 64 * (word_index + 1), sets.shift_bits_left(slot, -2)
            ).otherwise(0)
            return when(slot < 64 * word_index, -1).otherwise(partial_mask)

        return all_of(
            bits.bitwiseAND(higher_slots_mask(n)) == 0
            for n, bits in enumerate(self._shared_words())
        )

    def _shared_words(self) -> list[Column]:
        return [
            col(f"core{n}_a").bitwiseAND(col(f"core{n}_b")) for n in range(self.words)
        ]


def _count_rare_item_overlaps(members: DataFrame) -> DataFrame:
    """Count shared items per pair, in both directions, for items of bounded frequency."""
    overlaps = (
        members.groupBy("item")
        .agg(collect_list(struct("owner", "size")).alias("owners"))
        .select(inline("owners").alias("a", "size_a"), "owners")
        .select("a", "size_a", inline("owners").alias("b", "size_b"))
        .filter(col("a") < col("b"))
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
    )
    return symmetrize_pairs(overlaps, a="b", size_a="size_b")


def _add_frequent_item_overlaps(
    rare_overlaps: DataFrame, frequent: _FrequentItems, top_k: _TopKCriteria
) -> DataFrame:
    """Return full overlap counts for the pairs that share a rare item and could enter the top k."""
    owners = LookupTable.of(
        frequent.owners().join(top_k.bars(top_k.of(rare_overlaps)), "owner", "full")
    )
    pairs = rare_overlaps
    for side in ("a", "b"):
        side_lookup = owners.renamed(**sets.side_column_names(owners.rows, side))
        pairs = side_lookup.join_to(pairs, [side], keys_from=rare_overlaps)
    max_overlap = col("shared") + frequent.most_shared()
    candidates = pairs.fillna(0).filter(top_k.could_enter(max_overlap))
    if frequent.all_in_core:
        return candidates.select(*PAIR_COLUMNS, max_overlap.alias("shared"))
    candidates = checkpoint(candidates.select(*PAIR_COLUMNS, "shared"))
    partial_counts = candidates.unionByName(
        sets.count_shared(candidates, frequent.members)
    )
    return partial_counts.groupBy(*PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))


def _add_frequent_only_pairs(
    top_pairs: DataFrame, frequent: _FrequentItems, top_k: _TopKCriteria
) -> DataFrame:
    """Extend ``top_pairs`` with the best pairs that share only frequent items.

    These pairs are found through their rarest shared item. An owner's most frequent items, which
    would pair it with nearly every owner, are pruned before the join by their short suffix length.
    """
    entries = checkpoint(
        sets.with_suffix_length(
            lookup_join(frequent.members, frequent.owners(), ["owner"])
        )
        .with_running_total("signature", xxhash64("item").cast("decimal(20, 0)"))
        .rows.drop("rarity")
    )
    queries = sets.rename_for_side(
        lookup_join(entries.drop("signature"), top_k.bars(top_pairs), ["owner"]), "a"
    )
    queries = queries.filter(top_k.could_enter(col("reach_a"), size_b="reach_a"))
    # Owners with identical suffixes have equal overlap, so the smallest sets rank highest.
    # Keep one more than the limit, since the query owner may be among them.
    targets = top_per_group(
        entries.filter(col("reach") >= top_k.fewest_shared),
        group=["item", "signature"],
        order=["size", "owner"],
        limit=top_k.limit + 1,
        rank="place",
    )
    targets = sets.rename_for_side(targets.drop("signature", "place"), "b")

    def generate_pairs(in_core: bool) -> DataFrame:
        left = queries.filter(isnotnull("slot_a") == in_core)
        right = targets.filter(isnotnull("slot_b") == in_core)
        return tiled_join(left, right, "item").filter(col("a") != col("b"))

    # Each core pair is scored once, and only each task's top pairs are shuffled.
    core_pairs = generate_pairs(in_core=True).filter(
        frequent.is_rarest_shared(col("slot_a"))
    )
    matches = top_k.of(
        core_pairs.select(*PAIR_COLUMNS, frequent.shared_in_core().alias("shared"))
    )
    if not frequent.all_in_core:
        max_overlap = least("reach_a", "reach_b", frequent.most_shared())
        candidates = generate_pairs(in_core=False).filter(
            top_k.could_enter(max_overlap)
        )
        matches = matches.unionByName(
            top_k.of(sets.count_shared(candidates, frequent.members))
        )
    # A pair that also shares rarer items is undercounted here. It either appears elsewhere with
    # its full count, or misses the top k even with that count.
    return (
        top_pairs.unionByName(matches)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("shared").alias("shared"))
    )
