"""Set size, ordering and intersection helpers for top-k and threshold similarity search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from playledger.functions.columns import Operand, as_column, zero_if_null, int_div
from playledger.operators.joins import LookupTable, lookup_join
from playledger.operators.lineage import checkpoint
from playledger.operators.sequences import Sequences

PAIR_COLUMNS = ("a", "size_a", "b", "size_b")

# Sets are processed in chunks of about this many items, to distribute large sets across tasks.
CHUNK_ITEMS = 4_096


def jaccard(overlap: Column, size_b: str = "size_b") -> Column:
    """Return the Jaccard similarity of a pair with ``overlap`` items in common."""
    return overlap / (col("size_a") + col(size_b) - overlap)


def shift_bits_left(shift: Column, bits: int = 1) -> Column:
    """Left-shift ``bits`` as a 64-bit word by ``shift`` modulo 64."""
    return call_function("shiftleft", lit(bits).cast("long"), shift)


def fingerprint(condition: Column | bool = True) -> Column:
    """Aggregate the items matching ``condition`` into a 64-bit hashed bitmap named ``bits``."""
    return zero_if_null(
        bit_or(when(lit(condition), shift_bits_left(F.hash("item"))))
    ).alias("bits")


def most_shared(count_a: str, count_b: str) -> Column:
    """Return an upper bound on a pair's overlap, from its item counts and fingerprints.

    Each differing fingerprint bit implies an item that is in only one set. The bound is cheap
    enough to prune most pairs within the join that generates them, before any shuffle.
    """
    hamming_distance = bit_count(col("bits_a").bitwiseXOR(col("bits_b")))
    return least(
        count_a, count_b, int_div(col(count_a) + col(count_b) - hamming_distance, 2)
    )


def with_set_sizes(members: DataFrame, min_size: int, *aggregates: Column) -> DataFrame:
    """Add each set's ``size`` and ``aggregates`` to its members, dropping sets below ``min_size``."""
    members = checkpoint(members)
    sizes = members.groupBy("owner").agg(count("*").alias("size"), *aggregates)
    eligible_sets = sizes.filter(col("size") >= min_size)
    return checkpoint(lookup_join(members, eligible_sets, ["owner"], "inner"))


def count_item_frequencies(members: DataFrame) -> DataFrame:
    """Count the owners of each ``item`` as ``spread``."""
    return members.groupBy("item").agg(count("*").alias("spread"))


def with_suffix_length(members: DataFrame) -> Sequences:
    """Order each set by descending frequency (``spread``) and add the suffix length (``reach``)."""
    df = members.withColumn("rarity", -col("spread")).drop("spread")
    return Sequences.of(df, ["owner"], ["rarity", "item"]).with_position("reach")


def side_column_names(df: DataFrame, side: str) -> dict[str, str]:
    """Map column names to one side of a pair, e.g. ``owner`` to ``a`` and ``size`` to ``size_a``."""
    suffixed = {column: f"{column}_{side}" for column in df.columns if column != "item"}
    return suffixed | {"owner": side}


def rename_for_side(df: DataFrame, side: str) -> DataFrame:
    """Rename columns according to :func:`side_column_names`."""
    return df.withColumnsRenamed(side_column_names(df, side))


def count_shared(
    pairs: DataFrame, members: DataFrame, chunk_items: int = CHUNK_ITEMS
) -> DataFrame:
    """Count the ``shared`` items of each distinct pair, keyed by ``PAIR_COLUMNS``.

    ``members`` must include each owner's ``size``. Each set is split by item hash into a
    power-of-two number of chunks. Every chunk of the larger set then maps to exactly one chunk of
    the smaller, so the sets can be intersected chunk by chunk.
    """

    def count_chunks(size: Operand) -> Column:
        exponent = greatest(ceil(log2(as_column(size) / chunk_items)), lit(0))
        return F.pow(2, exponent).cast("long")

    chunk_id = pmod(xxhash64("item"), count_chunks("size")).alias("chunk")
    chunks = LookupTable.of(
        members.groupBy("owner", chunk_id).agg(collect_list("item").alias("items"))
    )
    part_id = explode(sequence(lit(0), count_chunks(greatest("size_a", "size_b")) - 1))
    chunk_keys = {
        f"chunk_{side}": pmod("part", count_chunks(f"size_{side}")) for side in "ab"
    }
    chunk_pairs = (
        pairs.select(*PAIR_COLUMNS)
        .distinct()
        .withColumn("part", part_id)
        .withColumns(chunk_keys)
    )
    if not chunks.is_small:
        # Avoid recomputation: without a broadcast, both joins first scan for hot keys.
        chunk_pairs = checkpoint(chunk_pairs)
    joined = chunk_pairs
    for side in "ab":
        side_lookup = chunks.renamed(**side_column_names(chunks.rows, side))
        joined = side_lookup.join_to(
            joined, [side, f"chunk_{side}"], keys_from=chunk_pairs
        )
    overlap = array_size(array_intersect("items_a", "items_b"))
    return joined.groupBy(*PAIR_COLUMNS).agg(
        zero_if_null(F.sum(overlap)).alias("shared")
    )
