"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from playledger.operators.skew import get_shuffle_partitions


def with_offsets(
    df: DataFrame,
    size: Column,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the total ``size`` of the preceding rows in the same group.

    The first ``order_by`` column must split each group into a bounded number of similarly sized
    buckets. Buckets are summed separately and only their totals are combined, so no task has to
    process a whole group. That column and ``group_cols`` must not be null.
    """
    bucket_cols = [*group_cols, order_by[0]]

    def exclusive_cumsum(
        value: Column, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    bucket_totals = df.groupBy(*bucket_cols).agg(F.sum(size).alias(output_col))
    bucket_offsets = bucket_totals.withColumn(
        output_col, exclusive_cumsum(col(output_col), group_cols, order_by[:1])
    )
    joined = df.join(bucket_offsets.hint("merge"), bucket_cols)
    return joined.withColumn(
        output_col, col(output_col) + exclusive_cumsum(size, bucket_cols, order_by)
    )


def with_shuffled_offsets(
    df: DataFrame,
    size: Column,
    group_col: str,
    key_cols: Sequence[str],
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Apply :func:`with_offsets` in a pseudo-random order determined by ``key_cols`` and ``seed``."""
    sort_key = xxhash64(lit(seed), *key_cols)
    # Use one or two buckets per task. They are the sort key's top bits, so the order is unaffected.
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    bucketed = df.withColumns(
        {"_stretch": shiftright(sort_key, 64 - bucket_bits), "_draw": sort_key}
    )
    order_by = ["_stretch", "_draw", *key_cols]
    return with_offsets(bucketed, size, [group_col], order_by, output_col).drop(
        "_stretch", "_draw"
    )
