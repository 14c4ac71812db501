"""Top-k lists and ranks without sorting a whole group or table in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from playledger.operators.joins import lookup_join


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, numbered in the ``rank`` column.

    Spark plans this as a partial ``WindowGroupLimit``: each task keeps only its local top rows per
    group before the shuffle, so a skewed group is never sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)


def most_frequent(value: Column, count_column: str) -> Column:
    """Aggregate pre-counted values to their non-null mode; ties go to the lowest value."""
    sort_key = struct((-col(count_column)).alias("fewer"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def rank_histogram(df: DataFrame, value_column: str) -> DataFrame:
    """Return each distinct value with its ``rank``: 1 plus the number of rows with a higher value.

    Only distinct values are sorted, so cardinality must be low: counts that sum to N have fewer
    than sqrt(2N) distinct values, and percentages with two decimals at most 10,001.
    """
    running_count = F.sum("count").over(Window.orderBy(desc(value_column)))
    return (
        df.groupBy(value_column)
        .count()
        .select(value_column, (running_count - col("count") + 1).alias("rank"))
    )


def with_descending_rank(df: DataFrame, **rank_columns: str) -> DataFrame:
    """Add a rank using :func:`rank_histogram` for each ``rank_column="value_column"``.

    ``df`` is read more than once.
    """
    ranked = df
    for rank_column, value_column in rank_columns.items():
        rank_lookup = rank_histogram(df, value_column).withColumnRenamed(
            "rank", rank_column
        )
        ranked = lookup_join(ranked, rank_lookup, [value_column])
    return ranked.select(*df.columns, *rank_columns)
