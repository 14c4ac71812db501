"""Global aggregates that avoid cross joins and single-partition windows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit


def overall(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery for use in any DataFrame.

    Spark reuses a shuffle between the subquery and the main query only if both need the same
    columns from it. Otherwise, checkpoint ``df`` if it is expensive to compute.
    """
    return df.agg(agg_expr).scalar()


def count_rows(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each named ``dataset``, computed in a single query."""
    counts = (
        df.agg(lit(name).alias("dataset"), count("*").alias("row_count"))
        for name, df in datasets.items()
    )
    return reduce(DataFrame.union, counts)
