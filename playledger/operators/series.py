"""Daily time series. Each series has one row per day, so its size is bounded by its date range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from playledger.functions.columns import zero_if_null


def daily_counts(plays_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``play_count`` per group and ``play_day``, omitting days without plays."""
    return plays_df.groupBy(*group_cols, "play_day").agg(count("*").alias("play_count"))


def fill_missing_days(daily_df: DataFrame, *group_cols: str) -> DataFrame:
    """Fill gaps in :func:`daily_counts` with zero counts, within each group's date range.

    Each row is exploded into the days up to the next row, which avoids a calendar table join.
    """
    next_day = lead("play_day").over(
        Window.partitionBy(*group_cols).orderBy("play_day")
    )
    gaps_df = daily_df.withColumn(
        "quiet_days", zero_if_null(datediff(next_day, "play_day") - 1)
    )
    exploded_df = gaps_df.withColumn("offset", explode(sequence(lit(0), "quiet_days")))
    return exploded_df.select(
        *group_cols,
        date_add("play_day", "offset").alias("play_day"),
        when(col("offset") == 0, col("play_count")).otherwise(0).alias("play_count"),
    )
