"""Title rankings per month and per listener."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, collect_list, count, desc, explode, struct

from playledger.functions import dates
from playledger.operators.joins import lookup_join
from playledger.operators.lineage import checkpoint
from playledger.operators.plays import filter_not_null
from playledger.operators.ranking import top_per_group
from playledger.reports.charts import TOP_TRACKS


def chart_order() -> list[Column]:
    """Return the chart sort order: play count descending, then title ascending with nulls first."""
    return [desc("freq"), asc("track_name")]


def listener_top_tracks(facts: DataFrame, limit: int = TOP_TRACKS) -> DataFrame:
    """Return each listener's most played titles."""
    title_counts = facts.groupBy("listener_id", "track_name").agg(
        count("*").alias("freq")
    )
    chart = top_per_group(
        title_counts, ["listener_id"], chart_order(), limit, "chart_rank"
    )
    return chart.select("listener_id", "chart_rank", "track_name", "freq")


def monthly_track_chart(facts: DataFrame, limit: int = TOP_TRACKS) -> DataFrame:
    """Return each month's top titles with their previous-month rank, which may exceed ``limit``."""
    title_counts = checkpoint(
        filter_not_null(facts, "track_name")
        .filter(col("month").between(1, 12))
        .groupBy("year", "month", "track_name")
        .agg(count("*").alias("freq"), dates.month_index().alias("period"))
    )
    chart = checkpoint(
        top_per_group(title_counts, ["period"], chart_order(), limit, "chart_rank")
        # Shift the join key so that each chart entry matches the previous month.
        .withColumn("period", col("period") - 1)
    )
    previous_ranks = _places(title_counts, chart).withColumnRenamed(
        "place", "previous_rank"
    )
    return chart.join(previous_ranks, ["period", "track_name"], "left").select(
        "year", "month", "chart_rank", "track_name", "freq", "previous_rank"
    )


def _places(title_counts: DataFrame, target_titles: DataFrame) -> DataFrame:
    """Rank each target title within its period by counting the titles that sort at or before it.

    This takes one scan with a partial aggregate, whereas ``row_number`` would sort all of a month's
    titles in one task. The number of target titles per period is bounded by the chart size.
    """
    targets_by_period = (
        lookup_join(
            title_counts,
            target_titles.select("period", "track_name"),
            ["period", "track_name"],
            "semi",
        )
        .groupBy("period")
        .agg(collect_list(struct("track_name", "freq")).alias("marks"))
    )
    freq_diff = col("freq") - col("mark.freq")
    sorts_at_or_before = col("track_name") <= col("mark.track_name")
    return (
        lookup_join(
            title_counts.select("period", "track_name", "freq"),
            targets_by_period,
            ["period"],
            "inner",
        )
        .withColumn("mark", explode("marks"))
        .filter((freq_diff > 0) | ((freq_diff == 0) & sorts_at_or_before))
        .groupBy("period", "mark.track_name")
        .agg(count("*").alias("place"))
    )
