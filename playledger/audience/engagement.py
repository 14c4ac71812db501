"""Listener engagement metrics.

All metrics use multi-stage aggregation with partial aggregation before each shuffle. This limits
skew: a high-volume listener's plays stay spread across many tasks until reduced to a few rows.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping_id,
    isnotnull,
    months_between,
    struct,
    trunc,
    when,
)

from playledger.functions import ratios, rules
from playledger.functions.text import null_if_empty
from playledger.operators.lineage import checkpoint
from playledger.operators.plays import TRACK_KEY, filter_not_null
from playledger.operators.ranking import most_frequent
from playledger.operators.totals import overall

# Dimensions by which a listener's plays are grouped to build their profile.
_DIMENSIONS = (
    ("track_name",),
    ("album_type",),
    ("release_country",),
    ("year", "month"),
)


def listener_profiles(facts: DataFrame) -> DataFrame:
    """Compute each listener's volume, completion, variety, and top title, format and country.

    Grouping sets count each listener's plays by title, format, country and month in one pass. Rows
    of one grouping set have nulls in the other sets' columns, which distinguishes them downstream.
    """
    by_dimension = facts.groupingSets(
        [("listener_id", *dim) for dim in _DIMENSIONS],
        "listener_id",
        *chain(*_DIMENSIONS),
    ).agg(
        count("*").alias("plays"),
        F.sum("played_ms").alias("ms"),
        F.sum(rules.capped_played_ms()).alias("heard"),
    )

    def sum_metric(col_name: str) -> Column:
        # Every fact row has a year, so rows with a non-null year count each play exactly once.
        return F.sum(when(isnotnull("year"), col(col_name)))

    return by_dimension.groupBy("listener_id").agg(
        sum_metric("plays").alias("play_count"),
        ratios.ms_to_hours(sum_metric("ms")).alias("total_played_h"),
        rules.completion_from_totals(sum_metric("heard"), sum_metric("plays")).alias(
            "completion_pct"
        ),
        count("month").alias("active_months"),
        count("track_name").alias("title_count"),
        most_frequent(null_if_empty("track_name"), "plays").alias("top_track"),
        most_frequent(null_if_empty("album_type"), "plays").alias("top_album_type"),
        most_frequent(null_if_empty("release_country"), "plays").alias("top_country"),
    )


def engagement_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of plays, play time and exact distinct listeners by month, format and country.

    ``rolled_up`` is the grouping id bitmask: 4 if month is rolled up, 2 for format, 1 for country.
    Plays are pre-aggregated to one row per listener and cell before expanding to eight groupings.
    """
    measures = {
        "play_count": F.sum("plays"),
        "total_played_ms": F.sum("ms"),
        "listener_count": count_distinct("listener_id"),
    }
    return (
        facts.groupBy("listener_id", "year", "month", "album_type", "release_country")
        .agg(count("*").alias("plays"), F.sum("played_ms").alias("ms"))
        .withColumn("period", struct("year", "month"))
        .cube("period", "album_type", "release_country")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("rolled_up", "period.*", "album_type", "release_country", *measures)
    )


def cohort_retention(timed_plays: DataFrame) -> DataFrame:
    """Count the listeners in each monthly cohort who are active in each subsequent month.

    Both windows have at most one row per month in each partition.
    """
    months_since = months_between("active_month", "cohort_month").cast("int")
    cohort_size = F.max("active_listeners").over(Window.partitionBy("cohort_month"))
    return (
        timed_plays.select(
            "listener_id", trunc("play_day", "month").alias("active_month")
        )
        .distinct()
        .withColumn(
            "cohort_month",
            F.min("active_month").over(Window.partitionBy("listener_id")),
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_listeners"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retained_pct", ratios.percent("active_listeners", "cohort_size"))
    )


def discovery_share(timed_plays: DataFrame) -> DataFrame:
    """Compute the share of each month's plays that are a listener's first play of a track.

    Each window partition (listener and track) has at most one row per month.
    """
    first_month = F.min("month_start").over(
        Window.partitionBy("listener_id", *TRACK_KEY)
    )
    return (
        filter_not_null(timed_plays, *TRACK_KEY)
        .groupBy(
            "listener_id", *TRACK_KEY, trunc("play_day", "month").alias("month_start")
        )
        .count()
        .withColumn("is_first", col("month_start") == first_month)
        .groupBy("month_start")
        .agg(
            F.sum("count").alias("play_count"),
            count_if("is_first").alias("discoveries"),
        )
        .withColumn("discovery_pct", ratios.percent("discoveries", "play_count"))
    )


def reengagement_audience(timed_plays: DataFrame, min_idle_days: int = 30) -> DataFrame:
    """Return inactive listeners and their most played artist, for re-engagement campaigns.

    Idle days are measured from the latest date in the data, so reruns return the same audience.
    """
    listeners = checkpoint(
        timed_plays.groupBy("listener_id", "artist_name")
        .agg(count("*").alias("plays"), F.max("play_day").alias("last_day"))
        .groupBy("listener_id")
        .agg(
            F.max("last_day").alias("last_day"),
            F.sum("plays").alias("play_count"),
            most_frequent(col("artist_name"), "plays").alias("top_artist"),
        )
    )
    as_of_date = overall(listeners, F.max("last_day"))
    return (
        listeners.withColumn("idle_days", datediff(as_of_date, "last_day"))
        .filter(col("idle_days") >= min_idle_days)
        .select("listener_id", "last_day", "idle_days", "play_count", "top_artist")
    )
