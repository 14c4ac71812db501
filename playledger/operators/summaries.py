"""Hourly and album summaries of the fact table. Each is one aggregation with a map-side combine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playledger.functions import dates, ratios, rules

HOUR_KEY = (
    "end_year",
    "end_month",
    "end_date",
    "end_day",
    "end_hour_utc",
    "end_hour_pst",
)
ALBUM_TRACK_KEY = ("release_year", "album_type", "album_name", "track_name")


def hourly_totals(facts_df: DataFrame) -> DataFrame:
    """Aggregate plays and milliseconds by the export's hour labels. The totals are additive."""
    return facts_df.groupBy(
        col("year").alias("end_year"),
        col("month").alias("end_month"),
        dates.raw_day_of_month().alias("end_date"),
        "end_day",
        "end_hour_utc",
        "end_hour_pst",
    ).agg(
        count("*").alias("number_of_streams"),
        F.sum("played_ms").alias("total_time_played_ms"),
    )


def with_hourly_averages(totals: DataFrame) -> DataFrame:
    """Add the rounded metrics derived from :func:`hourly_totals`."""
    ms_col = "total_time_played_ms"
    count_col = "number_of_streams"
    return totals.withColumns(
        {
            "total_time_played_h": ratios.ms_to_hours(ms_col),
            "average_ms_played": ratios.rounded_ratio(ms_col, count_col),
            "average_min_played": ratios.minutes(ms_col, count_col),
        }
    )


def build_hourly_summary(facts_df: DataFrame) -> DataFrame:
    """Build ``dim_time_counts``: plays and listening time per hour."""
    return with_hourly_averages(hourly_totals(facts_df))


def aggregate_album_totals(
    facts_df: DataFrame, track_length_ms: int = rules.NOMINAL_LENGTH_MS
) -> DataFrame:
    """Aggregate plays and exact millisecond sums per album track. The totals are additive."""
    return facts_df.groupBy(*ALBUM_TRACK_KEY).agg(
        count("*").alias("number_of_streams"),
        F.sum("played_ms").alias("total_played_ms"),
        F.sum(rules.capped_played_ms(track_length_ms)).alias("total_heard_ms"),
    )


def with_album_figures(
    totals: DataFrame, track_length_ms: int = rules.NOMINAL_LENGTH_MS
) -> DataFrame:
    """Add metrics derived from :func:`aggregate_album_totals`. The track lengths must match."""
    ms_col = "total_played_ms"
    count_col = "number_of_streams"
    completion = rules.completion_from_totals(
        "total_heard_ms", count_col, track_length_ms
    )
    return totals.withColumns(
        {
            "bpm": rules.pseudo_bpm(),
            "total_time_played": ratios.minutes(ms_col),
            "total_time_played_h": ratios.ms_to_hours(ms_col),
            "average_ms_played": col(ms_col) / col(count_col),
            "average_ms_played_min": ratios.minutes(ms_col, count_col),
            "song_length_min": lit(rules.DISPLAYED_SONG_LENGTH),
            "avg_percent_song_played": completion,
        }
    )


def album_summary(
    facts_df: DataFrame, track_length_ms: int = rules.NOMINAL_LENGTH_MS
) -> DataFrame:
    """Build ``dim_albums``: plays, listening time and completion per album track."""
    return with_album_figures(
        aggregate_album_totals(facts_df, track_length_ms), track_length_ms
    )
