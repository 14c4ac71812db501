"""Datasets for the eight standard charts.

``facts`` is the fact table and ``album_summary`` its album summary, stored or derived on the fly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, count_distinct, desc

from playledger.functions import dates, ratios, rules
from playledger.operators.plays import filter_not_null
from playledger.operators.totals import overall

TOP_TRACKS = 15
TOP_HITS = 8


def release_mix(tracks: DataFrame) -> DataFrame:
    """Count distinct titles per release year and album format.

    ``tracks`` can be the album summary or the fact table; both give the same result.
    """
    return (
        filter_not_null(tracks, "release_year")
        .groupBy("release_year", "album_type")
        .agg(count_distinct("track_name").alias("song_count"))
        .orderBy("release_year", "album_type")
    )


def weekday_bpm(facts: DataFrame) -> DataFrame:
    """Compute mean pseudo-BPM per weekday, Monday first. Invalid weekday names sort last."""
    return (
        facts.groupBy("end_day")
        .agg(dates.weekday_number().alias("day_order"), avg("bpm").alias("avg_bpm"))
        .orderBy(asc_nulls_last("day_order"), "end_day")
    )


def country_footprint(facts: DataFrame) -> DataFrame:
    """Count distinct album names per release country, with each country's share."""
    country_counts = (
        facts.filter(col("release_country") != "")
        .groupBy("release_country")
        .agg(count_distinct("album_name").alias("cnt"))
    )
    total = overall(country_counts, F.sum("cnt"))
    return country_counts.withColumn(
        "pct", ratios.rounded_percent("cnt", total, places=1)
    )


def top_tracks(facts: DataFrame, limit: int = TOP_TRACKS) -> DataFrame:
    """Return the most played titles across albums and artists, breaking ties by title."""
    title_counts = facts.groupBy("track_name").agg(count("*").alias("freq"))
    return title_counts.orderBy(desc("freq"), "track_name").limit(limit)


def top_hits_completion(album_summary: DataFrame, limit: int = TOP_HITS) -> DataFrame:
    """Return completion rates for the most played tracks. A title can appear once per album."""
    tie_breakers = ("track_name", "album_name", "album_type", "release_year")
    return (
        album_summary.orderBy(desc("number_of_streams"), *tie_breakers)
        .limit(limit)
        .select("track_name", "number_of_streams", "avg_percent_song_played")
    )


def album_type_volume(album_summary: DataFrame) -> DataFrame:
    """Return total plays per album format, most played first."""
    return (
        album_summary.groupBy("album_type")
        .agg(F.sum("number_of_streams").alias("total_streams"))
        .orderBy(desc("total_streams"), "album_type")
    )


def duration_zones(facts: DataFrame) -> DataFrame:
    """Count plays per duration zone. Cleaning removes all plays in the first two zones."""
    by_zone = facts.groupBy(rules.duration_zone().alias("duration_zone"))
    return by_zone.agg(count("*").alias("log_cnt"))


def monthly_volume(facts: DataFrame) -> DataFrame:
    """Count plays per month of year. A month present in several years is summed across them."""
    return (
        facts.groupBy("month").agg(count("*").alias("stream_velocity")).orderBy("month")
    )
