"""Listening report queries, computed directly from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playledger.operators import summaries
from playledger.reports import charts, findings, rankings, trends
from playledger.sources.tables import read_fact_plays, read_table, read_timed_plays


def release_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct titles per release year and album format."""
    return charts.release_mix(read_fact_plays(spark, data_dir))


def weekday_bpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pseudo-BPM per weekday, Monday first."""
    return charts.weekday_bpm(read_fact_plays(spark, data_dir))


def country_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct albums per release country, with each country's share."""
    return charts.country_footprint(read_fact_plays(spark, data_dir))


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most played titles."""
    return charts.top_tracks(read_fact_plays(spark, data_dir))


def top_hits_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most played album tracks and their completion rates."""
    return charts.top_hits_completion(
        summaries.album_summary(read_fact_plays(spark, data_dir))
    )


def album_type_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total plays per album format, most played first."""
    # There is no stored summary to roll up, so count each play as one stream to save a shuffle.
    plays = read_fact_plays(spark, data_dir).withColumn("number_of_streams", lit(1))
    return charts.album_type_volume(plays)


def duration_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens per duration zone."""
    return charts.duration_zones(read_fact_plays(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per month of year, summed across years."""
    return charts.monthly_volume(read_fact_plays(spark, data_dir))


def formats_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct album formats per release year."""
    return findings.formats_per_year(read_fact_plays(spark, data_dir))


def artist_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top two release countries and their shares."""
    return findings.artist_market_concentration(read_fact_plays(spark, data_dir))


def two_minute_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of listens that last at least two minutes."""
    return findings.two_minute_share(read_fact_plays(spark, data_dir))


def duration_zones_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per duration zone before skips are removed."""
    return findings.duration_zones_raw(read_table(spark, data_dir, "plays"))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play retention per format at ten-second intervals."""
    return findings.retention_curve(read_table(spark, data_dir, "plays"))


def frequency_vs_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every title by play count and by completion rate."""
    return findings.frequency_vs_completion(read_fact_plays(spark, data_dir))


def completion_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion rates for tracks bucketed by play count in powers of two."""
    return findings.completion_by_popularity(read_fact_plays(spark, data_dir))


def placement_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the top 10% of tracks to editorial playlists or short-form placements."""
    return findings.placement_candidates(read_fact_plays(spark, data_dir))


def weekday_bpm_flatness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of pseudo-BPM by weekday for each artist."""
    return findings.weekday_bpm_flatness(read_fact_plays(spark, data_dir))


def year_month_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per year and month, with the month-over-month change."""
    return trends.year_month_volume(read_fact_plays(spark, data_dir))


def peak_trough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with the most and fewest plays, by month of year and by year-month."""
    return trends.peak_trough_month(read_fact_plays(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plays per observed day for each month of year, relative to the overall mean."""
    return trends.seasonal_index(read_timed_plays(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays in each of the 168 hours of the week."""
    return trends.weekday_hour_profile(
        summaries.hourly_totals(read_fact_plays(spark, data_dir))
    )


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily plays per artist, with a 7-day moving average and running total."""
    return trends.daily_volume_trend(read_timed_plays(spark, data_dir))


def track_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's first, peak, median and last play dates."""
    return trends.track_lifespan(read_timed_plays(spark, data_dir))


def listener_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's 15 most played titles."""
    return rankings.listener_top_tracks(read_fact_plays(spark, data_dir))


def monthly_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's 15 most played titles and their ranks in the previous month."""
    return rankings.monthly_track_chart(read_fact_plays(spark, data_dir))
