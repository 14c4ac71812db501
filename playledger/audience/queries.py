"""Audience queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from playledger.audience import engagement, sessions, similarity
from playledger.sources.tables import read_fact_plays, read_table, read_timed_plays


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's play volume, completion rate, variety and favourites."""
    return engagement.listener_profiles(read_fact_plays(spark, data_dir))


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, play time and listeners by month, format and country, with all subtotals."""
    return engagement.engagement_cube(read_fact_plays(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly listener cohort in subsequent months."""
    return engagement.cohort_retention(read_timed_plays(spark, data_dir))


def discovery_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's plays that are a listener's first play of a track."""
    return engagement.discovery_share(read_timed_plays(spark, data_dir))


def reengagement_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listeners inactive for at least 30 days, with their top artist."""
    return engagement.reengagement_audience(read_timed_plays(spark, data_dir))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each listener's plays into sessions."""
    return sessions.listening_sessions(read_table(spark, data_dir, "plays"))


def repeat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a listener plays the same title at least three times in a row."""
    return sessions.repeat_runs(read_table(spark, data_dir, "plays"))


def next_track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent next tracks for each track."""
    return sessions.next_track_transitions(read_table(spark, data_dir, "plays"))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, return the ten artists with the most similar audience."""
    return similarity.related_artists(read_fact_plays(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listener pairs whose track sets have a Jaccard similarity of at least 0.5."""
    return similarity.similar_listeners(read_fact_plays(spark, data_dir))
