"""Query entry points that run each model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.audience import sessions
from playledger.models import forecast, lapses, modes, networks, recommendations, skips
from playledger.sources.tables import read_fact_plays, read_table, read_timed_plays

# Default training cut-offs. Models are fitted only on plays before these dates.
PREDICTION_CUT_OFF = date(2026, 3, 1)
FORECAST_CUT_OFF = date(2026, 4, 1)


def listening_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles into background and deliberate listening modes."""
    return modes.cluster_listening_modes(read_fact_plays(spark, data_dir))


def skip_prediction(
    spark: SparkSession, data_dir: str, cut_off: date = PREDICTION_CUT_OFF
) -> DataFrame:
    """Return the skip probability and actual outcome for each play on or after the cut-off."""
    return skips.predict_skips(read_table(spark, data_dir, "plays"), cut_off)


def lapse_prediction(
    spark: SparkSession, data_dir: str, cut_off: date = PREDICTION_CUT_OFF
) -> DataFrame:
    """Return each listener's churn probability as of the cut-off, with the actual outcome."""
    return lapses.predict_churn(read_timed_plays(spark, data_dir), cut_off)


def track_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = PREDICTION_CUT_OFF
) -> DataFrame:
    """Recommend ten tracks per listener that they had not played before the cut-off."""
    return recommendations.recommend_tracks(read_timed_plays(spark, data_dir), cut_off)


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = FORECAST_CUT_OFF
) -> DataFrame:
    """Return forecast and actual daily plays for the four weeks starting at the cut-off."""
    return forecast.forecast_daily_plays(read_timed_plays(spark, data_dir), cut_off)


def track_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tracks by PageRank over track-to-track transitions."""
    return networks.compute_track_pagerank(_read_transition_counts(spark, data_dir))


def track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding per track from the order of plays within sessions."""
    return networks.compute_track_embeddings(_read_transition_counts(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into communities by audience overlap."""
    return networks.detect_artist_communities(read_fact_plays(spark, data_dir))


def _read_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.transition_counts(read_table(spark, data_dir, "plays"))
