"""Approximate queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from playledger.estimates import sketches
from playledger.sources.files import unique_folder_path
from playledger.sources.tables import read_fact_plays, read_timed_plays


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners and titles per artist."""
    return sketches.artist_reach(read_fact_plays(spark, data_dir))


def approx_rolling_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a listener sketch per day, and estimate daily and 28-day listeners from those alone."""
    sketch_table = sketches.daily_listener_table(
        spark, unique_folder_path(spark, "daily-listeners")
    )
    sketch_table.replace(
        sketches.daily_listener_sketches(read_timed_plays(spark, data_dir))
    )
    return sketches.rolling_listeners(sketch_table.read())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listening duration quantiles per month and album type."""
    return sketches.duration_quantiles(read_fact_plays(spark, data_dir))


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that account for at least 0.1% of all plays, with estimated counts."""
    return sketches.heavy_titles(read_fact_plays(spark, data_dir))
