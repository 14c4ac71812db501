"""Base transformations of raw plays that every job starts from. None of them needs a shuffle.

Columns that a step does not reference, such as the collector's ids, pass through unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from playledger.functions import dates, rules
from playledger.functions.columns import all_of, evaluate_once

# Tracks and albums are keyed by name because plays have no catalogue ids.
TRACK_KEY = ("artist_name", "track_name")
ALBUM_KEY = ("artist_name", "album_name")


def drop_header_rows(raw_df: DataFrame) -> DataFrame:
    """Drop header rows and keep all other raw records, including incomplete ones."""
    return raw_df.filter(~rules.is_header())


def clean_plays(raw_df: DataFrame) -> DataFrame:
    """Keep only listens, dropping headers and skips of 30 seconds or less, and add ``bpm``."""
    return raw_df.filter(rules.is_listen()).withColumn("bpm", rules.pseudo_bpm())


def to_fact_rows(cleaned_df: DataFrame) -> DataFrame:
    """Keep cleaned plays that have a year, with ``year`` and ``month`` as partition columns."""
    dated_df = filter_not_null(cleaned_df, "end_year")
    return dated_df.withColumnsRenamed({"end_year": "year", "end_month": "month"})


def build_fact_plays(raw_df: DataFrame) -> DataFrame:
    """Build fact table rows directly from raw plays."""
    return to_fact_rows(clean_plays(raw_df))


def filter_valid_end_time(df: DataFrame) -> DataFrame:
    """Keep rows with a valid, well-formed ``end_time``, and add ``ended_at`` and ``play_day``."""
    parsed_df = df.withColumn("play_day", evaluate_once(dates.parsed_end_day()))
    # Most jobs need only the day, in which case column pruning skips the time parsing.
    ended_at = dates.parsed_end_time(col("play_day"))
    return filter_not_null(parsed_df, "play_day").withColumn("ended_at", ended_at)


def build_timed_plays(raw_df: DataFrame) -> DataFrame:
    """Build the fact plays that have a valid end timestamp, at minute precision."""
    return filter_valid_end_time(build_fact_plays(raw_df))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this pushes down to the scan."""
    return df.filter(all_of(isnotnull(column) for column in columns))
