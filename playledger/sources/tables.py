"""Readers for the input tables, each a ``<table>.parquet`` file or directory under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from playledger import schemas
from playledger.operators.plays import build_fact_plays, build_timed_plays

SCHEMAS = {
    "plays": schemas.PLAY,
    "new_plays": schemas.PLAY,
    "export_lines": schemas.EXPORT_LINE,
    "albums": schemas.ALBUM,
    "album_tracks": schemas.ALBUM_TRACK,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its explicit schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_fact_plays(
    spark: SparkSession, data_dir: str, table_name: str = "plays"
) -> DataFrame:
    """Read a table of raw plays and return those that qualify for the fact table."""
    return build_fact_plays(read_table(spark, data_dir, table_name))


def read_timed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact plays with a valid end time, adding ``ended_at`` and ``play_day``."""
    return build_timed_plays(read_table(spark, data_dir, "plays"))
