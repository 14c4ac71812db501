"""Cleaning job that converts raw CSV exports to cleaned plays in one stage, without a shuffle."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from playledger import schemas
from playledger.functions import rules
from playledger.operators.plays import clean_plays
from playledger.sources.exports import Dialect, read_exports, write_text
from playledger.sources.files import require_outside
from playledger.sources.stored import StoredTable

log = logging.getLogger(__name__)


def get_cleaned_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of cleaned plays, which holds the 16 export fields and ``bpm``."""
    return StoredTable(spark, path, schemas.CLEANED)


def read_staged_text(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned plays from text files. There is no header, so no line is skipped."""
    return read_exports(spark, path, Dialect.PLAIN, schemas.CLEANED)


def clean_exports(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    dialect: Dialect = Dialect.QUOTED,
) -> DataFrame:
    """Clean raw exports, overwrite the Parquet output and return the stored rows."""
    require_outside(spark, raw_path, output_path)
    cleaned_table = get_cleaned_table(spark, output_path)
    _clean(read_exports(spark, raw_path, dialect), cleaned_table.replace)
    return cleaned_table.read()


def clean_exports_as_text(
    spark: SparkSession, raw_path: str, output_path: str
) -> DataFrame:
    """Clean raw exports, write them as unquoted CSV and return the output as a staging table.

    Lines are split at every comma, so no value contains one and the text round-trips unchanged.
    """
    require_outside(spark, raw_path, output_path)
    raw_df = read_exports(spark, raw_path, Dialect.PLAIN)
    _clean(
        raw_df, lambda cleaned_df: write_text(cleaned_df, output_path, Dialect.PLAIN)
    )
    return read_staged_text(spark, output_path)


def _clean(raw_df: DataFrame, write: Callable[[DataFrame], None]) -> None:
    """Write the cleaned plays and log line counts by cleaning status, collected in the same pass."""
    observation = Observation()
    status_counts = (
        count_if(col("verdict") == status).alias(status)
        for status in rules.CLEANING_STATUSES
    )
    observed_df = raw_df.withColumn("verdict", rules.cleaning_status()).observe(
        observation, *status_counts
    )
    write(clean_plays(observed_df.drop("verdict")))
    log.info(
        "lines: %s",
        ", ".join(f"{count} {status}" for status, count in observation.get.items()),
    )
