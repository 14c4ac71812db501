"""Data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from playledger.functions import rules
from playledger.quality import lines, records, times
from playledger.sources.files import unique_folder_path
from playledger.sources.tables import read_fact_plays, read_table


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and empty strings in each of the 16 export fields."""
    return records.missing_values(read_table(spark, data_dir, "plays"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates within listeners' raw histories."""
    return records.duplicate_rows(read_table(spark, data_dir, "plays"))


def cleaning_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that cleaning retains and those it removes, by reason."""
    return records.cleaning_outcome(read_table(spark, data_dir, "plays"))


def derived_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each derived field is consistent with ``end_time`` or ``played_ms``."""
    return records.derived_field_check(read_table(spark, data_dir, "plays"))


def normalise_play_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write listens with normalised times and calendar fields, and quarantine unparseable rows."""
    listens = read_table(spark, data_dir, "plays").filter(rules.is_listen())
    stored = times.write_repaired_plays(listens, unique_folder_path(spark, "repaired"))
    time_cols = [name for name in stored.columns if name.startswith("end_")]
    return stored.select("play_id", "received_at", *time_cols, "status")


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that have multiple spellings, with the preferred spelling of each."""
    return records.title_variants(read_fact_plays(spark, data_dir))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed export lines with their failure reasons and return the stored rows."""
    export_lines = read_table(spark, data_dir, "export_lines")
    return lines.quarantine(export_lines, unique_folder_path(spark, "quarantine"))


def export_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each export file by cleaning status."""
    return lines.file_outcomes(read_table(spark, data_dir, "export_lines"))
