"""Queries that backfill each streaming job from the input tables into a new shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.sources.files import unique_folder_path
from playledger.sources.tables import read_table
from playledger.streaming.backfill import backfill, backfill_plays
from playledger.streaming.counters import (
    HourlyTotals,
    LiveChart,
    ReleaseWeeks,
    TrendingArtists,
)
from playledger.streaming.intake import (
    ExportsToFact,
    PlayDeduplicator,
    IngestionMonitor,
)
from playledger.streaming.job import StreamJob
from playledger.streaming.sessions import LiveSessions

# Number of chunks to split a backfill into. The job restarts between chunks.
INSTALMENTS = 3

# Tables that grow with play volume use fine-grained partitions to limit rewrites for late data.
# Tables with one row per hour or day stay small regardless of volume.
PERIOD = "week"
LISTENER_BUCKETS = 4
CALENDAR_PERIOD = "year"


def stream_exports_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw CSV exports into a fact table and return a monthly summary."""
    job = ExportsToFact(spark, unique_folder_path(spark, "stream"))
    sort_cols = [col("file_id"), col("line_no")]
    backfill(job, read_table(spark, data_dir, "export_lines"), sort_cols, INSTALMENTS)
    return job.read()


def stream_drop_resent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``plays`` and then ``new_plays``, deduplicating listens across both."""
    job = PlayDeduplicator(spark, unique_folder_path(spark, "stream"))
    backfill_plays(job, read_table(spark, data_dir, "plays"), INSTALMENTS - 1)
    backfill_plays(job, read_table(spark, data_dir, "new_plays"), instalments=1)
    return job.read()


def stream_intake_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the plays into daily counts of removed, untimed, late and on-time records."""
    job = IngestionMonitor(spark, unique_folder_path(spark, "stream"), CALENDAR_PERIOD)
    return _backfill_and_read(job, data_dir)


def stream_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the plays into hourly totals."""
    job = HourlyTotals(spark, unique_folder_path(spark, "stream"), CALENDAR_PERIOD)
    return _backfill_and_read(job, data_dir)


def stream_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the plays into a live chart of the 15 most played titles."""
    return _backfill_and_read(
        LiveChart(spark, unique_folder_path(spark, "stream")), data_dir
    )


def stream_trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the plays and return the weeks in which an artist's play count doubled."""
    return _backfill_and_read(
        TrendingArtists(spark, unique_folder_path(spark, "stream"), PERIOD), data_dir
    )


def stream_release_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the plays into daily totals for each album's first week."""
    albums = read_table(spark, data_dir, "albums")
    job = ReleaseWeeks(
        spark, unique_folder_path(spark, "stream"), PERIOD, albums=albums
    )
    return _backfill_and_read(job, data_dir)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the plays into listening sessions."""
    job = LiveSessions(
        spark, unique_folder_path(spark, "stream"), PERIOD, LISTENER_BUCKETS
    )
    return _backfill_and_read(job, data_dir)


def _backfill_and_read(job: StreamJob, data_dir: str) -> DataFrame:
    backfill_plays(job, read_table(job.spark, data_dir, "plays"), INSTALMENTS)
    return job.read()
