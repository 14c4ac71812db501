"""Queries that load ``plays`` into a new shared folder, then ingest ``new_plays`` incrementally."""

from pyspark.sql import DataFrame, SparkSession

from playledger.deliveries import loading
from playledger.deliveries.corrections import CorrectedAlbumSummary, CurrentPlays
from playledger.deliveries.history import PlayHistory
from playledger.operators.plays import to_fact_rows, clean_plays
from playledger.operators.summaries import build_hourly_summary
from playledger.plans.audit import audit_layers
from playledger.plans.warehouse import FACT, TIME_COUNTS, Warehouse
from playledger.sources.files import unique_folder_path
from playledger.sources.tables import read_fact_plays, read_table

DELIVERY = "new_plays"


def overwrite_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery into the fact table and report which partitions were rewritten."""
    warehouse = Warehouse.fresh(spark)
    warehouse.write(FACT, read_fact_plays(spark, data_dir))
    new_facts = read_fact_plays(spark, data_dir, DELIVERY)
    rewritten_partitions = loading.append_facts(warehouse, new_facts, DELIVERY)
    return loading.partition_report(warehouse, new_facts, rewritten_partitions)


def upsert_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the stored hourly summary and return the result."""
    warehouse = Warehouse.fresh(spark)
    warehouse.write(TIME_COUNTS, build_hourly_summary(read_fact_plays(spark, data_dir)))
    new_facts = read_fact_plays(spark, data_dir, DELIVERY)
    loading.fold_into_time_counts(warehouse, new_facts, DELIVERY)
    return loading.time_counts_report(warehouse, new_facts)


def load_new_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery into all three warehouse tables and audit the result."""
    base_plays = clean_plays(read_table(spark, data_dir, "plays"))
    new_plays = clean_plays(read_table(spark, data_dir, DELIVERY))
    warehouse = Warehouse.fresh(spark)
    warehouse.build(base_plays)
    loading.load_delivery(warehouse, to_fact_rows(new_plays), DELIVERY)
    return (
        audit_layers(base_plays.unionByName(new_plays), warehouse)
        .require_pass()
        .drop("ok")
    )


def merge_new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into a deduplicated plays table and return the result."""
    current_plays = CurrentPlays(spark, unique_folder_path(spark, "current-plays"))
    current_plays.load(read_table(spark, data_dir, "plays"))
    current_plays.merge(read_table(spark, data_dir, DELIVERY), DELIVERY)
    return current_plays.read().select(
        "play_id",
        "listener_id",
        "end_time",
        "year",
        "month",
        "track_name",
        "release_country",
        "played_ms",
        "received_at",
        "origin",
    )


def upsert_album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivery's new and corrected plays to the album summary and return the result."""
    summary = CorrectedAlbumSummary(spark, unique_folder_path(spark, "album-summary"))
    summary.load(read_table(spark, data_dir, "plays"))
    summary.apply(read_table(spark, data_dir, DELIVERY), DELIVERY)
    return summary.read()


def restate_closed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each play and report how monthly totals changed after close."""
    history = PlayHistory(spark, unique_folder_path(spark, "history"))
    for table_name in ("plays", DELIVERY):
        history.add(read_table(spark, data_dir, table_name), table_name)
    return history.restatement()
