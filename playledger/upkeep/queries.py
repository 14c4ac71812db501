"""Queries that load ``plays`` into a new shared directory and run a table maintenance job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from playledger.operators.lineage import checkpoint
from playledger.operators.plays import clean_plays
from playledger.plans.warehouse import FACT, Warehouse
from playledger.sources.files import unique_folder_path
from playledger.sources.stored import TableChange
from playledger.sources.tables import read_fact_plays, read_table
from playledger.upkeep import compaction, erasure


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table as if appended daily, compact it, and report the file counts."""
    fact_table = Warehouse.fresh(spark).table(FACT)
    plays = read_fact_plays(spark, data_dir).withColumn(
        "received", to_date("received_at")
    )
    fact_table.change_once(
        "plays", lambda: TableChange([], plays, kept_apart=("received",))
    )
    files_before = checkpoint(fact_table.file_totals())
    compaction.compact(fact_table)
    return compaction.build_compaction_report(fact_table, files_before)


def erase_inactive_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, erase accounts inactive for over 180 days, and report the erasure."""
    plays = read_table(spark, data_dir, "plays")
    warehouse = Warehouse(
        spark, unique_folder_path(spark, "warehouse"), with_listeners=True
    )
    warehouse.build(clean_plays(plays))
    erased_counts = erasure.erase_listeners(
        warehouse, erasure.find_inactive_listeners(plays)
    )
    return erasure.build_erasure_report(warehouse, erased_counts)
