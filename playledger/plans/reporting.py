"""Reporting job that reconciles the warehouse, then publishes the eight chart datasets."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from playledger.concurrency import run_concurrently
from playledger.functions.text import null_if_empty
from playledger.operators.totals import count_rows
from playledger.plans import audit
from playledger.plans.warehouse import ALBUM_SUMMARY, FACT, STAGING, Warehouse
from playledger.reports import charts
from playledger.sources.stored import store

RECONCILIATION = "monthly_reconciliation"


def build_chart_datasets(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the eight chart datasets, keyed by name. Each reads only the columns it needs."""
    facts_df = warehouse.read(FACT)
    albums_df = warehouse.read(ALBUM_SUMMARY)
    return {
        "release_mix": charts.release_mix(albums_df),
        "weekday_bpm": charts.weekday_bpm(facts_df),
        "country_footprint": charts.country_footprint(facts_df),
        "top_tracks": charts.top_tracks(facts_df),
        "top_hits_completion": charts.top_hits_completion(albums_df),
        "album_type_volume": charts.album_type_volume(albums_df),
        "duration_zones": charts.duration_zones(facts_df),
        "monthly_volume": charts.monthly_volume(facts_df),
    }


def write_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite ``output_dir/<name>`` with each dataset and return the stored DataFrames."""
    write_tasks = [
        partial(store, df, f"{output_dir}/{name}") for name, df in datasets.items()
    ]
    return dict(zip(datasets, run_concurrently(spark, write_tasks)))


def publish_reports(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write the reconciliation report and the chart datasets, and return their stored row counts.

    If any month of the hourly summary differs from the fact table, this raises
    :class:`~playledger.plans.audit.AuditError` and writes nothing.
    """
    report_df = audit.get_matched_minutes(
        audit.reconcile_warehouse(warehouse).require_pass()
    )
    datasets = {RECONCILIATION: report_df, **build_chart_datasets(warehouse)}
    return count_rows(write_datasets(warehouse.spark, datasets, output_dir))


def compare_staging_to_report(
    spark: SparkSession, namespace: str, report_dir: str
) -> DataFrame:
    """Aggregate a namespace's staging table by month and join the published report's minutes."""
    report_df = spark.read.parquet(f"{report_dir}/{RECONCILIATION}")
    reported_minutes = col("snapshot_recorded_minutes").alias("reported_minutes")
    return (
        spark.table(f"{namespace}.{STAGING}")
        .groupBy(col("end_year").alias("year"), col("end_month").alias("month"))
        .agg(
            count("*").alias("staged_rows"),
            F.sum("played_ms").alias("staged_ms"),
            count_distinct(null_if_empty("track_name")).alias("title_count"),
        )
        .join(
            report_df.select("year", "month", reported_minutes),
            ["year", "month"],
            "left",
        )
    )
