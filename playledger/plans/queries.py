"""Batch job entry points that read a directory of input tables and write to a new shared one."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playledger import schemas
from playledger.concurrency import run_concurrently
from playledger.operators import plays, summaries
from playledger.plans import audit, cleaning
from playledger.plans.reporting import publish_reports, compare_staging_to_report
from playledger.plans.warehouse import ALBUM_SUMMARY, FACT, TIME_COUNTS, Warehouse
from playledger.plans.workflow import Workflow, WorkflowHalted
from playledger.reports import trends
from playledger.sources.exports import Dialect, land_lines, write_text
from playledger.sources.files import unique_folder_path
from playledger.sources.tables import read_fact_plays, read_table


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the collector's plays and return the export fields and bpm of each listen."""
    return _read_cleaned_plays(spark, data_dir).to(schemas.CLEANED)


def clean_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw CSV exports, write the result and read it back."""
    return cleaning.clean_exports(
        spark, _land_raw_files(spark, data_dir), unique_folder_path(spark, "cleaned")
    )


def clean_export_files_plain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the exports at every comma, clean them, write them as text and read them back."""
    return cleaning.clean_exports_as_text(
        spark, _land_raw_files(spark, data_dir), unique_folder_path(spark, "cleaned")
    )


def load_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, partitioned by year and month, and read it back."""
    return _build_fact_warehouse(spark, data_dir).read(FACT)


def dim_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly summary table and read it back."""
    summary_df = summaries.build_hourly_summary(read_fact_plays(spark, data_dir))
    return _write_and_read_back(TIME_COUNTS, summary_df)


def dim_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the album summary table and read it back."""
    summary_df = summaries.album_summary(read_fact_plays(spark, data_dir))
    return _write_and_read_back(ALBUM_SUMMARY, summary_df)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and both summaries in a new namespace, and return summary row counts."""
    warehouse = Warehouse.fresh(spark, named=True)
    warehouse.build(_read_cleaned_plays(spark, data_dir))
    return warehouse.summary_row_counts()


def rebuild_on_new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, rebuild it in place from the next batch, and return monthly totals."""
    warehouse = Warehouse.fresh(spark)
    warehouse.build(_read_cleaned_plays(spark, data_dir))
    warehouse.build(_read_cleaned_plays(spark, data_dir, "new_plays"))
    return audit.reconcile_warehouse(warehouse).rows.select(
        "year",
        "month",
        col("detail_streams").alias("fact_rows"),
        col("detail_ms").alias("total_played_ms"),
        col("snapshot_streams").alias("summary_streams"),
    )


def month_range_report(
    spark: SparkSession,
    data_dir: str,
    start_month: tuple[int, int] = (2025, 11),
    end_month: tuple[int, int] = (2026, 2),
) -> DataFrame:
    """Summarize listening by format for a range of months, reading only those fact partitions."""
    return trends.summarize_formats_by_month(
        _build_fact_warehouse(spark, data_dir).read(FACT), start_month, end_month
    )


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly minutes between the stored fact table and the stored hourly summary."""
    warehouse = _build_fact_warehouse(spark, data_dir)
    warehouse.summarise_hours()
    return audit.get_matched_minutes(audit.reconcile_warehouse(warehouse).rows)


def strict_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which months of the hourly summary are stale after the next batch is loaded."""
    initial_df = read_fact_plays(spark, data_dir)
    combined_df = initial_df.unionByName(read_fact_plays(spark, data_dir, "new_plays"))
    return audit.reconcile_months(
        combined_df, summaries.build_hourly_summary(initial_df)
    ).rows


def layer_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every layer and reconcile play counts, failing on any loss that no rule explains."""
    raw_df = read_table(spark, data_dir, "plays")
    cleaned_table = cleaning.get_cleaned_table(
        spark, unique_folder_path(spark, "cleaned")
    )
    cleaned_table.replace(plays.clean_plays(raw_df))
    warehouse = Warehouse.fresh(spark)
    warehouse.build(cleaned_table.read())
    return (
        audit.audit_layers(cleaned_table.read(), warehouse, raw_df)
        .require_pass()
        .drop("ok")
    )


def audit_and_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and reconcile the warehouse, publish the chart datasets and return their row counts."""
    warehouse = Warehouse.fresh(spark, named=True)
    warehouse.build(_read_cleaned_plays(spark, data_dir))
    return publish_reports(warehouse, unique_folder_path(spark, "reports"))


def report_from_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one warehouse per batch from staged text, and report on each via its namespace."""

    def stage_and_build(source: str) -> str:
        staging_dir = unique_folder_path(spark, "cleaned")
        warehouse = Warehouse.fresh(spark, named=True)
        write_text(
            _read_cleaned_plays(spark, data_dir, source).to(schemas.CLEANED),
            staging_dir,
            Dialect.QUOTED,
        )
        warehouse.build_from_text(staging_dir, Dialect.QUOTED)
        return warehouse.namespace

    def publish_and_compare(source: str, namespace: str) -> DataFrame:
        report_dir = unique_folder_path(spark, "reports")
        publish_reports(Warehouse.named(spark, namespace), report_dir)
        monthly_df = compare_staging_to_report(spark, namespace, report_dir)
        return monthly_df.select(lit(source).alias("source"), "*")

    sources = ("plays", "new_plays")
    namespaces = run_concurrently(
        spark, [partial(stage_and_build, source) for source in sources]
    )
    return DataFrame.union(*map(publish_and_compare, sources, namespaces))


def run_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow from raw CSV files to chart datasets and return the audit report."""
    return Workflow(
        spark, _land_raw_files(spark, data_dir), unique_folder_path(spark, "workflow")
    ).run()


def resume_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halt the workflow after the fact table, resume it, and report which run wrote each layer."""
    workflow = Workflow(
        spark, _land_raw_files(spark, data_dir), unique_folder_path(spark, "workflow")
    )
    with suppress(WorkflowHalted):
        workflow.run(halt_after=FACT)
    workflow.run(resume=True)
    return workflow.layer_status()


def _read_cleaned_plays(
    spark: SparkSession, data_dir: str, table_name: str = "plays"
) -> DataFrame:
    return plays.clean_plays(read_table(spark, data_dir, table_name))


def _land_raw_files(spark: SparkSession, data_dir: str) -> str:
    landing_dir = unique_folder_path(spark, "raw")
    land_lines(read_table(spark, data_dir, "export_lines"), landing_dir)
    return landing_dir


def _build_fact_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    warehouse.load_facts(_read_cleaned_plays(spark, data_dir))
    return warehouse


def _write_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.fresh(df.sparkSession, named=True)
    warehouse.reset_namespace()
    warehouse.write(table_name, df)
    return warehouse.read(table_name)
