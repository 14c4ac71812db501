"""Reconciliation checks that detect plays lost or duplicated between warehouse layers."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    when,
)

from playledger.functions import ratios, rules
from playledger.functions.columns import zero_if_null
from playledger.operators.lineage import checkpoint_measuring
from playledger.plans.warehouse import ALBUM_SUMMARY, FACT, TIME_COUNTS, Warehouse

RAW, CLEANED = "raw", "cleaned"

# Number of steps from the raw input to each layer. A layer at depth n is built from depth n - 1.
_LAYER_DEPTHS = {RAW: 0, CLEANED: 1, FACT: 2, TIME_COUNTS: 3, ALBUM_SUMMARY: 3}


class AuditError(RuntimeError):
    """Raised when two layers that should contain the same plays do not match."""


@dataclass(frozen=True)
class AuditResult:
    """The rows of an audit report and the labels of those that failed."""

    rows: DataFrame
    failures: tuple[str, ...]

    @classmethod
    def of(cls, report_df: DataFrame, label: Column) -> Self:
        """Evaluate a report that has one row per month or layer and a boolean column ``ok``."""
        failed_labels = collect_set(when(~col("ok"), label))
        report_df, metrics = checkpoint_measuring(report_df, failures=failed_labels)
        return cls(report_df, tuple(sorted(metrics["failures"])))

    @property
    def passed(self) -> bool:
        """Whether every row of the report passed."""
        return not self.failures

    def require_pass(self) -> DataFrame:
        """Return the report rows, or raise :class:`AuditError` if any failed."""
        if not self.passed:
            raise AuditError(
                f"plays are unaccounted for in: {', '.join(self.failures)}"
            )
        return self.rows


def reconcile_months(facts_df: DataFrame, time_counts_df: DataFrame) -> AuditResult:
    """Compare monthly play counts and milliseconds between the fact table and its hourly summary.

    The inputs are unioned and aggregated rather than joined, so a month missing from one side
    appears with zeros, null months match each other, and no fact row is shuffled.
    """
    detail_df = facts_df.select(
        "year",
        "month",
        lit(1).alias("detail_streams"),
        col("played_ms").alias("detail_ms"),
    )
    snapshot_df = time_counts_df.select(
        col("end_year").alias("year"),
        col("end_month").alias("month"),
        col("number_of_streams").alias("snapshot_streams"),
        col("total_time_played_ms").alias("snapshot_ms"),
    )
    measure_cols = ("detail_streams", "detail_ms", "snapshot_streams", "snapshot_ms")
    counts_match = col("detail_streams") == col("snapshot_streams")
    monthly_df = (
        detail_df.unionByName(snapshot_df, allowMissingColumns=True)
        .groupBy("year", "month")
        .agg(*(zero_if_null(F.sum(column)).alias(column) for column in measure_cols))
        .withColumn("difference_ms", col("detail_ms") - col("snapshot_ms"))
        .withColumn("ok", counts_match & (col("difference_ms") == 0))
    )
    return AuditResult.of(monthly_df, format_string("%d-%02d", "year", "month"))


def reconcile_warehouse(warehouse: Warehouse) -> AuditResult:
    """Run :func:`reconcile_months` on the stored tables of a warehouse."""
    return reconcile_months(warehouse.read(FACT), warehouse.read(TIME_COUNTS))


def build_minutes_report(monthly_df: DataFrame) -> DataFrame:
    """Report fact rows, fact minutes and summary minutes per month, including null months."""
    return monthly_df.select(
        "year",
        "month",
        col("detail_streams").alias("fact_rows"),
        ratios.minutes("detail_ms").alias("detail_calculated_minutes"),
        ratios.minutes("snapshot_ms").alias("snapshot_recorded_minutes"),
    )


def get_matched_minutes(monthly_df: DataFrame) -> DataFrame:
    """Return fact and summary minutes for non-null months in both layers, in calendar order."""
    in_both_layers = (col("detail_streams") > 0) & (col("snapshot_streams") > 0)
    matched_df = monthly_df.filter(isnotnull("month") & in_both_layers)
    return build_minutes_report(matched_df).drop("fact_rows").orderBy("year", "month")


def count_layers(cleaned: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count the plays in each stored layer and the number expected downstream (``owed``)."""
    total_streams = zero_if_null(F.sum("number_of_streams"))
    layer_counts = [
        _summarize_layer(CLEANED, cleaned, count("*"), owed=count("end_year")),
        _summarize_layer(FACT, warehouse.read(FACT), count("*"), owed=count("*")),
        _summarize_layer(
            TIME_COUNTS, warehouse.read(TIME_COUNTS), total_streams, owed=lit(0)
        ),
        _summarize_layer(
            ALBUM_SUMMARY, warehouse.read(ALBUM_SUMMARY), total_streams, owed=lit(0)
        ),
    ]
    return reduce(DataFrame.unionByName, layer_counts)


def audit_layers(
    cleaned: DataFrame, warehouse: Warehouse, raw: DataFrame | None = None
) -> AuditResult:
    """Reconcile play counts between consecutive layers; only the cleaning rules may drop plays.

    The audit starts at ``raw`` if provided, and otherwise at the cleaned plays.
    """
    counts_df = count_layers(cleaned, warehouse)
    if raw is not None:
        listen_count = count_if(rules.is_listen())
        counts_df = counts_df.unionByName(
            _summarize_layer(RAW, raw, count("*"), owed=listen_count)
        )
    # An unpartitioned window is safe here: there is one row per layer, five at most.
    upstream_window = Window.orderBy("depth").rangeBetween(-1, -1)
    play_count = col("play_count")
    report_df = counts_df.select(
        "layer",
        play_count,
        zero_if_null(F.max(play_count).over(upstream_window) - play_count).alias(
            "removed"
        ),
        (coalesce(F.max("owed").over(upstream_window), play_count) == play_count).alias(
            "ok"
        ),
    )
    return AuditResult.of(report_df, col("layer"))


def _summarize_layer(
    name: str, df: DataFrame, play_count: Column, owed: Column
) -> DataFrame:
    return df.agg(
        lit(name).alias("layer"),
        lit(_LAYER_DEPTHS[name]).alias("depth"),
        play_count.alias("play_count"),
        owed.alias("owed"),
    )
