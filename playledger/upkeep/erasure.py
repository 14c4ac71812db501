"""Erasure of listening history for accounts inactive beyond the retention period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, make_dt_interval

from playledger.functions.columns import zero_if_null
from playledger.operators.joins import LookupTable
from playledger.operators.lineage import checkpoint_measuring
from playledger.operators.totals import overall
from playledger.plans.warehouse import FACT, TIME_COUNTS, Warehouse
from playledger.sources.stored import TableChange

RETENTION_DAYS = 180


def find_inactive_listeners(
    plays: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return listener ids last seen over ``retention_days`` before the latest ``received_at``."""
    max_received_at = F.max("received_at")
    cutoff = overall(plays, max_received_at) - make_dt_interval(
        days=lit(retention_days)
    )
    last_seen = plays.groupBy("listener_id").agg(max_received_at.alias("last_seen"))
    return last_seen.filter(col("last_seen") < cutoff).select("listener_id")


def erase_listeners(warehouse: Warehouse, listeners: DataFrame) -> DataFrame:
    """Delete the listeners' plays from all three tables and return ``erased_rows`` per month.

    Only the affected monthly partitions are rewritten, and the erased plays are never copied. Both
    summary tables are then recomputed, so rerunning also completes an interrupted erasure.
    """
    if not warehouse.with_listeners:
        raise ValueError("the fact table does not say who played what")
    fact_table = warehouse.table(FACT)
    fact_table.finish_pending_change()
    listener_lookup = LookupTable.of(listeners.select("listener_id").distinct())
    stored_plays = fact_table.read().select("listener_id", "year", "month")
    plays_to_erase = listener_lookup.join_to(stored_plays, ["listener_id"], "semi")
    erased_counts, metrics = checkpoint_measuring(
        plays_to_erase.groupBy("year", "month").agg(count("*").alias("erased_rows")),
        months=fact_table.partitions_hit(),
    )
    retained_plays = listener_lookup.join_to(
        fact_table.read_partitions(metrics["months"]), ["listener_id"], "anti"
    )
    fact_table.change(TableChange(metrics["months"], retained_plays))
    warehouse.register(FACT)
    warehouse.summarise()
    return erased_counts


def build_erasure_report(warehouse: Warehouse, erased_counts: DataFrame) -> DataFrame:
    """Return monthly erased row counts alongside the totals remaining in the stored tables."""
    remaining = (
        warehouse.read(FACT)
        .groupBy("year", "month")
        .agg(
            count("*").alias("fact_rows"),
            F.sum("played_ms").alias("total_played_ms"),
            count_distinct("listener_id").alias("listener_count"),
        )
    )
    summary = warehouse.read(TIME_COUNTS).select(
        "end_year", "end_month", "number_of_streams"
    )
    combined = erased_counts
    for df in (remaining, summary.toDF("year", "month", "summary_streams")):
        combined = combined.unionByName(df, allowMissingColumns=True)
    totals = (
        zero_if_null(F.sum(name)).alias(name)
        for name in combined.drop("year", "month").columns
    )
    return combined.groupBy("year", "month").agg(*totals)
