"""Incremental warehouse loads. As in a full build, re-sent plays are not deduplicated."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct

from playledger.concurrency import run_concurrently
from playledger.functions.columns import zero_if_null
from playledger.operators import summaries, upserts
from playledger.operators.lineage import checkpoint
from playledger.plans.warehouse import ALBUM_SUMMARY, FACT, TIME_COUNTS, Warehouse


def load_delivery(warehouse: Warehouse, facts: DataFrame, delivery_id: str) -> None:
    """Load a delivery into all three tables. Idempotent, even when retried after a crash.

    Only the affected fact partitions are read. The fact table is written last, so any delivery it
    contains is fully loaded, even if the summaries have since been rebuilt.
    """
    if not warehouse.table(FACT).has_applied(delivery_id):
        facts = checkpoint(facts.select(warehouse.table(FACT).schema.names))
        upsert_fns = (fold_into_time_counts, fold_into_albums)
        updates = [
            partial(upsert_fn, warehouse, facts, delivery_id)
            for upsert_fn in upsert_fns
        ]
        run_concurrently(warehouse.spark, updates)
        append_facts(warehouse, facts, delivery_id)


def append_facts(warehouse: Warehouse, facts: DataFrame, delivery_id: str) -> list[str]:
    """Append facts by rewriting the affected partitions, however old, and return their names."""
    rewritten_partitions = upserts.append_rows(
        warehouse.table(FACT), delivery_id, facts
    )
    warehouse.register(FACT)
    return rewritten_partitions


def fold_into_time_counts(
    warehouse: Warehouse, facts: DataFrame, delivery_id: str
) -> None:
    """Upsert the delivery's totals into the hourly summary without rescanning earlier plays."""
    upserts.upsert_totals(
        warehouse.table(TIME_COUNTS),
        delivery_id,
        summaries.hourly_totals(facts),
        summaries.HOUR_KEY,
        summaries.with_hourly_averages,
    )
    warehouse.register(TIME_COUNTS)


def fold_into_albums(warehouse: Warehouse, facts: DataFrame, delivery_id: str) -> None:
    """Upsert the delivery's totals into the album summary without rescanning earlier plays."""
    upserts.upsert_totals(
        warehouse.table(ALBUM_SUMMARY),
        delivery_id,
        summaries.aggregate_album_totals(facts),
        summaries.ALBUM_TRACK_KEY,
        summaries.with_album_figures,
    )
    warehouse.register(ALBUM_SUMMARY)


def partition_report(
    warehouse: Warehouse, facts: DataFrame, rewritten_partitions: list[str]
) -> DataFrame:
    """Report each fact partition's totals, rows added by a delivery and whether it was rewritten."""
    stored = warehouse.read(FACT).select("year", "month", "played_ms")
    added = facts.select("year", "month", lit(True).alias("added"))
    return (
        stored.unionByName(added, allowMissingColumns=True)
        .groupBy("year", "month")
        .agg(
            count_if(isnull("added")).alias("fact_rows"),
            F.sum("played_ms").alias("total_played_ms"),
            count("added").alias("added_rows"),
        )
        .withColumn(
            "rewritten",
            warehouse.table(FACT).partition_name().isin(rewritten_partitions),
        )
    )


def time_counts_report(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Return the stored hourly summary with the number of plays a delivery added to each hour."""
    # Use a struct as a null-safe join key: null fields in structs compare equal.
    hour_key = struct(*summaries.HOUR_KEY).alias("hour")
    added = summaries.hourly_totals(facts).select(
        hour_key, col("number_of_streams").alias("added")
    )
    return (
        warehouse.read(TIME_COUNTS)
        .select("*", hour_key)
        .join(added, "hour", "left")
        .select(
            *summaries.HOUR_KEY,
            "number_of_streams",
            zero_if_null("added").alias("added_streams"),
            "total_time_played_ms",
            "total_time_played_h",
            "average_ms_played",
            "average_min_played",
        )
    )
