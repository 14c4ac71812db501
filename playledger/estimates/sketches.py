"""Distinct counts, quantiles and heavy hitters. Only sketches are shuffled, never plays."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from playledger.operators.plays import filter_not_null
from playledger.operators.skew import get_shuffle_partitions
from playledger.schemas import DATE, LONG, build_schema
from playledger.sources.stored import StoredTable

# 2**13 registers: a standard error of about 1.1% in at most 8 KiB; small sets are counted exactly.
HLL_PRECISION = 13

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1_000
DURATION_QUANTILES = {"p10_ms": 0.1, "p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# Maximum number of frequent-items sketches passed to the final merge stage.
_MERGE_FAN_IN = 1_024

DAILY_LISTENERS_SCHEMA = build_schema(
    play_day=DATE, play_count=LONG, listeners=BinaryType()
)


def artist_reach(facts: DataFrame) -> DataFrame:
    """Return the exact play count and estimated distinct listeners and titles per artist."""
    # Hash titles first because the sketch ignores empty strings.
    title_hash = when(isnotnull("track_name"), xxhash64("track_name"))
    return facts.groupBy("artist_name").agg(
        count("*").alias("play_count"),
        hll_sketch_estimate(_distinct_sketch("listener_id")).alias(
            "listeners_estimate"
        ),
        hll_sketch_estimate(_distinct_sketch(title_hash)).alias("titles_estimate"),
    )


def daily_listener_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that stores the output of :func:`daily_listener_sketches`."""
    return StoredTable(spark, path, DAILY_LISTENERS_SCHEMA)


def daily_listener_sketches(timed_plays: DataFrame) -> DataFrame:
    """Return one row per day with its play count and an HLL sketch of its listeners."""
    return timed_plays.groupBy("play_day").agg(
        count("*").alias("play_count"),
        _distinct_sketch("listener_id").alias("listeners"),
    )


def rolling_listeners(daily_sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate daily and trailing ``window_days`` distinct listeners for each day with plays.

    Each sketch is exploded to every day whose window includes it. Multiple sketches for the same
    day, such as those from a late delivery, are merged like any others.
    """

    def same_day_value(col_name: str) -> Column:
        return when(col("age") == 0, col(col_name))

    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("play_day", "age").alias("play_day"))
        .agg(
            F.sum(same_day_value("play_count")).alias("play_count"),
            hll_sketch_estimate(hll_union_agg(same_day_value("listeners"))).alias(
                "listeners_1d"
            ),
            hll_sketch_estimate(hll_union_agg("listeners")).alias(
                f"listeners_{window_days}d"
            ),
        )
        .filter(isnotnull("play_count"))
    )


def duration_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate listening duration quantiles per month and album type."""
    probabilities = list(DURATION_QUANTILES.values())
    quantiles = percentile_approx("played_ms", probabilities, QUANTILE_ACCURACY)
    return facts.groupBy("year", "month", "album_type").agg(
        count("*").alias("play_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(DURATION_QUANTILES)
        ),
    )


def heavy_titles(
    facts: DataFrame, min_share: Fraction = Fraction(1, 1_000)
) -> DataFrame:
    """Find every title with at least ``min_share`` of all plays, in one pass with fixed memory.

    A frequent-items sketch never undercounts, and at this size overcounts by less than a third of
    ``min_share`` of the plays, so no title below two thirds of ``min_share`` is reported. Per-task
    sketches are merged in two stages so that no single task receives all of them.
    """

    def approx_top_k(step: str, col_name: str) -> Column:
        return call_function(
            f"approx_top_k_{step}", col_name, lit(math.ceil(10 / min_share))
        )

    num_groups = min(get_shuffle_partitions(facts.sparkSession), _MERGE_FAN_IN)
    title_estimates = inline(approx_top_k("estimate", "sketch")).alias(
        "track_name", "freq_estimate"
    )
    return (
        filter_not_null(facts, "track_name")
        .select("track_name", (spark_partition_id() % num_groups).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            approx_top_k("accumulate", "track_name").alias("sketch"),
            count("*").alias("plays"),
        )
        # Group by a constant: on empty input, a global aggregate would fail to merge zero sketches.
        .groupBy(lit("all"))
        .agg(
            approx_top_k("combine", "sketch").alias("sketch"),
            F.sum("plays").alias("total_plays"),
        )
        .select(title_estimates, "total_plays")
        .filter(
            col("freq_estimate") * min_share.denominator
            >= col("total_plays") * min_share.numerator
        )
    )


def _distinct_sketch(value: Column | str) -> Column:
    return hll_sketch_agg(value, HLL_PRECISION)
