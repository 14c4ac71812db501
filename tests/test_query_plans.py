"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from playledger.registry import get_all_queries
from playledger.session import overridden
from tests.building import physical_plan

QUERIES = get_all_queries()


def get_executed_plan(spark, name: str, data_dir: str) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        result_df = QUERIES[name](spark, data_dir)
        result_df.collect()
        final_plan_lines, initial_plan_depth = [], None
        for line in physical_plan(result_df).splitlines():
            depth = len(line) - len(line.lstrip(" :+-"))
            if initial_plan_depth is None or depth < initial_plan_depth:
                initial_plan_depth = depth if "== Initial Plan ==" in line else None
                final_plan_lines.append(line)
        return "\n".join(final_plan_lines)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("top_tracks", {"track_name"}),
        ("album_type_volume", {"album_type"}),
        ("cohort_retention", {"listener_id"}),
        ("listening_sessions", {"listener_id", "track_name"}),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, name, columns
):
    (scan,) = re.findall("FileScan.*", get_executed_plan(spark, name, awkward_dir))
    for predicate in (
        "GreaterThan(played_ms,30000)",
        "Not(EqualTo(end_time,end_time))",
    ):
        assert predicate in scan
    scanned_columns = set(re.findall(r"(\w+):", scan.partition("ReadSchema:")[2]))
    assert scanned_columns == {"end_time", "end_year", "played_ms", *columns}


@pytest.mark.parametrize(
    "name",
    [
        "country_footprint",
        "derived_field_check",
        "engagement_cube",
        "listener_profiles",
        "missing_values",
        "peak_trough_month",
    ],
)
def test_plays_are_scanned_once(spark, awkward_dir, name):
    assert get_executed_plan(spark, name, awkward_dir).count("FileScan") == 1


def test_end_time_is_parsed_once(spark, awkward_dir):
    assert (
        get_executed_plan(spark, "daily_volume_trend", awkward_dir).count("RLIKE") == 1
    )


def test_sessionization_uses_one_shuffle_without_skew(spark, awkward_dir):
    assert (
        get_executed_plan(spark, "listening_sessions", awkward_dir).count("Exchange")
        == 1
    )


def test_top_n_queries_apply_partial_limit_per_partition(spark, awkward_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        spark, "top_tracks", awkward_dir
    )
    per_listener_plan = get_executed_plan(spark, "listener_top_tracks", awkward_dir)
    assert re.search("WindowGroupLimit.*Partial", per_listener_plan)
