"""Test that every query with a SQL definition returns exactly the same result as that SQL."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import resources

import pytest

from playledger.registry import TOPICS, get_all_queries, get_sql_definition
from tests.comparing import assert_matches_sql, connect_duckdb

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]

# Queries whose row order must also match.
ORDERED_QUERIES = {
    "album_type_volume",
    "monthly_reconciliation",
    "monthly_volume",
    "release_mix",
    "top_hits_completion",
    "top_tracks",
    "weekday_bpm",
}

# Queries that take a different code path with hot keys or tables too large to broadcast.
SIZE_SENSITIVE_QUERIES = [
    "album_families",
    "erase_inactive_listeners",
    "fill_release_fields",
    "frequency_vs_completion",
    "link_plays_to_catalogue",
    "listening_sessions",
    "merge_new_plays",
    "monthly_track_chart",
    "next_track_transitions",
    "related_artists",
    "release_lift",
    "repeat_runs",
    "similar_listeners",
    "stream_sessions",
    "title_variants",
    "true_length_completion",
    "upsert_album_summary",
]

# Each case is (query name, Spark session fixture, data directory fixture).
CASES = [
    *((name, "spark_at_scale", "awkward_dir") for name in SIZE_SENSITIVE_QUERIES),
    *((name, "spark", "sample_dir") for name in QUERIES_WITH_SQL),
    *((name, "spark", "awkward_dir") for name in QUERIES_WITH_SQL),
    *((name, "spark", "empty_dir") for name in QUERIES_WITH_SQL),
]


def compare(name: str, spark, data_dir: str) -> None:
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, data_dir),
        get_sql_definition(query),
        data_dir,
        name in ORDERED_QUERIES,
    )


@pytest.fixture(scope="module")
def outcomes(request) -> dict[tuple, Future]:
    """Run the selected cases concurrently, since one small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "outcomes" in item.fixturenames and not item.get_closest_marker("skip")
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, *fixtures): pool.submit(
                compare, name, *map(request.getfixturevalue, fixtures)
            )
            for name, *fixtures in selected_cases
        }


def skip_if_data_missing(case: tuple):
    is_missing = "sample_dir" in case and "TEST_DATA_DIR" not in os.environ
    return pytest.param(
        case, marks=[pytest.mark.skip("TEST_DATA_DIR is not set")] * is_missing
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_estimates_and_models_handle_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == (
        28 if name == "daily_volume_forecast" else 0
    )


def test_every_sql_definition_returns_rows_on_edge_case_data(awkward_dir):
    with connect_duckdb(awkward_dir) as conn:
        empty_queries = [
            n
            for n in QUERIES_WITH_SQL
            if not conn.sql(get_sql_definition(QUERIES[n])).fetchall()
        ]
    assert not empty_queries


def test_every_sql_file_has_a_registered_query():
    sql_dirs = (resources.files(f"playledger.{topic}") / "sql" for topic in TOPICS)
    sql_files = {
        file.name
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
    assert sql_files == {f"{name}.sql" for name in QUERIES_WITH_SQL}
