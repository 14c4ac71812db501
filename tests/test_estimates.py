"""Tests that compare sketch estimates with exact results from pandas."""

import math
from datetime import timedelta

import pytest

from playledger.estimates import queries, sketches
from tests.comparing import collect_rows
from tests.exact import fact_plays, timed_plays


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    """Assert that each (estimate, exact) pair differs by at most 5%, or by 2 for small counts."""
    assert pairs and all(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    )


def test_artist_reach(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in collect_rows(queries.approx_artist_reach(spark, data_dir))
    }
    artist_groups = fact_plays(data_dir).groupby("artist_name", dropna=False)
    assert len(actual) == artist_groups.ngroups
    for artist, plays in artist_groups:
        play_count, listener_count, title_count = actual[
            artist if isinstance(artist, str) else None
        ]
        assert play_count == len(plays)
        assert_close_counts(
            [
                (listener_count, plays.listener_id.nunique()),
                (title_count, plays.track_name.nunique()),
            ]
        )


def test_title_count_includes_empty_string_but_not_null(spark):
    facts_df = spark.range(2).selectExpr(
        "string(id) AS artist_name",
        "id AS listener_id",
        "IF(id = 0, NULL, '') AS track_name",
    )
    assert sorted(collect_rows(sketches.artist_reach(facts_df))) == [
        ("0", 1, 1, 0),
        ("1", 1, 1, 1),
    ]


def test_rolling_listeners(spark, data_dir):
    listeners_by_day = (
        timed_plays(data_dir).groupby("play_day").listener_id.agg(list).to_dict()
    )
    actual = collect_rows(queries.approx_rolling_listeners(spark, data_dir))
    assert sorted(row[:2] for row in actual) == [
        (day, len(ids)) for day, ids in listeners_by_day.items()
    ]
    for day, _, daily, rolling in actual:
        window_listeners = set().union(
            *(listeners_by_day.get(day - timedelta(offset), ()) for offset in range(28))
        )
        assert_close_counts(
            [(daily, len(set(listeners_by_day[day]))), (rolling, len(window_listeners))]
        )


def test_duration_quantiles(spark, data_dir):
    rows = collect_rows(queries.approx_duration_quantiles(spark, data_dir))
    actual = {row[:3]: row[3:] for row in rows}
    groups = fact_plays(data_dir).groupby(
        ["end_year", "end_month", "album_type"], dropna=False
    )
    assert len(actual) == groups.ngroups
    for key, plays in groups:
        count, *estimates = actual[
            tuple(None if value != value else value for value in key)
        ]
        durations = sorted(plays.played_ms)
        assert count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in durations[max(min_rank - 1, 0) : max_rank]


def assert_heavy_hitters(actual: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {title for title, n in exact_counts.items() if n * 1_000 >= total} <= {
        row[0] for row in actual
    }
    for title, estimate, total_plays in actual:
        assert total_plays == total
        assert (
            exact_counts[title] * 2_000
            >= total
            >= abs(estimate - exact_counts[title]) * 2_000
        )


def test_heavy_titles(spark, data_dir):
    exact_counts = fact_plays(data_dir).track_name.value_counts().to_dict()
    assert_heavy_hitters(
        collect_rows(queries.approx_heavy_titles(spark, data_dir)), exact_counts
    )


def test_finds_title_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "CASE WHEN id % 1000 = 0 THEN '' WHEN id % 2500 = 1 THEN 'light' ELSE string(id) END"
    facts_df = spark.range(500_000, numPartitions=20).selectExpr(
        f"{title_expr} AS track_name"
    )
    exact_counts = dict(collect_rows(facts_df.groupBy("track_name").count()))
    assert_heavy_hitters(collect_rows(sketches.heavy_titles(facts_df)), exact_counts)
