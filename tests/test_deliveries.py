"""Tests that incremental delivery loads are idempotent and match a full rebuild."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from playledger.deliveries.corrections import (
    CorrectedAlbumSummary,
    CurrentPlays,
    IncompleteDeliveryError,
)
from playledger.deliveries.history import PlayHistory
from playledger.deliveries.loading import load_delivery
from playledger.operators import upserts
from playledger.operators.plays import clean_plays, build_fact_plays
from playledger.plans.warehouse import ALBUM_SUMMARY, FACT, TIME_COUNTS, Warehouse
from tests.building import list_data_files, play, make_plays_df, shuffle_row_counts
from tests.comparing import assert_same_rows, collect_rows


def version(
    play_id: int, received_day: int, ended_at: str = "2025-04-13 09:05", **overrides
) -> dict:
    return play(
        ended_at,
        play_id=play_id,
        received_at=datetime(2026, 5, received_day),
        **overrides,
    )


def test_loading_delivery_twice_matches_full_rebuild(spark, tmp_path):
    existing_rows = [
        play("2025-03-01 10:00"),
        play(),
        play(end_month=None, end_day=None),
    ]
    incoming_rows = [
        play(played_ms=45_001),
        existing_rows[2],
        play("2026-05-01 10:00"),
        play(played_ms=1),
    ]
    incremental = Warehouse(spark, str(tmp_path / "grown"), "grown")
    incremental.build(clean_plays(make_plays_df(spark, existing_rows)))
    files_before = list_data_files(incremental.table(FACT).path)
    for _ in range(2):
        load_delivery(
            incremental, build_fact_plays(make_plays_df(spark, incoming_rows)), "May"
        )

    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    rebuilt.build(clean_plays(make_plays_df(spark, existing_rows + incoming_rows)))
    for name in (FACT, TIME_COUNTS, ALBUM_SUMMARY):
        assert_same_rows(
            collect_rows(incremental.read(name)), collect_rows(rebuilt.read(name))
        )
    unchanged_files = files_before & list_data_files(incremental.table(FACT).path)
    assert {str(Path(name).parent) for name in unchanged_files} == {"year=2025/month=3"}


def test_delivery_reads_only_affected_fact_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.build(
        clean_plays(make_plays_df(spark, [play("2025-03-01 10:00"), play()]))
    )
    for file in Path(warehouse.table(FACT).path).glob("year=2025/month=3/*.parquet"):
        file.write_text("deliberately not Parquet")
    load_delivery(
        warehouse,
        build_fact_plays(make_plays_df(spark, [play(played_ms=45_000)])),
        "May",
    )
    metrics_df = warehouse.read(ALBUM_SUMMARY).select(
        "number_of_streams", "avg_percent_song_played"
    )
    assert collect_rows(metrics_df) == [(3, 75.0)]


def test_corrections_move_remove_and_restore_plays(spark, tmp_path):
    moved_id, removed_id, restored_id, tied_id, stale_id, new_id = range(6)
    current_plays = CurrentPlays(spark, str(tmp_path))
    existing_rows = [
        version(moved_id, 2, "2025-01-31 23:59"),
        version(removed_id, 2),
        version(restored_id, 2, played_ms=5),
        version(tied_id, 2),
        version(stale_id, 2, "2025-09-01 00:00"),
    ]
    incoming_rows = [
        version(moved_id, 4, "2025-02-01 00:01"),
        version(removed_id, 4, end_year=None),
        version(restored_id, 4),
        version(tied_id, 2, played_ms=40_000),
        version(stale_id, 1, played_ms=40_000),
        version(new_id, 3, played_ms=40_000),
        version(new_id, 4),
    ]
    current_plays.load(make_plays_df(spark, existing_rows))
    for _ in range(2):
        rewritten_partitions = current_plays.merge(
            make_plays_df(spark, incoming_rows * 2), "first"
        )
    assert "end_year=2025/end_month=9" not in rewritten_partitions
    current_plays.merge(
        make_plays_df(spark, incoming_rows), "the same under another id"
    )
    current_plays.merge(make_plays_df(spark, [version(removed_id, 3)]), "straggler")

    assert_same_rows(
        collect_rows(
            current_plays.read().select("play_id", "month", "played_ms", "origin")
        ),
        [
            (moved_id, 2, 180_000, "replaced"),
            (restored_id, 4, 180_000, "replaced"),
            (tied_id, 4, 40_000, "replaced"),
            (stale_id, 9, 180_000, "base"),
            (new_id, 4, 180_000, "new"),
        ],
    )


def test_album_summary_retracts_replaced_plays_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    summary = CorrectedAlbumSummary(spark, str(tmp_path))
    summary.load(
        make_plays_df(spark, [version(1, 1, release_year=1999), version(2, 1)])
    )
    delivery_df = make_plays_df(
        spark, [version(1, 2, played_ms=90_000), version(3, 2, track_name=None)]
    )

    def simulate_crash(*_):
        raise OSError("killed between the two tables")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CurrentPlays, "store", simulate_crash)
        summary.apply(delivery_df, "May")
    for _ in range(2):
        summary.apply(delivery_df, "May")

    assert_same_rows(
        collect_rows(summary.read()),
        [
            (2024, "LP", "Album", "Title", 2, 4.5, 75.0),
            (2024, "LP", "Album", None, 1, 3.0, 100.0),
        ],
    )
    assert summary.plays.read().count() == 3


def test_incomplete_delivery_blocks_later_deliveries_until_retried(
    spark, tmp_path, monkeypatch
):
    base_df, first_df, second_df = (
        make_plays_df(spark, [version(1, day, track_name=title)])
        for day, title in enumerate("ABC", 1)
    )
    summary = CorrectedAlbumSummary(spark, str(tmp_path))
    summary.load(base_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CurrentPlays, "store", lambda *_: 1 / 0)
        summary.apply(first_df, "first")
    with pytest.raises(IncompleteDeliveryError, match="first"):
        summary.apply(second_df, "second")
    for delivery_df, delivery_id in (
        (first_df, "first"),
        (second_df, "second"),
        (first_df, "first"),
        (second_df, "again"),
    ):
        summary.apply(delivery_df, delivery_id)
    assert collect_rows(summary.read().select("track_name", "number_of_streams")) == [
        ("C", 1)
    ]


def test_retracting_play_missing_from_summary_raises(spark, tmp_path):
    summary = CorrectedAlbumSummary(spark, str(tmp_path))
    summary.plays.load(make_plays_df(spark, [version(1, 1)]))
    with pytest.raises(SparkRuntimeException, match="lacks plays"):
        summary.apply(make_plays_df(spark, [version(1, 2, track_name="B")]), "May")


def test_closed_months_are_restated_from_history(spark, tmp_path):
    def make_version(
        play_id: int, received_at: str, ended_at: str = "2025-04-13 09:05", **overrides
    ) -> dict:
        return play(
            ended_at,
            play_id=play_id,
            received_at=datetime.fromisoformat(received_at),
            **overrides,
        )

    shortened_id, late_id, moved_id, restored_id, tied_id = range(5)
    existing_rows = [
        make_version(shortened_id, "2025-04-30 23:59:59"),
        make_version(late_id, "2025-05-01 00:00:00"),
        make_version(moved_id, "2025-04-14"),
        make_version(restored_id, "2025-04-14"),
        make_version(restored_id, "2025-04-15", played_ms=30_000),
        make_version(tied_id, "2025-04-14"),
    ]
    incoming_rows = [
        make_version(shortened_id, "2025-06-01", played_ms=40_000),
        make_version(moved_id, "2025-06-01", "2025-05-01 00:00"),
        make_version(restored_id, "2025-06-01"),
        make_version(tied_id, "2025-04-14", end_month=13),
    ]
    history = PlayHistory(spark, str(tmp_path))
    for rows, delivery_id in (
        (existing_rows * 2, "stored"),
        (incoming_rows, "June"),
        (incoming_rows, "again"),
    ):
        history.add(make_plays_df(spark, rows), delivery_id)
    assert sorted(collect_rows(history.restatement())) == [
        (2025, 4, 2, 360_000, 1, 1, 1, 3, 400_000),
        (2025, 5, 0, 0, 0, 1, 0, 1, 180_000),
    ]
    month_end_df = history.as_of(datetime(2025, 5, 1)).select("play_id", "played_ms")
    assert dict(collect_rows(month_end_df)) == {
        shortened_id: 180_000,
        moved_id: 180_000,
        restored_id: 30_000,
        tied_id: 180_000,
    }


def test_history_deduplication_shuffles_only_duplicate_versions(
    spark, tmp_path, monkeypatch
):
    shuffle_counts = []
    original_replace_rows = upserts.replace_rows

    def spy_replace_rows(table, change_id, rows, key):
        rows.collect()
        shuffle_counts.extend(shuffle_row_counts(rows))
        return original_replace_rows(table, change_id, rows, key)

    monkeypatch.setattr(upserts, "replace_rows", spy_replace_rows)
    versions = [version(play_id, day) for play_id in range(250) for day in (1, 2)]
    history = PlayHistory(spark, str(tmp_path / "history"))
    history.add(make_plays_df(spark, [*versions, versions[0]]), "first")

    stored_df = history.table.read().drop("received_month")
    assert_same_rows(
        collect_rows(stored_df), collect_rows(make_plays_df(spark, versions))
    )
    assert sum(shuffle_counts) <= 2
