"""Tests that compaction and erasure modify only the targeted data and recover from crashes."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playledger.operators.plays import clean_plays
from playledger.plans.warehouse import ALBUM_SUMMARY, FACT, TIME_COUNTS, Warehouse
from playledger.schemas import INT, TEXT, build_schema
from playledger.sources import files
from playledger.sources.stored import TableChange, StoredTable
from playledger.upkeep.compaction import compact
from playledger.upkeep.erasure import erase_listeners, find_inactive_listeners
from tests.building import list_data_files, play, make_plays, make_plays_df
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def appended(spark, tmp_path) -> StoredTable:
    """Table with larger files in month 1, tiny duplicates in the null month, one file in month 2."""
    table = StoredTable(
        spark,
        str(tmp_path / "my table"),
        build_schema(month=INT, title=TEXT),
        ("month",),
    )
    large_df = spark.range(6_000).selectExpr(
        "1 AS month", "md5(string(id)) AS title", "id % 6 AS day"
    )
    duplicates_df = spark.range(6).selectExpr("NULL", "'copy'", "id % 3")
    df = large_df.union(duplicates_df).union(spark.sql("SELECT 2, 'alone', 0"))
    table.change_once("load", lambda: TableChange([], df, kept_apart=("day",)))
    return table


def test_compaction_merges_files_to_target_size_and_preserves_rows(appended):
    def get_file_sizes(month: object) -> list[int]:
        return [
            file.stat().st_size
            for file in Path(appended.path).glob(f"month={month}/*.parquet")
        ]

    expected = collect_rows(appended.read())
    files_before = list_data_files(appended.path)
    target_bytes = 80_000
    expected_file_count = math.ceil(sum(get_file_sizes(1)) / target_bytes)
    assert compact(appended, target_bytes) == [
        "month=1",
        "month=__HIVE_DEFAULT_PARTITION__",
    ]
    assert (
        len(get_file_sizes(1)) == expected_file_count > 1
        and max(get_file_sizes(1)) < 1.2 * target_bytes
        and len(get_file_sizes("__*")) == 1
    )
    assert [
        Path(name).parent.name for name in files_before & list_data_files(appended.path)
    ] == ["month=2"]
    assert_same_rows(collect_rows(appended.read()), expected)
    assert compact(appended, target_bytes) == []


@pytest.mark.parametrize("moved_before_crash", [0, 2])
def test_interrupted_compaction_recovers_on_next_run(
    appended, monkeypatch, moved_before_crash
):
    expected = collect_rows(appended.read())
    remaining_moves = [files.move] * moved_before_crash
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "move", lambda *args: remaining_moves.pop()(*args))
        compact(appended, 80_000)
    compact(appended, 80_000)
    assert_same_rows(collect_rows(appended.read()), expected)
    assert not list(Path(appended.path, "_changes").rglob("*.parquet"))


def test_fact_table_has_one_file_per_arrival_date_before_compaction(expect):
    arrival_times = [datetime(2025, 4, day) for day in (13, 13, 14, 15)]
    plays = make_plays(received_at=arrival_times, track_name=["A", "A", "a", None])
    plays.append(play(end_month=None))
    expected = [(2025, 4, 4, 720_000, 2, 3, 1), (2025, None, 1, 180_000, 1, 1, 1)]
    expect("compact_fact_table", expected, plays)


def test_erasure_matches_rebuild_without_erased_listeners(spark, tmp_path, monkeypatch):
    cutoff = datetime(2026, 4, 1) - timedelta(days=180)
    retained_plays = [play(received_at=cutoff), play(listener_id=2)]
    retained_plays.append(
        play(listener_id=2, played_ms=5, received_at=datetime(2026, 4, 1))
    )
    before_cutoff = cutoff - timedelta(seconds=1)
    erased_plays = make_plays(
        end_month=[4, 1, None],
        listener_id=3,
        track_name="Private",
        received_at=before_cutoff,
    )
    plays_df = make_plays_df(spark, retained_plays + erased_plays)
    warehouse, expected_warehouse = (
        Warehouse(spark, str(tmp_path / n), n, with_listeners=True)
        for n in ("kept", "anew")
    )
    warehouse.build(clean_plays(plays_df))
    expected_warehouse.build(clean_plays(make_plays_df(spark, retained_plays)))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "summarise_albums", lambda _: 1 / 0)
        erase_listeners(warehouse, find_inactive_listeners(plays_df))
    assert erase_listeners(warehouse, find_inactive_listeners(plays_df)).isEmpty()
    for name in (FACT, TIME_COUNTS, ALBUM_SUMMARY):
        assert_same_rows(
            collect_rows(warehouse.read(name)),
            collect_rows(expected_warehouse.read(name)),
        )
    assert not any(
        "Private" in str(pq.ParquetFile(file).read())
        for file in tmp_path.rglob("*.parquet")
    )
