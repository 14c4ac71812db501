"""Streaming job tests: one file per micro-batch, restarts, and crashes before checkpoint commit."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from playledger import schemas
from playledger.streaming.backfill import backfill, backfill_plays, instalment_number
from playledger.streaming.counters import (
    HourlyTotals,
    LiveChart,
    ReleaseWeeks,
    TrendingArtists,
)
from playledger.streaming.intake import (
    ExportsToFact,
    PlayDeduplicator,
    IngestionMonitor,
)
from playledger.streaming.job import StreamJob
from playledger.streaming.sessions import LiveSessions
from playledger.upkeep.compaction import compact
from tests.building import (
    HEADER_LINE,
    list_data_files,
    make_df,
    make_export_line,
    play,
    make_plays_df,
    write_parquet,
)
from tests.comparing import assert_same_rows, collect_rows


def process_batches(job: StreamJob, *batches: list) -> list[tuple]:
    """Write one input file per batch, run the job until it is idle, and return its output rows."""
    input_dir = Path(job.root, "inbox")
    input_dir.mkdir(exist_ok=True)
    for rows in batches:
        path = input_dir / f"file-{len(list(input_dir.iterdir()))}"
        if isinstance(job, ExportsToFact):
            path.write_text("\n".join(rows))
        else:
            write_parquet(path, schemas.PLAY, rows)
    job.catch_up(str(input_dir), files_per_batch=1)
    return collect_rows(job.read())


def process_batch_with_crash(job: StreamJob, batch: list) -> list[tuple]:
    """Process a batch, delete its checkpoint commit to simulate a crash, then replay it."""
    process_batches(job, batch)
    commits_dir = Path(job.root, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)
    rows_after_replay = process_batches(job)
    assert (commits_dir / str(last_batch_id)).exists()
    return rows_after_replay


def test_exports_are_appended_exactly_once(spark, tmp_path):
    job = ExportsToFact(spark, str(tmp_path))
    assert process_batches(
        job, [HEADER_LINE], [make_export_line(), make_export_line(played_ms=5)]
    ) == [(2025, 4, 1, 180_000, 95.0)]
    monthly_totals = process_batch_with_crash(
        job, [make_export_line(), make_export_line(end_month=None, track_name=None)]
    )
    assert_same_rows(
        monthly_totals, [(2025, 4, 2, 360_000, 95.0), (2025, None, 1, 180_000, None)]
    )


def test_deduplication_drops_late_duplicates_and_keeps_corrections(spark, tmp_path):
    job = PlayDeduplicator(spark, str(tmp_path))
    original = play(track_name=None)
    late_duplicate = original | {"received_at": datetime(2031, 1, 1)}
    corrected = late_duplicate | {"played_ms": 40_000}
    assert len(process_batches(job, [original, original])) == 1
    assert len(process_batch_with_crash(job, [late_duplicate, corrected])) == 2
    assert sorted(row[-1] for row in process_batches(job, [corrected, original])) == [
        40_000,
        180_000,
    ]


def test_late_rows_are_counted_and_quarantined_exactly_once(spark, tmp_path):
    job = IngestionMonitor(spark, str(tmp_path))
    arrival_time = datetime(2025, 4, 14, 9, 5)
    late_play = play(received_at=arrival_time.replace(second=1))
    process_batches(
        job,
        [
            play(received_at=arrival_time),
            play(end_time="soon", received_at=arrival_time),
        ],
    )
    counts = process_batch_with_crash(job, [late_play, late_play | {"played_ms": None}])
    assert counts == [(date(2025, 4, 14), 4, 1, 1, 1, 1)]
    assert collect_rows(job.late_plays.read().select("play_id")) == [
        (late_play["play_id"],)
    ]


def test_late_play_rewrites_only_its_date_partition(spark, tmp_path):
    job = HourlyTotals(spark, str(tmp_path))
    process_batches(job, [play("2025-04-13 09:00"), play("2026-04-01 10:00")])
    files_before = list_data_files(job.table.path)
    hourly_totals = process_batch_with_crash(
        job, [play("2025-04-13 09:59", played_ms=60_000)]
    )
    assert_same_rows(
        hourly_totals,
        [
            (datetime(2025, 4, 13, 9), 2, 240_000, 2.0),
            (datetime(2026, 4, 1, 10), 1, 180_000, 3.0),
        ],
    )
    unchanged_files = files_before & list_data_files(job.table.path)
    assert {str(Path(name).parent) for name in unchanged_files} == {"period=2026-04-01"}


def test_new_chart_entry_includes_plays_from_earlier_batches(spark, tmp_path):
    job = LiveChart(spark, str(tmp_path), size=2)
    first_batch = [play(track_name=title) for title in ("A", "A", "A", "B", "B", None)]
    assert_same_rows(
        process_batches(job, first_batch), [(1, "A", 3, 100.0), (2, "B", 2, 100.0)]
    )
    chart = process_batch_with_crash(job, [play(track_name=None, played_ms=90_000)])
    assert_same_rows(chart, [(1, "A", 3, 100.0), (2, None, 2, 75.0)])
    chart = process_batches(job, [play(track_name="B")] * 2)
    assert_same_rows(chart, [(1, "B", 4, 100.0), (2, "A", 3, 100.0)])


def test_batch_emits_only_updated_titles(spark, tmp_path, monkeypatch):
    job = LiveChart(spark, str(tmp_path))
    emitted_rows = []
    process_batches(job, [play(track_name=title) for title in "ABC"])
    monkeypatch.setattr(
        LiveChart, "_publish", lambda _, df, __: emitted_rows.extend(collect_rows(df))
    )
    process_batches(job, [play(track_name="B")])
    assert emitted_rows == [("B", 2, 100.0)]


def test_daily_counts_are_appended_and_periodically_reaggregated(spark, tmp_path):
    job = TrendingArtists(spark, str(tmp_path), spare_files=1)
    process_batches(job, [play(), play("2026-01-01 10:00")])
    files_before = list_data_files(job.table.path)
    process_batches(job, [play()])
    assert (
        files_before < list_data_files(job.table.path) and job.table.read().count() == 3
    )
    process_batch_with_crash(job, [play()])
    assert sorted(collect_rows(job.table.read().select("play_count"))) == [(1,), (3,)]
    assert len(files_before & list_data_files(job.table.path)) == 1


def test_late_play_rewrites_only_one_session_file(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path), listener_buckets=4)
    process_batches(
        job,
        [
            play(f"2025-04-1{day} 12:00", listener_id=n)
            for day in range(5)
            for n in range(20)
        ],
    )
    files_before = list_data_files(job.table.path)
    assert len(process_batches(job, [play("2025-04-11 12:10")])) == 100
    assert (
        len(files_before) == 20
        and len(files_before - list_data_files(job.table.path)) == 1
    )


def test_late_play_can_retract_surge(spark, tmp_path):
    job = TrendingArtists(spark, str(tmp_path), "week")
    process_batches(job, [play("2025-04-14 12:00")] * 20)
    surges = process_batch_with_crash(job, [play("2025-04-01 12:00")] * 10)
    assert surges == [("Artist", date(2025, 4, 8), 20, 10)]
    assert process_batches(job, [play("2025-04-07 23:59")]) == []


def test_release_week_counts_each_play_once_across_editions(spark, tmp_path):
    editions = [
        (n, "Artist", "Album", date(2025, 4, 7 + n), None, None) for n in range(2)
    ]
    job = ReleaseWeeks(
        spark, str(tmp_path), albums=make_df(spark, schemas.ALBUM, editions)
    )
    assert (
        process_batches(job, [play("2025-04-06 23:59"), play("2025-04-14 00:00")]) == []
    )
    daily_totals = process_batch_with_crash(
        job, [play("2025-04-13 23:59"), play(album_name="Unlisted")]
    )
    assert daily_totals == [("Artist", "Album", 6, 1, 180_000)]


def test_late_play_merges_sessions_across_partitions(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    times = ["2025-04-13 23:30", "2025-04-14 00:30", "2025-04-14 01:01"]
    assert (
        len(process_batches(job, [play(time) for time in times], [play(played_ms=1)]))
        == 3
    )
    session_start, session_end, next_start = map(datetime.fromisoformat, times)
    assert_same_rows(
        process_batch_with_crash(job, [play("2025-04-14 00:00")]),
        [
            (1, session_start, session_end, 3, 540_000),
            (1, next_start, next_start, 1, 180_000),
        ],
    )


def test_session_gap_applies_across_unix_epoch(spark, tmp_path):
    plays = [play("1969-12-31 23:40"), play("1970-01-01 00:20")]
    assert len(process_batches(LiveSessions(spark, str(tmp_path)), plays)) == 2


def test_backfill_assigns_each_row_to_one_batch_in_order(spark):
    def get_batch_numbers(positions: list[int]) -> list[int]:
        df = make_df(spark, "finer long, position long", enumerate(positions))
        batch_number = instalment_number(df, [col("position"), col("finer")], 3)
        return [n for (n,) in collect_rows(df.select(batch_number))]

    assert get_batch_numbers([0, 29, 30, 59, 60, 90]) == [1, 1, 2, 2, 3, 3]
    assert get_batch_numbers([-(2**63), 0, 2**63 - 1]) == [1, 2, 3]
    assert get_batch_numbers([7, 7, 7]) == [1, 2, 3]
    assert get_batch_numbers([7]) == [3]


def test_backfill_splits_one_file_into_batches_and_output_can_be_compacted(
    spark, tmp_path
):
    job = ExportsToFact(spark, str(tmp_path))
    lines_df = make_df(
        spark,
        schemas.EXPORT_LINE,
        [(1, line_no, make_export_line()) for line_no in (1, 2, 3)],
    )
    backfill(job, lines_df, [col("file_id"), col("line_no")], instalments=3)
    assert len(list_data_files(job.table.path)) == 3
    compact(job.table)
    assert len(list_data_files(job.table.path)) == 1
    assert process_batches(job, [make_export_line()]) == [(2025, 4, 4, 720_000, 95.0)]


def test_backfill_runs_requested_batches_and_job_resumes_streaming(spark, tmp_path):
    job = LiveChart(spark, str(tmp_path))
    historical_plays = [play(f"2025-0{month}-01 12:00") for month in (4, 5, 6)]
    backfill_plays(job, make_plays_df(spark, historical_plays), instalments=3)
    assert len(list(Path(job.root, "checkpoint", "commits").glob("[0-9]*"))) == 3
    assert not list(tmp_path.glob("staging-*"))
    assert process_batches(job, [play()]) == [(1, "Title", 4, 100.0)]


def test_running_job_processes_new_files(spark, tmp_path):
    job = LiveChart(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(str(input_dir), every="100 milliseconds")
    try:
        for play_count in (1, 2):
            write_parquet(tmp_path / "upload", schemas.PLAY, [play()])
            (tmp_path / "upload").rename(input_dir / f"file-{play_count}")
            # The first call may return based on a directory listing started before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
            assert collect_rows(job.read()) == [(1, "Title", play_count, 100.0)]
    finally:
        query.stop()


@pytest.mark.parametrize("kind", [PlayDeduplicator, LiveChart])
def test_unbounded_state_uses_rocksdb_without_changing_session_config(
    spark, tmp_path, kind
):
    conf_before = spark.conf.getAll
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    write_parquet(input_dir / "plays", schemas.PLAY, [play()])
    query = kind(spark, str(tmp_path)).start(str(input_dir))
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == conf_before
