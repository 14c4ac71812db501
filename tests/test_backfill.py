"""Tests that a backfill splits an archive into batches without holding it in memory."""

from playledger.streaming.backfill import backfill_plays
from playledger.streaming.intake import IngestionMonitor
from tests.building import play, make_plays_df


def test_backfill_splits_archive_into_batches_without_sort(
    spark, tmp_path, write_plans
):
    plays = [play(f"2025-04-0{day} 10:00") for day in (3, 1, 2, 1, 3, 1)]
    job = IngestionMonitor(spark, str(tmp_path), "year")
    backfill_plays(job, make_plays_df(spark, plays).coalesce(1), instalments=3)

    (plan,) = (
        plan
        for path, plan in write_plans.items()
        if path.startswith(f"{tmp_path}/staging")
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert [row.row_count for row in sorted(job.read().collect())] == [3, 1, 2]
