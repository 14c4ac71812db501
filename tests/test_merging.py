"""Tests for the shuffle cost that merging a large delivery incurs on unchanged plays."""

from datetime import datetime

from playledger.deliveries.corrections import CurrentPlays
from tests.building import play, make_plays_df, shuffle_row_counts


def test_merge_does_not_shuffle_unchanged_plays(spark, tmp_path, at_scale):
    current_plays = CurrentPlays(spark, str(tmp_path / "plays"))
    current_plays.load(
        make_plays_df(spark, [play(play_id=play_id) for play_id in range(500)])
    )
    correction = play(play_id=7, played_ms=1, received_at=datetime(2026, 5, 1))
    revision = current_plays.revision(make_plays_df(spark, [correction]))

    assert [(row.play_id, row.played_ms) for row in revision.outgoing.collect()] == [
        (7, 180_000)
    ]
    merged_rows = [
        (row.play_id, row.played_ms) for row in revision.change.rows.collect()
    ]
    assert sorted(merged_rows) == [
        (play_id, 1 if play_id == 7 else 180_000) for play_id in range(500)
    ]
    assert (
        sum(
            shuffle_row_counts(revision.outgoing)
            + shuffle_row_counts(revision.change.rows)
        )
        <= 4
    )
