"""Tests that duplicate records are counted without shuffling unique records."""

from playledger.quality.records import duplicate_rows
from tests.building import play, make_plays_df, shuffle_row_counts


def test_only_records_that_share_a_hash_are_compared_in_full(spark):
    plays = [play(listener_id=i) for i in range(500)]
    # Spark's hash skips nulls, so these two distinct records collide.
    colliding_plays = [
        play(artist_name=None, track_name="x"),
        play(artist_name="x", track_name=None),
    ]
    counts_df = duplicate_rows(
        make_plays_df(spark, [*plays, *colliding_plays, *[plays[0]] * 2]).coalesce(2)
    )

    assert [tuple(row) for row in counts_df.collect()] == [(504, 502, 2, 1)]
    assert max(shuffle_row_counts(counts_df)) <= 5
