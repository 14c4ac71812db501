"""Test that Bloom filtering keeps unaffected rows out of the shuffle while results stay exact."""

from datetime import datetime

import pytest

from playledger.deliveries.corrections import latest_versions
from playledger.operators import sieves
from tests.building import make_df, play, make_plays_df, shuffle_row_counts
from tests.comparing import assert_same_rows, collect_rows


def test_latest_versions_shuffles_only_plays_with_multiple_versions(spark):
    plays = [play(play_id=play_id) for play_id in range(500)]
    correction = play(play_id=7, played_ms=1, received_at=datetime(2026, 5, 1))
    latest_df = latest_versions(make_plays_df(spark, [*plays, plays[3], correction]))

    actual = [(row.play_id, row.played_ms) for row in latest_df.collect()]
    assert sorted(actual) == [
        (play_id, 1 if play_id == 7 else 180_000) for play_id in range(500)
    ]
    assert sum(shuffle_row_counts(latest_df)) <= 4


@pytest.mark.parametrize("words", [1, 8, 1 << 19])
def test_deduplication_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieves, "_WORDS", words)
    distinct_rows = [(None, None), (None, 1), (1, None), *((n, 0) for n in range(300))]
    input_df = make_df(spark, "a long, b long", distinct_rows + distinct_rows[::3])
    deduplicated_df = sieves.resolve_duplicates(
        input_df, ["a", "b"], lambda df: df.distinct()
    )
    assert_same_rows(collect_rows(deduplicated_df), distinct_rows)


def test_bloom_filter_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        sieves.BloomFilter.of(make_df(spark, "id int", [(1,)])).candidates(
            spark.range(3)
        )
