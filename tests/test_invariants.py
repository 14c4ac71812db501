"""Property-based tests for invariants that must hold across layers for any input plays."""

from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.operators.plays import build_fact_plays
from playledger.operators.summaries import album_summary, build_hourly_summary
from playledger.quality.records import cleaning_outcome
from tests.building import play, make_plays_df

ANY_TEXT = st.none() | st.text(max_size=25)
ANY_INT = st.none() | st.integers(-(2**31), 2**31 - 1)
ANY_PLAY = st.fixed_dictionaries(
    {},
    optional={
        "end_time": ANY_TEXT | st.just("end_time"),
        "end_year": ANY_INT,
        "end_month": ANY_INT,
        "end_day": ANY_TEXT,
        "track_name": ANY_TEXT,
        "album_name": ANY_TEXT,
        "played_ms": st.none() | st.integers(-1, 2**40),
    },
).map(lambda values: play(**values))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(ANY_PLAY, min_size=10, max_size=40))
def test_play_totals_reconcile_across_layers(spark, plays):
    raw_df = make_plays_df(spark, plays)
    records = [row for row in plays if row["end_time"] != "end_time"]
    valid_plays = [
        r
        for r in records
        if r["end_time"] is not None and (r["played_ms"] or 0) > 30_000
    ]
    durations = [row["played_ms"] for row in valid_plays if row["end_year"] is not None]

    outcome = cleaning_outcome(raw_df).first()
    assert outcome.retained == len(valid_plays)
    assert outcome.removed_unusable + outcome.removed_short + outcome.retained == len(
        records
    )

    hourly_rows = build_hourly_summary(build_fact_plays(raw_df)).collect()
    track_rows = album_summary(build_fact_plays(raw_df)).collect()
    for summary in (hourly_rows, track_rows):
        assert sum(row.number_of_streams for row in summary) == len(durations)
    assert sum(row.total_time_played_ms for row in hourly_rows) == sum(durations)
    assert all(16.67 <= row.avg_percent_song_played <= 100 for row in track_rows)
    assert all(
        row.bpm in range(80, 138, 3) for row in track_rows if row.track_name is not None
    )
