"""Model tests: holdout accuracy, brute-force comparisons and data leakage past the cutoff."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from playledger.audience.sessions import transition_counts
from playledger.models import (
    forecast,
    lapses,
    networks,
    queries,
    recommendations,
    skips,
)
from playledger.operators.plays import build_timed_plays, filter_valid_end_time
from playledger.sources.tables import read_table, read_timed_plays
from tests import exact
from tests.building import make_df, play, make_plays_df, write_tables
from tests.comparing import assert_same_rows, collect_rows

CUTOFF_DATE = date(2026, 3, 1)
CUTOFF_TIMESTAMP = pd.Timestamp(CUTOFF_DATE)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_listening_modes_assign_titles_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    titles = to_pandas(queries.listening_modes(spark, data_dir)).set_index("track_name")
    plays = exact.fact_plays(data_dir)
    completion = (plays.played_ms.clip(upper=180_000) / 1_800).groupby(plays.track_name)
    assert titles.play_count.to_dict() == completion.size().to_dict()
    assert titles.completion_pct.to_dict() == pytest.approx(completion.mean().to_dict())

    features = np.c_[np.log(titles.play_count), titles.completion_pct]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    is_deliberate = (titles.listening_mode == "deliberate").to_numpy()
    deliberate_centroid = features[is_deliberate].mean(axis=0)
    background_centroid = features[~is_deliberate].mean(axis=0)
    is_nearer_deliberate = np.hypot(*(features - deliberate_centroid).T) < np.hypot(
        *(features - background_centroid).T
    )
    assert (
        deliberate_centroid[1] > background_centroid[1]
        and (is_nearer_deliberate == is_deliberate).mean() >= 0.99
    )


@pytest.mark.parametrize(
    "plays, modes",
    [
        ([play(track_name=title) for title in "ABC"], {"deliberate"}),
        ([play(track_name=title) for title in "AAB"], {"deliberate", "background"}),
    ],
    ids=["all alike", "one feature constant"],
)
def test_listening_modes_handle_constant_features(spark, tmp_path, plays, modes):
    result_df = queries.listening_modes(spark, write_tables(tmp_path, plays=plays))
    assert {mode for *_, mode in collect_rows(result_df)} == modes


def test_skip_prediction_scores_every_holdout_record(spark, sample_dir):
    predictions = to_pandas(queries.skip_prediction(spark, sample_dir))
    raw = exact.raw_plays(sample_dir).drop_duplicates()
    holdout = raw[raw.played_ms.notna() & (raw.ended_at >= CUTOFF_TIMESTAMP)]
    assert sorted(
        zip(predictions.play_id, predictions.received_at, predictions.skipped)
    ) == sorted(zip(holdout.play_id, holdout.received_at, holdout.played_ms <= 30_000))
    assert (
        exact.area_under_roc(predictions.skipped, predictions.skip_probability) >= 0.68
    )
    assert predictions.skip_probability.mean() == pytest.approx(
        predictions.skipped.mean(), abs=0.02
    )


def test_skip_prediction_does_not_leak_holdout_durations(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "plays")
    perturbed_df = filter_valid_end_time(raw_df).withColumn(
        "played_ms", expr(f"IF(play_day < '{CUTOFF_DATE}', played_ms, played_ms % 2)")
    )
    original_scores, perturbed_scores = (
        collect_rows(skips.predict_skips(plays_df, CUTOFF_DATE).drop("skipped"))
        for plays_df in (raw_df, perturbed_df.select(raw_df.columns))
    )
    assert original_scores and all(
        0 < probability < 1 for *_, probability in original_scores
    )
    assert_same_rows(perturbed_scores, original_scores)


def test_churn_prediction_scores_every_known_listener(spark, sample_dir):
    predictions = to_pandas(queries.lapse_prediction(spark, sample_dir)).set_index(
        "listener_id"
    )
    plays = exact.timed_plays(sample_dir)
    history = plays[plays.ended_at < CUTOFF_TIMESTAMP]
    holdout = plays[plays.ended_at >= CUTOFF_TIMESTAMP]
    assert (
        predictions.history_plays.to_dict()
        == history.listener_id.value_counts().to_dict()
    )
    assert (predictions.lapsed != predictions.index.isin(holdout.listener_id)).all()
    assert (
        exact.area_under_roc(predictions.lapsed, predictions.lapse_probability) >= 0.8
    )


def test_churn_prediction_does_not_leak_holdout_plays(spark, awkward_dir):
    timed_plays_df = read_timed_plays(spark, awkward_dir)
    with_holdout, without_holdout = (
        collect_rows(lapses.predict_churn(plays_df, CUTOFF_DATE).drop("lapsed"))
        for plays_df in (
            timed_plays_df,
            timed_plays_df.where(col("play_day") < CUTOFF_DATE),
        )
    )
    assert len({probability for *_, probability in without_holdout}) > 1
    assert_same_rows(with_holdout, without_holdout)


def test_probabilities_default_to_half_without_training_data(spark, tmp_path):
    plays = [
        play("2026-02-28 23:59"),
        play("2026-03-01 00:00", listener_id=2, track_name=None),
    ]
    data_dir = write_tables(tmp_path, plays=plays)
    assert collect_rows(queries.lapse_prediction(spark, data_dir)) == [
        (1, 1, True, 0.5)
    ]
    untrained_df = queries.skip_prediction(spark, data_dir, cut_off=date(2020, 1, 1))
    assert collect_rows(untrained_df.select("skip_probability")) == [(0.5,), (0.5,)]


def get_recommended_and_played_tracks(spark, data_dir: str) -> tuple[dict, dict]:
    """Validate and return each listener's recommendations, along with their pre-cutoff tracks."""
    plays = exact.track_plays(data_dir)
    played = (
        plays[plays.ended_at < CUTOFF_TIMESTAMP]
        .groupby("listener_id")
        .track.agg(set)
        .to_dict()
    )
    known_tracks = set().union(*played.values())
    recommended = {listener: [] for listener in played}
    for listener, rank, *track in sorted(
        collect_rows(queries.track_recommendations(spark, data_dir))
    ):
        recommended[listener].append(tuple(track))
        assert rank == len(recommended[listener])
    for listener, tracks in recommended.items():
        unplayed = known_tracks - played[listener]
        assert set(tracks) <= unplayed and len(set(tracks)) == len(tracks) == min(
            10, len(unplayed)
        )
    return recommended, played


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    recommended, played = get_recommended_and_played_tracks(spark, sample_dir)
    plays = exact.track_plays(sample_dir)
    holdout = plays[plays.ended_at >= CUTOFF_TIMESTAMP]
    holdout_pairs = set(zip(holdout.listener_id, holdout.track))
    listener_counts = Counter(track for tracks in played.values() for track in tracks)
    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    baseline = {
        listener: [track for track in popular_tracks if track not in played[listener]][
            :10
        ]
        for listener in played
    }

    def count_hits(rankings: dict) -> int:
        return sum(
            (listener, track) in holdout_pairs
            for listener, tracks in rankings.items()
            for track in tracks
        )

    assert count_hits(recommended) > 2 * count_hits(baseline)


def test_recommendations_fill_every_slot_with_hot_keys(
    spark, awkward_dir, at_scale, monkeypatch
):
    monkeypatch.setattr(recommendations, "_BLOCK", 7)
    get_recommended_and_played_tracks(spark, awkward_dir)


def test_recommendations_rank_played_artists_first_and_allow_short_lists(spark):
    history = [
        (1, "A", "a1"),
        (2, "A", "a1"),
        (2, "A", "a2"),
        (2, "B", "b"),
        (3, "B", "b"),
    ]
    plays = [
        play(listener_id=listener, artist_name=artist, track_name=title)
        for listener, artist, title in history
    ]
    plays.append(play("2026-03-01 00:00", artist_name="A", track_name="not yet out"))
    result_df = recommendations.recommend_tracks(
        build_timed_plays(make_plays_df(spark, plays)), CUTOFF_DATE
    )
    expected = [
        (1, 1, "A", "a2"),
        (1, 2, "B", "b"),
        (3, 1, "A", "a1"),
        (3, 2, "A", "a2"),
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_forecast_beats_recent_mean_baseline(spark, large_dir):
    predictions = to_pandas(queries.daily_volume_forecast(spark, large_dir)).set_index(
        "play_day"
    )
    daily_counts = exact.timed_plays(large_dir).groupby("play_day").size()
    assert (
        predictions.actual_plays.to_dict()
        == daily_counts[date(2026, 4, 1) : date(2026, 4, 28)].to_dict()
    )
    recent_mean = daily_counts[date(2026, 3, 4) : date(2026, 3, 31)].sum() / 28
    mae = (predictions.forecast_plays - predictions.actual_plays).abs().mean()
    assert mae < 0.8 * (recent_mean - predictions.actual_plays).abs().mean()


def run_forecast(spark, counts_by_offset) -> list[float]:
    rows = [
        (CUTOFF_DATE + timedelta(offset), count)
        for offset, count in counts_by_offset.items()
    ]
    counts_df = make_df(spark, "day date, plays int", rows)
    timed_plays_df = counts_df.selectExpr(
        "explode(array_repeat(day, plays)) AS play_day"
    )
    return [
        row[-1]
        for row in sorted(
            collect_rows(forecast.forecast_daily_plays(timed_plays_df, CUTOFF_DATE))
        )
    ]


def test_forecast_repeats_weekly_pattern_with_zero_play_days_and_ignores_holdout(spark):
    weekly_pattern = [4, 0, 9, 2, 2, 0, 7]
    history = {offset: weekly_pattern[offset % 7] for offset in range(-70, 0)}
    assert run_forecast(spark, history | {3: 500}) == pytest.approx(weekly_pattern * 4)


def test_forecast_captures_yearly_seasonal_trough(spark):
    history = {offset: 5 if -364 <= offset < -300 else 20 for offset in range(-490, 0)}
    assert run_forecast(spark, history)[-1] == pytest.approx(5, rel=0.05)


def test_forecast_does_not_infer_seasonality_from_isolated_old_play(spark):
    history = dict.fromkeys(range(-371, 0), 20) | {-900: 1}
    assert run_forecast(spark, history) == pytest.approx([20] * 28, rel=0.02)


def test_forecast_without_history_is_zero(spark):
    assert run_forecast(spark, {}) == [0] * 28


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_track_pagerank_is_within_one_percent_of_converged_scores(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    transitions = exact.transitions(data_dir)
    node_ids, tracks = pd.factorize(pd.concat([transitions.source, transitions.track]))
    sources, targets = np.split(node_ids, 2)
    out_degrees = np.bincount(sources)[sources]
    expected = np.full(len(tracks), 1 / len(tracks))
    for _ in range(200):
        contributions = 0.85 * np.bincount(
            targets, expected[sources] / out_degrees, len(tracks)
        )
        expected = contributions + (1 - contributions.sum()) / len(tracks)
    scores = {
        row[:2]: row[2]
        for row in collect_rows(queries.track_influence_rank(spark, data_dir))
    }
    assert scores == pytest.approx(dict(zip(tracks, expected)), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_embeddings_predict_unseen_transitions(spark, sample_dir):
    raw_df = read_table(spark, sample_dir, "plays")
    history_df = (
        filter_valid_end_time(raw_df)
        .where(col("play_day") < CUTOFF_DATE)
        .select(raw_df.columns)
    )
    embeddings = collect_rows(
        networks.compute_track_embeddings(transition_counts(history_df))
    )
    vectors = {
        (artist, title): np.array(vector) for artist, title, vector in embeddings
    }
    transitions = exact.transitions(sample_dir)
    train = transitions[transitions.ended_at < CUTOFF_TIMESTAMP]
    assert vectors.keys() == {*train.source, *train.track}

    seen = {*zip(train.source, train.track), *zip(train.track, train.source)}
    unseen = [
        p
        for p in zip(transitions.source, transitions.track)
        if p not in seen and {*p} <= vectors.keys()
    ]
    sources, targets = (
        np.array([vectors[pair[side]] for pair in unseen]) for side in (0, 1)
    )
    shuffled = np.random.default_rng(0).permutation(targets)
    assert (
        (sources * targets).sum(axis=1) > (sources * shuffled).sum(axis=1)
    ).mean() > 0.63


def test_every_track_in_a_transition_gets_one_unit_vector(spark, awkward_dir, at_scale):
    transitions = exact.transitions(awkward_dir)
    embeddings = collect_rows(queries.track_embeddings(spark, awkward_dir))
    assert sorted(row[:2] for row in embeddings) == sorted(
        {*transitions.source, *transitions.track}
    )
    assert all(np.linalg.norm(vector) == pytest.approx(1) for *_, vector in embeddings)


def test_similar_tracks_are_ordered_by_cosine_similarity(spark):
    rows = [("A", "seed", [1, 0]), ("A", "far", [-1, 0]), ("B", "seed", [0.5, 0.75])]
    embeddings_df = make_df(
        spark, "artist_name string, track_name string, embedding array<float>", rows
    )
    similar_tracks = collect_rows(
        networks.find_similar_tracks(embeddings_df, "A", "seed")
    )
    assert similar_tracks == [("B", "seed", 0.5), ("A", "far", -1.0)]
    assert (
        collect_rows(networks.find_similar_tracks(embeddings_df, "A", "unknown")) == []
    )


def test_detects_communities_despite_hub_artist_and_hub_listener(spark, tmp_path):
    artists_by_genre = {
        genre: [f"{genre} {n}" for n in range(5)] for genre in ("folk", "jazz", "punk")
    }
    plays = [play(listener_id=900, artist_name=artist) for artist in ("loner", None)]
    plays.append(play(listener_id=11, artist_name="newcomer"))
    for genre_index, artists in enumerate(artists_by_genre.values()):
        plays += [play(listener_id=999, artist_name=artist) for artist in artists]
        for fan in range(10):
            played_artists = [
                "star",
                *(artist for artist in artists if artist != artists[fan % 5]),
            ]
            plays += [
                play(listener_id=10 * genre_index + fan, artist_name=artist)
                for artist in played_artists
            ]
    actual = collect_rows(
        queries.artist_communities(spark, write_tables(tmp_path, plays=plays))
    )
    communities = {artist: community for artist, community, _ in actual}
    assert all(size == [*communities.values()].count(name) for _, name, size in actual)
    del communities["star"]
    expected = {
        artist: artists[0]
        for artists in artists_by_genre.values()
        for artist in artists
    }
    assert communities == expected | {"loner": "loner", "newcomer": "jazz 0"}
