"""Tests for reports and data quality checks, using small inputs and hand-calculated results."""

from datetime import date

import pytest

from tests.building import album, play, make_plays

HEADER_ROW = play(end_time="end_time", played_ms=None)

# Rows that every report on the fact table must exclude.
EXCLUDED_PLAYS = [
    play(played_ms=30_000),
    play(end_year=None),
    play(end_time=None),
    HEADER_ROW,
]


def test_release_mix(expect):
    plays = make_plays(track_name=["A", "A", "a", "", None]) + [
        play(track_name="A", album_name="B")
    ]
    plays += [
        play(release_year=1999, album_type=None, track_name=None),
        play(release_year=None),
    ]
    expect(
        "release_mix",
        [(1999, None, 0), (2024, "LP", 3)],
        plays + EXCLUDED_PLAYS,
        ordered=True,
    )


def test_weekday_bpm(expect):
    plays = make_plays(track_name=["x" * 19, "x" * 20, None], end_day="Sunday")
    plays += [
        play(end_day="Monday", track_name="한😀"),
        play(end_day="Fri", track_name=None),
    ]
    expected = [("Monday", 1, 86.0), ("Sunday", 7, 108.5), ("Fri", None, None)]
    expect("weekday_bpm", expected, plays + EXCLUDED_PLAYS, ordered=True)


def test_country_footprint(expect):
    plays = make_plays(album_name=[*"ABCDEFGHIJKLMNO", "A", None])
    plays += make_plays(release_country=[" ", "", None], album_name="A")
    expect(
        "country_footprint",
        [("Norland", 15, 93.8), (" ", 1, 6.3)],
        plays + EXCLUDED_PLAYS,
    )


def test_top_tracks(expect):
    plays = make_plays(
        track_name=[*"nmlkjihgfedcba", "Z", None, "z", "z"], played_ms=30_001
    )
    expected = [
        ("z", 2),
        (None, 1),
        ("Z", 1),
        *((title, 1) for title in "abcdefghijkl"),
    ]
    expect("top_tracks", expected, plays + EXCLUDED_PLAYS, ordered=True)


def test_top_hits_completion(expect):
    plays = make_plays(track_name="B", played_ms=[90_018, 999_999])
    plays += make_plays(track_name=[*"HGFEDC", None])
    plays.append(play(track_name="B", album_name=None, played_ms=45_000))
    expected = [
        ("B", 2, 75.01),
        (None, 1, 100.0),
        ("B", 1, 25.0),
        *((t, 1, 100.0) for t in "CDEFG"),
    ]
    expect("top_hits_completion", expected, plays + EXCLUDED_PLAYS, ordered=True)


def test_album_type_volume(expect):
    plays = make_plays(album_type=["LP", "LP", "lp", "", None])
    expect(
        "album_type_volume",
        [("LP", 2), ("lp", 1), ("", 1), (None, 1)],
        plays + EXCLUDED_PLAYS,
    )


def test_duration_zones(expect):
    plays = make_plays(
        played_ms=[-1, 9_999, 10_000, 30_000, 30_001, 119_999, 120_000, None]
    )
    plays.append(HEADER_ROW)
    expect("duration_zones", [("30s-2m (Dropout)", 2), ("2m+ (Conversion)", 1)], plays)
    short_zones = [("0-10s (Bounce)", 2, 0), ("10-30s (Intro Filter)", 1, 0)]
    long_zones = [("30s-2m (Dropout)", 3, 0), ("2m+ (Conversion)", 2, 1)]
    expect("duration_zones_raw", short_zones + long_zones, plays)
    expect("two_minute_share", [(3, 1, 33.3)], plays)


def test_volume_by_month(expect):
    days = [
        "2025-01-31",
        "2025-12-01",
        "2025-12-02",
        "2026-01-01",
        "2026-01-01",
        "2026-01-01",
    ]
    plays = [
        *map(play, days),
        play("2026-03-01"),
        play(end_month=None, end_time="?"),
        *EXCLUDED_PLAYS,
    ]
    expect("monthly_volume", [(None, 1), (1, 4), (3, 1), (12, 2)], plays, ordered=True)
    rows_without_prior_month = [
        (2025, 1, 1),
        (2025, 12, 2),
        (2026, 3, 1),
        (2025, None, 1),
    ]
    expected = [
        (2026, 1, 3, 2, 50.0),
        *((*row, None, None) for row in rows_without_prior_month),
    ]
    expect("year_month_volume", expected, plays)
    month_extremes = [("month", "peak", None, 1, 4), ("month", "trough", None, 3, 1)]
    year_month_extremes = [
        ("year_month", "peak", 2026, 1, 3),
        ("year_month", "trough", 2025, 1, 1),
    ]
    expect("peak_trough_month", month_extremes + year_month_extremes, plays)
    expected = [(1, 2, 4, 2.0, 10 / 7), (3, 1, 1, 1.0, 5 / 7), (12, 2, 2, 1.0, 5 / 7)]
    expect("seasonal_index", expected, plays)


def test_formats_per_year(expect):
    plays = make_plays(album_type=["LP", "LP", "lp", "", None])
    plays += make_plays(release_year=[1999, None], album_type=None)
    expect("formats_per_year", [(1999, 0), (2024, 3)], plays)


def test_artist_market_concentration(expect):
    plays = make_plays(
        release_country=["Z", "Z", "B", "A", "", "A"], album_name=[*"XYXXX", None]
    )
    expected = [("Artist", 1, "Z", 2, 50.0), ("Artist", 2, "A", 1, 25.0)]
    expect("artist_market_concentration", expected, [*plays, play(artist_name=None)])


def test_retention_curve(expect):
    plays = make_plays(played_ms=[-1, None, 0, 9_999, 10_000, 300_000], album_type=None)
    expected = [(None, 0, 4, 100.0), (None, 10, 2, 50.0)]
    expect(
        "retention_curve",
        expected + [(None, seconds, 1, 25.0) for seconds in range(20, 301, 10)],
        plays,
    )


def test_frequency_vs_completion(expect):
    plays = make_plays(
        track_name=["A", "A", "B", "B", None, "C"],
        played_ms=[90_000, 90_000, 180_000, 200_000, 179_999, 36_000],
    )
    expected = [("A", 2, 50.0, 1, 3), ("B", 2, 100.0, 1, 1)]
    expected += [(None, 1, 100.0, 3, 1), ("C", 1, 20.0, 3, 4)]
    expect("frequency_vs_completion", expected, plays)
    expect("completion_by_popularity", [(1, 1, 1, 20.0), (2, 2, 4, 75.0)], plays)


def test_placement_candidates(expect):
    plays = make_plays(
        track_name=[*"AABB"], played_ms=[179_100, 179_100, 179_082, 179_082]
    )
    # A and B are exactly the top 10% of the 20 tracks by play count.
    plays += make_plays(track_name=[*"cdefghijklmnopqrst", None, None, None])
    expected = [
        ("Artist", "A", 2, 99.5, "editorial"),
        ("Artist", "B", 2, 99.49, "short_form"),
    ]
    expect("placement_candidates", expected, plays)


def test_weekday_bpm_flatness(expect):
    days = ["Monday", "Monday", "Friday", "Friday", "Fri", "Friday"]
    plays = make_plays(
        end_day=days, track_name=["a", "abc", "abcde", "abcdefg", "a", None]
    )
    expected = [("Artist", 4, 2, 86.0, 98.0, 8.0), ("Solo", 1, 1, 95.0, 95.0, None)]
    expect("weekday_bpm_flatness", expected, [*plays, play(artist_name="Solo")])


def test_weekday_hour_profile(result_of):
    plays = make_plays(
        end_hour_utc=[0, 0, 0, 23, 24, None], played_ms=[*[60_300] * 3, *[180_000] * 3]
    )
    profile = {row[:2]: row[2:] for row in result_of("weekday_hour_profile", plays)}
    assert len(profile) == 168
    assert (profile["Sunday", 0], profile["Sunday", 23]) == (
        (3, 1.01, 75.0),
        (1, 3.0, 25.0),
    )
    assert (profile["Sunday", 9], profile["Monday", 0]) == (
        (0, None, 0.0),
        (0, None, None),
    )


def test_daily_volume_trend_and_track_lifespan(expect):
    plays = [*map(play, ["2025-04-01 23:59"] * 2 + ["2025-04-08 00:00"] * 2)]
    plays.append(play(artist_name=None))
    expected = [
        ("Artist", date(2025, 4, day), 2 * (day == 1), 2 / day, 2)
        for day in range(1, 8)
    ]
    expect(
        "daily_volume_trend",
        [*expected, ("Artist", date(2025, 4, 8), 2, 2 / 7, 4)],
        plays,
    )
    first_day = date(2025, 4, 1)
    expect(
        "track_lifespan",
        [("Artist", "Title", 4, 2, first_day, first_day, first_day, date(2025, 4, 8))],
        plays,
    )


def test_listener_top_tracks(expect):
    plays = make_plays(track_name=[*"ponmlkjihgfedcba", "p", None]) + [
        play(listener_id=2)
    ]
    expected = [(1, 1, "p", 2), (1, 2, None, 1), (2, 1, "Title", 1)]
    expected += [(1, rank, title, 1) for rank, title in enumerate("abcdefghijklm", 3)]
    expect("listener_top_tracks", expected, plays)


def test_monthly_track_chart(expect):
    plays = make_plays(at="2025-12-31", track_name=[*"abcdefghijklmnop", None])
    plays += make_plays(
        at=["2026-01-01", "2026-01-01", "2026-03-01"], track_name=["p", "new", "p"]
    )
    expected = [
        (2025, 12, rank, title, 1, None)
        for rank, title in enumerate("abcdefghijklmno", 1)
    ]
    expected += [
        (2026, 1, 1, "new", 1, None),
        (2026, 1, 2, "p", 1, 16),
        (2026, 3, 1, "p", 1, None),
    ]
    expect("monthly_track_chart", expected, plays)


def test_missing_values(result_of):
    plays = make_plays(track_name=[None, "", " ", "NA"])
    plays += [play(end_time=None, played_ms=None), HEADER_ROW]
    counts_by_field = {
        name: counts for name, *counts in result_of("missing_values", plays)
    }
    assert len(counts_by_field) == 16 and counts_by_field.pop("track_name") == [1, 1, 5]
    assert (
        counts_by_field.pop("end_time") == counts_by_field.pop("played_ms") == [1, 0, 5]
    )
    assert all(counts == [0, 0, 5] for counts in counts_by_field.values())


def test_duplicate_rows(expect):
    plays = make_plays(track_name=[None, None, None, "", "A", "a"])
    plays.append(play(track_name="A", listener_id=2))
    expect("duplicate_rows", [(7, 5, 2, 1)], [*plays, HEADER_ROW, HEADER_ROW])


def test_cleaning_outcome(expect):
    plays = make_plays(played_ms=[None, -1, 30_000, 30_001, 30_001])
    plays.append(play(end_time=None, played_ms=5))
    expect("cleaning_outcome", [(6, 2, 2, 2, 66.67, 33.33)], [*plays, HEADER_ROW])


@pytest.mark.parametrize(
    "field, values, counts",
    [
        ("played_min", ["3.009", "03", "3.01", "2.99", "3,00", "", None], (2, 3, 2)),
        ("end_hour_pst", [1, 2, None], (1, 1, 1)),
        ("end_day", ["Sunday", "sunday", "Sun"], (1, 2, 0)),
    ],
)
def test_derived_field_check(result_of, field, values, counts):
    plays = make_plays(**{field: values}) + [
        play(played_ms=-1),
        play(end_time="02/30/2025 09:05"),
    ]
    counts_by_field = {
        row[0]: row[1:] for row in result_of("derived_field_check", plays)
    }
    assert (
        counts_by_field.pop(field) == counts
        and list(counts_by_field.values()) == [(len(values), 0, 0)] * 7
    )


def test_title_variants(expect):
    plays = make_plays(
        track_name=["Café", " CAFÉ ", "café", "café", "a b", "A  B", "a\tb", None]
    )
    expected = [
        ("Café", 1, 4, "café"),
        (" CAFÉ ", 1, 4, "café"),
        ("café", 2, 4, "café"),
    ]
    expected += [("a b", 1, 2, "A  B"), ("A  B", 1, 2, "A  B")]
    plays.append(play(artist_name="Other", track_name="café"))
    expect("title_variants", [("Artist", *row) for row in expected], plays)


def test_normalise_play_times(result_of):
    valid_times = ["4/13/2025 9:05", "04-13-2025 09:05:59", "2025-4-13 9:05:00"]
    invalid_times = [
        "04/13-2025 09:05",
        "2025/04/13 09:05",
        "02/29/2025 10:00",
        "04/13/2025 24:00",
    ]
    invalid_times += [
        "04/13/2025 09:05:60",
        "04/13/2025 9:5",
        "04/13/2025",
        "04/13/0000 09:05",
        "",
    ]
    plays = make_plays(end_time=valid_times + invalid_times, end_year=None)
    plays += [play(), play(end_hour_pst=2), play(played_ms=30_000), HEADER_ROW]
    expected_fields = ("04/13/2025 09:05", 2025, 4, 13, "Sunday", 9, 1)
    assert [row[2:] for row in sorted(result_of("normalise_play_times", plays))] == [
        *[(*expected_fields, "repaired")] * 3,
        *((text, None, *expected_fields[2:], "unreadable") for text in invalid_times),
        (*expected_fields, "unchanged"),
        (*expected_fields, "repaired"),
    ]


def test_format_supply_vs_listening(expect):
    albums = [album(1), album(2), album(3, album_type=None), album(4, album_type="Box")]
    expected = [
        ("LP", 2, 0, 50.0, 0.0),
        (None, 1, 1, 25.0, 50.0),
        ("Box", 1, 0, 25.0, 0.0),
    ]
    plays = make_plays(album_type=[None, "lp"]) + EXCLUDED_PLAYS
    expect(
        "format_supply_vs_listening",
        [*expected, ("lp", 0, 1, 0.0, 50.0)],
        plays,
        albums=albums,
    )
