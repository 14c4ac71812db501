"""Tests for audience and catalogue queries, using small inputs and hand-calculated results."""

from datetime import date, datetime

from tests.building import album, play, make_plays


def parse_timestamps(*times: str) -> list[datetime]:
    return [datetime.fromisoformat(f"2025-04-13 {time}") for time in times]


def test_listener_profiles(expect):
    plays = make_plays(
        track_name=["b", "B", "", "", None],
        end_month=[4, 4, 5, None, 5],
        played_ms=[90_000, 180_000, 180_000, 180_000, 288_000],
        release_country=None,
    )
    expect("listener_profiles", [(1, 5, 0.26, 90.0, 2, 3, "B", "LP", None)], plays)


def test_engagement_cube(expect):
    plays = make_plays(
        album_type=["LP", None, None], listener_id=[1, 1, 2], played_ms=40_000
    )
    totals_by_type = [
        (0, "LP", 1, 40_000, 1),
        (0, None, 2, 80_000, 2),
        (2, None, 3, 120_000, 2),
    ]
    expected = [
        (period_bit + type_bit + country_bit, *period, album_type, country, *totals)
        for period_bit, period in ((0, (2025, 4)), (4, (None, None)))
        for type_bit, album_type, *totals in totals_by_type
        for country_bit, country in ((0, "Norland"), (1, None))
    ]
    expect("engagement_cube", expected, plays)


def test_cohort_retention_and_discovery_share(expect):
    times = [
        "2025-12-31 23:59",
        "2025-12-31 23:59",
        "2026-02-01 00:00",
        "2025-12-01",
        "2026-02-28",
    ]
    plays = make_plays(
        at=times, listener_id=[1, 1, 1, 2, 3], track_name=[*"AAAA", None]
    )
    december = date(2025, 12, 1)
    february = date(2026, 2, 1)
    expected = [
        (december, 0, 2, 2, 100.0),
        (december, 2, 1, 2, 50.0),
        (february, 0, 1, 1, 100.0),
    ]
    expect("cohort_retention", expected, plays)
    expect("discovery_share", [(december, 3, 2, 200 / 3), (february, 1, 0, 0.0)], plays)


def test_reengagement_audience(expect):
    plays = make_plays(at="2025-04-01 23:59", artist_name=["b", "B", None, None])
    plays += make_plays(
        at=["2025-04-02", "2025-05-01", "2025-03-01"],
        listener_id=[2, 3, 4],
        artist_name=None,
    )
    expected = [(1, date(2025, 4, 1), 30, 4, "B"), (4, date(2025, 3, 1), 61, 1, None)]
    expect("reengagement_audience", expected, plays)


def test_listening_sessions(expect):
    session_start, _, session_end, next_start = times = parse_timestamps(
        "09:00", "09:00", "09:30", "10:01"
    )
    plays = make_plays(at=times, track_name=["A", "a", "A", None])
    plays.append(play("2025-04-13 09:45", played_ms=30_000))
    expected = [
        (1, session_start, session_end, 3, 540_000, 2),
        (1, next_start, next_start, 1, 180_000, 0),
    ]
    expect("listening_sessions", expected, plays)


def test_repeat_runs(expect):
    times = parse_timestamps(
        *["09:00"] * 6, "12:00", "23:00", "23:00", "23:00", "23:01"
    )
    plays = make_plays(at=times, track_name=["A", "A", None, None, None, *"AAABBB"])
    expected = [(1, 1, "A", times[5], times[7], 3, 540_000)]
    expected += [(1, 2, "B", times[8], times[10], 3, 540_000)]
    expect("repeat_runs", expected, plays[::-1])


def test_next_track_transitions(expect):
    times = parse_timestamps("09:00", "09:00", "09:10", "09:30", "10:01", "10:02")
    plays = make_plays(at=times, track_name=["A", "A", None, "C", "A", "B"])
    expected = [
        ("Artist", "A", 1, "Artist", "B", 1, 50.0),
        ("Artist", "A", 2, "Artist", "C", 1, 50.0),
    ]
    expect("next_track_transitions", expected, plays)


def test_related_artists(expect):
    listeners_by_artist = {
        "a": [1, 2, 3],
        "Z": [1, 2],
        "한": [2, 3, 3],
        None: [1, 2, 3],
    }
    plays = [
        play(artist_name=name, listener_id=n)
        for name in listeners_by_artist
        for n in listeners_by_artist[name]
    ]
    expected = [("a", 1, "Z"), ("a", 2, "한"), ("Z", 1, "a"), ("한", 1, "a")]
    expect("related_artists", [(*row, 2, 2 / 3) for row in expected], plays)


def test_fill_release_fields(expect):
    albums = [album(1, None, release_country="Undated")]
    albums.append(album(3, "2020-01-01", release_country="Tied"))
    albums.append(album(2, "2020-01-01", release_country="First", album_type=""))
    plays = [
        play(play_id=1, release_year=None, release_country="", album_type=""),
        play(play_id=2, release_country=None),
        play(play_id=3, release_country="", album_name=None),
        play(play_id=4),
    ]
    expected = [
        (1, "Artist", "Album", 2020, "First", None, 2),
        (2, "Artist", "Album", 2024, "First", "LP", 1),
        (3, "Artist", None, 2024, None, "LP", 0),
    ]
    expect("fill_release_fields", expected, plays, albums=albums)


def test_true_length_completion_and_catalogue_coverage(expect):
    listings = [(1, "A", 100_000), (2, "A", 240_000), (1, "B", 0)]
    listings += [(1, "C", 5), (9, "D", 5), (1, None, 5)]
    tracks = [(track_id, *listing) for track_id, listing in enumerate(listings)]
    catalogue = {"albums": [album(1), album(2)], "album_tracks": tracks}
    plays = make_plays(
        track_name=["A", "A", "B", "D", None], played_ms=[90_000, *[300_000] * 4]
    )
    expected = [
        ("A", 2, 240_000, 75.0, 68.75),
        ("B", 1, None, 100.0, None),
        ("D", 1, None, 100.0, None),
    ]
    expect(
        "true_length_completion",
        [("Artist", "Album", *row) for row in expected],
        plays,
        **catalogue,
    )
    expected = [
        ("Artist", "Album", "C", "unplayed", 0),
        ("Artist", "Album", "D", "unlisted", 1),
    ]
    expect("catalogue_coverage", expected, plays, **catalogue)


def test_exclusivity_ignores_editions_of_unknown_country(expect):
    editions = [("Album", "Norland"), ("Album", None), ("Album", "")]
    editions += [("Wide", "Norland"), ("Wide", "Sud")]
    albums = [
        album(n, album_name=name, release_country=country)
        for n, (name, country) in enumerate(editions)
    ]
    expected = [
        ("Norland", True, 1, 2, 2.0),
        ("Norland", False, 1, 1, 1.0),
        ("Sud", False, 1, 0, 0.0),
    ]
    plays = make_plays(album_name=["Album", "Album", "Wide"])
    expect("exclusive_release_plays", expected, plays, albums=albums)


def test_post_release_decay(expect):
    albums = [album(1, "2025-04-08"), album(2, "2025-04-20"), album(3, None)]
    times = [
        "2025-04-07 23:59",
        *["2025-04-14 23:59"] * 8,
        *["2025-04-15"] * 4,
        *["2025-04-22"] * 2,
    ]
    plays = make_plays(at=[*times, "2025-04-29", "2025-07-01"], album_type=None)
    counts_by_week = {-1: 1, 0: 8, 1: 4, 2: 2, 3: 1, 12: 1}
    expected = [
        (None, week, count, 1, float(count)) for week, count in counts_by_week.items()
    ]
    expect("post_release_decay", expected, plays, albums=albums)
    expect(
        "release_decay_fit", [("Artist", "Album", 4, 8.0, 0.5)], plays, albums=albums
    )


def test_release_lift(expect):
    albums = [album(1, "2025-04-29"), album(2, "2025-04-28"), album(3, "2025-04-30")]
    albums += [album(4, None), album(5, "2025-04-29", artist_name="Unplayed")]
    plays = make_plays(
        at=["2025-04-01", "2025-04-28", "2025-04-29", "2025-05-26", "2025-05-26"]
    )
    expected = [
        (1, "Artist", date(2025, 4, 29), 2, 3, 1.5),
        (5, "Unplayed", date(2025, 4, 29), 0, 0, None),
    ]
    expect("release_lift", expected, plays, albums=albums)


def test_album_families(expect):
    albums = [*map(album, (1, 2, 3, 4)), album(5, artist_name="Other")]
    listings = [
        (4, "A"),
        (3, "A"),
        (3, "B"),
        (2, "B"),
        (2, None),
        (1, None),
        (1, "a"),
        (5, "A"),
    ]
    tracks = [(track_id, *listing, 1) for track_id, listing in enumerate(listings)]
    expected = [(1, 1, 1), (2, 2, 3), (3, 2, 3), (4, 2, 3), (5, 5, 1)]
    expect("album_families", expected, [], albums=albums, album_tracks=tracks)


def test_link_plays_to_catalogue(result_of):
    albums = [
        album(1, None, release_country=""),
        album(2, "2021-01-01", release_country="Sud"),
    ]
    albums.append(album(3, "2020-01-01"))
    listings = [
        (10, 1, "Café"),
        (21, 2, "Café"),
        (20, 2, "Café"),
        (30, 3, "café"),
        (40, 3, None),
    ]
    expected_links = {
        ("Café", "Norland"): (2, 20, "exact"),
        ("Café", ""): (2, 20, "exact"),
        (" CAFÉ", "Sud"): (2, 20, "variant"),
        (" CAFÉ", None): (3, 30, "variant"),
        ("Café\t", "Sud"): (None, None, "unmatched"),
        (None, "Norland"): (None, None, "unmatched"),
    }
    plays = [
        play(track_name=title, release_country=country)
        for title, country in expected_links
    ]
    tracks = [(*listing, 1) for listing in listings]
    actual = result_of(
        "link_plays_to_catalogue", plays, albums=albums, album_tracks=tracks
    )
    assert [row[2:] for row in sorted(actual)] == list(expected_links.values())
