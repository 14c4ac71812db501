"""Synthetic, deliberately corrupted input tables with a high rate of edge cases.

Values are drawn from small pools to produce many ties. A third of the plays belong to one listener,
one play is heavily duplicated, and the dates include both daylight saving time transitions.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from playledger import schemas
from tests.building import HEADER_LINE, play, write_tables

ARTISTS = ["Aro", "aro", "Bel", "Cim", "Dov", "", "한빛"]
ALBUMS = ["One", "Two, Three", "Four", ""]
TITLES = [
    *(f"Song {number}" for number in range(9)),
    *("Café", "Café", " CAFÉ  ", "a b", "A  B", "a b", "", " "),
    *("～", "\U0001f343", '12" Mix', '"Quoted", too', "back\\slash", "x" * 1_020),
]
DURATIONS = [
    -1,
    0,
    9_999,
    10_000,
    29_999,
    30_000,
    119_999,
    120_000,
    179_999,
    300_000,
    2**33,
]
LISTEN_DURATIONS = [30_001, 60_300, 179_100, 180_000, 215_432]
EDGE_CASE_VALUES = {
    "end_time": [
        *(
            "end_time",
            "",
            "2025-04-13 09:05",
            "4/13/2025 9:05",
            "04/13/2025",
            "04/+3/2025 09:05",
        ),
        *(
            "02/29/2025 10:00",
            "04/13/2025 24:00",
            "04/13/2025 09:60",
            "04/13/2025 09:05:00",
        ),
    ],
    "end_year": [2024, -1],
    "end_month": [0, 13],
    "end_day": ["Fri", "monday", ""],
    "end_hour_utc": [24, -1],
    "release_country": ["", " "],
    "album_type": ["", "lp"],
    "played_min": ["", "NA", "3,00", "3.", "2.99", "3.01", "3.009", "03", "-3.00"],
    "played_h": ["", "0.06", "0.0400000001", ".05"],
}
DAYS = [
    *(
        datetime(2025, 11, 1) + timedelta(days)
        for days in (0, 1, 1, 5, 8, 8, 9, 9, 10, 10, 11, 12)
    ),
    *(
        datetime(2025, 11, 18),
        datetime(2025, 11, 30),
        datetime(2025, 12, 31),
        datetime(2025, 4, 2),
    ),
    *(
        datetime(2026, 1, 20),
        datetime(2026, 2, 28),
        datetime(2026, 3, 8),
        datetime(2026, 4, 7),
    ),
]


def write_edge_case_tables(folder: Path, seed: int = 5) -> str:
    """Generate the five input tables and write them to ``folder``."""
    rng = random.Random(seed)
    plays = _generate_plays(rng, sittings=260, first_id=0)
    plays += [plays[3]] * 60 + _generate_resent_plays(rng, plays, 60, least_delay=1)
    new_plays = _generate_plays(rng, sittings=25, first_id=100_000)
    new_plays += _generate_resent_plays(
        rng, new_plays, 20, least_delay=1
    ) + _generate_resent_plays(rng, plays, 120, -1)
    rng.shuffle(plays)
    albums = _generate_albums(rng)
    return write_tables(
        folder,
        plays=plays,
        new_plays=new_plays + new_plays[:9],
        export_lines=_generate_export_lines(rng, plays[:500]),
        albums=albums,
        album_tracks=[
            (
                track_id,
                rng.randrange(len(albums) + 3),
                rng.choice([None, *TITLES]),
                rng.choice([None, 0, -5, 100_000, 200_001]),
            )
            for track_id in range(170)
        ],
    )


def _generate_plays(rng: random.Random, sittings: int, first_id: int) -> list[dict]:
    rows = []
    for _ in range(sittings):
        listener_id = 0 if rng.random() < 1 / 3 else rng.randrange(1, 22)
        day = rng.choice(DAYS if listener_id % 3 == 0 else DAYS[:-3])
        ended_at = day + timedelta(hours=rng.choice([1, 2, 23]))
        artist = rng.choice(ARTISTS) if listener_id % 2 == 0 else ARTISTS[0]
        title = rng.choice(TITLES)
        for _ in range(rng.randrange(1, 11)):
            ended_at += timedelta(minutes=rng.choice([0, 0, 1, 3, 3, 29, 30, 31]))
            title = title if rng.random() < 0.4 else rng.choice(TITLES)
            row = play(
                ended_at,
                play_id=first_id + len(rows) * 7_919 % 10_007,
                listener_id=listener_id,
                artist_name=artist,
                track_name=title,
                album_name=rng.choice(ALBUMS),
                release_year=rng.choice([2019, 2025]),
                release_country=rng.choice(["Norland", "Ostmark", "Île, The"]),
                album_type=rng.choice(["LP", "EP"]),
                played_ms=rng.choice(
                    DURATIONS if rng.random() < 0.25 else LISTEN_DURATIONS
                ),
                received_at=ended_at
                + timedelta(seconds=rng.choice([-9, 5, 86_400, 86_401, 8e6])),
            )
            rows.append(_corrupt_row(rng, row))
    return rows


def _corrupt_row(rng: random.Random, row: dict, rate: float = 0.03) -> dict:
    overrides = {
        name: rng.choice(pool)
        for name, pool in EDGE_CASE_VALUES.items()
        if rng.random() < rate
    }
    return (
        row
        | overrides
        | {name: None for name in schemas.EXPORT.names if rng.random() < rate}
    )


def _generate_resent_plays(
    rng: random.Random, rows: list[dict], count: int, least_delay: int
) -> list[dict]:
    """Generate corrections for distinct plays, received up to two hours after the original."""
    unique_plays = list({row["play_id"]: row for row in rows}.values())
    return [
        _corrupt_row(rng, row, rate=0.12)
        | {
            "received_at": row["received_at"]
            + timedelta(hours=rng.randint(least_delay, 2))
        }
        for row in rng.sample(unique_plays, count)
    ]


def _generate_albums(rng: random.Random) -> list[tuple]:
    release_dates = [
        None,
        date(2025, 4, 29),
        date(2025, 4, 30),
        date(2026, 3, 12),
        date(2026, 3, 13),
    ]
    release_dates += [date(2025, 11, day) for day in (1, 2, 3, 4, 9)] * 3
    return [
        (
            album_id,
            rng.choice([*ARTISTS[:-1], "Unplayed"]),
            rng.choice(ALBUMS),
            rng.choice(release_dates),
            rng.choice([None, "", "Norland", "Sudland"]),
            rng.choice([None, "", "LP", "Box"]),
        )
        for album_id in range(60)
    ]


def _generate_export_lines(rng: random.Random, rows: list[dict]) -> list[tuple]:
    lines = []
    for row in rows:
        values = [row[name] for name in schemas.EXPORT.names]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        text = buffer.getvalue()
        malformed_lines = [
            *(text[: rng.randrange(len(text))], text[:-5], f"{text},", f"{text},extra"),
            *(
                text.replace("2025", bad_year)
                for bad_year in ("NA", "+2025", " 2025", "20.5", str(2**31))
            ),
            *("", " ", HEADER_LINE, '"end_time",', "," * 15, '"'),
        ]
        lines.append(rng.choice(malformed_lines) if rng.random() < 0.35 else text)
    return [
        (line_no % 3 and line_no % 7, line_no, text)
        for line_no, text in enumerate(lines, 1)
    ]
