"""Tests for column expressions, using exact arithmetic and boundary values."""

import math
import unicodedata
from contextlib import ExitStack
from datetime import datetime
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from playledger.functions import dates, ratios, rules, text
from playledger.operators.plays import clean_plays
from playledger.session import overridden
from tests.building import make_df, play, make_plays_df
from tests.comparing import collect_rows


def evaluate(spark, schema: str, rows, expression) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in collect_rows(make_df(spark, schema, rows).select(expression))
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 10**13), st.integers(1, 10**7)), min_size=40))
@example(
    [(1005, 1000), (2675, 1000), (1, 200), (1, 201), (0, 7), (2**63 - 1, 3_600_000)]
)
def test_ratios_round_half_up_exactly(spark, pairs):
    expected = [
        math.floor(Fraction(100 * a, b) + Fraction(1, 2)) / 100 for a, b in pairs
    ]
    assert (
        evaluate(spark, "a long, b long", pairs, ratios.rounded_ratio("a", "b"))
        == expected
    )


@pytest.mark.parametrize(
    "ratio", [ratios.rounded_ratio, ratios.rounded_percent, ratios.percent]
)
def test_ratio_is_null_for_zero_denominator_or_null_input(spark, ratio):
    pairs = [(1, 0), (0, 0), (1, None), (None, 1)]
    assert evaluate(spark, "a long, b long", pairs, ratio("a", "b")) == [None] * 4


def test_pseudo_bpm_counts_code_points(spark):
    bpm_by_title = {
        "": 80,
        "x" * 19: 137,
        "x" * 20: 80,
        "한국어": 89,
        "\U0001f343": 83,
        None: None,
    }
    assert evaluate(
        spark, "track_name string", bpm_by_title, rules.pseudo_bpm()
    ) == list(bpm_by_title.values())


def test_duration_zones_include_lower_bound(spark):
    durations = [-1, 9_999, 10_000, 29_999, 30_000, 119_999, 120_000, None]
    zones = evaluate(spark, "played_ms long", durations, rules.duration_zone())
    assert zones == [label for label, _ in rules.DURATION_ZONES for _ in range(2)]


def test_clean_plays_is_consistent_with_cleaning_status(spark):
    cases = [
        (play(played_ms=30_001), "kept"),
        (play(end_time="", end_year=None), "kept"),
        (play(played_ms=30_000), "short"),
        (play(played_ms=None), "unusable"),
        (play(end_time=None, played_ms=5), "unusable"),
        (play(end_time="end_time"), "header"),
    ]
    raw_df = make_plays_df(spark, [row for row, _ in cases])
    assert collect_rows(raw_df.select(rules.cleaning_status())) == [
        (status,) for _, status in cases
    ]
    assert collect_rows(clean_plays(raw_df).select("played_ms")) == [
        (30_001,),
        (180_000,),
    ]


def test_parses_only_valid_well_formed_timestamps(spark):
    valid_times = {
        "02/29/2024 00:00": datetime(2024, 2, 29),
        "03/08/2026 02:30": datetime(2026, 3, 8, 2, 30),
        "12/31/9999 23:59": datetime(9999, 12, 31, 23, 59),
    }
    invalid_times = [
        *(
            "02/29/2025 00:00",
            "04/13/2025 24:00",
            "13/01/2025 10:00",
            "01/01/0000 10:00",
        ),
        *(
            "4/13/2025 9:05",
            "04/13/2025 09:05\n",
            " 04/13/2025 09:05",
            "٠٤/13/2025 09:05",
            None,
        ),
    ]
    actual = evaluate(
        spark,
        "end_time string",
        [*valid_times, *invalid_times],
        dates.parsed_end_time(),
    )
    assert actual == [*valid_times.values(), *[None] * len(invalid_times)]


def test_raw_day_of_month_requires_two_digits(spark):
    cases = {
        "04/09/2025": 9,
        "04-99": 99,
        "4/9/2025": None,
        "04/+9": None,
        "04/9": None,
        "": None,
    }
    actual = evaluate(spark, "end_time string", cases, dates.raw_day_of_month())
    assert actual == list(cases.values())


def test_canonical_title_applies_nfc_lowercases_and_collapses_ascii_spaces(spark):
    cases = {
        "  CAFÉ   Noir ": "café noir",
        unicodedata.normalize("NFD", "한글"): "한글",
        "\tA  B": "\ta b",
        "A\u00a0\u00a0B": "a\u00a0\u00a0b",
        " ": "",
        None: None,
    }
    actual = evaluate(spark, "title string", cases, text.canonical_title("title"))
    assert actual == list(cases.values())


@pytest.mark.parametrize("unit", [ratios.MS_PER_MINUTE, ratios.MS_PER_HOUR])
def test_matches_duration_is_exact_at_any_precision(spark, unit):
    cases = [("9" * 50, 5), ("0" * 50, 5), ("0." + "0" * 50, 5)]
    for ms in (36_000, 180_000, 180_001, 180_002, 200_007, 2**63 - 1):
        for bound in (Fraction(ms, unit) + Fraction(sign, 100) for sign in (-1, 1)):
            for digits in (2, 7, 8, 45):
                for offset in (-1, 0, 1):
                    int_part, frac_part = divmod(
                        max(0, int(bound * 10**digits) + offset), 10**digits
                    )
                    cases.append((f"{int_part}.{frac_part:0{digits}}", ms))
    expected = [
        abs(Fraction(reported) - Fraction(ms, unit)) < Fraction(1, 100)
        for reported, ms in cases
    ]
    actual = evaluate(
        spark, "said string, ms long", cases, text.matches_duration("said", "ms", unit)
    )
    assert [bool(is_match) for is_match in actual] == expected


def test_overlapping_overrides_restore_original_config(spark):
    config_key = "spark.playledger.anySetting"
    first, second = ExitStack(), ExitStack()
    first.enter_context(overridden(spark, {config_key: "1"}))
    second.enter_context(overridden(spark, {config_key: "2"}))
    first.close()
    assert spark.conf.get(config_key) == "2"
    second.close()
    assert spark.conf.get(config_key, None) is None
