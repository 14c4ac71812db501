"""Tests for reading, cleaning and quarantining raw CSV. The malformed lines are synthetic."""

import csv
import gzip
from itertools import product
from pathlib import Path

import pytest

from playledger import schemas
from playledger.plans.cleaning import clean_exports, clean_exports_as_text
from playledger.quality.lines import quarantine
from playledger.sources.exports import Dialect, field_count, parse_lines, read_exports
from tests.building import HEADER_LINE, make_df, make_export_line, physical_plan
from tests.comparing import collect_rows


def make_lines_df(spark, lines):
    return make_df(
        spark,
        schemas.EXPORT_LINE,
        [(1, *numbered_line) for numbered_line in enumerate(lines)],
    )


def write_raw_file(tmp_path, *lines: str) -> str:
    path = tmp_path / "export.csv"
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path)


def test_quoted_dialect(spark):
    expected_by_line = {
        make_export_line(track_name='"A, B"'): ("A, B", 180_000),
        make_export_line(track_name='"Say ""Hi"""'): ('Say "Hi"', 180_000),
        make_export_line(track_name='12" Mix'): ('12" Mix', 180_000),
        make_export_line(track_name='"back\\"'): ("back\\", 180_000),
        make_export_line(track_name="  spaced "): ("  spaced ", 180_000),
        make_export_line(track_name='"Hi" '): ("Hi ", 180_000),
        make_export_line(track_name="a\uffffb"): ("a\uffffb", 180_000),
        make_export_line(track_name='"a,\uffff\x00b"'): ("a,\uffff\x00b", 180_000),
        make_export_line(track_name='""'): (None, 180_000),
        make_export_line(played_ms='"45000"'): ("Title", 45_000),
        make_export_line(played_ms="3:25"): ("Title", None),
        make_export_line(played_ms="9" * 20): ("Title", None),
        make_export_line(track_name="A, B"): ("A", None),
        ',,,,,,,,"never, closed': ("never, closed", None),
        ',,,,,,,,"comma last,"': ("comma last,", None),
        ',,,,,,,,"': (None, None),
        make_export_line() + "," * 30_000: ("Title", 180_000),
        make_export_line(track_name='"' + 'a"",' * 20_000 + '"'): (
            'a",' * 20_000,
            180_000,
        ),
        "": (None, None),
    }
    parsed_df = parse_lines(make_lines_df(spark, expected_by_line)).orderBy("line_no")
    assert collect_rows(parsed_df.select("track_name", "played_ms")) == list(
        expected_by_line.values()
    )


def test_plain_dialect_preserves_quotes_and_splits_on_every_comma(spark):
    expected_by_line = {
        make_export_line(track_name='"Hi"'): ('"Hi"', "Album", 180_000),
        make_export_line(track_name='"a\uffffb" '): ('"a\uffffb" ', "Album", 180_000),
        make_export_line(track_name='"A, B"'): ('"A', ' B"', None),
        make_export_line(played_ms='"45000"'): ("Title", "Album", None),
        ',,,,,,,,"': ('"', None, None),
        make_export_line() + "," * 30_000: ("Title", "Album", 180_000),
    }
    parsed_df = parse_lines(
        make_lines_df(spark, expected_by_line), dialect=Dialect.PLAIN
    ).orderBy("line_no")
    assert collect_rows(
        parsed_df.select("track_name", "album_name", "played_ms")
    ) == list(expected_by_line.values())


def test_parsing_matches_python_csv_reader_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a," \\', repeat=length)
    ]
    schema = schemas.build_schema(**{f"field_{i}": schemas.TEXT for i in range(7)})
    parsed_df = parse_lines(make_lines_df(spark, lines), schema=schema)
    actual = collect_rows(
        parsed_df.select("line_text", field_count("line_text"), *schema.names)
    )
    for line, count, *fields in actual:
        (expected,) = csv.reader([line])
        assert count == len(expected), line
        assert fields == [value or None for value in expected] + [None] * (
            7 - count
        ), line


def test_downstream_filters_do_not_reparse_lines(spark, tmp_path):
    filtered_df = read_exports(
        spark, write_raw_file(tmp_path, make_export_line())
    ).filter("played_ms > 1 AND end_year > 1")
    assert physical_plan(filtered_df).count("split(") == 1


def test_reads_gzip_file_with_crlf_and_bom(spark, tmp_path):
    path = tmp_path / "export.csv.gz"
    path.write_bytes(
        gzip.compress(
            f"{make_export_line()}\r\n{make_export_line()}\r\n".encode("utf-8-sig")
        )
    )
    parsed_df = read_exports(spark, str(path)).select("end_time", "played_h")
    assert collect_rows(parsed_df) == [("04/13/2025 09:05", "0.05")] * 2


def test_cleaning_preserves_first_line_and_duplicates_and_overwrites_output(
    spark, tmp_path
):
    raw_path = write_raw_file(
        tmp_path,
        make_export_line(),
        HEADER_LINE,
        make_export_line(),
        make_export_line(played_ms=30_000),
    )
    for _ in range(2):
        cleaned_df = clean_exports(spark, raw_path, str(tmp_path / "cleaned"))
        assert (
            collect_rows(cleaned_df.select("track_name", "bpm")) == [("Title", 95)] * 2
        )


def test_cleaning_logs_line_counts_by_status(spark, tmp_path, caplog):
    raw_path = write_raw_file(
        tmp_path,
        HEADER_LINE,
        make_export_line(),
        make_export_line(),
        make_export_line(played_ms=5),
        "junk",
    )
    with caplog.at_level("INFO", "playledger"):
        clean_exports(spark, raw_path, str(tmp_path / "cleaned"))
    assert "1 header, 1 unusable, 1 short, 2 kept" in caplog.text


@pytest.mark.parametrize("clean", [clean_exports, clean_exports_as_text])
def test_cleaning_never_overwrites_its_own_input(spark, tmp_path, clean):
    raw_path = write_raw_file(tmp_path, make_export_line())
    with pytest.raises(ValueError, match="holds the input"):
        clean(spark, raw_path, f"file://{tmp_path}/")
    assert Path(raw_path).exists()


def test_text_output_appends_bpm_to_input_line(spark, tmp_path):
    valid_line = make_export_line(track_name=' "a\\" ', album_name=None, end_year=None)
    raw_path = write_raw_file(tmp_path, valid_line, HEADER_LINE)
    output_dir = tmp_path / "cleaned"
    for _ in range(2):
        staged_df = clean_exports_as_text(spark, raw_path, str(output_dir))
        assert collect_rows(staged_df.select("track_name", "album_name", "bpm")) == [
            (' "a\\" ', None, 98)
        ]
    assert (
        "".join(part_file.read_text() for part_file in output_dir.glob("part-*"))
        == f"{valid_line},98\n"
    )


def test_quarantine_reports_first_failure_reason_and_overwrites_output(spark, tmp_path):
    expected_reasons = {
        " ": "too_few_fields",
        make_export_line(end_year="xx", track_name='"open'): "too_few_fields",
        make_export_line(end_year="xx") + ",": "too_many_fields",
        make_export_line() + "," * 30_000: "too_many_fields",
        make_export_line(end_year=2**31): "bad_integer",
        make_export_line(played_ms=2**63): "bad_integer",
        make_export_line(end_date=" 7"): "bad_integer",
        make_export_line(end_date="-"): "bad_integer",
        make_export_line(end_year=-(2**31), played_ms=2**63 - 1, end_date="+007"): None,
        make_export_line(played_ms=5, track_name='"A, B"', end_month='""'): None,
        "end_time,too,short": None,
        "": None,
    }
    quarantine_dir = str(tmp_path / "quarantine")
    quarantine(make_lines_df(spark, ["junk from an earlier run"]), quarantine_dir)
    quarantined_df = quarantine(
        make_lines_df(spark, expected_reasons), quarantine_dir
    ).select("line_text", "reason")
    assert dict(collect_rows(quarantined_df)) == {
        line: reason for line, reason in expected_reasons.items() if reason
    }
