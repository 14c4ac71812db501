"""End-to-end tests for the command-line interface."""

import re
from pathlib import Path

import pandas as pd
import pytest

from playledger import schemas
from playledger.cli import main
from playledger.deliveries.corrections import CorrectedAlbumSummary
from playledger.plans.warehouse import FACT, TIME_COUNTS, Warehouse
from playledger.registry import get_all_queries
from tests.building import (
    HEADER_LINE,
    make_df,
    make_export_line,
    play,
    write_parquet,
    write_tables,
)
from tests.comparing import collect_rows


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def raw(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        "\n".join([HEADER_LINE, make_export_line(), make_export_line(played_ms=9)])
    )
    return path


def test_halted_workflow_fails_and_can_be_resumed(run, raw, tmp_path, capsys):
    assert run("workflow", raw, tmp_path / "out", "--halt-after", FACT) == 1
    assert "resume to finish" in capsys.readouterr().err
    assert run("workflow", raw, tmp_path / "out", "--resume") == 0
    assert len(list((tmp_path / "out" / "charts").iterdir())) == 8


def test_jobs_run_individually_and_deliver_is_idempotent(spark, run, raw, tmp_path):
    cleaned_dir, warehouse_dir, reports_dir = (
        tmp_path / name for name in ("cleaned", "warehouse", "reports")
    )
    assert run("clean", raw, cleaned_dir) == 0
    assert run("build", cleaned_dir, warehouse_dir, "--namespace", "by_hand") == 0
    for _ in range(2):
        assert (
            run(
                "deliver", raw, warehouse_dir, "--id", "again", "--namespace", "by_hand"
            )
            == 0
        )
    assert spark.table(f"by_hand.{FACT}").count() == 2
    assert run("report", warehouse_dir, reports_dir) == 0
    assert collect_rows(spark.read.parquet(str(reports_dir / "top_tracks"))) == [
        ("Title", 2)
    ]

    Warehouse(spark, str(warehouse_dir)).write(
        TIME_COUNTS, make_df(spark, schemas.TIME_COUNTS, [])
    )
    assert run("report", warehouse_dir, reports_dir) == 1


def test_build_from_text_preserves_first_line(spark, run, raw, tmp_path):
    text_dir = tmp_path / "text"
    warehouse_dir = tmp_path / "warehouse"
    assert run("clean-text", raw, text_dir) == 0
    assert [part_file.read_text() for part_file in text_dir.glob("part-*")] == [
        f"{make_export_line()},95\n"
    ]
    assert run("build", text_dir, warehouse_dir, "--text") == 0
    assert Warehouse(spark, str(warehouse_dir)).read(FACT).count() == 1


def test_staging_and_reports_resolve_tables_by_namespace(spark, run, tmp_path):
    raw_path, text_dir, warehouse_dir, reports_dir = (
        tmp_path / name for name in ("raw", "text", "warehouse", "reports")
    )
    raw_path.write_text(make_export_line(track_name='"Hi" \\'))
    assert run("clean-text", raw_path, text_dir) == 0
    assert (
        run("build", text_dir, warehouse_dir, "--text", "--namespace", "by_name") == 0
    )
    assert collect_rows(spark.table("by_name.tmp_staging").select("track_name")) == [
        ('"Hi" \\',)
    ]
    assert run("compact", warehouse_dir) == 0
    assert run("report", "--namespace", "by_name", reports_dir) == 0
    assert collect_rows(spark.read.parquet(str(reports_dir / "top_tracks"))) == [
        ('"Hi" \\', 1)
    ]
    with pytest.raises(SystemExit):
        run("report", reports_dir)


def test_check_reports_results_by_source_file(spark, run, raw, tmp_path):
    # Simulate a truncated export.
    truncated_path = tmp_path / "broken.csv"
    truncated_path.write_text(make_export_line()[:30])
    assert run("check", tmp_path / "*.csv", tmp_path / "checks") == 0
    quarantined, outcomes = (
        collect_rows(spark.read.parquet(str(tmp_path / "checks" / name)))
        for name in ("quarantine", "file_outcomes")
    )
    assert quarantined == [
        (f"file:{truncated_path}", "too_few_fields", make_export_line()[:30])
    ]
    assert sorted(outcomes) == [
        (f"file:{truncated_path}", 1, 0, 0, 1, 0, 0),
        (f"file:{raw}", 3, 0, 1, 0, 1, 1),
    ]


def test_merge_initializes_tables_and_applies_corrections(spark, run, tmp_path):
    original = play()
    write_tables(
        tmp_path, plays=[original], new_plays=[original | {"played_ms": 90_000}]
    )
    for name in ("plays", "new_plays", "plays"):
        assert (
            run(
                "merge",
                tmp_path / f"{name}.parquet",
                tmp_path / "current",
                "--id",
                name,
            )
            == 0
        )
    summary = CorrectedAlbumSummary(spark, str(tmp_path / "current"))
    assert collect_rows(summary.read()) == [
        (2024, "LP", "Album", "Title", 1, 1.5, 50.0)
    ]


def test_stream_processes_input_directory(run, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    write_parquet(input_dir / "plays.parquet", schemas.PLAY, [play()])
    assert (
        run("stream", "hourly-totals", input_dir, tmp_path / "out", "--period", "month")
        == 0
    )
    assert "2025-04-13 09:00:00" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("stream", "release-weeks", input_dir, tmp_path / "other")


def test_query_result_round_trips_through_csv(run, tmp_path):
    title = ' Say "Hi", \\ again '
    data_dir = write_tables(tmp_path, plays=[play(track_name=title)])
    output_dir = tmp_path / "saved"
    assert (
        run("query", "top_tracks", data_dir, "--save", output_dir, "--format", "csv")
        == 0
    )
    (part_file,) = output_dir.glob("*.csv")
    assert pd.read_csv(part_file).to_dict("records") == [
        {"track_name": title, "freq": 1}
    ]


def test_every_query_is_listed_with_a_description(run, capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == get_all_queries().keys()
        and "None" not in descriptions.values()
    )


def test_documented_queries_match_registry():
    guide = Path(__file__).parents[1].joinpath("QUERIES.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)`", guide, re.MULTILINE) == list(get_all_queries())
