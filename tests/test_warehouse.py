"""Tests for the warehouse, its audits, the reporting job and workflow orchestration."""

import os
from pathlib import Path

import pytest

from playledger import schemas
from playledger.operators.plays import clean_plays
from playledger.plans import audit
from playledger.plans.reporting import build_chart_datasets, publish_reports
from playledger.plans.warehouse import ALBUM_SUMMARY, FACT, TIME_COUNTS, Warehouse
from playledger.plans.workflow import STAGES, Workflow, WorkflowHalted
from playledger.registry import get_all_queries, get_sql_definition
from playledger.reports.trends import summarize_formats_by_month
from playledger.session import overridden
from playledger.sources.exports import Dialect, write_text
from playledger.sources.tables import read_table
from tests.building import (
    HEADER_LINE,
    list_data_files,
    make_df,
    make_export_line,
    play,
    make_plays_df,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

TABLES = (FACT, TIME_COUNTS, ALBUM_SUMMARY)
PLAYS = [
    play("2025-04-13 09:05"),
    play("2025-04-13 09:09", played_ms=60_000),
    play("2025-05-01 00:00"),
    play("2025-06-01 00:00", end_month=None),
    play(end_year=None),
    play(played_ms=30_000),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    test_warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "listening")
    test_warehouse.build(clean_plays(make_plays_df(spark, PLAYS)))
    return test_warehouse


@pytest.fixture
def workflow(spark, tmp_path) -> Workflow:
    raw_path = tmp_path / "raw.csv"
    lines = [
        HEADER_LINE,
        make_export_line(),
        make_export_line(),
        make_export_line(end_month=None),
        make_export_line(played_ms=9),
    ]
    raw_path.write_text("\n".join(lines))
    return Workflow(spark, str(raw_path), str(tmp_path / "out"), "nightly")


AUDIT_REPORT = [(2025, 4, 2, 6.0, 6.0), (2025, None, 1, 3.0, 3.0)]


def filter_stored_table(warehouse: Warehouse, table_name: str, condition: str) -> None:
    """Simulate data loss by overwriting a table with only the rows matching the condition."""
    retained_rows = collect_rows(warehouse.read(table_name).filter(condition))
    warehouse.write(
        table_name,
        make_df(warehouse.spark, warehouse.table(table_name).schema, retained_rows),
    )


def test_build_registers_tables_and_is_idempotent(spark, warehouse):
    rows_by_table = {
        name: collect_rows(spark.table(f"listening.{name}")) for name in TABLES
    }
    assert [len(rows) for rows in rows_by_table.values()] == [4, 3, 1]
    warehouse.build(clean_plays(make_plays_df(spark, PLAYS)))
    for name, rows in rows_by_table.items():
        assert_same_rows(collect_rows(spark.table(f"listening.{name}")), rows)


def test_tables_under_relative_root_resolve_by_name(spark, tmp_path):
    root = os.path.relpath(tmp_path / "team's warehouse")
    Warehouse(spark, root, "nearby").build(clean_plays(make_plays_df(spark, PLAYS)))
    assert [spark.table(f"nearby.{name}").count() for name in TABLES] == [4, 3, 1]


def test_rebuild_removes_stale_partitions_in_dynamic_overwrite_mode(spark, warehouse):
    files_before = list_data_files(warehouse.root)
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.build(clean_plays(make_plays_df(spark, [play("2026-01-01 00:00")])))
    assert not files_before & list_data_files(warehouse.root)
    assert collect_rows(spark.sql(f"SHOW PARTITIONS listening.{FACT}")) == [
        ("year=2026/month=1",)
    ]


def test_staging_table_preserves_values_and_its_files_survive_namespace_reset(
    spark, tmp_path
):
    titles = [
        'a,"b"',
        '"',
        "\\",
        '\\"',
        " \t",
        "",
        None,
        "a\r\nb\nc\r",
        "\uffff\x00한😀",
        "\\N",
        "#",
    ]
    plays_df = make_plays_df(
        spark, [play(track_name=title, end_time=title or "?") for title in titles]
    )
    cleaned_df = clean_plays(plays_df).to(schemas.CLEANED)
    text_dir = tmp_path / "text"
    write_text(cleaned_df, str(text_dir), Dialect.QUOTED)
    staged_warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "staged")
    staged_warehouse.build_from_text(str(text_dir), Dialect.QUOTED)
    assert_same_rows(
        collect_rows(spark.table("staged.tmp_staging")), collect_rows(cleaned_df)
    )
    assert Warehouse.named(spark, "staged").table(FACT).read().count() == len(titles)
    staged_warehouse.reset_namespace()
    assert not spark.catalog.tableExists("staged.tmp_staging") and list(
        text_dir.glob("part-*")
    )


def test_reset_rejects_externally_created_namespace(spark, tmp_path):
    spark.sql("CREATE NAMESPACE finance")
    with pytest.raises(ValueError, match="others"):
        Warehouse(spark, str(tmp_path), "finance").reset_namespace()
    assert spark.catalog.databaseExists("finance")


def test_reset_rejects_namespace_with_unrelated_managed_table(spark, tmp_path):
    shared_warehouse = Warehouse(spark, str(tmp_path), "shared")
    shared_warehouse.reset_namespace()
    spark.range(3).write.saveAsTable("shared.notes")
    with pytest.raises(ValueError, match="others"):
        shared_warehouse.reset_namespace()
    assert spark.table("shared.notes").count() == 3


def test_month_range_filter_prunes_partitions(warehouse):
    for name in list_data_files(f"{warehouse.root}/{FACT}"):
        if "month=5" not in name:
            Path(warehouse.root, FACT, name).write_text("deliberately not Parquet")
    report_df = summarize_formats_by_month(warehouse.read(FACT), (2025, 5), (2026, 2))
    assert collect_rows(report_df) == [(2025, 5, "LP", 1, 0.05)]


def test_missing_months_fail_audits_and_block_all_reports(spark, warehouse, tmp_path):
    assert audit.reconcile_warehouse(warehouse).passed
    filter_stored_table(warehouse, TIME_COUNTS, "end_month = 4")

    reconciliation = audit.reconcile_warehouse(warehouse)
    assert reconciliation.failures == ("2025-05", "2025-null")
    assert collect_rows(audit.get_matched_minutes(reconciliation.rows)) == [
        (2025, 4, 4.0, 4.0)
    ]
    cleaned_df = clean_plays(make_plays_df(spark, PLAYS))
    assert audit.audit_layers(cleaned_df, warehouse).failures == (TIME_COUNTS,)
    with pytest.raises(audit.AuditError, match="2025-05"):
        publish_reports(warehouse, str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()


def test_only_layer_audit_detects_data_loss_before_aggregation(spark, warehouse):
    filter_stored_table(warehouse, FACT, "played_ms > 60000")
    warehouse.summarise_hours()
    warehouse.summarise_albums()
    raw_df = make_plays_df(spark, PLAYS)
    assert audit.reconcile_warehouse(warehouse).passed
    assert audit.audit_layers(clean_plays(raw_df), warehouse, raw_df).failures == (
        FACT,
    )


def test_published_datasets_match_sql_definitions(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.build(clean_plays(read_table(spark, awkward_dir, "plays")))
    for _ in range(2):
        manifest = collect_rows(publish_reports(warehouse, str(tmp_path / "reports")))
    assert len(manifest) == 9
    for name, _ in manifest:
        published_df = spark.read.parquet(str(tmp_path / "reports" / name))
        assert_matches_sql(
            published_df, get_sql_definition(get_all_queries()[name]), awkward_dir
        )


def test_rerun_overwrites_all_output_with_same_rows(workflow):
    assert_same_rows(collect_rows(workflow.run()), AUDIT_REPORT)
    first_run_files = list_data_files(workflow.output_root)
    chart_names = {
        Path(name).parts[1] for name in first_run_files if name.startswith("charts/")
    }
    assert (
        chart_names == set(build_chart_datasets(workflow.warehouse))
        and len(chart_names) == 8
    )

    assert_same_rows(collect_rows(workflow.run()), AUDIT_REPORT)
    assert not first_run_files & list_data_files(workflow.output_root)
    assert workflow.finished_stages() == dict.fromkeys(STAGES, 2)


def test_failed_stage_stops_workflow_and_reruns_on_resume(spark, workflow, monkeypatch):
    def write_invalid_rows_and_fail(warehouse):
        table = warehouse.table(TIME_COUNTS)
        table.replace(
            make_df(spark, table.schema, [{"end_year": 1999, "number_of_streams": 7}])
        )
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "summarise_hours", write_invalid_rows_and_fail)
        workflow.run()
    assert workflow.finished_stages() == {"cleaned": 1, FACT: 1}
    assert not workflow.warehouse.table(ALBUM_SUMMARY).exists()
    assert not Path(workflow.output_root, "charts").exists()
    finished_stage_files = {
        name
        for name in list_data_files(workflow.output_root)
        if TIME_COUNTS not in name
    }

    # Simulate an application restart, which clears the namespace from an in-memory catalog.
    spark.sql("DROP NAMESPACE nightly CASCADE")
    assert_same_rows(collect_rows(workflow.run(resume=True)), AUDIT_REPORT)
    assert finished_stage_files <= list_data_files(workflow.output_root)
    assert list(workflow.finished_stages().values()) == [1, 1, 2, 2, 2, 2]


def test_audit_failure_stops_workflow_before_writing_charts(workflow):
    with pytest.raises(WorkflowHalted):
        workflow.run(halt_after=ALBUM_SUMMARY)
    filter_stored_table(workflow.warehouse, TIME_COUNTS, "end_month IS NOT NULL")
    with pytest.raises(audit.AuditError):
        workflow.run(resume=True)
    assert not Path(workflow.output_root, "charts").exists()


def test_resume_restarts_when_input_path_changes(spark, workflow, tmp_path):
    other_raw_path = tmp_path / "other.csv"
    other_raw_path.write_text(make_export_line())
    other_workflow = Workflow(spark, str(other_raw_path), workflow.output_root)
    for current_workflow in (workflow, other_workflow):
        with pytest.raises(WorkflowHalted):
            current_workflow.run(resume=True, halt_after="cleaned")
    assert other_workflow.cleaned.read().count() == 1


def test_resume_restarts_when_raw_file_is_added(spark, tmp_path):
    (tmp_path / "first.csv").write_text(make_export_line())
    workflow = Workflow(spark, str(tmp_path / "*.csv"), str(tmp_path / "out"))
    with pytest.raises(WorkflowHalted):
        workflow.run(halt_after=FACT)
    (tmp_path / "second.csv").write_text(f"{make_export_line()}\n{make_export_line()}")
    assert collect_rows(workflow.run(resume=True)) == [(2025, 4, 3, 9.0, 9.0)]


def test_write_text_limits_records_per_file(spark, tmp_path):
    write_text(spark.range(0, 250_000, 1, 1), str(tmp_path / "text"), Dialect.QUOTED)
    lines_by_file = [
        path.read_text().split() for path in sorted(tmp_path.glob("text/part-*"))
    ]
    assert [len(lines) for lines in lines_by_file] == [100_000, 100_000, 50_000]
    assert [int(line) for lines in lines_by_file for line in lines] == list(
        range(250_000)
    )
