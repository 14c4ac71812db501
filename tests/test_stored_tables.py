"""Tests for stored tables: idempotent partition-level writes and crash recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from playledger.operators import upserts
from playledger.operators.lineage import checkpoint
from playledger.schemas import INT, LONG, TEXT, build_schema
from playledger.sources import files
from playledger.sources.stored import TableChange, StoredTable
from tests.building import list_data_files, make_df
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = build_schema(month=INT, title=TEXT, plays=LONG)
ROWS = [(1, "a", 10), (1, None, 20), (2, "a", 30), (None, "a", 40)]


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path / "table"), SCHEMA, ("month",))
    stored_table.replace(make_df(spark, SCHEMA, ROWS))
    return stored_table


def test_append_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table.path)
    new_rows = [(None, "b", 1), (3, "b", 2)]
    for _ in range(2):
        rewritten_partitions = upserts.append_rows(
            table, "May/1", make_df(spark, SCHEMA, new_rows)
        )
        assert rewritten_partitions == ["month=3", "month=__HIVE_DEFAULT_PARTITION__"]
        assert_same_rows(collect_rows(table.read()), ROWS + new_rows)
    unchanged_partitions = {
        str(Path(name).parent) for name in files_before & list_data_files(table.path)
    }
    assert unchanged_partitions == {"month=1", "month=2"}
    assert not list(Path(table.path).rglob("staging-*"))


def test_staged_files_are_published_without_rewriting(spark, table, monkeypatch):
    staged_inodes = []
    original_publish = StoredTable._publish

    def capture_inodes_and_publish(self, record):
        staged_inodes.extend(
            file.stat().st_ino
            for file in Path(table.path, "_changes").rglob("*.parquet")
        )
        original_publish(self, record)

    monkeypatch.setattr(StoredTable, "_publish", capture_inodes_and_publish)
    upserts.append_rows(table, "May", make_df(spark, SCHEMA, [(1, "b", 1)]))
    published_inodes = [
        file.stat().st_ino for file in Path(table.path, "month=1").glob("*.parquet")
    ]
    assert staged_inodes and sorted(published_inodes) == sorted(staged_inodes)


def test_upserts_match_null_keys(spark, table):
    key_cols = ["month", "title"]
    upserts.upsert_totals(
        table, "add", make_df(spark, SCHEMA, [(1, None, 5), (None, "a", 5)]), key_cols
    )
    upserts.replace_rows(
        table, "set", make_df(spark, SCHEMA, [(None, "a", 7), (2, None, 8)]), key_cols
    )
    expected = [(1, "a", 10), (1, None, 25), (2, "a", 30), (2, None, 8), (None, "a", 7)]
    assert_same_rows(collect_rows(table.read()), expected)


def test_change_can_delete_all_rows_in_partition(spark, table):
    table.change_once(
        "empty", lambda: TableChange(["month=1"], make_df(spark, SCHEMA, []))
    )
    assert_same_rows(collect_rows(table.read()), ROWS[2:])


@pytest.mark.parametrize("next_change", ["interrupted", "another"])
def test_next_change_recovers_from_crash_during_publish(
    spark, table, monkeypatch, next_change
):
    def corrupt_partition_and_raise(self, record):
        self.replace_partitions(make_df(spark, SCHEMA, [(1, "half-written", 0)]))
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "_publish", corrupt_partition_and_raise)
        upserts.append_rows(
            table, "interrupted", make_df(spark, SCHEMA, [(1, "interrupted", 1)])
        )

    upserts.append_rows(
        table, next_change, make_df(spark, SCHEMA, [(1, next_change, 1)])
    )
    new_rows = [(1, name, 1) for name in {"interrupted", next_change}]
    assert_same_rows(collect_rows(table.read()), ROWS + new_rows)


def test_replace_clears_change_log(spark, table):
    batch_df = make_df(spark, SCHEMA, [(5, "b", 1)])
    upserts.append_rows(table, "May", batch_df)
    table.replace(make_df(spark, SCHEMA, ROWS[:1]))
    upserts.append_rows(table, "May", batch_df)
    assert_same_rows(collect_rows(table.read()), [ROWS[0], (5, "b", 1)])


def test_replace_rejects_missing_columns(spark, table):
    with pytest.raises(ValueError, match="plays"):
        table.replace(make_df(spark, SCHEMA, ROWS).drop("plays"))
    assert table.read().count() == len(ROWS)


@pytest.mark.parametrize("name", ["notes.txt", ".git"])
def test_replace_rejects_path_with_unrelated_files(spark, table, name):
    unrelated_file = Path(table.path, name)
    unrelated_file.touch()
    for target in (table, StoredTable(spark, str(unrelated_file), SCHEMA)):
        with pytest.raises(ValueError, match="other files"):
            target.replace(make_df(spark, SCHEMA, ROWS))
    assert unrelated_file.exists()


def test_rejects_string_partition_column(spark, tmp_path):
    with pytest.raises(TypeError):
        StoredTable(spark, str(tmp_path), SCHEMA, ("title",))


def test_truncated_json_record_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "record.json").write_text('{"id": "Ma')
    assert files.read_json_record(spark, str(tmp_path / "record.json")) is None


def test_checkpoints_are_written_to_shared_folder(spark):
    def list_checkpoints() -> set[Path]:
        return set(
            Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir()
        )

    shared_folder = files.get_shared_folder(spark).removeprefix("file:")
    checkpoints_before = list_checkpoints()
    checkpointed_df = checkpoint(spark.range(3))
    assert [
        path.is_relative_to(shared_folder)
        for path in list_checkpoints() - checkpoints_before
    ] == [True]
    assert checkpointed_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
