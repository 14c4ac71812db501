"""Compaction must not buffer a whole file: rows take many times their on-disk size in memory."""

from playledger.schemas import INT, LONG, build_schema
from playledger.sources.stored import TableChange, StoredTable
from playledger.upkeep.compaction import compact
from tests.building import list_data_files, make_df
from tests.comparing import collect_rows


def test_compaction_writes_files_without_sort(spark, tmp_path, write_plans):
    table = StoredTable(
        spark, str(tmp_path), build_schema(id=LONG, month=INT), ("month",)
    )
    for row_id in range(2):
        table.change(TableChange([], make_df(spark, table.schema, [(row_id, 4)])))
    write_plans.clear()
    compact(table)

    (plan,) = (plan for path, plan in write_plans.items() if "/staging-" in path)
    assert "WriteFiles" in plan and "Sort" not in plan
    assert len(list_data_files(tmp_path)) == 1
    assert sorted(collect_rows(table.read())) == [(0, 4), (1, 4)]
