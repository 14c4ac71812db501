"""Appends and upserts that rewrite only the affected partitions of a stored table.

Each change has an ID and is applied at most once, so a failed job or micro-batch can be rerun.
Key comparisons are null-safe. All write functions return the names of the rewritten partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.lineage import checkpoint_measuring
from playledger.sources.stored import TableChange, StoredTable


def append_rows(table: StoredTable, change_id: str, rows: DataFrame) -> list[str]:
    """Append rows to their target partitions."""
    return _merge_into_table(
        table, change_id, rows.select(*table.schema.names), DataFrame.unionByName
    )


def replace_rows(
    table: StoredTable, change_id: str, rows: DataFrame, key: Sequence[str]
) -> list[str]:
    """Upsert rows, replacing existing rows with the same key. A key must not change partition."""

    def merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        join_condition = [
            existing_df[column].eqNullSafe(incoming_df[column]) for column in key
        ]
        return existing_df.join(incoming_df, join_condition, "anti").unionByName(
            incoming_df
        )

    return _merge_into_table(table, change_id, rows, merge)


def upsert_totals(
    table: StoredTable,
    change_id: str,
    increments_df: DataFrame,
    key: Sequence[str],
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[str]:
    """Add the non-key columns of ``increments_df`` to the stored totals, inserting new keys.

    ``key`` must include the partition columns. ``finalize`` may derive additional columns from the
    updated totals or drop rows.
    """
    measure_cols = [column for column in increments_df.columns if column not in key]

    def merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        combined_df = existing_df.select(*incoming_df.columns).union(incoming_df)
        return finalize(
            combined_df.groupBy(*key).agg(
                *(F.sum(column).alias(column) for column in measure_cols)
            )
        )

    return _merge_into_table(table, change_id, increments_df, merge)


def checkpoint_and_list_partitions(
    table: StoredTable, rows: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Checkpoint ``rows`` and return them with their target partitions in ``table``."""
    rows, metrics = checkpoint_measuring(rows, partitions=table.partitions_hit())
    return rows, set(metrics["partitions"])


def _merge_into_table(
    table: StoredTable,
    change_id: str,
    rows: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[str]:
    # Runs even if the change was already applied: a replayed micro-batch updates its state only
    # if it is read.
    incoming_df, partitions = checkpoint_and_list_partitions(table, rows)
    return table.change_once(
        change_id,
        lambda: TableChange(
            partitions, merge(table.read_partitions(partitions), incoming_df)
        ),
    )
