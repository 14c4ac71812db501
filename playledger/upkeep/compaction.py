"""Compaction of the small files that appends leave in a table's partitions."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    lit,
    map_from_arrays,
    pmod,
)

from playledger.sources.stored import TableChange, StoredTable

TARGET_FILE_BYTES = 128 << 20


def find_fragmented_partitions(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES, spare_files: int = 0
) -> dict[str, int]:
    """Return the target file count of each partition that exceeds it by over ``spare_files``."""
    table.finish_pending_change()
    file_stats = table.file_totals().withColumn(
        "needed", ceil(col("bytes") / target_bytes)
    )
    fragmented = file_stats.filter(col("files") > col("needed") + spare_files)
    return dict(fragmented.select("partition", "needed").collect())


def compact(table: StoredTable, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Rewrite each fragmented partition as evenly sized files of about ``target_bytes``.

    Returns the names of the rewritten partitions. Row contents and other partitions' files are
    unchanged. If compaction is interrupted, run it again.
    """
    target_file_counts = find_fragmented_partitions(table, target_bytes)
    if not target_file_counts:
        return []

    def lookup_by_partition(values: list[int]) -> Column:
        return map_from_arrays(lit(list(target_file_counts)), lit(values))[
            table.partition_name()
        ]

    # Use one task per output file. Assigning rows by their position in the source files spreads
    # out even exact duplicates, and is deterministic across task retries.
    *task_offsets, num_tasks = accumulate(target_file_counts.values(), initial=0)
    row_position = col("_metadata.row_index") + F.hash("_metadata.file_name")
    task_id = lookup_by_partition(task_offsets) + pmod(
        row_position, lookup_by_partition(list(target_file_counts.values()))
    )
    df = table.read_partitions(target_file_counts).withColumn(
        "_task", task_id.cast("int")
    )
    repartitioned = df.repartitionById(num_tasks, "_task").select(table.schema.names)
    return table.change(
        TableChange(target_file_counts, repartitioned, is_arranged=True)
    )


def build_compaction_report(
    fact_table: StoredTable, files_before: DataFrame
) -> DataFrame:
    """Return monthly play totals with file counts before and after compaction.

    ``files_before`` is a snapshot of ``file_totals`` taken before compaction.
    """
    by_month = fact_table.read().groupBy(
        "year", "month", fact_table.partition_name().alias("partition")
    )
    report = by_month.agg(
        count("*").alias("fact_rows"),
        F.sum("played_ms").alias("total_played_ms"),
        count_distinct("track_name").alias("title_count"),
    )
    for name, file_stats in (
        ("files_before", files_before),
        ("files_after", fact_table.file_totals()),
    ):
        report = report.join(
            file_stats.select("partition", col("files").alias(name)), "partition"
        )
    return report.drop("partition")
