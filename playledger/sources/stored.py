"""A Parquet table that supports full overwrites and idempotent partition-level changes.

Dynamic partition overwrite is not atomic, and a change that reads the partitions it overwrites is
not safe to retry. New rows are therefore staged first and the change is logged as pending. The
partitions to overwrite are then truncated and the staged files are moved into place. After a crash,
the pending change is rolled forward; a change whose ID is already logged as applied is skipped.
Assumes a single writer at a time.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    spark_partition_id,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructType

from playledger.concurrency import run_concurrently
from playledger.schemas import DATE, INT, LONG
from playledger.session import unsorted_writes
from playledger.sources import files

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark splits partitions by compressed size, which hides skew from duplicates, so salt them too.
_WRITE_SALTS = 4

# A task with many rows covers few partitions, so it uses concurrent writers instead of sorting.
_OPEN_PARTITIONS = 8


class TableChange(NamedTuple):
    """Partitions to truncate and rows to append afterwards. The rows may target any partition.

    ``is_arranged`` means the rows already match the table schema and are distributed across tasks
    for writing. ``kept_apart`` lists extra columns whose values are never mixed within a file.
    """

    partitions: Collection[str]
    rows: DataFrame
    is_arranged: bool = False
    kept_apart: tuple[str, ...] = ()


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with an explicit schema, partitioned by integer or date columns."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        # Partition values are used unescaped in directory names, which would be unsafe for strings.
        if any(
            self.schema[name].dataType not in (INT, LONG, DATE)
            for name in self.partition_by
        ):
            raise TypeError("partition columns must be integers or dates")

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def create_if_missing(self) -> None:
        """Create the table directory if needed, so that a new table can be read as empty."""
        files.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the full table, with columns in schema order."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, dropping all old partitions and the change log."""
        files.require_only_output(self.spark, self.path, *self.partition_by)
        self._write(self.balanced(rows), self.path, "static")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, which must not read from this table."""
        self._write(self.balanced(rows), self.path, "dynamic")

    def balanced(self, rows: DataFrame, split_cols: tuple[str, ...] = ()) -> DataFrame:
        """Rebalance rows for even file sizes, splitting large partitions and merging small ones."""
        if missing := set(self.schema.names) - set(rows.columns):
            raise ValueError(f"rows for {self.path} lack the columns {sorted(missing)}")
        rows = rows.to(
            StructType([*self.schema, *(rows.schema[name] for name in split_cols)])
        )
        if not self.partition_by:
            return rows
        salted = rows.withColumn("_salt", spark_partition_id() % _WRITE_SALTS)
        return salted.hint("rebalance", *self.partition_by, *split_cols, "_salt").drop(
            "_salt"
        )

    def partition_name(self, struct_col: Column | None = None) -> Column:
        """Return the partition name of a row, or of ``struct_col``, e.g. ``year=2025/month=4``."""
        parts = []
        for name in self.partition_by:
            value = (col(name) if struct_col is None else struct_col[name]).cast(
                "string"
            )
            parts.append(concat(lit(f"{name}="), coalesce(value, lit(_NULL_PARTITION))))
        return concat_ws("/", *parts)

    def partitions_hit(self, struct_col: Column | None = None) -> Column:
        """Aggregate the distinct partition names of rows, or of non-null ``struct_col`` values."""
        values = struct(*self.partition_by)
        if struct_col is not None:
            fields = (struct_col[name].alias(name) for name in self.partition_by)
            values = when(struct_col.isNotNull(), struct(*fields))
        return transform(collect_set(values), lambda key: self.partition_name(key))

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions. Partition pruning skips all other files."""
        return self.read().filter(self.partition_name().isin(list(partitions)))

    def file_totals(self) -> DataFrame:
        """Return the data file count (``files``) and total size (``bytes``) per ``partition``."""
        listing = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        depth = len(self.partition_by)
        partition = substring_index(
            substring_index("path", "/", -depth - 1), "/", depth
        )
        return listing.groupBy(partition.alias("partition")).agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def change_once(
        self, change_id: str, build_change: Callable[[], TableChange]
    ) -> list[str]:
        """Apply the change returned by ``build_change``, unless ``change_id`` was already applied.

        Returns the partitions overwritten by the change, whether in this call or an earlier one. A
        table that does not exist yet is treated as empty.
        """
        if not self.partition_by:
            raise ValueError("only a partitioned table can be changed in place")
        self.finish_pending_change()
        record = files.read_json_record(self.spark, self._applied_path(change_id))
        if record is None:
            with files.staging_folder(self.spark, self._log) as staging_dir:
                partitions, rows, skip_rebalance, split_cols = build_change()
                rows = rows if skip_rebalance else self.balanced(rows, split_cols)
                self._write(rows, staging_dir, "static", split_cols)
                staging_name = PurePosixPath(staging_dir).name
                record = {
                    "id": change_id,
                    "partitions": sorted(partitions),
                    "staged": staging_name,
                }
                files.write_json_record(self.spark, self._pending_path, record)
                self._publish(record)
        return record["partitions"]

    def change(self, change: TableChange) -> list[str]:
        """Apply a change under a random ID. The change must be safe to recompute and reapply."""
        return self.change_once(uuid.uuid4().hex, lambda: change)

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change with this ID has been committed."""
        return (
            files.read_json_record(self.spark, self._applied_path(change_id))
            is not None
        )

    def finish_pending_change(self) -> str | None:
        """Roll the latest change forward if it was interrupted; return the latest ID, if any."""
        pending = files.read_json_record(self.spark, self._pending_path)
        if pending and not self.has_applied(pending["id"]):
            self._publish(pending)
        return pending and pending["id"]

    def _publish(self, record: dict) -> None:
        staging_dir = f"{self._log}/{record['staged']}"
        # Truncate only once: doing so on a retry would delete files already moved into place.
        if not files.exists(self.spark, marker_path := f"{staging_dir}/_emptied"):
            self._empty(record["partitions"])
            files.write_bytes(self.spark, marker_path, b"")
        depth = len(self.partition_by)
        for file in files.list_data_files(self.spark, staging_dir):
            partition = "/".join(file.parts[:depth])
            file_name = "-".join(file.parts[depth:])
            files.move(
                self.spark,
                f"{staging_dir}/{file}",
                f"{self.path}/{partition}/{file_name}",
            )
        files.write_json_record(self.spark, self._applied_path(record["id"]), record)

    def _empty(self, partitions: list[str]) -> None:
        """Truncate partitions with an empty partitioned overwrite, which creates no data files."""
        empty_df = self.spark.range(0).withColumn("part", lit(0))

        def truncate(partition_dir: str) -> None:
            if files.exists(self.spark, partition_dir):
                empty_df.write.option("partitionOverwriteMode", "static").parquet(
                    partition_dir, mode="overwrite", partitionBy="part"
                )

        run_concurrently(
            self.spark, [partial(truncate, f"{self.path}/{p}") for p in partitions]
        )

    def _write(
        self,
        rows: DataFrame,
        path: str,
        overwrite_mode: str,
        split_cols: tuple[str, ...] = (),
    ) -> None:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        with unsorted_writes(rows.sparkSession, _OPEN_PARTITIONS):
            writer.partitionBy(*self.partition_by, *split_cols).parquet(path)

    @property
    def _log(self) -> str:
        # Spark readers ignore directories whose names start with an underscore.
        return f"{self.path}/_changes"

    @property
    def _pending_path(self) -> str:
        return f"{self._log}/pending.json"

    def _applied_path(self, change_id: str) -> str:
        return f"{self._log}/applied-{quote(change_id, safe='')}.json"


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` as an unpartitioned table, then read it back."""
    table = StoredTable(rows.sparkSession, folder, rows.schema.toNullable())
    table.replace(rows)
    return table.read()
