"""The warehouse: a fact table partitioned by year and month, and two summary tables."""

import json
import re
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playledger import schemas
from playledger.concurrency import run_concurrently
from playledger.operators.plays import to_fact_rows
from playledger.operators.summaries import album_summary, build_hourly_summary
from playledger.operators.totals import count_rows
from playledger.sources.exports import CSV_TABLE_OPTIONS, Dialect
from playledger.sources.files import qualify_path, unique_folder_path
from playledger.sources.stored import StoredTable

FACT = "fact_streams_detail"
TIME_COUNTS = "dim_time_counts"
ALBUM_SUMMARY = "dim_albums"
STAGING = "tmp_staging"

# Each table's schema and partition columns.
_TABLE_LAYOUTS = {
    FACT: (schemas.FACT, ("year", "month")),
    TIME_COUNTS: (schemas.TIME_COUNTS, ("end_year",)),
    ALBUM_SUMMARY: (schemas.STORED_ALBUM_SUMMARY, ("release_year",)),
}

# Catalog comment that identifies namespaces created by Warehouse.
_NAMESPACE_COMMENT = "playledger warehouse"


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables under ``root``, also registered in the catalog if ``namespace`` is set.

    ``with_listeners`` keeps ``listener_id`` in the fact table, for plays that include one.
    """

    spark: SparkSession
    root: str
    namespace: str | None = None
    with_listeners: bool = False

    def __post_init__(self) -> None:
        if self.namespace is not None and not re.fullmatch(
            r"\w+", self.namespace, re.ASCII
        ):
            raise ValueError(f"not a valid namespace: {self.namespace!r}")

    @classmethod
    def fresh(cls, spark: SparkSession, named: bool = False) -> Self:
        """Create an empty warehouse in the shared directory, with its own namespace if ``named``."""
        root = unique_folder_path(spark, "warehouse")
        return cls(
            spark, root, root.rpartition("/")[2].replace("-", "_") if named else None
        )

    @classmethod
    def named(cls, spark: SparkSession, namespace: str) -> Self:
        """Look up the warehouse registered in the catalog under ``namespace``."""
        fact_table = f"{namespace}.{FACT}"
        metadata_df = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:facts) AS JSON", {"facts": fact_table}
        )
        root = json.loads(metadata_df.first()[0])["location"].removesuffix(f"/{FACT}")
        return cls(
            spark, root, namespace, "listener_id" in spark.table(fact_table).columns
        )

    def table(self, name: str) -> StoredTable:
        """Return the :class:`StoredTable` for one of the three warehouse tables."""
        schema, partition_by = _TABLE_LAYOUTS[name]
        if name == FACT and self.with_listeners:
            schema = schemas.FACT_WITH_LISTENERS
        return StoredTable(self.spark, f"{self.root}/{name}", schema, partition_by)

    def read(self, name: str) -> DataFrame:
        """Read a table, through the catalog if a namespace is set."""
        columns = self._shown_schema(name).names
        if self.namespace is None:
            return self.table(name).read().select(columns)
        return self.spark.table(f"{self.namespace}.{name}").select(columns)

    def write(self, name: str, rows: DataFrame) -> None:
        """Overwrite an entire table, leaving no stale partitions from earlier loads."""
        self.table(name).replace(rows)
        self.register(name)

    def build(self, cleaned_df: DataFrame) -> None:
        """Rebuild all tables from cleaned plays. This operation is idempotent."""
        self.reset_namespace()
        self.load_facts(cleaned_df)
        self.summarise()

    def build_from_text(self, staging_dir: str, dialect: Dialect) -> None:
        """Register cleaned text files as an external staging table and rebuild from it."""
        if self.namespace is None:
            raise ValueError("a staging table needs a namespace")
        self.reset_namespace()
        staging_df = self.spark.catalog.createTable(
            f"{self.namespace}.{STAGING}",
            qualify_path(self.spark, staging_dir),
            "csv",
            schemas.CLEANED,
            **CSV_TABLE_OPTIONS[dialect],
        )
        self.load_facts(staging_df)
        self.summarise()

    def load_facts(self, cleaned_df: DataFrame) -> None:
        """Overwrite the fact table. Plays with a null month go to a separate partition."""
        self.write(FACT, to_fact_rows(cleaned_df))

    def summarise(self) -> None:
        """Build both summaries from the stored fact table."""
        run_concurrently(self.spark, [self.summarise_hours, self.summarise_albums])

    def summarise_hours(self) -> None:
        """Build the hourly summary from the stored fact table."""
        self.write(TIME_COUNTS, build_hourly_summary(self.read(FACT)))

    def summarise_albums(self) -> None:
        """Build the album summary from the stored fact table."""
        self.write(ALBUM_SUMMARY, album_summary(self.read(FACT)))

    def summary_row_counts(self) -> DataFrame:
        """Return the row count of each summary table."""
        summaries = {name: self.read(name) for name in (ALBUM_SUMMARY, TIME_COUNTS)}
        return count_rows(summaries).toDF("table_verification", "total_records")

    def attach(self) -> None:
        """Register the existing tables under ``root`` in the namespace, e.g. after a restart."""
        self.reset_namespace()
        for name in _TABLE_LAYOUTS:
            if self.table(name).exists():
                self.register(name)

    def reset_namespace(self) -> None:
        """Drop and recreate the namespace. This removes catalog entries, never data.

        Dropping a namespace deletes its directory and managed tables, so this raises
        ``ValueError`` if the namespace was created elsewhere or contains a managed table.
        """
        if self.namespace is None:
            return
        catalog = self.spark.catalog
        if catalog.databaseExists(self.namespace):
            created_externally = (
                catalog.getDatabase(self.namespace).description != _NAMESPACE_COMMENT
            )
            table_types = {
                table.tableType for table in catalog.listTables(self.namespace)
            }
            if created_externally or "MANAGED" in table_types:
                raise ValueError(f"namespace {self.namespace} may hold data of others")
        self.spark.sql(f"DROP NAMESPACE IF EXISTS {self.namespace} CASCADE")
        location = qualify_path(self.spark, unique_folder_path(self.spark, "namespace"))
        self.spark.sql(
            f"CREATE NAMESPACE {self.namespace} COMMENT :comment LOCATION :folder",
            {"comment": _NAMESPACE_COMMENT, "folder": location},
        )

    def register(self, name: str) -> None:
        """Register an external table in the catalog and sync its metadata with its files."""
        if self.namespace is None:
            return
        table = self.table(name)
        qualified_name = f"{self.namespace}.{name}"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({self._shown_schema(name).toDDL()}) "
            f"USING parquet {partition_clause} LOCATION :folder",
            # The catalog would resolve a relative path against the namespace's directory.
            {"folder": qualify_path(self.spark, table.path)},
        )
        if table.partition_by:
            self.spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(qualified_name)

    def _shown_schema(self, name: str) -> StructType:
        """Return a table's public schema, excluding sums stored only for incremental loads."""
        return (
            schemas.ALBUM_SUMMARY if name == ALBUM_SUMMARY else self.table(name).schema
        )
