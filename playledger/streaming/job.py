"""Base classes for streaming jobs: storage layout, configuration and query startup."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from threading import Lock
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import to_date, trunc
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DataType

from playledger import schemas
from playledger.session import overridden
from playledger.sources.stored import StoredTable

PERIODS = ("day", "week", "month", "quarter", "year")

# The columns that determine whether a row is a fact play.
RULE_COLUMNS = ("end_time", "end_year", "played_ms")

# State that grows with the number of plays is stored in RocksDB to keep it off the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so jobs must not start concurrently.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that stream files from an inbox directory and its subdirectories.

    The checkpoint and the output are both stored under ``root`` and are only valid together.
    """

    spark: SparkSession
    root: str

    input_format: ClassVar[str] = "parquet"
    input_columns: ClassVar[tuple[str, ...]] = tuple(schemas.PLAY.names)
    """The columns required in the input files."""
    state_grows: ClassVar[bool] = False
    """If true, use the RocksDB state store unless the session configures another provider."""

    @property
    @abstractmethod
    def table(self) -> StoredTable:
        """The output table that the job maintains."""

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that processes the input rows."""

    def source(self, inbox: str, **options: str) -> DataFrame:
        """Return the input stream. Reads Parquet files of raw plays by default."""
        return (
            self.spark.readStream.schema(schemas.PLAY).options(**options).parquet(inbox)
        )

    def settings(self) -> dict[str, str]:
        """Return the session config overrides for this job."""
        defaults = _ROCKSDB_STATE_SETTINGS if self.state_grows else {}
        return {
            name: self.spark.conf.get(name, value) for name, value in defaults.items()
        }

    def read(self) -> DataFrame:
        """Read the job's current result from storage."""
        return self.table.read()

    def start(
        self, inbox: str, every: str | None = None, files_per_batch: int = 10_000
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        If ``every`` is a trigger interval such as ``"1 minute"``, the job keeps polling the inbox.
        Otherwise it processes the available files and stops.
        """
        self.table.create_if_missing()
        stream_df = self.source(
            inbox,
            maxFilesPerTrigger=str(files_per_batch),
            recursiveFileLookup="true",
            # By default, Spark ignores files modified over a week before the newest file.
            maxFileAge="36500d",
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        with _START_LOCK, overridden(self.spark, self.settings()):
            return writer.trigger(**trigger).start()

    def catch_up(self, inbox: str, files_per_batch: int = 10_000) -> None:
        """Process the files that have arrived since the last run, blocking until done."""
        self.start(inbox, files_per_batch=files_per_batch).awaitTermination()


@dataclass(frozen=True)
class PeriodicTableJob(StreamJob):
    """A job whose table is partitioned by time, so a batch rewrites only the affected periods.

    ``period`` is one of ``PERIODS`` and must not change for a given ``root``. Choose one close to
    the time range that a single batch covers.
    """

    period: str = "day"

    def __post_init__(self) -> None:
        if self.period not in PERIODS:
            raise ValueError(f"period must be one of {', '.join(PERIODS)}")

    def read(self) -> DataFrame:
        """Read the table without its partition columns."""
        return self.table.read().drop(*self.table.partition_by)

    def period_of(self, time_col: Column | str) -> Column:
        """Truncate a date or timestamp to the first day of its period."""
        day = to_date(time_col)
        return day if self.period == "day" else trunc(day, self.period)

    def periodic_table(
        self, name: str, *subpartition_cols: str, **columns: DataType
    ) -> StoredTable:
        """Define a table under ``root`` with ``columns`` plus a ``period`` partition column."""
        schema = schemas.build_schema(**columns, period=schemas.DATE)
        return StoredTable(
            self.spark, f"{self.root}/{name}", schema, ("period", *subpartition_cols)
        )


def batch_change_id(batch_id: int) -> str:
    """Return the idempotency key that marks a micro-batch as applied to a stored table."""
    return f"batch-{batch_id}"
