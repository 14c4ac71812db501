"""Streaming ingestion jobs: load exports, deduplicate plays and monitor late-arriving data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    make_dt_interval,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from playledger import schemas
from playledger.functions import dates, rules
from playledger.functions.columns import evaluate_once
from playledger.operators import upserts
from playledger.operators.plays import build_fact_plays
from playledger.plans.warehouse import FACT, Warehouse
from playledger.schemas import DATE, LONG, build_schema
from playledger.sources.exports import stream_exports
from playledger.sources.stored import TableChange, StoredTable
from playledger.streaming.job import PeriodicTableJob, StreamJob, batch_change_id

# Records that match on these columns are duplicates of the same play.
PLAY_DEDUP_KEY = (
    "play_id",
    "listener_id",
    "end_time",
    "artist_name",
    "track_name",
    "played_ms",
)

ARRIVAL_CLASSES = ("removed", "untimed", "late", "on_time")


class ExportsToFact(StreamJob):
    """Clean incoming raw CSV files and append their plays to a partitioned fact table.

    Writes are append-only: each batch adds new files. A warehouse at ``root`` can summarise and
    audit the table, and its files can be compacted while the job is stopped.
    """

    input_format = "text"
    input_columns = ("line_text",)

    @property
    def table(self) -> StoredTable:
        return Warehouse(self.spark, self.root).table(FACT)

    def source(self, input_dir: str, **options: str) -> DataFrame:
        return stream_exports(self.spark, input_dir, **options)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return build_fact_plays(stream_df).writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        """Return the play count, total milliseconds played and mean pseudo-BPM per month."""
        return (
            self.table.read()
            .groupBy("year", "month")
            .agg(
                count("*").alias("fact_rows"),
                F.sum("played_ms").alias("total_played_ms"),
                avg("bpm").alias("avg_bpm"),
            )
        )

    def _append(self, facts: DataFrame, batch_id: int) -> None:
        self.table.change_once(
            batch_change_id(batch_id), lambda: TableChange([], facts)
        )


class PlayDeduplicator(StreamJob):
    """Deduplicate plays, regardless of how often or how late they are redelivered.

    State is kept in an aggregation rather than ``dropDuplicates``, because only an aggregation
    combines duplicates before the shuffle; a heavily duplicated play would otherwise be a hot key
    handled by one task. Plays are partitioned by the batch in which they first appeared.
    """

    input_columns = (*PLAY_DEDUP_KEY, "end_year")
    state_grows = True

    @property
    def table(self) -> StoredTable:
        schema = build_schema(
            *(schemas.PLAY[name] for name in PLAY_DEDUP_KEY), batch_id=LONG
        )
        return StoredTable(self.spark, f"{self.root}/plays", schema, ("batch_id",))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # In a stream, current_timestamp() is the batch timestamp and is stable across replays.
        flagged_df = (
            build_fact_plays(stream_df)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*PLAY_DEDUP_KEY)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_first"))
        )
        return (
            flagged_df.filter("is_first")
            .writeStream.outputMode("update")
            .foreachBatch(self._add)
        )

    def read(self) -> DataFrame:
        """Return all deduplicated plays processed so far."""
        return self.table.read().drop("batch_id")

    def _add(self, plays: DataFrame, batch_id: int) -> None:
        self.table.replace_partitions(plays.withColumn("batch_id", lit(batch_id)))


@dataclass(frozen=True)
class IngestionMonitor(PeriodicTableJob):
    """Count removed, untimed, late and on-time rows per arrival day, and store the late rows."""

    late_after_hours: int = 24

    @property
    def table(self) -> StoredTable:
        counts = {f"{name}_rows": LONG for name in ARRIVAL_CLASSES}
        return self.periodic_table(
            "daily_counts", received_day=DATE, row_count=LONG, **counts
        )

    @property
    def late_plays(self) -> StoredTable:
        """The table of raw late-arriving rows, partitioned by batch ID."""
        schema = build_schema(*schemas.PLAY, batch_id=LONG)
        return StoredTable(self.spark, f"{self.root}/late_plays", schema, ("batch_id",))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Keep the payload only for late rows, so that each batch is small enough to cache.
        classified = stream_df.withColumn(
            "arrival", evaluate_once(self._arrival_class())
        ).select(
            to_date("received_at").alias("received_day"),
            "arrival",
            when(col("arrival") == "late", struct(*schemas.PLAY.names)).alias(
                "late_play"
            ),
        )
        return classified.writeStream.foreachBatch(self._add)

    def _arrival_class(self) -> Column:
        deadline = dates.parsed_end_time() + make_dt_interval(
            hours=lit(self.late_after_hours)
        )
        return (
            when(rules.cleaning_status() != "kept", "removed")
            .when(col("received_at") <= deadline, "on_time")
            .when(deadline.isNull(), "untimed")
            .otherwise("late")
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        late_df = batch_df.filter(col("arrival") == "late").select("late_play.*")
        count_aggs = (
            count_if(col("arrival") == c).alias(f"{c}_rows") for c in ARRIVAL_CLASSES
        )
        counts = (
            batch_df.groupBy("received_day")
            .agg(count("*").alias("row_count"), *count_aggs)
            .withColumn("period", self.period_of("received_day"))
        )
        batch_df.persist()
        try:
            self.late_plays.replace_partitions(
                late_df.withColumn("batch_id", lit(batch_id))
            )
            upserts.upsert_totals(
                self.table,
                batch_change_id(batch_id),
                counts,
                ["received_day", "period"],
            )
        finally:
            batch_df.unpersist()
