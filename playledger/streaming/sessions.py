"""Incremental sessionization of plays that may arrive out of order.

Spark's session windows need a watermark to close, but an arbitrarily late play can still merge two
old sessions. The sessions table therefore serves as the state: each batch reads the sessions close
in time to its plays, merges the plays into them, and replaces them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, when, window, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from playledger.functions import rules
from playledger.operators.joins import LookupTable
from playledger.operators.lineage import checkpoint_measuring
from playledger.operators.plays import build_timed_plays
from playledger.operators.upserts import checkpoint_and_list_partitions
from playledger.schemas import INT, LONG, TIME
from playledger.sources.stored import TableChange, StoredTable
from playledger.streaming.job import RULE_COLUMNS, PeriodicTableJob, batch_change_id


@dataclass(frozen=True)
class LiveSessions(PeriodicTableJob):
    """Maintains all sessions, including open ones, partitioned by the period of their last play.

    Each period is split into ``listener_buckets`` buckets, a number that must not change for a
    given ``root``. A late play then rewrites one bucket in one period, or in two periods if it
    merges sessions across their boundary.

    A listener has at most 48 sessions or partial sessions per day, regardless of play volume, so
    the rows per listener in every join and window here are bounded by the date range.
    """

    listener_buckets: int = 16

    input_columns = (*RULE_COLUMNS, "listener_id")

    @property
    def table(self) -> StoredTable:
        return self.periodic_table(
            "sessions",
            "bucket",
            listener_id=LONG,
            first_end=TIME,
            last_end=TIME,
            play_count=LONG,
            total_played_ms=LONG,
            bucket=INT,
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        plays = build_timed_plays(stream_df).select(
            "listener_id", "ended_at", "played_ms"
        )
        return plays.writeStream.foreachBatch(self._add)

    def _add(self, plays: DataFrame, batch_id: int) -> None:
        self.table.change_once(
            batch_change_id(batch_id), lambda: self._merged_with(plays)
        )

    def _merged_with(self, plays: DataFrame) -> TableChange:
        bucket = pmod(xxhash64("listener_id"), lit(self.listener_buckets)).cast("int")
        partition_cols = {"period": self.period_of("last_end"), "bucket": bucket}
        lookback_period = self.period_of(col("first_end") - rules.session_gap())
        partial_sessions, batch_metrics = checkpoint_measuring(
            _build_partial_sessions(plays).withColumns(partition_cols),
            partitions=self.table.partitions_hit(),
            earliest_period=F.min(lookback_period).cast("string"),
            buckets=collect_set("bucket"),
        )
        is_recent = col("period") >= lit(batch_metrics["earliest_period"])
        recent = self.table.read().filter(
            is_recent & col("bucket").isin(batch_metrics["buckets"])
        )
        candidates, candidate_partitions = checkpoint_and_list_partitions(
            self.table, _filter_merge_candidates(recent, partial_sessions)
        )

        affected_partitions = candidate_partitions.union(batch_metrics["partitions"])
        existing = self.table.read_partitions(affected_partitions)
        unaffected = existing.join(candidates, ["listener_id", "first_end"], "anti")
        merged = _merge_partial_sessions(
            candidates.unionByName(partial_sessions)
        ).withColumns(partition_cols)
        return TableChange(affected_partitions, unaffected.unionByName(merged))


def _build_partial_sessions(plays: DataFrame) -> DataFrame:
    """Aggregate plays per listener and 30-minute tumbling window, which can't span two sessions."""
    ended_at = col("ended_at")
    return _aggregate_by_part(
        plays.select(
            "listener_id",
            window(ended_at, f"{rules.SESSION_GAP_MINUTES} minutes")["start"].alias(
                "part"
            ),
            ended_at.alias("first_end"),
            ended_at.alias("last_end"),
            lit(1).alias("play_count"),
            col("played_ms").alias("total_played_ms"),
        )
    )


def _filter_merge_candidates(
    sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return sessions within the session gap of the time range of their listener's new plays."""
    time_ranges = LookupTable.of(
        partial_sessions.groupBy("listener_id").agg(
            (F.min("first_end") - rules.session_gap()).alias("reach_from"),
            (F.max("last_end") + rules.session_gap()).alias("reach_to"),
        )
    )
    return (
        sessions.join(time_ranges.join_side, "listener_id")
        .filter(col("last_end") >= col("reach_from"))
        .filter(col("first_end") <= col("reach_to"))
        .select(sessions.columns)
    )


def _merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each listener's partial sessions that overlap or are at most the session gap apart."""
    listener_window = Window.partitionBy("listener_id").orderBy("first_end")
    prev_max_end = F.max("last_end").over(
        listener_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("first_end") <= prev_max_end + rules.session_gap()
    flagged = partial_sessions.withColumn(
        "opens", when(is_same_session, 0).otherwise(1)
    )
    return _aggregate_by_part(
        flagged.withColumn("part", F.sum("opens").over(listener_window))
    )


def _aggregate_by_part(partial_sessions: DataFrame) -> DataFrame:
    """Aggregate partial sessions into one row per listener and ``part``."""
    return (
        partial_sessions.groupBy("listener_id", "part")
        .agg(
            F.min("first_end").alias("first_end"),
            F.max("last_end").alias("last_end"),
            F.sum("play_count").alias("play_count"),
            F.sum("total_played_ms").alias("total_played_ms"),
        )
        .drop("part")
    )
