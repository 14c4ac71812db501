"""Play sequence analysis: sessionization, repeat runs and track-to-track transitions.

These functions take raw plays. They use :class:`~playledger.operators.sequences.Sequences`,
which handles skew by splitting a high-volume listener's history across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from playledger.functions import ratios, rules
from playledger.functions.columns import all_of
from playledger.operators.lineage import checkpoint
from playledger.operators.plays import TRACK_KEY, build_timed_plays, filter_not_null
from playledger.operators.ranking import top_per_group
from playledger.operators.sequences import Sequences
from playledger.operators.skew import HotKeys

# Rows that tie on all three columns are duplicates.
PLAY_ORDER = ("ended_at", "play_id", "received_at")

NEXT_TRACK = ("next_artist", "next_track")


def listening_sessions(plays: DataFrame) -> DataFrame:
    """Sessionize each listener's plays; a gap of more than 30 minutes starts a new session."""

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        title_count = count_distinct("track_name").alias("title_count")
        return df.groupBy("listener_id", "session").agg(
            *_segment_aggregates(), title_count
        )

    return (
        _listener_sequences(plays, ["ended_at"], ["track_name", "played_ms"])
        .with_previous("ended_at")
        .with_stretch_number("session", _is_within_session_gap())
        .apply(aggregate_sessions)
        .drop("session")
    )


def repeat_runs(plays: DataFrame, min_plays: int = 3) -> DataFrame:
    """Detect background listening: runs of consecutive plays of one title by a listener."""

    def find_long_runs(df: DataFrame) -> DataFrame:
        return (
            filter_not_null(df, "track_name")
            .groupBy("listener_id", "stretch", "track_name")
            .agg(*_segment_aggregates())
            .filter(col("play_count") >= min_plays)
        )

    agg_cols = ("first_end", "last_end", "play_count", "total_played_ms")
    return (
        _listener_sequences(plays, PLAY_ORDER, ["track_name", "played_ms"])
        .with_previous("track_name")
        .with_stretch_number("stretch", _matches_previous("track_name"))
        .derive(find_long_runs, order=["stretch"])
        .with_position("run_no")
        .rows.select("listener_id", "run_no", "track_name", *agg_cols)
    )


def transition_counts(plays: DataFrame) -> DataFrame:
    """Count within-session transitions from each track to each different track."""
    return (
        _listener_sequences(plays, PLAY_ORDER, TRACK_KEY, known=TRACK_KEY)
        .with_previous("ended_at", *TRACK_KEY)
        .rows.filter(_is_within_session_gap() & ~_matches_previous(*TRACK_KEY))
        .select("previous.artist_name", "previous.track_name", *TRACK_KEY)
        .toDF(*TRACK_KEY, *NEXT_TRACK)
        .groupBy(*TRACK_KEY, *NEXT_TRACK)
        .agg(count("*").alias("transition_count"))
    )


def next_track_transitions(plays: DataFrame, limit: int = 5) -> DataFrame:
    """Return each track's most frequent next tracks and their share of its outgoing transitions."""
    counts = checkpoint(transition_counts(plays))
    outgoing_totals = counts.groupBy(*TRACK_KEY).agg(
        F.sum("transition_count").alias("leaving")
    )
    order_by = [desc("transition_count"), *NEXT_TRACK]
    return (
        top_per_group(counts, TRACK_KEY, order_by, limit, "next_rank")
        .join(outgoing_totals, list(TRACK_KEY))
        .select(
            *TRACK_KEY,
            "next_rank",
            *NEXT_TRACK,
            "transition_count",
            ratios.percent("transition_count", "leaving").alias("transition_pct"),
        )
    )


def _listener_sequences(
    plays: DataFrame,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    known: Sequence[str] = (),
) -> Sequences:
    """Build each listener's ordered timed plays, dropping rows with a null ``known`` column.

    Hot keys are detected on the raw plays, which scans a single column and requires no parsing.
    """
    hot_keys = HotKeys.find(plays, ["listener_id"])
    timed_plays = filter_not_null(build_timed_plays(plays), *known).select(
        "listener_id", *order_by, *value_cols
    )
    return Sequences.split_by(hot_keys, timed_plays, order_by)


def _is_within_session_gap() -> Column:
    return col("ended_at") <= col("previous.ended_at") + rules.session_gap()


def _matches_previous(*columns: str) -> Column:
    return all_of(col(name) == col("previous")[name] for name in columns)


def _segment_aggregates() -> list[Column]:
    return [
        F.min("ended_at").alias("first_end"),
        F.max("ended_at").alias("last_end"),
        count("*").alias("play_count"),
        F.sum("played_ms").alias("total_played_ms"),
    ]
