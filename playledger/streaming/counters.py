"""Streaming aggregations: hourly totals, the track chart, trending artists and release weeks.

Hourly and per-title totals are kept in Spark's state store. Daily counts per artist or album grow
without bound, so they use the stored table as their state: each micro-batch adds its increments to
the affected period partitions, and other partitions incur no cost.
"""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from playledger.catalogue.releases import daily_plays_since_release, release_dates
from playledger.functions import ratios, rules
from playledger.operators import upserts
from playledger.operators.lineage import checkpoint
from playledger.operators.plays import (
    ALBUM_KEY,
    build_fact_plays,
    build_timed_plays,
    filter_not_null,
)
from playledger.operators.series import daily_counts
from playledger.operators.skew import get_shuffle_partitions
from playledger.reports.charts import TOP_TRACKS
from playledger.reports.rankings import chart_order
from playledger.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME, build_schema
from playledger.sources.stored import TableChange, StoredTable
from playledger.streaming.job import (
    RULE_COLUMNS,
    PeriodicTableJob,
    StreamJob,
    batch_change_id,
)
from playledger.upkeep.compaction import find_fragmented_partitions

WEEK_DAYS = 7

# A year has under 9,000 hours, so more state stores than this would only add files to commit.
_HOUR_STATE_STORES = 4


class HourlyTotals(PeriodicTableJob):
    """Aggregate plays and listening time per hour. Late plays count in the hour they ended."""

    input_columns = RULE_COLUMNS

    @property
    def table(self) -> StoredTable:
        return self.periodic_table(
            "hourly_totals",
            hour_start=TIME,
            number_of_streams=LONG,
            total_time_played_ms=LONG,
            average_min_played=DOUBLE,
        )

    def settings(self) -> dict[str, str]:
        num_state_stores = min(get_shuffle_partitions(self.spark), _HOUR_STATE_STORES)
        return {"spark.sql.shuffle.partitions": str(num_state_stores)}

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        play_count = count("*")
        total_ms = F.sum("played_ms")
        hourly_totals = (
            build_timed_plays(stream_df)
            .groupBy(window("ended_at", "1 hour"))
            .agg(
                play_count.alias("number_of_streams"),
                total_ms.alias("total_time_played_ms"),
                ratios.minutes(total_ms, play_count).alias("average_min_played"),
            )
            .withColumn("hour_start", col("window.start"))
            .withColumn("period", self.period_of("hour_start"))
            .drop("window")
        )
        return hourly_totals.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        upserts.replace_rows(
            self.table, batch_change_id(batch_id), updates_df, ["hour_start"]
        )


@dataclass(frozen=True)
class LiveChart(StreamJob):
    """Publish the most played titles to date, with completion rates, after every micro-batch.

    Counts for all titles are kept in on-disk state, and each batch emits only the updated ones.
    Counts never decrease, so the new chart is exactly the top N of the previous chart and the
    updated titles. This holds only if ``size`` is never increased for a given ``root``.
    """

    size: int = TOP_TRACKS

    input_columns = (*RULE_COLUMNS, "track_name")
    state_grows = True

    @property
    def table(self) -> StoredTable:
        schema = build_schema(
            chart_rank=INT, track_name=TEXT, freq=LONG, completion_pct=DOUBLE, size=INT
        )
        return StoredTable(self.spark, f"{self.root}/chart", schema, ("size",))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        counts = (
            build_fact_plays(stream_df)
            .groupBy("track_name")
            .agg(
                count("*").alias("freq"),
                rules.mean_completion().alias("completion_pct"),
            )
        )
        return counts.writeStream.outputMode("update").foreachBatch(self._publish)

    def read(self) -> DataFrame:
        """Return the current chart."""
        return self.table.read().filter(col("size") == self.size).drop("size")

    def _publish(self, updates_df: DataFrame, batch_id: int) -> None:
        # Evaluate even if already committed: a replayed micro-batch updates state only when read.
        top_updates = checkpoint(updates_df.orderBy(chart_order()).limit(self.size))
        chart = (
            top_updates.union(self.table.read().select(top_updates.columns))
            .groupBy("track_name")
            .agg(F.max(struct("freq", "completion_pct")).alias("latest"))
            .select("track_name", "latest.*")
            .withColumn("chart_rank", row_number().over(Window.orderBy(chart_order())))
            .filter(col("chart_rank") <= self.size)
            .withColumn("size", lit(self.size))
        )
        self.table.change_once(
            batch_change_id(batch_id), lambda: TableChange([f"size={self.size}"], chart)
        )


@dataclass(frozen=True)
class TrendingArtists(PeriodicTableJob):
    """Detect week-over-week spikes in an artist's plays using sliding seven-day windows.

    Each batch appends daily counts per artist without rewriting data, even for late-arriving plays.
    Once a period has more than ``spare_files`` small files, it is compacted by summing its counts.
    """

    fewest_previous_plays: int = 10
    growth: int = 2
    spare_files: int = 32

    input_columns = (*RULE_COLUMNS, "artist_name")

    @property
    def table(self) -> StoredTable:
        return self.periodic_table(
            "daily_plays", artist_name=TEXT, play_day=DATE, play_count=LONG
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        plays = filter_not_null(build_timed_plays(stream_df), "artist_name").select(
            "artist_name", "play_day"
        )
        return plays.writeStream.foreachBatch(self._add)

    def windows(self) -> DataFrame:
        """Return play counts per artist for each sliding seven-day window and the week before."""
        # A day is in the seven windows starting on or before it, and the prior week of seven more.
        offsets = sequence(lit(1 - WEEK_DAYS), lit(WEEK_DAYS))
        in_window_count = when(col("offset") <= 0, col("play_count")).otherwise(0)
        return (
            self.table.read()
            # Repartition while there are few rows per artist and day; the sums need no new shuffle.
            .repartition(get_shuffle_partitions(self.spark), "artist_name")
            .withColumn("offset", explode(offsets))
            .groupBy(
                "artist_name", date_add("play_day", "offset").alias("window_start")
            )
            .agg(
                F.sum(in_window_count).alias("play_count"),
                F.sum(col("play_count") - in_window_count).alias("previous_count"),
            )
        )

    def read(self) -> DataFrame:
        """Return the windows that meet the growth factor and the prior-week minimum play count."""
        previous_count = col("previous_count")
        is_spike = col("play_count") >= self.growth * previous_count
        return self.windows().filter(
            (previous_count >= self.fewest_previous_plays) & is_spike
        )

    def _add(self, plays: DataFrame, batch_id: int) -> None:
        counts = daily_counts(plays, "artist_name").withColumn(
            "period", self.period_of("play_day")
        )
        self.table.change_once(
            batch_change_id(batch_id), lambda: TableChange([], counts)
        )
        if periods := find_fragmented_partitions(
            self.table, spare_files=self.spare_files
        ):
            grouped = self.table.read_partitions(periods).groupBy(
                "artist_name", "play_day", "period"
            )
            compacted = grouped.agg(F.sum("play_count").alias("play_count"))
            self.table.change(TableChange(periods, compacted))


@dataclass(frozen=True)
class ReleaseWeeks(PeriodicTableJob):
    """Aggregate each album's daily plays for its release day and the following six days.

    The ``albums`` catalogue is read once at startup, so restart the job to pick up new releases.
    """

    albums: DataFrame = field(kw_only=True)

    input_columns = (*RULE_COLUMNS, *ALBUM_KEY)

    @property
    def table(self) -> StoredTable:
        return self.periodic_table(
            "release_weeks",
            artist_name=TEXT,
            album_name=TEXT,
            day_no=INT,
            play_count=LONG,
            total_played_ms=LONG,
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        plays = build_timed_plays(stream_df).select(*ALBUM_KEY, "play_day", "played_ms")
        releases = checkpoint(release_dates(self.albums))
        return plays.writeStream.foreachBatch(partial(self._add, releases))

    def _add(self, releases: DataFrame, plays: DataFrame, batch_id: int) -> None:
        key_cols = [*ALBUM_KEY, "day_no", "period"]
        increments = (
            daily_plays_since_release(plays, releases)
            .filter(col("day_no").between(0, WEEK_DAYS - 1))
            .withColumn("period", self.period_of("play_day"))
            .select(*key_cols, "play_count", "total_played_ms")
        )
        upserts.upsert_totals(
            self.table, batch_change_id(batch_id), increments, key_cols
        )
