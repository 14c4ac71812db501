"""Upsert re-sent and corrected plays into tables that keep the latest version of each play."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, raise_error, struct, when

from playledger import schemas
from playledger.operators import summaries, upserts
from playledger.operators.joins import LookupTable
from playledger.operators.lineage import checkpoint_measuring
from playledger.operators.plays import build_fact_plays
from playledger.operators.ranking import top_per_group
from playledger.operators.sieves import BloomFilter, resolve_duplicates
from playledger.operators.summaries import ALBUM_TRACK_KEY
from playledger.schemas import DOUBLE, LONG, TEXT, build_schema
from playledger.sources.stored import TableChange, StoredTable

VERSIONS_SCHEMA = build_schema(*schemas.PLAY, origin=TEXT)

ALBUM_TOTALS_SCHEMA = build_schema(
    *(schemas.EXPORT[name] for name in ALBUM_TRACK_KEY),
    number_of_streams=LONG,
    total_played_ms=LONG,
    total_heard_ms=LONG,
    total_time_played=DOUBLE,
    avg_percent_song_played=DOUBLE,
)


class IncompleteDeliveryError(RuntimeError):
    """Raised when an earlier delivery was applied to only one of the two tables."""


def latest_versions(plays: DataFrame) -> DataFrame:
    """Deduplicate plays, keeping the last received row. Unique plays skip the shuffle."""

    def keep_latest(versions: DataFrame) -> DataFrame:
        ranked = top_per_group(
            versions, ["play_id"], [desc("received_at")], 1, "recency"
        )
        return ranked.drop("recency")

    return resolve_duplicates(plays, ["play_id"], keep_latest)


@dataclass(frozen=True)
class Revision:
    """The change set that a delivery produces for the current plays table."""

    incoming: DataFrame
    """The delivered versions that become current."""
    outgoing: DataFrame
    """The stored versions that they replace."""
    change: TableChange
    """The affected partitions and their new contents."""


@dataclass(frozen=True)
class CurrentPlays:
    """The latest version of every play, partitioned by year and month.

    A version that fails the cleaning rules is stored as a tombstone: it is excluded from reads, but
    prevents a late-arriving older version from restoring the play. ``origin`` is 'base' for the
    initial load, 'replaced' for later versions of those plays, and 'new' for all other plays.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> StoredTable:
        """The underlying table, including tombstones."""
        return StoredTable(
            self.spark, self.path, VERSIONS_SCHEMA, ("end_year", "end_month")
        )

    def load(self, plays: DataFrame) -> None:
        """Overwrite the table with a full load of raw plays."""
        self.table.replace(latest_versions(plays).withColumn("origin", lit("base")))

    def read(self) -> DataFrame:
        """Return fact rows for the plays whose current version passes the cleaning rules."""
        return build_fact_plays(self.table.read())

    def merge(self, delivery: DataFrame, delivery_id: str) -> list[str]:
        """Apply a delivery's inserts, updates and deletes; return the rewritten partition names."""
        return self.table.change_once(
            delivery_id, lambda: self.revision(delivery).change
        )

    def store(self, revision: Revision, delivery_id: str) -> list[str]:
        """Like :meth:`merge`, but apply a precomputed revision."""
        return self.table.change_once(delivery_id, lambda: revision.change)

    def revision(self, delivery: DataFrame) -> Revision:
        """Compute a delivery's change set. Ties on ``received_at`` go to the delivered row.

        A corrected play may be stored under any month, so ids and arrival times are looked up once
        across all partitions. Full rows are read only from the affected partitions, and only rows
        that may have been replaced are joined.
        """
        table = self.table
        table.create_if_missing()
        table.finish_pending_change()
        existing_versions = self._possibly_resent(delivery).select(
            "play_id",
            struct("received_at", "origin", *table.partition_by).alias("stored"),
        )
        stored = col("stored")
        in_initial_load = stored["origin"] != "new"
        upsert_rows, partitions = checkpoint_measuring(
            latest_versions(delivery)
            .join(existing_versions, "play_id", "left")
            .filter(stored.isNull() | (col("received_at") >= stored["received_at"]))
            .withColumn("origin", when(in_initial_load, "replaced").otherwise("new")),
            entered=table.partitions_hit(),
            left=table.partitions_hit(stored),
        )
        replaced_ids = LookupTable.of(
            upsert_rows.filter(stored.isNotNull()).select(col("play_id").cast(LONG))
        )
        bloom_filter = BloomFilter.of(replaced_ids.rows)

        def join_replaced_ids(df: DataFrame, how: str) -> DataFrame:
            return bloom_filter.candidates(df).join(
                replaced_ids.join_side, "play_id", how
            )

        affected_partitions = {*partitions["entered"], *partitions["left"]}
        incoming = upsert_rows.drop("stored")
        existing_rows = table.read_partitions(affected_partitions)
        outgoing = join_replaced_ids(table.read_partitions(partitions["left"]), "semi")
        unchanged = bloom_filter.others(existing_rows).unionByName(
            join_replaced_ids(existing_rows, "anti")
        )
        return Revision(
            incoming,
            outgoing,
            TableChange(affected_partitions, unchanged.unionByName(incoming)),
        )

    def _possibly_resent(self, delivery: DataFrame) -> DataFrame:
        """Return the stored rows that may match a delivered id, without shuffling the table.

        The id range is pushed down to the scan, which skips files outside that range.
        """
        ids = LookupTable.of(delivery.select("play_id").distinct())
        min_id, max_id = ids.rows.agg(F.min("play_id"), F.max("play_id")).first()
        in_range = self.table.read().filter(col("play_id").between(min_id, max_id))
        return (
            in_range.join(ids.join_side, "play_id", "semi")
            if ids.is_small
            else in_range
        )


@dataclass(frozen=True)
class CorrectedAlbumSummary:
    """An album summary of current play versions, stored under ``root`` along with the versions.

    Exact sums are stored alongside the rounded metrics so that replaced versions can be retracted.
    """

    spark: SparkSession
    root: str

    @property
    def plays(self) -> CurrentPlays:
        """The current play versions that the summary aggregates."""
        return CurrentPlays(self.spark, f"{self.root}/plays")

    @property
    def table(self) -> StoredTable:
        """The summary table, including its exact sums."""
        return StoredTable(
            self.spark, f"{self.root}/summary", ALBUM_TOTALS_SCHEMA, ("release_year",)
        )

    def load(self, plays: DataFrame) -> None:
        """Rebuild both tables from raw plays."""
        self.plays.load(plays)
        self.table.replace(summaries.album_summary(self.plays.read()))

    def apply(self, delivery: DataFrame, delivery_id: str) -> None:
        """Add a delivery's versions and retract the ones they replace.

        The summary is updated first, while the replaced versions are still stored. If a delivery is
        interrupted between the two writes, other deliveries are rejected until it is reapplied.
        """
        self.plays.table.finish_pending_change()
        last_delivery_id = self.table.finish_pending_change()
        if last_delivery_id not in (
            None,
            delivery_id,
        ) and not self.plays.table.has_applied(last_delivery_id):
            raise IncompleteDeliveryError(
                f"delivery {last_delivery_id} was interrupted; apply it again first"
            )
        if self.plays.table.has_applied(delivery_id):
            return
        revision = self.plays.revision(delivery)
        added = summaries.aggregate_album_totals(build_fact_plays(revision.incoming))
        removed = summaries.aggregate_album_totals(build_fact_plays(revision.outgoing))
        sum_columns = removed.drop(*ALBUM_TRACK_KEY).columns
        deltas = added.union(
            removed.withColumns({name: -col(name) for name in sum_columns})
        )
        upserts.upsert_totals(
            self.table, delivery_id, deltas, ALBUM_TRACK_KEY, _with_rounded_metrics
        )
        self.plays.store(revision, delivery_id)

    def read(self) -> DataFrame:
        """Return the play count, minutes played and completion rate per album track."""
        return self.table.read().drop("total_played_ms", "total_heard_ms")


def _with_rounded_metrics(totals: DataFrame) -> DataFrame:
    """Drop groups with no plays and add rounded metrics. A negative play count fails the job."""
    play_count = col("number_of_streams")
    out_of_sync_error = raise_error(
        "the summary lacks plays that the stored versions take back"
    )
    has_plays = when(play_count >= 0, play_count > 0).otherwise(out_of_sync_error)
    return summaries.with_album_figures(totals.filter(has_plays))
