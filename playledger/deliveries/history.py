"""Full version history of plays, for point-in-time queries and restatements."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lead,
    lit,
    make_date,
    max_by,
    struct,
    trunc,
    when,
)

from playledger import schemas
from playledger.deliveries.corrections import latest_versions
from playledger.functions import rules
from playledger.functions.columns import zero_if_null
from playledger.operators import upserts
from playledger.operators.sieves import resolve_duplicates
from playledger.sources.stored import StoredTable

VERSION_KEY = ("play_id", "received_at")

# The last year in which every month is followed by a date within Spark's supported range.
_MAX_YEAR = 9998


@dataclass(frozen=True)
class PlayHistory:
    """One row per play and arrival time, partitioned by arrival month.

    A delivery therefore rewrites only its arrival months, regardless of how old its plays are.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> StoredTable:
        """The underlying table of all play versions."""
        schema = schemas.build_schema(*schemas.PLAY, received_month=schemas.DATE)
        return StoredTable(self.spark, self.path, schema, ("received_month",))

    def add(self, delivery: DataFrame, delivery_id: str) -> None:
        """Upsert a delivery's versions, keyed on ``play_id`` and ``received_at``."""
        versions = resolve_duplicates(
            delivery, VERSION_KEY, lambda df: df.dropDuplicates(VERSION_KEY)
        )
        versions_with_month = versions.withColumn(
            "received_month", trunc("received_at", "month")
        )
        upserts.replace_rows(self.table, delivery_id, versions_with_month, VERSION_KEY)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the latest version of each play received before ``timestamp`` (UTC)."""
        cutoff = lit(timestamp.isoformat()).cast("timestamp_ntz")
        versions = self.table.read().filter(
            col("received_month") <= cutoff.cast("date")
        )
        return latest_versions(versions.filter(col("received_at") < cutoff)).drop(
            "received_month"
        )

    def restatement(self) -> DataFrame:
        """Reconcile each month's totals at close with its current totals.

        A month closes when the next one begins. ``late_plays`` first arrived after the close, while
        ``corrected_in`` and ``corrected_out`` were moved into or out of the month afterwards.
        """
        counted_at_close = isnotnull("closed_ms")
        counted_now = isnotnull("current_ms")
        return (
            self._standings()
            .groupBy(
                F.year("counts_in").alias("year"), F.month("counts_in").alias("month")
            )
            .agg(
                count_if(counted_at_close).alias("closed_plays"),
                zero_if_null(F.sum("closed_ms")).alias("closed_ms"),
                count_if(~counted_at_close & col("is_late")).alias("late_plays"),
                count_if(~counted_at_close & ~col("is_late")).alias("corrected_in"),
                count_if(~counted_now).alias("corrected_out"),
                count_if(counted_now).alias("current_plays"),
                zero_if_null(F.sum("current_ms")).alias("current_ms"),
            )
        )

    def _standings(self) -> DataFrame:
        """Return each play's duration per reporting month (``counts_in``), at close and now."""
        year = col("end_year")
        month = col("end_month")
        is_valid = rules.is_listen() & year.between(1, _MAX_YEAR) & month.between(1, 12)
        version = struct(
            when(is_valid, make_date(year, month, lit(1))).alias("counts_in"),
            "played_ms",
        )
        # Only the latest version in each arrival month can affect the result, so the window gets
        # one row per play and month, no matter how often the play is re-sent.
        arrival_window = Window.partitionBy("play_id").orderBy("received_month")
        reporting_month = col("counts_in")
        is_current = isnull("replaced_in")
        not_replaced_by_close = is_current | (col("replaced_in") > reporting_month)
        active_at_close = (
            col("received_month") <= reporting_month
        ) & not_replaced_by_close
        return (
            self.table.read()
            .groupBy("play_id", "received_month")
            .agg(max_by(version, "received_at").alias("last"))
            .select("play_id", "received_month", "last.*")
            .withColumn("replaced_in", lead("received_month").over(arrival_window))
            .withColumn(
                "is_late",
                F.min("received_month").over(arrival_window) > reporting_month,
            )
            .filter(reporting_month.isNotNull() & (active_at_close | is_current))
            .groupBy("play_id", "counts_in", "is_late")
            .agg(
                F.max(when(active_at_close, col("played_ms"))).alias("closed_ms"),
                F.max(when(is_current, col("played_ms"))).alias("current_ms"),
            )
        )
