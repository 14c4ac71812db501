"""Hot key detection and salted joins for skewed data.

Spark's adaptive skew handling applies only when both sides of a join come directly from a
shuffle. It does not cover windows, or joins where one side is aggregated on the join key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from playledger.functions.columns import zero_if_null
from playledger.operators.lineage import checkpoint_measuring
from playledger.operators.totals import overall

# Keys at or below this row count are never worth splitting.
HOT_KEY_ROWS_SETTING = "spark.playledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Salt buckets are hashed to tasks, so they must be much smaller than a task to balance the load.
_SALTS_PER_TASK = 8

_KEY, _LANES, _LANE = "_key", "_lanes", "_lane"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Key values that fill over half of an average shuffle partition; falsy if there are none.

    Each key gets salt buckets in proportion to its row count, and ``lanes`` is the total number of
    buckets. Regardless of data size, there are fewer than two hot keys and ten buckets per shuffle
    partition, so ``keys`` is safe to broadcast.

    Keys are stored as hashes, which handles nulls and keys of any length. A hash collision only
    causes a non-skewed key to be split unnecessarily.
    """

    columns: tuple[str, ...]
    keys: DataFrame
    lanes: int

    @classmethod
    def find(cls, df: DataFrame, key_cols: Sequence[str]) -> Self:
        """Detect hot keys by counting rows per key. Only the key columns are read."""
        spark = df.sparkSession
        row_threshold = int(
            spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        counts_df = df.groupBy(xxhash64(*key_cols).alias(_KEY)).count()
        skew_ratio = col("count") / overall(
            counts_df, F.sum("count") / get_shuffle_partitions(spark)
        )
        hot_df = counts_df.filter((col("count") > row_threshold) & (skew_ratio > 0.5))
        keys_df, metrics = checkpoint_measuring(
            hot_df.select(_KEY, ceil(skew_ratio * _SALTS_PER_TASK).alias(_LANES)),
            lanes=zero_if_null(F.sum(_LANES)),
        )
        return cls(tuple(key_cols), keys_df, metrics["lanes"])

    def __bool__(self) -> bool:
        return self.lanes > 0

    @property
    def join_columns(self) -> list[str]:
        """The join key columns, plus the salt column if there are hot keys."""
        return [*self.columns, _LANE] if self else list(self.columns)

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._matched(df, "semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._matched(df, "anti")

    def spread(self, df: DataFrame) -> DataFrame:
        """Salt the rows with hot keys in preparation for :meth:`join`.

        The salt depends on a row's content and input partition, not on randomness or row order,
        so a recomputed task assigns the same salts and even exact duplicates are distributed.
        """
        if not self:
            return df
        salt = pmod(xxhash64(spark_partition_id(), *df.columns), _LANES)
        return self._matched(df, "left").select(
            *df.columns, zero_if_null(salt).alias(_LANE)
        )

    def join(
        self,
        salted_df: DataFrame,
        right_df: DataFrame,
        how: str,
        strategy: str = "merge",
    ) -> DataFrame:
        """Shuffle-join ``salted_df`` to ``right_df``, whose hot key rows are replicated per salt."""
        if self:
            for column in self.columns:
                if (
                    salted_df.schema[column].dataType
                    != right_df.schema[column].dataType
                ):
                    raise TypeError(
                        f"{column} must have the same type on both sides of the join"
                    )
            all_salts = explode(sequence(lit(0), zero_if_null(col(_LANES) - 1))).alias(
                _LANE
            )
            right_df = self._matched(right_df, "left").select(
                *right_df.columns, all_salts
            )
        return salted_df.join(right_df.hint(strategy), self.join_columns, how).drop(
            _LANE
        )

    def _matched(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(self.keys), xxhash64(*self.columns) == col(_KEY), how)
