"""Joins that broadcast tables only when their measured size is small, and otherwise salt hot keys."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from playledger.functions.columns import zero_if_null
from playledger.operators.lineage import checkpoint_measuring
from playledger.operators.skew import HotKeys, get_shuffle_partitions

# Conservative size of one value in a hash table, excluding any string or binary payload.
_VALUE_BYTES = 16


@dataclass(frozen=True)
class LookupTable:
    """A checkpointed lookup table with one row per join key, plus its row count and size."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Checkpoint ``df`` and record its row count and estimated size."""
        row_bytes = sum(
            _estimate_size_bytes(col(field.name), field.dataType) for field in df.schema
        )
        checkpointed, metrics = checkpoint_measuring(
            df, row_count=count("*"), size_bytes=zero_if_null(F.sum(row_bytes))
        )
        return cls(checkpointed, **metrics)

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return self.size_bytes <= max(
            _get_broadcast_threshold(self.rows.sparkSession), 0
        )

    @property
    def join_side(self) -> DataFrame:
        """The rows with a broadcast hint if the table is small, or a sort-merge hint otherwise."""
        return broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def renamed(self, **renames: str) -> Self:
        """Return a copy with columns renamed, given as ``old="new"``."""
        return replace(self, rows=self.rows.withColumnsRenamed(renames))

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to this table with an inner, left, semi or anti join.

        If the table is too large to broadcast, both sides are shuffled with the hot keys of
        ``df`` salted. Detecting them takes an extra pass over the join keys. When chaining joins,
        pass the chain's input as ``keys_from`` so that this does not recompute earlier joins.
        """
        if self.is_small:
            return df.join(self.join_side, list(on), how)
        hot_keys = HotKeys.find(df if keys_from is None else keys_from, on)
        return hot_keys.join(hot_keys.spread(df), self.rows, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` of any size that has one row per key."""
    return LookupTable.of(lookup_df).join_to(df, on, how)


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = 500
) -> DataFrame:
    """Inner join two DataFrames whose join key is skewed on both sides.

    A hot key's rows are split into tiles of about ``tile_rows`` rows per side, each with its own
    salted join key. No join key then yields much over ``tile_rows`` squared pairs, and the work is
    distributed across all tasks. Both sides are read twice and must not contain duplicate rows.
    """
    tagged_keys = left.select(on, lit(True).alias("is_left")).union(
        right.select(on, lit(False))
    )
    tile_counts = LookupTable.of(
        tagged_keys.groupBy(on)
        .agg(
            ceil(count_if("is_left") / tile_rows).alias("_down"),
            ceil(count_if(~col("is_left")) / tile_rows).alias("_across"),
        )
        .filter(col("_down") * col("_across") > 1)
    )
    join_keys = [on, "_down", "_across"]

    def assign_tiles(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
        """Salt each row along one axis of the tile grid and replicate it along the other."""
        salt = zero_if_null(pmod(xxhash64(*df.columns), salt_column))
        replica_id = explode(sequence(lit(0), zero_if_null(col(replica_column) - 1)))
        salted = tile_counts.join_to(df, [on]).select(
            *df.columns, salt.alias(salt_column), replica_id.alias(replica_column)
        )
        # Fix the partition count to prevent coalescing: small inputs can be expensive to join here.
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    joined = assign_tiles(left, "_down", "_across").join(
        assign_tiles(right, "_across", "_down"), join_keys
    )
    return joined.drop("_down", "_across")


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper estimate of a value's in-memory size in bytes."""
    base_size = lit(_VALUE_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return base_size + zero_if_null(octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_size,
        )
    if isinstance(data_type, ArrayType):
        sizes = transform(
            value, lambda item: _estimate_size_bytes(item, data_type.elementType)
        )
        return coalesce(
            aggregate(sizes, base_size, lambda total, size: total + size), base_size
        )
    return base_size


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
