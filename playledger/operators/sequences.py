"""Skew-aware ``lag`` and running totals for groups that may be too large for one task.

A window processes each group in a single task, so only non-skewed groups use a plain window here.
Hot groups are range-partitioned into consecutive slices of roughly equal size. Windows run within
each slice, and the results are then corrected with one carry-over value per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from playledger.functions.columns import zero_if_null
from playledger.operators.lineage import checkpoint
from playledger.operators.skew import HotKeys

_SLICE, _CARRIED = "_slice", "_carried"

# A transformation that processes each group independently, such as a per-group aggregation.
GroupTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Sequences:
    """Rows in ascending ``order`` within each group. Tied rows must be interchangeable."""

    hot: HotKeys
    order: tuple[str, ...]
    whole: DataFrame
    """Rows of the non-skewed groups."""
    sliced: DataFrame | None = None
    """Rows of the hot groups, each tagged with its slice ID."""

    @classmethod
    def of(cls, df: DataFrame, group_cols: Sequence[str], order: Sequence[str]) -> Self:
        """Build sequences from ``df``. Hot key detection adds one scan of the group columns."""
        return cls.split_by(HotKeys.find(df, group_cols), df, order)

    @classmethod
    def split_by(cls, hot_keys: HotKeys, df: DataFrame, order: Sequence[str]) -> Self:
        """Build sequences from ``df`` using precomputed hot keys."""
        if not hot_keys:
            return cls(hot_keys, tuple(order), df)
        return cls(
            hot_keys,
            tuple(order),
            hot_keys.other_rows(df),
            _slice_hot_groups(hot_keys.hot_rows(df), hot_keys, order),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        return self.apply(lambda df: df)

    def apply(self, transform: GroupTransform) -> DataFrame:
        """Apply ``transform``. Non-skewed groups are already partitioned and need no new shuffle."""
        if self.sliced is None:
            return transform(self.whole)
        return transform(self.whole).unionByName(transform(self.sliced.drop(_SLICE)))

    def derive(self, transform: GroupTransform, order: Sequence[str]) -> Self:
        """Apply ``transform`` and return sequences with the same groups and a new sort order."""
        derived = replace(self, order=tuple(order), whole=transform(self.whole))
        if self.sliced is None:
            return derived
        return replace(
            derived,
            sliced=_slice_hot_groups(
                transform(self.sliced.drop(_SLICE)), self.hot, order
            ),
        )

    def with_previous(self, *columns: str) -> Self:
        """Add ``previous``, a struct of the preceding row's ``columns``; null for the first row."""
        value = struct(*columns)
        return self._with_column(
            "previous",
            within_slice=lag(value),
            slice_summary=max_by(value, struct(*self.order)),
            across_slices=last,
            corrected=coalesce("previous", _CARRIED),
        )

    def with_running_total(self, name: str, amount: Column) -> Self:
        """Add the cumulative sum of ``amount``, including the current row and its ties."""
        return self._with_column(
            name,
            within_slice=F.sum(amount),
            slice_summary=F.sum(amount),
            across_slices=F.sum,
            corrected=col(name) + zero_if_null(_CARRIED),
        )

    def with_position(self, name: str) -> Self:
        """Add a 1-based row number within each group. The sort order must have no ties."""
        return self.with_running_total(name, lit(1))

    def with_stretch_number(self, name: str, continues_run: Column) -> Self:
        """Number runs of rows from 1, starting a new run wherever ``continues_run`` is not true."""
        return self.with_running_total(name, when(continues_run, 0).otherwise(1))

    def _with_column(
        self,
        name: str,
        within_slice: Column,
        slice_summary: Column,
        across_slices: Callable[[str], Column],
        corrected: Column,
    ) -> Self:
        """Add a window function as column ``name`` and correct it across slice boundaries.

        ``slice_summary`` aggregates a slice to one value, ``across_slices`` combines the values of
        a group's preceding slices into a carry-over, and ``corrected`` applies it to the column.
        """
        whole_df = self.whole.withColumn(name, within_slice.over(self._window()))
        if self.sliced is None:
            return replace(self, whole=whole_df)

        group_cols = self.hot.columns
        # Structs compare equal on null fields, which makes the join null-safe for group keys.
        join_key = struct(*group_cols, _SLICE).alias("_unit")
        preceding_slices = Window.partitionBy(*group_cols).orderBy(_SLICE)
        preceding_slices = preceding_slices.rowsBetween(Window.unboundedPreceding, -1)
        carryover_df = (
            self.sliced.groupBy(*group_cols, _SLICE)
            .agg(slice_summary.alias("_summary"))
            .select(
                join_key,
                across_slices("_summary").over(preceding_slices).alias(_CARRIED),
            )
        )
        # Safe to broadcast: at most one row per slice plus one per hot key, which is bounded by
        # the number of shuffle partitions.
        sliced_df = (
            self.sliced.select(
                "*", within_slice.over(self._window(_SLICE)).alias(name), join_key
            )
            .join(broadcast(carryover_df), "_unit", "left")
            .withColumn(name, corrected)
            .drop("_unit", _CARRIED)
        )
        return replace(self, whole=whole_df, sliced=sliced_df)

    def _window(self, *extra_partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.hot.columns, *extra_partition_cols).orderBy(
            *self.order
        )


def _slice_hot_groups(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[str]
) -> DataFrame:
    """Range-partition the hot groups and tag each row with its slice ID.

    Range partitioning reads its input twice, hence the first checkpoint. Its bounds come from a
    sample, so the second checkpoint keeps them stable. Using the input partition ID as the last
    sort key allows a large set of duplicates to be split across slices.
    """
    return checkpoint(
        checkpoint(df)
        .withColumn(_SLICE, spark_partition_id())
        .repartitionByRange(hot_keys.lanes, *hot_keys.columns, *order, _SLICE)
        .withColumn(_SLICE, spark_partition_id())
    )
