"""Lineage truncation that tolerates executor loss."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playledger.session import overridden
from playledger.sources.files import get_shared_folder, staging_folder

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the cluster's shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_partitioned(
    rows: DataFrame, num_partitions: int, columns: Sequence[str]
) -> DataFrame:
    """Repartition and checkpoint ``rows`` so that later joins on ``columns`` do not reshuffle them."""
    # Disable AQE: checkpointing an adaptive plan loses its output partitioning.
    with overridden(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(rows.repartition(num_partitions, *columns))


def checkpoint_by_task(rows: DataFrame, num_partitions: int, column: str) -> DataFrame:
    """Like :func:`checkpoint_partitioned`, but ``column`` holds each row's partition id."""
    with overridden(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(rows.repartitionById(num_partitions, column))


def checkpoint_measuring(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the named aggregates over them in the same pass."""
    observation = Observation()
    aggregates = (measure.alias(name) for name, measure in measures.items())
    return checkpoint(rows.observe(observation, *aggregates)), observation.get


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back.

    A checkpoint keeps its plan's size estimate, and a join multiplies the estimates of its sides.
    Iterative self-joins soon produce an estimate with millions of digits, which stalls query
    planning. Use this instead in such loops, as it resets the estimate to the actual size.
    """
    return Workspace(get_shared_folder(rows.sparkSession)).store(rows)


@dataclass(frozen=True)
class Workspace:
    """A shared folder for a job's intermediate tables."""

    folder: str

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet in the workspace and read them back."""
        path = f"{self.folder}/step-{uuid.uuid4().hex}"
        rows.write.parquet(path, compression="zstd")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit; keep results with :func:`materialize_to_parquet`.

    Within the block, a step's shuffle files are cleaned up as soon as its table is written.
    """
    with staging_folder(spark, get_shared_folder(spark)) as folder:
        with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield Workspace(folder)
