"""Helpers for running NumPy and Arrow code in Spark tasks on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import playledger
from playledger.llm.common.arrays import run_offsets
from playledger.sources.files import unique_folder_path, write_bytes

# Columnar output: maps each column name to a list, NumPy array or Arrow array.
Columns = Mapping[str, Any]

CHUNK_BYTES = 3 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``."""
    arrow_schema = _prepare_session(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of rows. A text is never split across chunks."""
    return map_batches(df, lambda batches: map(func, chunks(batches, "text")), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must bound the group size."""
    arrow_schema = _prepare_session(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_shard_pairs(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``shard`` and apply ``func`` to each shard id and its rows. Either side may be empty."""
    arrow_schema = _prepare_session(left.sparkSession, schema)

    def process_shard(
        key: tuple[pa.Scalar, ...], left_table: pa.Table, right_table: pa.Table
    ) -> pa.Table:
        return pa.table(func(key[0].as_py(), left_table, right_table), arrow_schema)

    return (
        left.groupBy("shard")
        .cogroup(right.groupBy("shard"))
        .applyInArrow(process_shard, schema)
    )


def chunks(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with about ``CHUNK_BYTES`` in ``column``, without splitting values."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), CHUNK_BYTES
        ):
            yield batch[row_slice]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices that each total at most ``limit``, excluding the last item."""
    offsets = run_offsets((np.cumsum(sizes) - sizes) // limit).tolist()
    return list(map(slice, offsets, offsets[1:]))


def _prepare_session(spark: SparkSession, schema: str) -> pa.Schema:
    """Configure the session for Python tasks and return ``schema`` as an Arrow schema.

    The Arrow batch size is set to ``CHUNK_BYTES`` unless it is already configured. Spark holds
    several off-heap copies of each batch, and its default size is twenty times as large.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, CHUNK_BYTES)
    _distribute_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _distribute_library(spark: SparkSession) -> None:
    """Make sure that executors can import this library."""
    package_dir = Path(playledger.__file__).parent
    # A package imported from an archive was shipped with --py-files, so executors already have it.
    if package_dir.is_dir() and spark.sparkContext not in _contexts_with_library:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_path = f"{unique_folder_path(spark, package_dir.name)}.zip"
        write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _contexts_with_library.add(spark.sparkContext)
