"""Read and write a corpus as Simple-8b files of token ids, sorted by ``doc_id``.

Each ``.s8b`` file holds the arrays of :class:`~playledger.llm.tokens.simple8b.EncodedIds`, plus
``doc_ids``, ``id_is_null`` and ``doc_edges`` for its documents. The Parquet table ``manifest``
lists each file with its global token offset. The manifest is written last and readers only load the
files it lists, so orphan files from failed or retried tasks are ignored.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from playledger.llm.common.array_files import mmap_arrays, write_arrays
from playledger.llm.common.arrays import lengths_to_offsets, to_binary
from playledger.llm.common.documents import doc_id, text_hash, document_text
from playledger.llm.common.offsets import with_offsets
from playledger.llm.common.tasks import Columns, chunks, map_batches, slice_by_size
from playledger.llm.tokens.encoding import encode_texts
from playledger.llm.tokens.simple8b import EncodedIds
from playledger.operators.lineage import workspace
from playledger.operators.skew import get_shuffle_partitions
from playledger.sources.files import qualify_path, exists

_DECODE_BATCH_SIZE = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int, file_ids: int = 1 << 25
) -> None:
    """Tokenize each row's full text, append ``end_id`` and write the ids to ``folder``.

    ``folder`` must not already exist. Files roll over at about ``file_ids`` tokens, always on a
    document boundary. A null or empty text is encoded as just ``end_id``. Null document ids sort
    last. Rows with duplicate ids are all written, ordered by text hash. Empty input produces an
    empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} is there already")
    # Break ties on the input partition id, so even duplicate rows can span range partitions.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_docs = (
        docs.select(
            doc_id(), document_text(), text_hash(), spark_partition_id().alias("origin")
        )
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write = partial(
        _write_range, qualify_path(spark, folder), vocabulary, end_id, file_ids
    )
    with workspace(spark) as ws:
        files = ws.store(
            map_batches(sorted_docs, write, "part int, file string, n_tokens long")
        )
        manifest = with_offsets(files, col("n_tokens"), [], ["part", "file"], "start")
        manifest.drop("part").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with columns ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the global token offset. ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    read = partial(_read_files, qualify_path(spark, folder))
    return map_batches(
        manifest, read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_range(
    folder: str,
    vocabulary: str,
    end_id: int,
    file_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    def encode_chunks() -> Iterator[tuple]:
        offset = 0
        for chunk in chunks(batches, "text"):
            ids, lengths = encode_texts(chunk["text"], vocabulary, end_id)
            # Copy the document ids, as a view would keep the whole batch of texts in memory.
            yield offset // file_ids, EncodedIds.of(ids), pa.concat_arrays(
                [chunk["doc_id"]]
            ), lengths
            offset += len(ids)

    partition_id = TaskContext.get().partitionId()
    for file_index, file_chunks in groupby(encode_chunks(), itemgetter(0)):
        _, encoded, doc_ids, lengths = zip(*file_chunks)
        doc_ids = pa.chunked_array(doc_ids)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        doc_arrays = {
            "doc_ids": doc_ids.fill_null(0).to_numpy(),
            "id_is_null": doc_ids.is_null().to_numpy(),
            "doc_edges": offsets,
        }
        file_name = f"part-{partition_id:06d}-{file_index:06d}.s8b"
        write_arrays(
            f"{folder}/{file_name}", EncodedIds.joined(encoded)._asdict() | doc_arrays
        )
        yield {"part": [partition_id], "file": [file_name], "n_tokens": offsets[-1:]}


def _read_files(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        arrays = mmap_arrays(f"{folder}/{entry['file']}")
        encoded = EncodedIds(*(arrays[name] for name in EncodedIds._fields))
        for rows in slice_by_size(np.diff(arrays["doc_edges"]), _DECODE_BATCH_SIZE):
            offsets = arrays["doc_edges"][rows.start : rows.stop + 1]
            yield {
                "doc_id": pa.array(
                    arrays["doc_ids"][rows], mask=arrays["id_is_null"][rows]
                ),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(
                    encoded.decode(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
