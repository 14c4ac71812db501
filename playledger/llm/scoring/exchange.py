"""Join the n-grams of a corpus to a sharded model.

One row per n-gram would shuffle many times the corpus size. Instead, each chunk of texts sends each
shard one packed request with its *distinct* lookup keys, so a frequent n-gram costs no more than a
rare one. Shards respond in the same order. Each chunk also sends itself a metadata message, which
is used to restore the responses to text order. The texts themselves are never shuffled.
"""

import pickle
import zlib
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from playledger.functions.columns import zero_if_null
from playledger.llm.common.arrays import (
    first_occurrence_indices,
    downcast,
    take_rows,
    run_offsets,
)
from playledger.llm.common.tasks import Columns, chunks, map_batches, map_groups
from playledger.llm.scoring import varints
from playledger.llm.scoring.payloads import Codec
from playledger.operators.lineage import workspace, materialize_to_parquet

MESSAGES_SCHEMA = "chunk long, shard int, is_note boolean, payload binary"

# Minimum amount of text that justifies an additional pass.
TURN_BYTES = 128 << 20


class LookupRequest(NamedTuple):
    """A chunk's lookup keys (``questions``, as rows of integers) and the shard that serves each.

    ``uses`` maps each occurrence to its key's index, with keys in order of first appearance.
    ``about`` holds the passthrough columns needed to process the responses.
    """

    questions: np.ndarray
    shards: np.ndarray
    uses: np.ndarray
    about: Columns


def encode_shard_payloads(
    rows: np.ndarray, shards: np.ndarray, coding: Codec
) -> Columns:
    """Encode rows into one ``payload`` per ``shard``, preserving row order within each shard."""
    order = _argsort_by_shard(shards)
    offsets = run_offsets(shards[order])
    payloads = coding.payloads(take_rows(rows, order), offsets)
    return {"shard": shards[order[offsets[:-1]]], "payload": payloads}


def all_shard_ids(spark: SparkSession, shards: int) -> DataFrame:
    """Return a DataFrame with one row per ``shard`` id."""
    return spark.range(shards).select(col("id").cast("int").alias("shard"))


def score_in_passes(
    docs: DataFrame, score: Callable[[DataFrame], DataFrame], max_passes: int
) -> DataFrame:
    """Apply ``score`` to ``docs`` one hash bucket at a time, scanning the input once per pass.

    Requests and responses together are larger than the texts. They are freed before the next pass
    begins, so more passes need less scratch space.
    """
    text_bytes = docs.agg(zero_if_null(F.sum(octet_length("text")))).first()[0]
    num_passes = min(text_bytes // TURN_BYTES + 1, max_passes)
    bucket = pmod(xxhash64("text"), lit(num_passes))
    with workspace(docs.sparkSession):
        parts = [
            materialize_to_parquet(score(docs.filter(bucket == i)))
            for i in range(num_passes)
        ]
    return reduce(DataFrame.union, parts)


def send(
    texts: DataFrame,
    ask: Callable[[pa.RecordBatch], LookupRequest],
    shards: int,
    coding: Codec,
) -> DataFrame:
    """Build the request and metadata messages for every chunk of ``texts``."""

    def to_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        for i, chunk in enumerate(chunks(batches, "text")):
            meta_shard = hash((partition_id, i)) % shards
            yield from build_messages(
                ask(chunk), partition_id << 32 | i, shards, meta_shard, coding
            )

    # Sort so that a task retried after executor loss produces identical chunks.
    return map_batches(
        texts.sortWithinPartitions(*texts.columns), to_messages, MESSAGES_SCHEMA
    )


def build_messages(
    request: LookupRequest, chunk: int, shards: int, note_by: int, coding: Codec
) -> Iterator[Columns]:
    """Yield a chunk's metadata message, routed via shard ``note_by``, and its lookup requests."""
    metadata = {
        "shard": [note_by],
        "payload": [_encode_request_metadata(request, shards)],
    }
    for is_metadata, batch in (
        (True, metadata),
        (False, encode_shard_payloads(request.questions, request.shards, coding)),
    ):
        count = len(batch["shard"])
        yield batch | {"chunk": [chunk] * count, "is_note": [is_metadata] * count}


def reply(
    messages: pa.Table,
    questions: Codec,
    answers: Codec,
    answer: Callable[[np.ndarray], np.ndarray],
) -> Columns:
    """Replace each lookup key with its result in a shard's task, passing metadata through."""
    metadata = messages.filter(pc.field("is_note"))
    requests = messages.filter(~pc.field("is_note"))
    rows = answer(questions.rows(requests["payload"]))
    responses = answers.payloads(rows, questions.row_edges(requests["payload"]))
    combined = pa.concat_tables([metadata, requests])
    payloads = pa.chunked_array(
        [*metadata["payload"].cast(responses.type).chunks, responses]
    )
    return {name: combined[name] for name in combined.column_names} | {
        "payload": payloads
    }


def process_responses(
    responses: DataFrame,
    coding: Codec,
    finalise: Callable[[Columns, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``finalise`` to each chunk's ``about`` columns and per-occurrence lookup results."""

    def reassemble(messages: pa.Table) -> Columns:
        payloads = messages.sort_by(
            [("is_note", "descending"), ("shard", "ascending")]
        )["payload"]
        passthrough, num_shards, routes = pickle.loads(
            zlib.decompress(payloads[0].as_py())
        )
        routes = varints.decode(routes)
        is_first = routes < num_shards
        key_ids = np.where(is_first, np.cumsum(is_first) - 1, routes - num_shards)
        result_indices = np.empty(np.count_nonzero(is_first), np.int64)
        result_indices[_argsort_by_shard(routes[is_first])] = np.arange(
            len(result_indices)
        )
        return finalise(
            passthrough, take_rows(coding.rows(payloads[1:]), result_indices[key_ids])
        )

    return map_groups(responses, ["chunk"], reassemble, schema)


def _encode_request_metadata(request: LookupRequest, shards: int) -> bytes:
    """Encode a key's first occurrence as its shard id, and repeats as ``shards`` plus its index."""
    routes = request.uses + shards
    routes[first_occurrence_indices(request.uses)] = request.shards
    return zlib.compress(
        pickle.dumps((request.about, shards, varints.encode(routes)[0])), 1
    )


def _argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    return np.argsort(downcast(shards), kind="stable")
