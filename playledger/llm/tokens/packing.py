"""Pack documents into training sequences using non-negative least squares.

A document is split only if it exceeds the sequence length. Spark counts the pieces by length, the
packing plan is solved on that small histogram, and each piece is assigned to a sequence by its rank
among pieces of the same length. Token ids are excluded from all shuffles that compute the layout.

Ranks follow row order, and each combination's repeats are spaced evenly across all sequences, so
any upstream ordering, such as an interleaving of sources, carries over.
"""

import json
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    dense_rank,
    explode,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    repeat,
    row_number,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
)

from playledger.functions.columns import int_div
from playledger.llm.common.arrays import lengths_to_offsets, concat_ranges, to_binary
from playledger.llm.common.documents import doc_id, input_split, document_text
from playledger.llm.common.offsets import with_offsets
from playledger.llm.common.tasks import Columns, map_texts
from playledger.llm.tokens.encoding import encode_texts
from playledger.llm.tokens.packing_plan import Combination, plan_sequences
from playledger.operators.lineage import materialize_to_parquet

# Maximum units per sequence. Piece lengths are rounded up to whole units.
MAX_UNITS = 256
# Approximate number of sequences numbered per window partition. Does not affect the result.
STRETCH_SEQUENCES = 1 << 13

_PIECES_SCHEMA = (
    "doc_id long, split string, start long, length long, doc_tokens long, ids binary"
)
_SLOTS_TYPE = "array<struct<combination int, times long, slot int, units long>>"


@dataclass(frozen=True)
class Packing:
    """Document pieces and their sequence assignments, as two tables keyed by ``piece_id``.

    ``layout`` holds each piece's ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, the checksum ``ids_crc32``, and its ``sequence_id`` and ``offset``.
    ``contents`` holds its token ``ids`` as little-endian unsigned 32-bit integers.
    """

    layout: DataFrame
    contents: DataFrame
    window: int

    def pieces(self) -> DataFrame:
        """Return the layout joined with each piece's token ``ids``."""
        joined_df = self.layout.join(self.contents.hint("merge"), "piece_id")
        return joined_df.select(*self.layout.columns, "ids")

    def sequences(self, pad_id: int) -> DataFrame:
        """Return one row per sequence with ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

        The ids are padded to ``window`` unless the token count is already a power of two.
        """
        parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
            "parts"
        )
        n_tokens = col("n_tokens")
        pad_len = when(bit_count(n_tokens) == 1, 0).otherwise(self.window - n_tokens)
        padding = unhex(
            repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_len.cast("int"))
        )
        ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
        return (
            self.pieces()
            .groupBy("sequence_id")
            .agg(parts, F.sum("length").alias("n_tokens"))
            .select(
                "sequence_id",
                n_tokens,
                col("parts.doc_id").alias("doc_ids"),
                col("parts.offset").alias("offsets"),
                concat(ids, padding).alias("ids"),
            )
        )


def pack_documents(
    docs_df: DataFrame,
    vocabulary: str,
    end_id: int,
    window: int = 2048,
    max_depth: int = 4,
) -> Packing:
    """Tokenize each text, append ``end_id`` and pack into sequences of at most ``window`` tokens.

    The plan combines up to ``max_depth`` pieces per sequence; leftover pieces are packed greedily
    with no depth limit. A long text fills whole sequences and its remainder is packed like a short
    text. A null or empty text yields only ``end_id``. Rows with null ids and duplicate rows are
    packed normally. Pieces of equal length preserve row order. Empty input yields no pieces. Other
    columns are ignored.
    """
    if window < 1 or max_depth < 1:
        raise ValueError("window and depth must be at least 1")
    texts_df = docs_df.select(doc_id(), input_split(docs_df), document_text())
    split_df = map_texts(
        texts_df,
        partial(_split_into_pieces, vocabulary, end_id, window),
        _PIECES_SCHEMA,
    )
    stored_df = materialize_to_parquet(
        split_df.withColumns(
            {"ids_crc32": crc32("ids"), "piece_id": monotonically_increasing_id()}
        )
    )
    capacity = min(window, MAX_UNITS)
    pieces_df = stored_df.drop("ids").withColumn(
        "units", ceil(col("length") * capacity / window)
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for units, count in pieces_df.groupBy("units").count().collect():
        histogram[units] = count
    slots_df = _build_sequence_slots(
        docs_df.sparkSession, plan_sequences(histogram, max_depth)
    )

    end_offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("slot"))
    layout_df = (
        with_offsets(pieces_df, lit(1), ["units"], ["split", "piece_id"], "rank")
        .join(slots_df.hint("merge"), ["units", "rank"])
        .withColumn("offset", end_offset - col("length"))
    )
    columns = (
        "doc_id start length ids_crc32 doc_tokens sequence_id offset piece_id".split()
    )
    return Packing(
        layout_df.select(columns), stored_df.select("piece_id", "ids"), window
    )


def _split_into_pieces(
    vocabulary: str, end_id: int, window: int, chunk: pa.RecordBatch
) -> Columns:
    ids, doc_tokens = encode_texts(chunk["text"], vocabulary, end_id)
    piece_counts = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
    starts = concat_ranges(0, piece_counts) * window
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "split": chunk["split"].take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": to_binary(ids, lengths_to_offsets(lengths)),
    }


def _build_sequence_slots(spark: SparkSession, plan: Counter[Combination]) -> DataFrame:
    """Return one row per ``sequence_id`` and ``slot``, with its piece's ``units`` and ``rank``.

    Repeat i of a combination used n times has relative position (i + 1/2) / n among all sequences.
    That range is split into buckets of bounded size (``stretch``), which are numbered independently:
    the number of sequences and pieces before a bucket can be derived from the plan alone.
    """
    num_buckets = -(-plan.total() // STRETCH_SEQUENCES)
    slots = [
        {
            "combination": combination_id,
            "times": num_repeats,
            "slot": slot,
            "units": units,
        }
        for combination_id, (lengths, num_repeats) in enumerate(sorted(plan.items()))
        for slot, units in enumerate(lengths)
    ]

    def count_repeats_before(bucket: Column) -> Column:
        return int_div(2 * bucket * col("times") + num_buckets - 1, 2 * num_buckets)

    start, end = (count_repeats_before(col("stretch") + step) for step in (0, 1))
    by_bucket = Window.partitionBy("stretch")
    by_length = Window.partitionBy("stretch", "units")
    sort_keys = [(col("repeat") + 0.5) / col("times"), "combination"]
    sequence_id = (
        col("sequences_before") + dense_rank().over(by_bucket.orderBy(*sort_keys)) - 1
    )
    rank = (
        col("pieces_before")
        + row_number().over(by_length.orderBy(*sort_keys, "slot"))
        - 1
    )
    return (
        spark.range(num_buckets)
        .toDF("stretch")
        .select("stretch", inline(from_json(lit(json.dumps(slots)), _SLOTS_TYPE)))
        .withColumn(
            "sequences_before", F.sum(when(col("slot") == 0, start)).over(by_bucket)
        )
        .withColumn("pieces_before", F.sum(start).over(by_length))
        .withColumn("repeat", explode(when(start < end, sequence(start, end - 1))))
        .select(sequence_id.alias("sequence_id"), "slot", "units", rank.alias("rank"))
    )
