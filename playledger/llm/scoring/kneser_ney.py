"""A distributed interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Let a be the adjusted count (at lower orders, the number of distinct preceding words), D the three
discounts of an order, and h' the context h without its first word::

    P(w | h) = (a(h w) - D) / a(h) + g(h) * P(w | h')      g(h) = (sum of D after h) / a(h)

In log space this decomposes into one weight per known n-gram: its gain over backing off, plus
log g if it is also a context. A text's log probability is the sum of the weights of its n-grams of
all lengths. All n-grams ending at a given token are in the same shard, which returns their sum.

The model grows with the corpus, so it is never collected or broadcast. Training and scoring both
shuffle n-grams to their shard instead.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from playledger.llm.common.array_files import mmap_arrays, write_arrays
from playledger.llm.common.arrays import factorize, lookup_indices, segment_sums
from playledger.llm.common.documents import document_text
from playledger.llm.common.tasks import Columns, chunks, map_batches, map_groups
from playledger.llm.common.words import chained, hash_rows
from playledger.llm.scoring import exchange
from playledger.llm.scoring.adjusted_counts import AdjustedCounts
from playledger.llm.scoring.payloads import Varints
from playledger.llm.scoring.routing import NGrams, Routing
from playledger.operators.lineage import workspace
from playledger.sources.files import qualify_path, unique_folder_path

# Discounts for counts 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Fixed-point scale for log10 weights. Integers make sums independent of summation order.
_UNITS = 100_000
_MAX_PASSES = 6


@dataclass(frozen=True)
class KneserNeyModel:
    """N-gram weights stored in a shared ``folder``, plus the log10 probability of an unknown word.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text.
    The context of a text's first words is padded with start tokens.
    """

    folder: str
    order: int
    shards: int
    unknown_log10: float

    @classmethod
    def train(cls, docs: DataFrame, order: int = 3) -> Self:
        """Train on the ``text`` column. With no training rows, every text has probability 1."""
        if order < 1:
            raise ValueError("order must be at least 1")
        spark = docs.sparkSession
        with workspace(spark) as scratch:
            counts, histogram = AdjustedCounts.of(docs, order, scratch)
            discounts, uniform, root_backoff = _smoothing_params(histogram, order)
            shard_ids = exchange.all_shard_ids(spark, counts.shards)

            requests = map_batches(
                shard_ids,
                partial(_request_context_totals, counts),
                exchange.MESSAGES_SCHEMA,
            )
            by_shard = requests.repartitionById(counts.shards, "shard")
            request_codec = Varints(order + 1)
            response_codec = Varints(4)
            respond = partial(
                exchange.reply,
                questions=request_codec,
                answers=response_codec,
                answer=_context_totals,
            )
            responses = map_groups(
                by_shard, ["shard"], respond, exchange.MESSAGES_SCHEMA
            )
            write_weights = partial(_write_weights, counts, discounts, uniform)
            scratch.store(
                exchange.process_responses(
                    responses, response_codec, write_weights, "shard int"
                )
            )

            # The keys use the most space, so write them only after the messages are released.
            folder = qualify_path(spark, unique_folder_path(spark, "kneser-ney"))
            model = cls(
                folder, order, counts.shards, math.log10(root_backoff * uniform)
            )
            write_arrays(f"{folder}/routing", counts.routing()._asdict())
            scratch.store(
                map_batches(shard_ids, partial(model._finish, counts), "shard int")
            )
        return model

    def score(self, docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
        """Return ``passthrough_cols``, ``n_tokens`` and ``log10_probability`` for each row."""

        def score_subset(subset: DataFrame) -> DataFrame:
            texts = subset.select(*passthrough_cols, document_text())
            requests = exchange.send(texts, self._ask, self.shards, Varints(self.order))
            by_shard = requests.repartitionById(self.shards, "shard")
            responses = map_batches(by_shard, self._reply, exchange.MESSAGES_SCHEMA)
            schema = texts.drop("text").schema
            schema.add("n_tokens", "long").add("log10_probability", "double")
            return exchange.process_responses(
                responses, Varints(1), self._conclude, schema.toDDL()
            )

        return exchange.score_in_passes(docs, score_subset, _MAX_PASSES)

    def _routing(self) -> Routing:
        return Routing(**mmap_arrays(f"{self.folder}/routing"))

    def _finish(
        self, counts: AdjustedCounts, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for shard in (
            shard for batch in batches for shard in batch["shard"].to_pylist()
        ):
            keys = {
                f"keys{n}": level.keys
                for n, level in enumerate(counts.levels(shard), 1)
            }
            weights = mmap_arrays(f"{counts.folder}/weights-{shard}")
            write_arrays(f"{self.folder}/shard-{shard}", keys | weights)
            yield {"shard": [shard]}

    def _ask(self, chunk: pa.RecordBatch) -> exchange.LookupRequest:
        ngrams = NGrams.backwards(chunk["text"], self.order)
        metadata = chunk.drop_columns("text").to_pydict() | {"n_tokens": ngrams.tokens}
        return exchange.LookupRequest(
            *self._routing().address(ngrams, self.shards), metadata
        )

    def _reply(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Serve lookup requests for the shard matching this task's partition ID."""
        table = mmap_arrays(f"{self.folder}/shard-{TaskContext.get().partitionId()}")
        routing = self._routing()

        def sum_weights(questions: np.ndarray) -> np.ndarray:
            totals = np.zeros(len(questions), np.int64)
            rows = np.arange(len(questions))
            keys = 0
            for length, codes in enumerate(questions.T, 1):
                keys = chained(keys, routing.word_hashes(codes[rows]))
                indices = lookup_indices(table[f"keys{length}"], keys)
                found = np.flatnonzero(indices >= 0)
                rows, keys = rows[found], keys[found]
                totals[rows] += table[f"weights{length}"][indices[found]]
            # ZigZag-encode so that small negative values stay short as varints.
            return (totals << 1 ^ totals >> 63)[:, None]

        for messages in chunks(batches, "payload"):
            yield exchange.reply(
                pa.table(messages), Varints(self.order), Varints(1), sum_weights
            )

    def _conclude(self, about: Columns, answers: np.ndarray) -> Columns:
        weights = answers[:, 0] >> 1 ^ -(answers[:, 0] & 1)
        token_counts = about["n_tokens"]
        weight_sums = segment_sums(weights, token_counts + 1) / _UNITS
        return about | {
            "log10_probability": weight_sums + token_counts * self.unknown_log10
        }


def modified_discounts(count_freqs: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1-4."""
    if not all(count_freqs.get(count) for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    scale = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
    discounts = tuple(
        n - (n + 1) * scale * count_freqs[n + 1] / count_freqs[n] for n in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _smoothing_params(
    histogram: DataFrame, order: int
) -> tuple[np.ndarray, float, float]:
    """Return the discounts per order, the uniform word probability and its backoff weight."""
    count_freqs = [{} for _ in range(order)]
    unigram_total = 0
    buckets = histogram.groupBy("length", least("count", lit(5))).agg(
        F.sum("grams"), F.sum(col("grams") * col("count"))
    )
    for length, count, freq, total in sorted(buckets.collect()):
        if count:
            count_freqs[length - 1][count] = freq
        if length == 1:
            unigram_total += total
    discounts = np.array([modified_discounts(freqs) for freqs in count_freqs])
    discount_mass = sum(
        discounts[0, min(count, 3) - 1] * freq for count, freq in count_freqs[0].items()
    )
    uniform = 1 / (sum(count_freqs[0].values()) + 1)
    return discounts, uniform, discount_mass / unigram_total if unigram_total else 1


def _request_context_totals(
    counts: AdjustedCounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Request totals for each n-gram's context, then for each lower-order n-gram as a context.

    Each request is also a partial aggregate: a context, a count, and the number of the shard's
    n-grams with that context and count. This limits skew, as each shard sends only a few rows even
    for the most frequent context.
    """

    def build_request_rows(
        contexts: np.ndarray, ngram_counts: np.ndarray | int
    ) -> np.ndarray:
        rows = np.zeros((len(contexts), counts.order), np.int64)
        rows[:, : contexts.shape[1]], rows[:, -1] = contexts + 1, ngram_counts
        return rows

    for shard in (shard for batch in batches for shard in batch["shard"].to_pylist()):
        levels, parts = counts.levels(shard), []
        for level in levels:
            # Hot n-grams are replicated to every shard, so only shard 0 contributes their counts.
            parts.append(
                build_request_rows(
                    level.codes[:, 1:], level.counts * (~level.is_hot | (shard == 0))
                )
            )
        rows = np.concatenate(
            parts + [build_request_rows(level.codes, 0) for level in levels[:-1]]
        )
        context_hashes = hash_rows(rows[:, :-1])
        inverse, first_indices = factorize(chained(context_hashes, rows[:, -1]))
        request_rows = np.column_stack(
            [rows.take(first_indices, 0), np.bincount(inverse)]
        )
        target_shards = context_hashes[first_indices] % counts.shards
        request = exchange.LookupRequest(
            request_rows, target_shards, inverse, {"shard": [shard]}
        )
        codec = Varints(counts.order + 1)
        yield from exchange.build_messages(
            request, shard, counts.shards, note_by=shard, coding=codec
        )


def _context_totals(questions: np.ndarray) -> np.ndarray:
    """Return each requested context's total count and number of n-grams with counts 1, 2 and 3+."""
    context_ids = factorize(hash_rows(questions[:, :-2]))[0]
    counts, freqs = questions[:, -2:].T
    measures = [counts, counts == 1, counts == 2, counts > 2]
    totals = np.column_stack(
        [np.bincount(context_ids, measure * freqs) for measure in measures]
    )
    return totals.astype(np.int64).take(context_ids, 0)


def _write_weights(
    counts: AdjustedCounts,
    discounts: np.ndarray,
    uniform: float,
    about: Columns,
    answers: np.ndarray,
) -> Columns:
    """Write a shard's n-gram weights, given the responses to :func:`_request_context_totals`."""
    (shard,) = about["shard"]
    levels = counts.levels(shard)
    weights = {}
    lower_order_prob = uniform
    parts = np.split(
        answers, np.cumsum([len(level.keys) for level in levels + levels[:-1]])
    )
    for length, (level, context_totals, discount) in enumerate(
        zip(levels, parts, discounts), 1
    ):
        backoff_mass = context_totals[:, 1:] @ discount * lower_order_prob
        smoothed = (
            level.counts
            - np.append(0, discount)[np.minimum(level.counts, 3)]
            + backoff_mass
        )
        gain = smoothed / backoff_mass
        if length < counts.order:
            child_totals = parts[counts.order + length - 1]
            backoff = (
                child_totals[:, 1:]
                @ discounts[length]
                / np.maximum(child_totals[:, 0], 1)
            )
            gain *= np.where(child_totals[:, 0] > 0, backoff, 1)
            lower_order_prob = (smoothed / context_totals[:, 0])[level.suffixes]
        weights[f"weights{length}"] = np.rint(np.log10(gain) * _UNITS).astype(np.int32)
    write_arrays(f"{counts.folder}/weights-{shard}", weights)
    return about
