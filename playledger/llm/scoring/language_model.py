"""A corpus-wide n-gram model, stored as one memory-mapped Elias-Fano trie per shard.

Smoothing is interpolated absolute discounting (Ney, Essen and Kneser, 1994) over an add-one
unigram model. Let c be the count, h' the context h without its first word, and D the discount::

    P(w | h) = (c(h w) - D) / c(h) + D * (distinct words after h) / c(h) * P(w | h')

The model grows with the corpus, so it is never collected or broadcast. Training and scoring both
shuffle n-grams to their shard instead.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from playledger.functions.columns import zero_if_null
from playledger.llm.common.array_files import mmap_arrays, write_arrays
from playledger.llm.common.arrays import lengths_to_offsets, concat_ranges, segment_sums
from playledger.llm.common.documents import doc_id, document_text
from playledger.llm.common.tasks import (
    Columns,
    chunks,
    map_batches,
    map_groups,
    map_texts,
)
from playledger.llm.scoring import exchange
from playledger.llm.scoring.payloads import BitFields
from playledger.llm.scoring.routing import (
    MAX_RANKED_WORDS,
    NGrams,
    Routing,
    prefix_counts,
)
from playledger.llm.scoring.trie import (
    BACKOFF_CODEBOOK,
    HOT_COUNT_COLUMNS,
    PROBABILITY_CODEBOOK,
    Counts,
    HotPrefixes,
    build_count_trie,
    finalise_trie,
    walk_trie,
)
from playledger.operators.lineage import workspace
from playledger.operators.skew import get_shuffle_partitions
from playledger.sources.files import (
    qualify_path,
    exists,
    read_json_record,
    write_json_record,
)

# Up to this order, a request or response row packs into two 64-bit integers.
MAX_ORDER = 5

_MAX_PASSES = 3
_RANK_BITS = MAX_RANKED_WORDS.bit_length()
_HOT_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in HOT_COUNT_COLUMNS)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A model in a shared ``folder``, with corpus size ``tokens`` and vocabulary size ``distinct``.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text.
    Words are identified by 63-bit hashes and n-grams by 64-bit hashes.
    """

    folder: str
    order: int
    discount: float
    shards: int
    tokens: int
    distinct: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        order: int = 3,
        discount: float = 0.75,
        tokens_per_shard: int = 1 << 20,
    ) -> Self:
        """Count the n-grams in ``docs`` and write the model to a new ``folder``.

        With a discount below 1, every n-gram is stored. With a discount of 1, singletons have no
        probability mass of their own, so they score like unseen n-grams and are pruned.
        Set ``tokens_per_shard`` as high as task memory allows, at about 200 bytes per token.

        Null text is treated as empty, duplicate rows are all counted, and empty input gives a model
        in which every text has probability 1. Only the ``text`` column is read.
        """
        if not 2 <= order <= MAX_ORDER or not 0 < discount <= 1:
            raise ValueError(
                f"order must be from 2 to {MAX_ORDER}, and discount in (0, 1]"
            )
        spark = docs.sparkSession
        texts = docs.select(document_text())
        if exists(spark, folder):
            raise FileExistsError(f"{folder} is there already")
        with workspace(spark) as scratch:
            counts = scratch.store(prefix_counts(texts, order))
            totals = counts.filter("is_word").agg(
                zero_if_null(F.sum("count")), count("*")
            )
            n_tokens, vocab_size = totals.first()
            n_shards = max(
                get_shuffle_partitions(spark), -(-n_tokens // tokens_per_shard)
            )
            model = cls(
                qualify_path(spark, folder),
                order,
                discount,
                n_shards,
                n_tokens,
                vocab_size,
            )
            write_arrays(
                model._routing_file, Routing.of(counts, n_tokens, n_shards)._asdict()
            )
            model._write_tries(texts, qualify_path(spark, scratch.folder))
        write_json_record(spark, f"{folder}/model.json", asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a trained model from ``folder``."""
        if (record := read_json_record(spark, f"{folder}/model.json")) is None:
            raise FileNotFoundError(f"{folder} holds no finished model")
        return cls(**record | {"folder": qualify_path(spark, folder)})

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and the text's log10 probability per row.

        ``score`` uses the full model and ``unigram_score`` its exact, unquantised unigram level.
        Null or empty text is scored as a single end token. Rows are scored independently, so null
        IDs and duplicates are preserved, and empty input gives no rows. Other columns are ignored.
        """

        def score_subset(subset: DataFrame) -> DataFrame:
            texts = subset.select(doc_id(), document_text())
            requests = exchange.send(texts, self._ask, self.shards, self._questions)
            by_shard = requests.repartitionById(self.shards, "shard")
            responses = map_batches(by_shard, self._reply, exchange.MESSAGES_SCHEMA)
            return exchange.process_responses(
                responses, self._answers, self._conclude, _SCORES_SCHEMA
            )

        return exchange.score_in_passes(docs, score_subset, _MAX_PASSES)

    @property
    def _tallies(self) -> BitFields:
        return BitFields([_RANK_BITS] * self.order + [3])

    @property
    def _questions(self) -> BitFields:
        return BitFields([_RANK_BITS] * self.order)

    @property
    def _answers(self) -> BitFields:
        return BitFields([31] + [8, 8] * (self.order - 1))

    @property
    def _hot_file(self) -> str:
        return f"{self.folder}/hot"

    def _hot(self) -> HotPrefixes:
        return HotPrefixes(**mmap_arrays(self._hot_file))

    @property
    def _routing_file(self) -> str:
        return f"{self.folder}/routing"

    def _routing(self) -> Routing:
        return Routing(**mmap_arrays(self._routing_file))

    def _trie_file(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:06d}.trie"

    def _write_tries(self, texts: DataFrame, staging_dir: str) -> None:
        """Stage a count trie per shard, aggregate hot prefix counts, then finalise each trie."""
        spark = texts.sparkSession
        shard_ids = exchange.all_shard_ids(spark, self.shards)
        blocks = map_texts(texts, self._tally, "shard int, payload binary")
        blocks = blocks.union(shard_ids.withColumn("payload", lit(b"")))
        by_shard = blocks.repartitionById(self.shards, "shard")
        totals = (
            map_groups(
                by_shard,
                ["shard"],
                partial(self._draft, staging_dir),
                _HOT_COUNTS_SCHEMA,
            )
            .groupBy("hot", "context")
            .agg(
                F.sum("occurrences").alias("occurrences"),
                F.sum("followers").alias("followers"),
            )
            .toArrow()
        )
        totals = {name: totals[name].to_numpy() for name in HOT_COUNT_COLUMNS}
        hot = HotPrefixes.of(totals, len(self._routing().hot_keys), self.discount)
        write_arrays(self._hot_file, hot._asdict())
        finalised = map_batches(
            shard_ids, partial(self._finish, staging_dir), "shard int"
        )
        finalised.write.format("noop").mode("append").save()

    def _tally(self, chunk: pa.RecordBatch) -> Columns:
        ngrams = NGrams.of(chunk["text"], self.order)
        codes, shard_ids, inverse = self._routing().address(ngrams, self.shards)
        return exchange.encode_shard_payloads(
            np.vstack([codes.T, np.bincount(inverse)]).T, shard_ids, self._tallies
        )

    def _draft(self, staging_dir: str, blocks: pa.Table) -> Columns:
        """Stage a shard's count trie and return its partial counts for the hot prefixes."""
        rows = self._tallies.rows(blocks["payload"])
        counts = Counts.of(rows[:, :-1], rows[:, -1], self._routing())
        write_arrays(
            f"{staging_dir}/{blocks['shard'][0]}",
            build_count_trie(counts, self.discount),
        )
        return counts.hot_shares()

    def _finish(
        self, staging_dir: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        hot = self._hot()
        for shard in (
            shard for batch in batches for shard in batch["shard"].to_pylist()
        ):
            count_trie = mmap_arrays(f"{staging_dir}/{shard}")
            write_arrays(
                self._trie_file(shard),
                finalise_trie(count_trie, hot, self.order, self.discount),
            )
            yield {"shard": [shard]}

    def _ask(self, chunk: pa.RecordBatch) -> exchange.LookupRequest:
        ngrams = NGrams.of(chunk["text"], self.order)
        metadata = {"doc_id": chunk["doc_id"].to_pylist(), "n_tokens": ngrams.tokens}
        return exchange.LookupRequest(
            *self._routing().address(ngrams, self.shards), metadata
        )

    def _reply(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Serve lookup requests for the shard matching this task's partition ID."""
        trie = mmap_arrays(self._trie_file(TaskContext.get().partitionId()))
        lookup = partial(walk_trie, trie, self._hot(), self._routing())
        for messages in chunks(batches, "payload"):
            yield exchange.reply(
                pa.table(messages), self._questions, self._answers, lookup
            )

    def _conclude(self, metadata: Columns, answers: np.ndarray) -> Columns:
        """Interpolate scores. Position i predicts the next token from n-grams starting up to i."""
        token_counts = metadata["n_tokens"]
        offsets = lengths_to_offsets(token_counts)
        codes = answers[:, 1:]
        occurrences = np.roll(answers[:, 0], -1)
        occurrences[offsets[1:] - 1] = answers[offsets[:-1], 0]

        probability = unigram_prob = (occurrences + 1) / (
            self.tokens + self.distinct + 1
        )
        position_in_text = concat_ranges(0, token_counts)
        for lag in range(self.order - 1):
            backoff_codes, prob_codes = (
                np.roll(codes[:, 2 * lag + i], lag) for i in (0, 1)
            )
            interpolated = (
                PROBABILITY_CODEBOOK[prob_codes]
                + BACKOFF_CODEBOOK[backoff_codes] * probability
            )
            probability = np.where(position_in_text >= lag, interpolated, probability)
        return metadata | {
            "n_known": segment_sums(occurrences > 0, token_counts),
            "unigram_score": segment_sums(np.log10(unigram_prob), token_counts),
            "score": segment_sums(np.log10(np.minimum(probability, 1)), token_counts),
        }
