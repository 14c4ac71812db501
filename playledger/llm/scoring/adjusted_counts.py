"""Kneser-Ney adjusted counts for every n-gram in a corpus, stored in shards of bounded size.

Highest-order n-grams use raw counts. Lower orders use continuation counts (the number of distinct
preceding words). N-grams are partitioned last word first, so each is co-located with its
extensions. Only the few hot n-grams, whose extensions span shards, need cross-shard aggregation.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, size

from playledger.functions.columns import zero_if_null
from playledger.llm.common.array_files import Arrays, mmap_arrays, write_arrays
from playledger.llm.common.arrays import from_binary, factorize
from playledger.llm.common.documents import document_text
from playledger.llm.common.tasks import Columns, map_groups, map_texts
from playledger.llm.common.words import START, hash_rows
from playledger.llm.scoring import exchange, varints
from playledger.llm.scoring.payloads import Varints
from playledger.llm.scoring.routing import NGrams, Routing, prefix_counts
from playledger.operators.lineage import Workspace, workspace
from playledger.operators.skew import get_shuffle_partitions
from playledger.sources.files import qualify_path

_SHARD_TOKENS = 1 << 19

# Number of n-grams per length and count. Hot n-grams are listed individually with their word codes.
_SUMMARY_SCHEMA = "length int, count long, grams long, codes array<long>"


class Level(NamedTuple):
    """A shard's distinct n-grams of one length, as rows of word ``codes`` and as hashed ``keys``.

    ``suffixes`` maps each n-gram of the next level to the index of its suffix in this level.
    """

    codes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    is_hot: np.ndarray
    suffixes: np.ndarray


@dataclass(frozen=True)
class AdjustedCounts:
    """Counts for n-grams of up to ``order`` words, stored in a shared ``folder``."""

    folder: str
    order: int
    shards: int

    @classmethod
    def of(cls, docs: DataFrame, order: int, work: Workspace) -> tuple[Self, DataFrame]:
        """Count n-grams in ``text``. Also return ``grams`` totals by ``length`` and ``count``."""
        spark = docs.sparkSession
        with workspace(spark) as scratch:
            texts = scratch.store(docs.select(document_text()))
            prefixes = scratch.store(
                prefix_counts(texts, max(order, 2), NGrams.backwards)
            )
            tokens = (
                prefixes.filter("is_word").agg(zero_if_null(F.sum("count"))).first()[0]
            )
            shards = max(get_shuffle_partitions(spark), -(-tokens // _SHARD_TOKENS))
            counts = cls(qualify_path(spark, work.folder), order, shards)
            write_arrays(
                f"{counts.folder}/routing",
                Routing.of(prefixes, tokens, shards)._asdict(),
            )
            partial_counts = map_texts(
                texts, counts._tally, "shard int, payload binary"
            )
            placeholders = exchange.all_shard_ids(spark, shards).withColumn(
                "payload", lit(b"")
            )
            by_shard = partial_counts.union(placeholders).repartitionById(
                shards, "shard"
            )
            summary = work.store(
                map_groups(by_shard, ["shard"], counts._draft, _SUMMARY_SCHEMA)
            )
        hot_summary = counts._share_hot(summary.filter(isnotnull("codes")))
        return counts, summary.filter(isnull("codes")).drop("codes").union(hot_summary)

    def routing(self) -> Routing:
        """Load the routing table that assigns n-grams to shards."""
        return Routing(**mmap_arrays(f"{self.folder}/routing"))

    def levels(self, shard: int) -> list[Level]:
        """Load a shard's n-grams plus all hot n-grams, one level per length from unigrams up."""
        encoded_counts = mmap_arrays(f"{self.folder}/tallies-{shard}")["tallies"]
        return self._levels(encoded_counts, mmap_arrays(f"{self.folder}/hot"))

    def _tally(self, chunk: pa.RecordBatch) -> Columns:
        ngrams = NGrams.backwards(chunk["text"], self.order)
        codes, shard_ids, ngram_ids = self.routing().address(ngrams, self.shards)
        partial_counts = np.column_stack([codes, np.bincount(ngram_ids)])
        return exchange.encode_shard_payloads(
            partial_counts, shard_ids, Varints(self.order + 1)
        )

    def _draft(self, blocks: pa.Table) -> Columns:
        """Write a shard's partial counts and return its count-of-counts summary."""
        encoded_counts = from_binary(blocks["payload"])[0]
        write_arrays(
            f"{self.folder}/tallies-{blocks['shard'][0]}", {"tallies": encoded_counts}
        )
        summary = {"length": [], "count": [], "grams": [], "codes": []}
        for length, level in enumerate(self._levels(encoded_counts, {}), 1):
            counts, num_ngrams = np.unique(
                level.counts[~level.is_hot], return_counts=True
            )
            hot_codes = level.codes[level.is_hot].tolist()
            is_ngram = _is_ngram(level.keys[level.is_hot], length)
            summary["length"] += [length] * (len(counts) + len(hot_codes))
            summary["count"] += counts.tolist() + level.counts[level.is_hot].tolist()
            summary["grams"] += num_ngrams.tolist() + is_ngram.astype(int).tolist()
            summary["codes"] += [None] * len(counts) + hot_codes
        return summary

    def _share_hot(self, partial_counts: DataFrame) -> DataFrame:
        """Aggregate hot n-gram counts across shards, write the totals, and return their summary."""
        length = size("codes")
        # An extension that is itself hot appears in many shards, so deduplicate and count it here.
        extensions = (
            partial_counts.select("codes", "grams").distinct().filter(length > 1)
        )
        totals = (
            partial_counts.select("codes", "count")
            .union(extensions.select(F.slice("codes", 1, length - 1), "grams"))
            .groupBy("codes")
            .agg(F.sum("count").alias("count"))
        )
        rows = {}
        for codes, count in totals.collect():
            rows.setdefault(str(len(codes)), []).append([*codes, count])
        write_arrays(
            f"{self.folder}/hot",
            {n: np.array(hot, np.int64) for n, hot in rows.items()},
        )
        return totals.select(length, "count", lit(1))

    def _levels(self, encoded_counts: np.ndarray, hot_counts: Arrays) -> list[Level]:
        routing = self.routing()
        rows = varints.decode(encoded_counts).reshape(-1, self.order + 1)
        levels = []
        for length in range(self.order, 0, -1):
            num_local = len(rows)
            rows = np.concatenate([rows, hot_counts.get(str(length), rows[:0])])
            keys = hash_rows(routing.word_hashes(rows[:, :-1]))
            ngram_ids, first_indices = factorize(keys)
            counts = np.bincount(ngram_ids, rows[:, -1]).astype(np.int64)
            counts[ngram_ids[num_local:]] = rows[num_local:, -1]
            codes = rows.take(first_indices, 0)[:, :-1]
            keys = keys[first_indices]
            counts *= _is_ngram(keys, length)
            is_hot = routing.is_hot(keys) if levels else np.zeros(len(keys), bool)
            levels.append(Level(codes, keys, counts, is_hot, ngram_ids[:num_local]))
            rows = np.column_stack([codes[:, :-1], ~is_hot])
        return levels[::-1]


def _is_ngram(keys: np.ndarray, length: int) -> np.ndarray:
    """Return False for sequences of only start tokens, which are contexts but not n-grams."""
    return keys != hash_rows(np.full((1, length), START))
