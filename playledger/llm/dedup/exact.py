"""Exact deduplication using a sharded cuckoo filter of indexed texts.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space. Only their SHA-256 digests are shuffled to the filters. A filter miss means the text is
definitely new and needs no further checks. Hits are verified against the full text, so false
positives cost time but do not affect the result.
"""

from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    when,
    xxhash64,
)

from playledger.functions.columns import evaluate_once
from playledger.llm.common.documents import (
    WHITESPACE,
    select_chosen_rows,
    doc_id,
    text_hash,
    document_text,
)
from playledger.llm.common.tasks import Columns, map_groups, map_shard_pairs
from playledger.llm.dedup.cuckoo import CuckooFilter
from playledger.operators.joins import LookupTable, lookup_join
from playledger.operators.lineage import workspace, materialize_to_parquet
from playledger.operators.skew import HotKeys, get_shuffle_partitions

DIGESTS_PER_SHARD = 500_000

_DIGEST_BYTES = 32
_FILTERS_SCHEMA = "shard int, slots binary"
_CONTENT_SCHEMA = "digest binary, owner_id long, content string"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find duplicates within ``docs`` by running :meth:`TextIndex.review` on an empty index."""
    return TextIndex.empty(docs.sparkSession, docs.count()).review(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per text, choosing the smallest id and preserving all columns."""
    return select_chosen_rows(docs, _select_kept_keys(find_exact_duplicates(docs)))


@dataclass(frozen=True)
class TextIndex:
    """An index of a corpus's texts: one cuckoo filter per shard, backed by a ``content`` table.

    The index is immutable. Inserts and deletes return a new index, so a failed job or a lost
    executor cannot leave the filters and content inconsistent.
    """

    shards: int
    filters: DataFrame
    content: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, expected_texts: int) -> Self:
        """Create an empty index with enough shards for ``expected_texts``. Filters grow as needed."""
        num_shards = max(
            get_shuffle_partitions(spark), -(-expected_texts // DIGESTS_PER_SHARD)
        )
        filters, content = (
            spark.range(1)
            .select(inline(array().cast(f"array<struct<{schema}>>")))
            .limit(0)
            for schema in (_FILTERS_SCHEMA, _CONTENT_SCHEMA)
        )
        return cls(num_shards, filters, content)

    @classmethod
    def load(cls, spark: SparkSession, name: str) -> Self:
        """Load the index saved under ``name``."""
        filters = spark.table(f"{name}_filters")
        num_shards = filters.schema["shard"].metadata["shards"]
        return cls(num_shards, filters, spark.table(f"{name}_content"))

    def save(self, name: str) -> Self:
        """Save the index as two new catalog tables.

        Content is bucketed by digest so that later hits can be verified without shuffling it.
        """
        partitioned = self.content.repartition(self.shards, "digest")
        partitioned.write.bucketBy(self.shards, "digest").saveAsTable(f"{name}_content")
        filters = self.filters.withMetadata("shard", {"shards": self.shards})
        filters.write.saveAsTable(f"{name}_filters")
        return self.load(filters.sparkSession, name)

    def review(self, docs: DataFrame) -> DataFrame:
        """Return a deduplication decision for each row of ``docs``.

        The output columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
        and ``text_hash``. ``keep_id`` is the canonical document for the text: the indexed one if
        present, otherwise the smallest id in ``docs``. ``group_size`` counts the rows of ``docs``
        with that text.

        Texts are compared in full, and a null text is treated as empty. A null id is kept only if
        the text has no other id. Rows with the same id and text are all counted and get the same
        decision. Empty input returns no rows. Other columns are ignored.
        """
        # The second hash distinguishes different texts even if their digests collide.
        dedup_key = concat("digest", xxhash64("content").cast("string").cast("binary"))
        texts = _normalise_and_hash(docs)
        with workspace(docs.sparkSession) as ws:
            doc_hashes = ws.store(
                texts.withColumn("identity", dedup_key).drop("content")
            )
            hot_keys = HotKeys.find(doc_hashes, ["digest"])
            groups = (
                hot_keys.join(
                    hot_keys.spread(texts.drop("text_hash")),
                    self._hits(doc_hashes),
                    "semi",
                )
                .groupBy(dedup_key.alias("identity"), "content")
                .agg(
                    F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")
                )
                .withColumn("digest", substring("identity", 1, _DIGEST_BYTES))
            )
            verified = self._verified(groups).drop("digest", "content")
            is_indexed = coalesce("is_live", lit(False))
            keep_id = when(is_indexed, col("owner_id")).otherwise(
                coalesce("first_id", "doc_id")
            )
            return materialize_to_parquet(
                lookup_join(doc_hashes, verified, ["identity"]).select(
                    "doc_id",
                    keep_id.alias("keep_id"),
                    coalesce("group_size", lit(1)).alias("group_size"),
                    (~is_indexed & keep_id.eqNullSafe(col("doc_id"))).alias("kept"),
                    lower(F.hex("digest")).alias("text_sha256"),
                    "text_hash",
                )
            )

    def insert(self, docs: DataFrame) -> tuple[Self, DataFrame]:
        """Return a new index with the new texts of ``docs`` added, and the :meth:`review` decisions.

        A filter that overflows is rebuilt with more capacity from the digests in its shard.
        """
        decisions = self.review(docs)
        new_texts = _normalise_and_hash(
            select_chosen_rows(
                docs.select("doc_id", "text"), _select_kept_keys(decisions)
            )
        )
        new_texts = materialize_to_parquet(
            new_texts.select("digest", col("doc_id").alias("owner_id"), "content")
        )
        content = self.content.unionByName(new_texts)
        with workspace(docs.sparkSession) as ws:
            filters = ws.store(
                map_shard_pairs(
                    self._keys(new_texts), self.filters, _add, _FILTERS_SCHEMA
                )
            )
            overflowed = LookupTable.of(filters.filter(isnull("slots")).select("shard"))
            if overflowed.row_count:
                keys = overflowed.join_to(self._keys(content), ["shard"], "semi")
                filters = filters.dropna().union(
                    map_groups(keys, ["shard"], _rebuild_filter, _FILTERS_SCHEMA)
                )
            return (
                replace(self, filters=materialize_to_parquet(filters), content=content),
                decisions,
            )

    def delete(self, docs: DataFrame) -> Self:
        """Return a new index without the texts of ``docs``. Texts not in the index are ignored."""
        requested = _normalise_and_hash(docs).select("digest", "content").distinct()
        deleted = materialize_to_parquet(
            self._verified(requested).filter("is_live").select("digest")
        )
        filters = materialize_to_parquet(
            map_shard_pairs(
                self._keys(deleted), self.filters, _remove_from_filter, _FILTERS_SCHEMA
            )
        )
        content = self.content.join(deleted.hint("merge"), "digest", "anti")
        return replace(self, filters=filters, content=content)

    def _hits(self, doc_hashes: DataFrame) -> DataFrame:
        """Return digests that may be indexed or duplicated, pre-aggregating per input partition."""
        digest_counts = doc_hashes.groupBy(
            spark_partition_id().alias("task"), "digest"
        ).count()
        digest_counts = digest_counts.select(self._shard(), "digest", "count")
        return map_shard_pairs(
            digest_counts, self.filters, _probe_filter, "digest binary"
        )

    def _verified(self, texts: DataFrame) -> DataFrame:
        """Look up distinct texts, adding ``owner_id`` and ``is_live`` (the indexed content matches)."""
        stored = self.content.withColumnRenamed("content", "stored").hint("merge")
        joined = texts.join(stored, "digest", "left")
        return joined.withColumn("is_live", col("stored") == col("content")).drop(
            "stored"
        )

    def _keys(self, texts: DataFrame) -> DataFrame:
        return texts.select(self._shard(), col("digest").alias("digest"))

    def _shard(self) -> Column:
        return pmod(F.hash("digest"), lit(self.shards)).alias("shard")


def _normalise_and_hash(docs: DataFrame) -> DataFrame:
    # The pattern skips single spaces, which make up most whitespace runs and need no replacement.
    content = regexp_replace(document_text(), rf"[{WHITESPACE}]{{2,}}|[\x09-\x0D]", " ")
    normalised = docs.select(
        doc_id(), text_hash(), evaluate_once(content).alias("content")
    )
    digest = unhex(sha2("content", 8 * _DIGEST_BYTES))
    return normalised.withColumn("digest", evaluate_once(digest))


def _select_kept_keys(decisions: DataFrame) -> DataFrame:
    kept_groups = decisions.filter("kept").groupBy("text_sha256", "doc_id")
    return kept_groups.agg(F.min("text_hash").alias("text_hash"))


def _probe_filter(shard: int, sightings: pa.Table, stored: pa.Table) -> Columns:
    """Find candidate duplicates by probing the shard's filter and a filter of digests seen so far."""
    shard_filter = _load_filter(stored)
    seen_filter = CuckooFilter.holding([])
    seen_digests, hits = [], set()
    for digest, count in zip(
        sightings["digest"].to_pylist(), sightings["count"].to_pylist()
    ):
        if (
            count > 1
            or digest in hits
            or digest in seen_filter
            or digest in shard_filter
        ):
            hits.add(digest)
        else:
            seen_digests.append(digest)
            if not seen_filter.add(digest):
                seen_filter = CuckooFilter.holding(seen_digests)
    return {"digest": list(hits)}


def _add(shard: int, keys: pa.Table, stored: pa.Table) -> Columns:
    shard_filter = _load_filter(stored)
    all_added = all(map(shard_filter.add, keys["digest"].to_pylist()))
    return {"shard": [shard], "slots": [bytes(shard_filter) if all_added else None]}


def _remove_from_filter(shard: int, keys: pa.Table, stored: pa.Table) -> Columns:
    shard_filter = _load_filter(stored)
    for digest in keys["digest"].to_pylist():
        shard_filter.remove(digest)
    return {"shard": [shard], "slots": [bytes(shard_filter)]}


def _rebuild_filter(keys: pa.Table) -> Columns:
    resized_filter = CuckooFilter.holding(keys["digest"].to_pylist())
    return {"shard": keys["shard"][:1], "slots": [bytes(resized_filter)]}


def _load_filter(stored: pa.Table) -> CuckooFilter:
    return (
        CuckooFilter(stored["slots"][0].as_py())
        if len(stored)
        else CuckooFilter.holding([])
    )
