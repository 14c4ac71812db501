from dataclasses import replace
from hashlib import sha256
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from playledger.llm import queries
from playledger.llm.dedup.cuckoo import CuckooFilter
from playledger.llm.dedup.exact import TextIndex, drop_exact_duplicates
from playledger.registry import get_sql_definition
from tests.building import physical_plan
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents

DIGESTS = [sha256(str(i).encode()).digest() for i in range(40_000)]


def collect_decisions(decisions) -> list[tuple]:
    return sorted(collect_rows(decisions.select("doc_id", "keep_id", "kept")))


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.holding(DIGESTS[:20_000])))
    assert all(digest in cuckoo_filter for digest in DIGESTS[:20_000])
    assert sum(digest in cuckoo_filter for digest in DIGESTS[20_000:]) < 10


def test_remove_preserves_other_digests_despite_fingerprint_collision():
    colliding_digest = DIGESTS[0][:12] + bytes(20)
    cuckoo_filter = CuckooFilter.holding([*DIGESTS[:2_000], colliding_digest])
    for digest in DIGESTS[:1_000]:
        cuckoo_filter.remove(digest)
    assert all(
        digest in cuckoo_filter for digest in [*DIGESTS[1_000:2_000], colliding_digest]
    )
    assert sum(digest in cuckoo_filter for digest in DIGESTS[1:1_000]) < 3
    with pytest.raises(KeyError):
        cuckoo_filter.remove(DIGESTS[5])


def test_cuckoo_filter_overflows_only_at_high_load_factor():
    cuckoo_filter = CuckooFilter(bytes(2 * 4096))
    num_added = next(
        count for count, digest in enumerate(DIGESTS) if not cuckoo_filter.add(digest)
    )
    assert 0.9 * 4096 < num_added <= 4096


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_exact_duplicates_match_sql_definition(request, session, tables):
    spark, data_dir = map(request.getfixturevalue, (session, tables))
    path = Path(data_dir, "documents.parquet")
    files = path / "*.parquet" if path.is_dir() else path
    with duckdb.connect() as conn:
        conn.read_parquet(str(files)).to_view("documents")
        expected = conn.sql(get_sql_definition(queries.exact_copies)).fetchall()
    assert_same_rows(collect_rows(queries.exact_copies(spark, data_dir)), expected)


def test_deduplicates_hot_keys_and_repeated_rows(spark, at_scale):
    rows = [(n, "same text") for n in range(5, 300)] + [
        (5, "same  text"),
        (None, "same\ntext"),
    ]
    rows += [
        (1, "Same text"),
        (1, "Same text"),
        (2, " same text"),
        (None, None),
        (None, ""),
    ]
    deduplicated = drop_exact_duplicates(documents(spark, rows))
    assert_same_rows(
        collect_rows(deduplicated.select("doc_id")), [(5,), (1,), (2,), (None,)]
    )


def test_index_matches_inserted_texts_until_deleted(spark):
    index, decisions = TextIndex.empty(spark, 10).insert(
        documents(spark, [(5, "a"), (6, "b"), (7, "a")])
    )
    assert collect_decisions(decisions) == [(5, 5, True), (6, 6, True), (7, 5, False)]
    new_docs = documents(spark, [(1, "a"), (2, "b"), (3, "c")])
    assert collect_decisions(index.review(new_docs)) == [
        (1, 5, False),
        (2, 6, False),
        (3, 3, True),
    ]
    index = index.delete(documents(spark, [(0, "a"), (0, "a"), (0, "never live")]))
    assert collect_decisions(index.review(new_docs)) == [
        (1, 1, True),
        (2, 6, False),
        (3, 3, True),
    ]
    occupied_slots = [
        slot
        for row in index.filters.collect()
        for slot in CuckooFilter(row.slots).slots
        if slot
    ]
    assert len(occupied_slots) == 1


def test_overflowing_filters_are_rebuilt_from_saved_content(spark):
    def make_docs(start: int, stop: int):
        return documents(spark, [(n, f"text {n}") for n in range(start, stop)])

    small = (
        TextIndex.empty(spark, 10)
        .insert(make_docs(0, 50))[0]
        .save("texts_before_growth")
    )
    assert "Bucketed: true" in physical_plan(small._verified(small.content.limit(5)))
    resized, _ = TextIndex.load(spark, "texts_before_growth").insert(
        make_docs(50, 3_000)
    )
    capacities = [
        index.filters.agg(F.sum(length("slots"))).first()[0] // 2
        for index in (small, resized)
    ]
    assert capacities[0] < 3_000 < capacities[1]
    assert collect_decisions(resized.review(make_docs(0, 3_001)).filter("kept")) == [
        (3_000, 3_000, True)
    ]


def test_digest_match_is_verified_against_stored_text(spark):
    index, _ = TextIndex.empty(spark, 10).insert(documents(spark, [(1, "a")]))
    # Simulate a hash collision by storing a different text under the same digest.
    colliding_index = replace(
        index, content=index.content.withColumn("content", lit("other"))
    )
    assert collect_decisions(colliding_index.review(documents(spark, [(2, "a")]))) == [
        (2, 2, True)
    ]
