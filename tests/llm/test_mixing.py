import re
from collections import Counter
from fractions import Fraction

import pytest

from playledger.llm import queries
from playledger.llm.mixing import Mixture, unimax_mixture, mix_sources, schedule_sources
from tests.building import physical_plan
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def make_source_docs(spark, doc_counts: dict, num_partitions: int = 3):
    """Create the given number of ten-character documents for each source."""
    sources = Counter(doc_counts).elements()
    return documents(
        spark,
        [(n, f"{n:010}", "en", source) for n, source in enumerate(sources)],
        num_partitions,
    )


@pytest.mark.parametrize(
    "shares",
    [[1], [1, 1], [5, 3, 2], [11, 7, 1, 13], [20, *[1] * 20]],
    ids=["alone", "tied", "round", "primes", "one heavy among many light"],
)
def test_every_schedule_prefix_is_within_one_block_of_target(spark, shares):
    weights = {f"s{i}": share for i, share in enumerate(shares)}
    docs = make_source_docs(
        spark, {source: 3 * share for source, share in weights.items()}
    )
    rows = (
        schedule_sources(docs, Mixture(weights), block_chars=10)
        .orderBy("slot")
        .collect()
    )
    assert [row.slot for row in rows] == list(range(3 * sum(shares)))
    source_counts = Counter()
    for num_slots, row in enumerate(rows, 1):
        source_counts[row.source] += 1
        assert row.release <= row.slot < row.deadline
        assert all(
            abs(source_counts[s] - Fraction(w * num_slots, sum(shares))) < 1
            for s, w in weights.items()
        )


def test_budget_is_allocated_by_weight(spark):
    docs = make_source_docs(
        spark, {"a": 300, "b": 50, "c": 50, "unnamed": 30, None: 30, "banned": 5}
    )
    mixture = Mixture(
        {"a": 0.4, "b": 0.3, "c": 0.1, None: 0.2, "banned": 0}, budget_chars=1_000
    )
    mixed_sources = [
        row.source for row in mix_sources(docs, mixture, block_chars=10).collect()
    ]
    source_counts = Counter(source or "unnamed" for source in mixed_sources)
    assert source_counts == {"a": 40, "b": 30, "c": 10, "unnamed": 20}
    assert Counter(mixed_sources[:10])["a"] == 4


def test_sources_without_weight_are_listed_but_not_scheduled(spark):
    schedule = schedule_sources(
        make_source_docs(spark, {"a": 1, "b": 1}), Mixture({"a": 1, "gone": 1})
    )
    assignments = collect_rows(schedule.select("doc_id", "slot", "selected"))
    assert sorted(assignments) == [(0, 0, True), (1, None, False)]


def test_unimax_caps_only_large_sources(spark):
    docs = make_source_docs(
        spark, {"hot": 60, "big": 25, "small": 10, "tiny": 3, None: 2}
    )
    quotas = unimax_mixture(docs, share=0.5).table.select("source", "quota")
    assert dict(collect_rows(quotas)) == {
        None: 20,
        "tiny": 30,
        "small": 100,
        "big": 175,
        "hot": 175,
    }


@pytest.mark.parametrize("count", [1_000, 5_000])
def test_small_sources_are_fully_selected_regardless_of_source_count(
    spark, at_scale, count
):
    small_sources = {f"s{i}": 2 for i in range(count)}
    docs = make_source_docs(spark, {"hot": count} | small_sources)
    selected = schedule_sources(docs, unimax_mixture(docs)).filter("selected")
    assert (
        Counter(row.source for row in selected.collect())
        == {"hot": count * 2 // 5} | small_sources
    )


def test_each_of_many_sources_is_within_one_block_of_target(spark):
    sizes = {"hot": 900, None: 3, "": 40} | {f"s{i}": 1 + i % 7 for i in range(400)}
    docs = make_source_docs(spark, sizes)
    rows = (
        schedule_sources(docs, unimax_mixture(docs), block_chars=10)
        .orderBy("slot")
        .collect()
    )
    assert len({row.slot for row in rows}) == len(rows)
    source_counts, budget = Counter(), 0.8 * len(rows)
    for row in rows:
        assert row.block == source_counts[row.source]
        assert row.release <= row.slot < row.deadline
        assert row.weight * row.slot - 1 < row.block < row.weight * (row.slot + 1)
        assert row.source == "hot" or row.weight == pytest.approx(
            sizes[row.source] / budget, 0.01
        )
        source_counts[row.source] += 1
    assert source_counts == sizes


def test_source_gets_full_quota_when_schedule_rounds_its_weight_down(spark):
    docs = make_source_docs(spark, {"big": 20_000, "small": 5})
    manual_mixture = Mixture({"big": 15_999, "small": 5}, budget_chars=160_040)
    for mixture in (manual_mixture, unimax_mixture(docs)):
        source_counts = (
            schedule_sources(docs, mixture).filter("selected").groupBy("source").count()
        )
        assert dict(collect_rows(source_counts)) == {"big": 15_999, "small": 5}


def test_order_depends_on_seed_but_not_partitioning(spark):
    def collect_schedule(num_partitions: int, seed: int) -> list[tuple]:
        docs = make_source_docs(spark, {"a": 40, "b": 20}, num_partitions)
        return sorted(
            collect_rows(schedule_sources(docs, Mixture({"a": 2, "b": 1}), 25, seed))
        )

    assert (
        collect_schedule(1, seed=0)
        == collect_schedule(7, seed=0)
        != collect_schedule(7, seed=1)
    )


def test_edge_case_rows_are_scheduled_once_at_contiguous_positions(spark, odd_dir):
    rows = queries.source_schedule(spark, odd_dir).orderBy("slot", "position").collect()
    distinct = {row[:2] for row in EDGE_CASE_ROWS}
    expected = [(doc_id, max(len(text or ""), 1)) for doc_id, text in distinct]
    assert_same_rows([(row.doc_id, row.n_chars) for row in rows], expected)
    source_offsets = Counter()
    for row in rows:
        assert row.position == source_offsets[row.source]
        source_offsets[row.source] += row.n_chars


def test_plan_has_no_single_partition_shuffle_or_python_execution(spark, odd_dir):
    plan = physical_plan(queries.source_schedule(spark, odd_dir))
    assert not re.search("SinglePartition|Python|Arrow|ExistingRDD", plan)


def test_tiny_weight_gets_nonzero_share():
    assert Mixture({"a": 1, "b": 1e-9, "c": 0}).shares() == [4096, 1, 0]


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0}, {"a": -1, "b": 2}, {"a": float("nan")}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)
