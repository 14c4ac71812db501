import random

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import queries
from playledger.llm.dedup.components import LINKS_SCHEMA, connected_components
from playledger.llm.dedup.near import find_near_duplicates, drop_near_duplicates
from playledger.llm.dedup.sketches import FALSE_NEGATIVE_RATE, Similarity
from playledger.operators.lineage import workspace
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, generate_prose
from tests.llm.plain import expected_near_duplicate_rows, shingles


def generate_near_duplicates(num_texts: int, seed: int) -> list[str]:
    """Generate small edits of earlier texts, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_prose(seed, 150)]
    for i in range(1, num_texts):
        parent = texts[0] if rng.random() < 0.6 else rng.choice(texts)
        texts.append(
            replace_words(parent, rng.choice([1, 1, 2, 4, 5, 6]), 1_000 * seed + i)
        )
    return rng.sample(texts, num_texts)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 0.99, 1])
def test_lsh_banding_meets_target_false_negative_rate(threshold):
    num_bands, rows_per_band = Similarity(threshold=threshold).banding
    assert (1 - threshold**rows_per_band) ** num_bands <= FALSE_NEGATIVE_RATE


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    similarity = Similarity(3, 0.85)
    texts = [*generate_near_duplicates(60, seed=1), generate_prose(99, 150)]
    _, _, sketches = similarity.summarise(pa.array(texts))
    shingle_sets = [shingles(text, 3) for text in texts]
    jaccard = np.array(
        [[len(a & b) / len(a | b) for b in shingle_sets] for a in shingle_sets]
    )
    estimates = similarity.estimates(sketches, sketches)
    assert np.abs(estimates - jaccard)[jaccard > 0.8].mean() < 0.025
    assert similarity.may_reach(estimates)[jaccard >= 0.85].all()
    assert not similarity.may_reach(estimates)[jaccard < 0.55].any()


def test_edge_case_rows_match_brute_force(spark, odd_dir):
    expected = expected_near_duplicate_rows(EDGE_CASE_ROWS, 3, "0.85")
    assert_same_rows(collect_rows(queries.near_copies(spark, odd_dir)), expected)


@pytest.mark.parametrize("block_texts", [8, 256])
def test_large_clusters_near_threshold_match_brute_force(spark, at_scale, block_texts):
    prefix = generate_prose(7, 120)
    shared_prefix_texts = [
        f"{prefix} {generate_prose(seed, 25)}" for seed in range(100, 150)
    ]
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(150, seed=2),
                *shared_prefix_texts,
                *generate_near_duplicates(20, seed=3),
                *[generate_prose(8)] * 100,
            ]
        )
    )
    result = find_near_duplicates(
        documents(spark, rows), Similarity(3, 0.85), block_texts
    )
    assert_same_rows(
        collect_rows(result), expected_near_duplicate_rows(rows, 3, "0.85")
    )


def test_pair_matches_at_threshold_but_not_just_below(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    texts = [make_text("a", 102), make_text("a", 87)]
    texts += [make_text("b", 102), make_text("b", 86)]
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), Similarity(3, 0.85)
    )
    assert sorted(collect_rows(result.drop("kept"))) == [
        (0, 100, 0),
        (1, 85, 0),
        (2, 100, 2),
        (3, 84, 3),
    ]


def test_keeps_exactly_one_row_per_component(spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 200)
    rows = [
        (3, text),
        (3, text),
        (3, replace_words(text, 1, 1)),
        (4, text.upper()),
        (None, text),
    ]
    rows += [
        (None, other_text),
        (None, replace_words(other_text, 1, 2)),
        (8, ""),
        (9, None),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        collect_rows(deduplicated.select("doc_id")), [(3,), (None,), (8,), (9,)]
    )


def test_connected_components_converge_with_few_edges_per_task(spark):
    chain = random.Random(1).sample(range(300), 300)
    ring = [(1_000 + n, 1_000 + (n + 1) % 100) for n in range(100)]
    star = [(2_200, leaf) for leaf in range(2_000, 2_200)]
    edges = make_df(
        spark, LINKS_SCHEMA, [*zip(chain, chain[1:]), *ring, *star, (7_000, 7_000)]
    )
    with workspace(spark) as scratch:
        components = dict(
            collect_rows(connected_components(edges, scratch, task_links=100))
        )
    non_root_nodes = [*range(1, 300), *range(1_001, 1_100), *range(2_001, 2_201)]
    assert components == {node: node // 1_000 * 1_000 for node in non_root_nodes}
