"""Compare the skew-safe operators with plain Spark or brute force, using low size thresholds."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, rand, spark_partition_id

from playledger.operators import graphs, overlap
from playledger.operators.components import connected_components
from playledger.operators.joins import lookup_join, tiled_join
from playledger.operators.sequences import Sequences
from playledger.operators.skew import HotKeys
from playledger.session import overridden
from tests.building import make_df, physical_plan, shuffle_row_counts
from tests.comparing import assert_same_rows, collect_rows

EDGE_SCHEMA = "src long, dst long, weight double"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have the key 'hot' and a third a null key."""
    rows = [
        (("hot", None, f"key {n % 50}")[n % 3], n * 37 % 1_201, n % 7)
        for n in range(1_200)
    ]
    return make_df(spark, "key string, time long, amount long", rows)


def test_hot_keys_are_detected_and_salted_evenly(skewed, at_scale):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert set(collect_rows(hot_keys.hot_rows(skewed).select("key"))) == {
        ("hot",),
        (None,),
    }
    assert (
        max(
            Counter(
                collect_rows(hot_keys.spread(skewed).select(hot_keys.join_columns))
            ).values()
        )
        < 40
    )


def test_salting_is_deterministic_regardless_of_row_order(skewed, at_scale):
    hot_keys = HotKeys.find(skewed, ["key"])
    partitioned_df = skewed.repartition(3, "time")
    first_df, second_df = (
        hot_keys.spread(partitioned_df.sortWithinPartitions(rand(seed)))
        for seed in (1, 2)
    )
    assert_same_rows(collect_rows(first_df), collect_rows(second_df))


def test_salt_bucket_count_is_proportional_to_hot_key_row_count(spark, at_scale):
    key_expr = "CASE WHEN id < 400 THEN -1 WHEN id < 500 THEN -2 ELSE id END AS key"
    hot_keys = HotKeys.find(spark.range(800).selectExpr(key_expr), ["key"])
    assert (
        sorted(num_buckets for _, num_buckets in collect_rows(hot_keys.keys)) == [8, 32]
        and hot_keys.lanes == 40
    )


def test_small_inputs_have_no_hot_keys(skewed):
    assert not HotKeys.find(skewed, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, at_scale, how):
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("key 2", 2), (None, 3), ("x", 4)]
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], how)
    joins = re.findall(r"(\w+Join) (.*)", physical_plan(salted_df))
    # The lookup table is shuffled by salt; only the bounded list of hot keys is broadcast.
    assert [strategy for strategy, keys in joins if "_key#" not in keys] == [
        "SortMergeJoin"
    ]
    assert all(
        "_lane#" in keys for strategy, keys in joins if strategy == "SortMergeJoin"
    )
    assert_same_rows(
        collect_rows(salted_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize(
    "note", ["note", "binary(note)", "struct(note)", "array(struct(note))"]
)
@pytest.mark.parametrize("text_length, is_broadcast", [(10, True), (3_000, False)])
def test_lookup_broadcasts_by_measured_bytes(
    spark, skewed, note, text_length, is_broadcast
):
    lookup_df = make_df(spark, "key string, note string", [("hot", "x" * text_length)])
    lookup_df = lookup_df.withColumn("note", expr(note))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}):
        assert (
            "Broadcast" in physical_plan(lookup_join(skewed, lookup_df, ["key"]))
        ) == is_broadcast


def test_tiled_join_matches_plain_join(skewed, at_scale):
    left_df = skewed.filter("time < 300").select("key", "time")
    right_df = skewed.filter("time > 1000").selectExpr("key", "time AS other")
    tiled_df = tiled_join(left_df, right_df, "key", tile_rows=20)
    assert_same_rows(
        collect_rows(tiled_df), collect_rows(left_df.join(right_df, "key"))
    )


def test_sliced_sequences_match_window_functions(skewed, at_scale):
    sequences = Sequences.of(skewed, ["key"], ["time"])
    assert (
        max(Counter(collect_rows(sequences.sliced.select("key", "_slice"))).values())
        < 60
    )
    with_totals = sequences.with_previous("amount").with_running_total(
        "total", col("amount")
    )
    numbered_df = with_totals.with_position("nth").rows
    window = "OVER (PARTITION BY key ORDER BY time)"
    assert_same_rows(
        collect_rows(numbered_df.select("time", "previous.amount", "total", "nth")),
        collect_rows(
            skewed.selectExpr(
                "time",
                f"lag(amount) {window}",
                f"sum(amount) {window}",
                f"row_number() {window}",
            )
        ),
    )


def test_duplicate_rows_are_split_across_slices(spark, at_scale):
    duplicates_df = spark.range(800, numPartitions=8).selectExpr(
        "1 AS key", "5 AS time"
    )
    sequences = Sequences.of(duplicates_df, ["key"], ["time"])
    assert max(Counter(collect_rows(sequences.sliced.select("_slice"))).values()) == 100
    assert sequences.with_previous("time").rows.filter("previous IS NULL").count() == 1


def test_connected_components_handle_long_chains_stars_and_small_scopes(spark):
    chain = random.Random(1).sample(range(-150, 150), 300)
    edges = [("large", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("large", 1_050, leaf) for leaf in range(1_000, 1_100)] + [
        ("large", 700, 701)
    ]
    edges += [
        ("small", a, b) for a, b in [(505, 504), (501, 502), (502, 504), (508, 507)] * 2
    ]
    expected = dict.fromkeys(chain, -150) | dict.fromkeys(range(1_000, 1_100), 1_000)
    expected |= dict.fromkeys([501, 502, 504, 505], 501) | {
        507: 507,
        508: 507,
        700: 700,
        701: 700,
    }
    result_df = connected_components(
        make_df(spark, "scope string, a long, b long", edges)
    )
    assert_same_rows(collect_rows(result_df), list(expected.items()))


def test_plan_size_estimate_stays_bounded_across_iterations(spark):
    chain_df = spark.range(2_000).selectExpr("1 AS scope", "id AS a", "id + 1 AS b")
    result_df = connected_components(chain_df, small_scope=1)
    assert (
        result_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**500
    )
    assert sorted(collect_rows(result_df)) == [(node, 0) for node in range(2_001)]


def generate_random_sets(seed: int) -> dict[int, set[int]]:
    """Generate sets with items ranging from rare to near-universal, plus a few identical sets."""
    rng = random.Random(seed)
    item_probabilities = [0.95, 0.9, 0.5, 0.4, 0.3, 0.3, 0.2, 0.2] + [0.05] * 40
    sets = {}
    for owner in range(60):
        scale_factor = rng.choice([0.2, 1, 1, 2.5])
        sets[owner] = {
            item
            for item, probability in enumerate(item_probabilities)
            if rng.random() < (probability if item < 2 else probability * scale_factor)
        }
    return sets | {owner: sets[0] for owner in range(60, 66)}


def create_membership_df(spark, sets):
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    return make_df(spark, "owner long, item long", rows)


def compute_overlap_and_jaccard(sets, a, b) -> tuple[int, float]:
    intersection_size = len(sets[a] & sets[b])
    return intersection_size, intersection_size / max(1, len(sets[a] | sets[b]))


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5)])
def test_similar_pairs_match_brute_force(spark, threshold):
    sets = {owner: items for owner, items in generate_random_sets(1).items() if items}
    pairs = [
        (a, b, *compute_overlap_and_jaccard(sets, a, b))
        for a, b in combinations(sets, 2)
    ]
    result_df = overlap.similar_pairs(create_membership_df(spark, sets), threshold)
    assert_same_rows(
        collect_rows(result_df), [pair for pair in pairs if pair[3] >= float(threshold)]
    )


def test_similar_pairs_have_full_recall_when_all_items_are_frequent(spark):
    rng, sets = random.Random(7), {}
    for owner in range(0, 1_500, 2):
        items = rng.sample(range(60), 16)
        # Each pair is exactly at the Jaccard threshold, where false negatives are most likely.
        sets |= {owner: set(items[:12]), owner + 1: set(items[4:])}
    pairs = (
        (a, b, *compute_overlap_and_jaccard(sets, a, b))
        for a, b in combinations(sets, 2)
    )
    expected = {pair for pair in pairs if pair[3] >= 0.5}
    actual = collect_rows(
        overlap.similar_pairs(create_membership_df(spark, sets), Fraction(1, 2))
    )
    assert_same_rows(actual, list(expected))


@pytest.mark.parametrize(
    "seed, narrow_item, core_items, fewest_shared",
    [
        (2, 0, 64, 2),
        (2, 0, 5, 2),
        (3, 5, 3, 2),
        (4, 20, 64, 1),
        (4, 20, 1, 1),
        (5, 50, 64, 3),
    ],
)
def test_nearest_sets_match_brute_force_across_item_frequency_thresholds(
    spark, seed, narrow_item, core_items, fewest_shared
):
    sets, expected = generate_random_sets(seed), []
    for a in sets:
        candidates = [
            (b, *compute_overlap_and_jaccard(sets, a, b)) for b in sets if b != a
        ]
        ranked = sorted(
            (c for c in candidates if c[1] >= fewest_shared),
            key=lambda c: (-c[2], c[0]),
        )
        expected += [
            (a, rank, *neighbor) for rank, neighbor in enumerate(ranked[:3], 1)
        ]
    result_df = overlap.nearest_sets(
        create_membership_df(spark, sets), 3, fewest_shared, narrow_item, core_items
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("owners, items", [(2_000, 40), (400, 150)])
def test_dense_sets_are_ranked_exactly_without_shuffling_pairs(spark, owners, items):
    membership = np.random.default_rng(1).random((owners, items)) < 0.8
    overlaps = (membership.astype(float) @ membership.T).astype(int)
    sizes = membership.sum(axis=1)
    jaccard = overlaps / (sizes[:, None] + sizes - overlaps) - 2 * np.eye(owners)
    neighbors = np.argsort(-jaccard, axis=1, kind="stable")[:, :10].tolist()
    expected = [
        (a, rank, b, overlaps[a, b], jaccard[a, b])
        for a in range(owners)
        for rank, b in enumerate(neighbors[a], 1)
    ]
    result_df = overlap.nearest_sets(
        make_df(spark, "owner long, item long", np.argwhere(membership)), 10, 2
    )
    assert_same_rows(collect_rows(result_df), expected)
    # The largest shuffle is the one that distributes membership rows to their tiles.
    assert max(shuffle_row_counts(result_df)) <= membership.sum() * math.ceil(
        owners / 500
    )


@pytest.mark.parametrize("keys, rows", [(1, 3_000), (60, 200)])
def test_tiled_join_distributes_output_across_all_partitions(spark, keys, rows):
    input_df = spark.range(keys * rows).withColumn("key", col("id") % keys)
    pairs_df = tiled_join(input_df, input_df.withColumnRenamed("id", "other"), "key")
    partition_sizes = [
        count
        for _, count in collect_rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == keys * rows**2
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 3


def test_sets_of_very_different_sizes_are_intersected_in_chunks(spark, at_scale):
    sets = {step: set(range(0, 400, step)) for step in (1, 3, 7, 150)}
    members = [
        (owner, len(items), item) for owner, items in sets.items() for item in items
    ]
    pairs = [(a, len(sets[a]), b, len(sets[b])) for a, b in combinations(sets, 2)]
    result_df = overlap.count_shared(
        make_df(spark, "a long, size_a long, b long, size_b long", pairs),
        make_df(spark, "owner long, size long, item long", members),
        chunk_items=8,
    )
    assert_same_rows(
        collect_rows(result_df), [(*p, len(sets[p[0]] & sets[p[2]])) for p in pairs]
    )


def test_pagerank_handles_hub_dangling_nodes_and_closed_cycle(spark, at_scale):
    rng, num_nodes = random.Random(3), 60
    weights = np.zeros((num_nodes, num_nodes))
    weights[0, 1:58] = weights[5:40, 0] = weights[58, 59] = weights[59, 58] = weights[
        1, 58
    ] = 1
    for _ in range(80):
        weights[rng.randrange(1, 45), rng.randrange(58)] += rng.randrange(1, 9)
    edges = [(int(a), int(b), float(weights[a, b])) for a, b in zip(*weights.nonzero())]

    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (
        0.85 * weights / weights.sum(axis=1, keepdims=True) + 0.15 / num_nodes
    )
    expected = np.linalg.matrix_power(transition_matrix, 512)[0]

    scores = dict(collect_rows(graphs.pagerank(make_df(spark, EDGE_SCHEMA, edges))))
    assert sum(scores.values()) == pytest.approx(1)
    assert [scores[node] for node in range(num_nodes)] == pytest.approx(
        expected, rel=0.01
    )


def create_bridged_cliques(spark):
    """Build cliques on nodes 0-5, 10-15 and 20-21, joining the first two with a low-weight edge."""
    cliques = (range(6), range(10, 16), range(20, 22))
    edges = [(a, b, 1.0) for nodes in cliques for a in nodes for b in nodes if a != b]
    return make_df(spark, EDGE_SCHEMA, [*edges, (5, 10, 0.2), (10, 5, 0.2)])


def test_label_propagation_converges_to_cliques(spark):
    labels = collect_rows(graphs.propagate_labels(create_bridged_cliques(spark)))
    assert len(labels) == 14 and all(label == node // 10 * 10 for node, label in labels)


def test_label_propagation_converges_on_chain_directed_cycle_and_bipartite_graph(spark):
    edges = [(n, n + 1) for n in range(199)] + [
        (300 + n, 300 + (n + 1) % 9) for n in range(9)
    ]
    edges += [(a, b) for a in range(400, 404) for b in range(410, 414)]
    labels = dict(
        collect_rows(
            graphs.propagate_labels(
                make_df(spark, EDGE_SCHEMA, [(*e, 1.0) for e in edges])
            )
        )
    )
    assert len(labels) == 217
    for node, label in labels.items():
        votes = Counter(labels[sum(edge) - node] for edge in edges if node in edge)
        assert votes[label] == max(votes.values())


def test_label_propagation_raises_when_not_converged(spark):
    chain_df = make_df(spark, EDGE_SCHEMA, [(n, n + 1, 1.0) for n in range(199)])
    with pytest.raises(RuntimeError, match="did not settle"):
        graphs.propagate_labels(chain_df, most_steps=9)


def test_graph_edges_are_not_reshuffled_each_iteration(spark):
    graph = graphs.Graph.of(create_bridged_cliques(spark))
    assert (
        physical_plan(graph.send(spark.range(30).toDF("node"))).count("Exchange") == 1
    )


def test_diffusion_embeddings_are_most_similar_within_cliques(spark):
    vectors = dict(
        collect_rows(
            graphs.compute_diffusion_embeddings(
                create_bridged_cliques(spark), 16, steps=3
            )
        )
    )
    assert [np.linalg.norm(vector) for vector in vectors.values()] == pytest.approx(
        [1] * 14
    )
    cosines = {
        (a, b): np.dot(vectors[a], vectors[b]) for a, b in combinations(vectors, 2)
    }
    intra_clique = [cosine for (a, b), cosine in cosines.items() if a // 10 == b // 10]
    inter_clique = [cosine for (a, b), cosine in cosines.items() if a // 10 != b // 10]
    assert min(intra_clique) > max(inter_clique)
