"""Tests that diffusion embeddings match a NumPy reference and keep shuffle volume bounded."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from playledger.operators import graphs
from tests.building import make_df, shuffle_row_counts
from tests.comparing import collect_rows

NODES, HUB, CLIQUE = 241, 240, 10


@pytest.mark.parametrize("steps", [0, 4])
def test_grouped_vectors_are_shuffled_once_per_step(
    spark, monkeypatch, at_scale, steps
):
    pairs = permutations(range(NODES), 2)
    edges = [(a, b) for a, b in pairs if a // CLIQUE == b // CLIQUE or HUB in (a, b)]
    weighted_edges = [(a, b, 1.0 + (a + b) % 3) for a, b in edges]
    shuffle_counts = []
    original_checkpoint = graphs.checkpoint_measuring

    def spy_checkpoint(df, **metrics):
        df.collect()
        shuffle_counts.extend(shuffle_row_counts(df))
        return original_checkpoint(df, **metrics)

    monkeypatch.setattr(graphs, "checkpoint_measuring", spy_checkpoint)
    groups_df = make_df(
        spark, "node long, group long", [(n, n // CLIQUE) for n in range(NODES)]
    )
    edges_df = make_df(spark, "src long, dst long, weight double", weighted_edges)
    actual = sorted(
        collect_rows(
            graphs.compute_diffusion_embeddings(edges_df, 3, steps, groups=groups_df)
        )
    )

    noise_cols = (xxhash64("id", lit(f"x{axis}")) / 2.0**63 for axis in range(3))
    embeddings = np.array(collect_rows(spark.range(NODES).select(*noise_cols)))
    weights = np.zeros((NODES, NODES))
    for src, dst, weight in weighted_edges:
        weights[dst, src] = weight
    for _ in range(steps):
        embeddings = 0.1 * embeddings + 0.9 * weights @ embeddings / weights.sum(
            axis=1, keepdims=True
        )
    embeddings -= embeddings.mean(axis=0)
    expected = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    assert np.array([vector for _, vector in actual]) == pytest.approx(
        expected, abs=1e-6
    )
    assert sum(shuffle_counts) < 1.5 * NODES * max(steps, 1)
