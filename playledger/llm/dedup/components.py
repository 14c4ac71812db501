"""Connected components of the near-duplicate graph, which is sparse and has a small diameter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from playledger.llm.common.tasks import Columns, map_groups
from playledger.operators.joins import lookup_join
from playledger.operators.lineage import Workspace

LINKS_SCHEMA = "node long, component long"


def connected_components(
    links: DataFrame, ws: Workspace, task_links: int = 250_000
) -> DataFrame:
    """Map each linked ``node`` to its ``component`` root, the lowest node. Roots get no row.

    ``links`` is a materialized edge list with the same two columns. Each iteration hash-partitions
    the edges into groups of about ``task_links``, contracts each group to stars, and points each
    node at its parent's parent. Edges are partitioned by their leaf node, so a large star is never
    collected in one task. Each iteration halves path lengths, until only disjoint stars remain.
    """
    num_partitions = max(-(-links.count() // task_links), 1)
    # A node may have any number of edges initially, but afterwards at most one per partition.
    partition_cols = links.columns
    while True:
        partitioned = links.withColumn(
            "lot", pmod(xxhash64(*partition_cols), lit(num_partitions))
        )
        stars = ws.store(
            map_groups(partitioned, ["lot"], _contract_to_stars, LINKS_SCHEMA)
        )
        if _are_stars_disjoint(stars):
            return stars
        parents = (
            stars.groupBy("node").agg(F.min("component")).toDF("component", "beyond")
        )
        links = lookup_join(stars, parents, ["component"]).select(
            "node", coalesce("beyond", "component").alias("component")
        )
        partition_cols = ["node"]


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that no node belongs to more than one star, as either a leaf or a root."""
    memberships = stars.select("node").union(stars.select("component").distinct())
    return memberships.groupBy("node").count().filter(col("count") > 1).count() == 0


def _contract_to_stars(links: pa.Table) -> Columns:
    endpoints = np.stack([links["node"].to_numpy(), links["component"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = nodes != nodes[roots]
    return {"node": nodes[is_leaf], "component": nodes[roots][is_leaf]}
