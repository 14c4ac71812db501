"""Connected components of an undirected graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    struct,
    xxhash64,
)

from playledger.operators.graphs import symmetrize_pairs
from playledger.operators.joins import LookupTable, lookup_join
from playledger.operators.lineage import Workspace, checkpoint, workspace


def connected_components(edges_df: DataFrame, small_scope: int = 256) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node id in its ``component``.

    ``edges_df`` has bigint nodes ``a`` and ``b``, and a non-null ``scope`` that no component
    crosses. A scope with up to ``small_scope`` edges is solved within one row after a single
    shuffle. Larger scopes use distributed graph contraction.
    """
    edges_df = checkpoint(
        _drop_self_loops(edges_df).select("scope", "a", "b").distinct()
    )
    large_scopes = LookupTable.of(
        edges_df.groupBy("scope").count().filter(col("count") > small_scope)
    )
    local_result_df = _components_by_local_merge(
        large_scopes.join_to(edges_df, ["scope"], "anti")
    )
    if large_scopes.row_count == 0:
        return local_result_df
    remaining_df = large_scopes.join_to(edges_df, ["scope"], "semi").select("a", "b")
    return local_result_df.unionByName(
        _components_by_contraction(remaining_df, small_scope)
    )


def _components_by_local_merge(edges_df: DataFrame) -> DataFrame:
    """Compute components for scopes known to be small by collecting their edges into one row each."""
    return (
        edges_df.groupBy("scope")
        .agg(collect_list(array("a", "b")).alias("links"))
        .select(explode(_merge_node_sets("links")).alias("nodes"))
        .select(explode("nodes").alias("node"), array_min("nodes").alias("component"))
    )


def _merge_node_sets(edges_col: str) -> Column:
    """Reduce an array of edges to disjoint node sets by merging the sets each edge connects."""

    def add_edge(node_sets: Column, edge: Column) -> Column:
        overlapping = F.filter(node_sets, lambda nodes: arrays_overlap(nodes, edge))
        disjoint = F.filter(node_sets, lambda nodes: ~arrays_overlap(nodes, edge))
        return array_append(disjoint, array_union(flatten(overlapping), edge))

    return aggregate(edges_col, array().cast("array<array<bigint>>"), add_edge)


def _components_by_contraction(edges_df: DataFrame, max_local_edges: int) -> DataFrame:
    """Compute components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020).

    The graph shrinks by a constant factor per iteration until it has at most ``max_local_edges``
    edges, so even a chain of n nodes takes about log n iterations.
    """
    levels = []
    with workspace(edges_df.sparkSession) as ws:
        while (
            edges_df := _to_bidirectional_edges(edges_df, ws)
        ).count() > 2 * max_local_edges:
            leaders_df, edges_df = _contract(edges_df, seed=len(levels))
            levels.append(leaders_df)
        remaining_df = checkpoint(edges_df.filter(col("a") < col("b")))

    nodes_df = _components_by_local_merge(remaining_df.withColumn("scope", lit("all")))
    # Unwind the contraction levels, assigning each node its leader's component.
    for leaders_df in reversed(levels):
        joined_df = lookup_join(
            leaders_df, nodes_df.withColumnRenamed("node", "leader"), ["leader"]
        )
        nodes_df = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    nodes_df = checkpoint(nodes_df.toDF("node", "leader"))
    component_ids_df = nodes_df.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(nodes_df, component_ids_df, ["leader"]).drop("leader")


def _contract(edges_df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract once, returning the ``node``-to-``leader`` mapping and the edges between leaders.

    A node's leader is the node with the lowest hash among itself and its neighbors.
    """
    leader = least(_node_priority("a", seed), F.min(_node_priority("b", seed)))["node"]
    leaders = LookupTable.of(edges_df.groupBy("a").agg(leader).toDF("node", "leader"))
    contracted_df = edges_df
    for side in ("a", "b"):
        joined_df = leaders.renamed(node=side).join_to(
            contracted_df, [side], "inner", keys_from=edges_df
        )
        contracted_df = joined_df.drop(side).withColumnRenamed("leader", side)
    return leaders.rows, contracted_df


def _to_bidirectional_edges(edges_df: DataFrame, ws: Workspace) -> DataFrame:
    """Materialize each distinct edge once in each direction, excluding self-loops."""
    return ws.store(symmetrize_pairs(_drop_self_loops(edges_df), a="b").distinct())


def _node_priority(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("node")
    )


def _drop_self_loops(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter(col("a") != col("b"))
