"""Iterative algorithms on a graph given as distinct ``src``, ``dst``, ``weight`` edges.

Each iteration joins node values to their outgoing edges and aggregates them by destination. Edges
of high-degree nodes (hubs) are salted across tasks, and lineage is truncated every few iterations.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from playledger.functions import vectors
from playledger.functions.columns import zero_if_null
from playledger.operators.joins import LookupTable, lookup_join
from playledger.operators.lineage import (
    checkpoint,
    checkpoint_by_task,
    checkpoint_measuring,
    checkpoint_partitioned,
)
from playledger.operators.skew import HotKeys, get_shuffle_partitions
from playledger.operators.totals import overall

STEPS_PER_CHECKPOINT = 6

# Far more iterations than PageRank needs at a typical damping factor, regardless of graph size.
_MAX_PAGERANK_STEPS = 600

# Number of initial label propagation iterations that update all nodes synchronously.
_WARMUP_STEPS = 6


@dataclass(frozen=True)
class Graph:
    """Edges checkpointed and partitioned for repeated joins with node values."""

    links: DataFrame
    hubs: HotKeys

    @classmethod
    def of(cls, edges: DataFrame) -> Self:
        """Checkpoint the edges, partitioned by source with hot keys salted."""
        edges = checkpoint(edges)
        hubs = HotKeys.find(edges, ["src"])
        num_partitions = get_shuffle_partitions(edges.sparkSession)
        return cls(
            checkpoint_partitioned(
                hubs.spread(edges), num_partitions, hubs.join_columns
            ),
            hubs,
        )

    @property
    def nodes(self) -> DataFrame:
        """The distinct destination nodes."""
        return self.links.select(col("dst").alias("node")).distinct()

    def send(self, node_values: DataFrame) -> DataFrame:
        """Join each edge to its source node's values and rename ``dst`` to ``node``."""
        # Each iteration leaves values partitioned by node, so a hash join need not shuffle or sort them.
        src_values = node_values.withColumnRenamed("node", "src")
        joined = self.hubs.join(
            self.links, src_values, "inner", strategy="shuffle_hash"
        )
        return joined.withColumnRenamed("dst", "node")


def symmetrize_pairs(pairs: DataFrame, **column_swaps: str) -> DataFrame:
    """Return each row plus a copy with every ``left="right"`` column pair swapped."""
    swap_map = column_swaps | {right: left for left, right in column_swaps.items()}
    reversed_pair = struct(
        *(col(swap_map.get(name, name)).alias(name) for name in pairs.columns)
    )
    return pairs.select(inline(array(struct(*pairs.columns), reversed_pair)))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each node's ``score``. Scores sum to 1 and are within ``tolerance`` of their limits.

    PageRank is proportional to the solution of x = 1 + damping * P'x, which needs no special
    handling of dangling nodes. If an iteration changes every x by between ``fall`` and ``rise``,
    every x lies between 1 - rise and 1 - fall times its limit, which gives the convergence test.
    """
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    # A null-weight self-loop keeps every node in the result, along with its previous score.
    graph = Graph.of(
        _normalize_edge_weights(edges, "src").union(
            nodes.select("node", "node", lit(None))
        )
    )
    score = col("score")
    prev_score = col("before")
    incoming_score = zero_if_null(F.sum(score * col("weight")))
    self_loop_score = F.sum(when(isnull("weight"), score))

    scores = graph.nodes.withColumn("score", lit(1 / (1 - damping)))
    for _ in range(0, _MAX_PAGERANK_STEPS, STEPS_PER_CHECKPOINT):
        for _ in range(STEPS_PER_CHECKPOINT):
            messages = graph.send(scores).groupBy("node")
            scores = messages.agg(
                (1 + damping * incoming_score).alias("score"),
                self_loop_score.alias("before"),
            )
        scores, metrics = checkpoint_measuring(
            scores,
            total=F.sum(prev_score),
            rise=zero_if_null(F.max(score - prev_score)),
            fall=zero_if_null(F.min(score - prev_score)),
            drift=avg(score - prev_score),
        )
        if 1 - metrics["fall"] <= (1 + tolerance) * (1 - metrics["rise"]):
            return scores.select("node", (prev_score / metrics["total"]).alias("score"))
        # Rescale to remove the drift common to all scores, which is the slowest error to decay.
        scores = scores.select("node", (score / (1 - metrics["drift"])).alias("score"))
    raise RuntimeError(f"PageRank did not converge in {_MAX_PAGERANK_STEPS} steps")


def propagate_labels(edges: DataFrame, most_steps: int = 600) -> DataFrame:
    """Assign each node a community ``label`` by label propagation (Raghavan et al., 2007).

    Edges are treated as undirected. At convergence, no node has more edge weight to another label
    than to its own. Raises ``RuntimeError`` if this takes more than ``most_steps`` iterations.

    Nodes start as their own label and adopt the highest-weighted label among their neighbours. The
    warm-up iterations update all nodes synchronously, which is fast but can oscillate. Each later
    iteration splits the labels into those that may only lose nodes and those that may only gain
    them. Every update then increases the total intra-community weight, so no state can recur.
    """
    edges = symmetrize_pairs(edges, src="dst").filter(col("src") != col("dst"))
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    edges = edges.groupBy("src", "dst").agg(
        F.max("weight").cast("decimal(24, 9)").alias("weight")
    )
    max_weights = edges.groupBy("dst").agg(F.max("weight").alias("weight"))
    graph = Graph.of(edges.unionByName(max_weights.withColumn("src", col("dst"))))

    labels = graph.nodes.withColumn("label", col("node"))
    for step in range(most_steps):
        if step < _WARMUP_STEPS:
            labels = _compute_label_votes(
                graph, labels, votes_for_itself=True
            ).withColumn("label", col("best"))
        else:
            can_update = _is_label_eligible("best", step) & ~_is_label_eligible(
                "held", step
            )
            label = when(col("would_gain") & can_update, col("best")).otherwise(
                col("held")
            )
            labels = _compute_label_votes(
                graph, labels, votes_for_itself=False
            ).withColumn("label", label)
        if (step + 1) % (STEPS_PER_CHECKPOINT // 2) == 0:
            labels, metrics = checkpoint_measuring(
                labels, restless=count_if("would_gain")
            )
            if step >= _WARMUP_STEPS and not metrics["restless"]:
                return labels.select("node", "label")
    raise RuntimeError(f"labels did not settle in {most_steps} steps")


def _compute_label_votes(
    graph: Graph, labels: DataFrame, votes_for_itself: bool
) -> DataFrame:
    """Return each node's current (``held``) and top-voted (``best``) label; ties go to the lowest.

    ``would_gain`` is true if the top-voted label has more votes than the current one. A node's
    self-loop carries its maximum edge weight.
    """
    is_self_loop = col("src") == col("node")
    votes = zero_if_null(F.sum(when(~is_self_loop | votes_for_itself, col("weight"))))
    return (
        graph.send(labels.select("node", "label"))
        .groupBy("node", "label")
        .agg(votes.alias("votes"), bool_or(is_self_loop).alias("is_held"))
        .groupBy("node")
        .agg(
            max_by("label", "is_held").alias("held"),
            F.min(struct(-col("votes"), "label"))["label"].alias("best"),
            (F.max("votes") > max_by("votes", "is_held")).alias("would_gain"),
        )
    )


def _is_label_eligible(label: str, step: int) -> Column:
    """Return a pseudo-random flag per label, drawn on each even step and inverted on the next."""
    return (xxhash64(label, lit(step // 2)) < 0) == bool(step % 2)


def compute_diffusion_embeddings(
    edges: DataFrame,
    dimensions: int,
    steps: int,
    self_weight: float = 0.1,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute a unit ``vector`` per node of a graph that has every edge in both directions.

    Random vectors are repeatedly averaged over each node's neighbours, with the node's own vector
    weighted by ``self_weight``. The result is a random projection of the endpoint distribution of a
    short random walk (FastRP; Chen et al., CIKM 2019), so nodes with similar neighbourhoods get
    similar vectors. Unlike word2vec, no vocabulary or model has to fit on one machine.

    Vectors are much larger than edges, so the graph is split into one partition per task, and each
    iteration sends a vector once to every partition that needs it. ``groups`` optionally maps each
    ``node`` to a ``group`` of densely connected nodes. These are co-located in one partition, which
    reduces shuffle volume without changing the result.
    """
    num_partitions = get_shuffle_partitions(edges.sparkSession)
    transitions = _partition_transition_weights(
        edges, groups, self_weight if steps else 1.0, num_partitions
    )
    target_partitions = transitions.groupBy(col("src").alias("dst")).agg(
        collect_set("part").alias("needed_in")
    )
    routing_table = (
        transitions.select("part", "dst")
        .distinct()
        .join(target_partitions.hint("merge"), "dst")
    )
    routing_table = checkpoint_by_task(routing_table, num_partitions, "part")

    # One column per dimension keeps the averaging within Spark's generated code.
    dim_columns = [f"x{i}" for i in range(dimensions)]
    initial_values = [
        (xxhash64("src", lit(dim)) / 2.0**63).alias(dim) for dim in dim_columns
    ]
    averages = [F.sum(col("weight") * col(dim)).alias(dim) for dim in dim_columns]
    # Initial vectors are hashed from node ids, so each partition can generate them locally.
    messages = transitions.select("*", *initial_values)
    for step in range(1, steps):
        embeddings = (
            messages.groupBy("part", "dst")
            .agg(*averages)
            .join(routing_table.hint("merge"), ["part", "dst"])
            .select(
                explode("needed_in").alias("part"),
                col("dst").alias("src"),
                *dim_columns,
            )
            .repartitionById(num_partitions, "part")
            .groupBy("part", "src")
            .agg(*(F.sum(dim).alias(dim) for dim in dim_columns))
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            embeddings = checkpoint_by_task(embeddings, num_partitions, "part")
        messages = transitions.join(embeddings.hint("merge"), ["part", "src"])
    embeddings = messages.groupBy(col("dst").alias("node")).agg(*averages)

    # All random walks tend towards the same hubs; mean-centring removes that common component.
    embeddings, mean = checkpoint_measuring(
        embeddings, **{dim: zero_if_null(avg(dim)) for dim in dim_columns}
    )
    return (
        embeddings.withColumn(
            "vector", array(*(col(dim) - mean[dim] for dim in dim_columns))
        )
        .withColumn("length", sqrt(vectors.dot("vector", "vector")))
        .select(
            "node",
            vectors.divide_by_scalar("vector", "length")
            .cast("array<float>")
            .alias("vector"),
        )
    )


def _partition_transition_weights(
    edges: DataFrame, groups: DataFrame | None, self_weight: float, num_partitions: int
) -> DataFrame:
    """Compute the ``weight`` of each ``src`` in a ``dst`` average and its partition, ``part``.

    An edge goes to the partition of its destination's group, unless the group is too large for one
    partition. Hubs are partially aggregated in their neighbours' partitions, which shuffles at most
    ``num_partitions`` squared vectors per hub.
    """
    nodes = edges.groupBy("dst").agg(
        F.sum("weight").alias("total"), count("*").alias("degree")
    )
    if groups is None:
        nodes = nodes.withColumn("group", col("dst"))
    else:
        nodes = nodes.join(
            groups.select(col("node").alias("dst"), "group"), "dst", "left"
        )
    nodes = checkpoint(nodes.withColumn("group", xxhash64("group")))
    group_sizes = nodes.groupBy("group").agg(F.sum("degree").alias("size"))
    # Fewer than two groups per partition can be this large, so they are safe to broadcast.
    large_groups = group_sizes.filter(
        col("size") > overall(group_sizes, F.sum("size")) / (2 * num_partitions)
    )
    partition_key = when(isnull("size"), col("group")).otherwise(xxhash64("dst"))
    node_partitions = LookupTable.of(
        nodes.join(broadcast(large_groups), "group", "left").select(
            "dst",
            "total",
            (col("degree") > num_partitions**2).alias("is_hub"),
            pmod(partition_key, lit(num_partitions)).cast("int").alias("part"),
        )
    )

    weight = (col("weight") / col("total") * (1 - self_weight)).alias("weight")
    transitions = checkpoint(
        node_partitions.join_to(edges, ["dst"]).select(
            "src", "dst", weight, "part", "is_hub"
        )
    )
    src_partitions = node_partitions.rows.select(col("dst").alias("src"), "part")
    hub_edges = (
        transitions.filter("is_hub")
        .drop("part")
        .join(src_partitions.hint("merge"), "src")
    )
    self_loops = src_partitions.withColumns(
        {"dst": col("src"), "weight": lit(self_weight)}
    )
    all_transitions = (
        transitions.filter(~col("is_hub"))
        .unionByName(hub_edges)
        .drop("is_hub")
        .unionByName(self_loops)
    )
    return checkpoint_by_task(all_transitions, num_partitions, "part")


def _normalize_edge_weights(edges: DataFrame, endpoint: str) -> DataFrame:
    """Scale edge weights to sum to 1 for each value of ``endpoint``, either 'src' or 'dst'."""
    totals = edges.groupBy(endpoint).agg(F.sum("weight").alias("total"))
    normalized_weight = col("weight") / col("total")
    return lookup_join(edges, totals, [endpoint]).select(
        "src", "dst", normalized_weight.alias("weight")
    )
