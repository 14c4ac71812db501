"""Near-duplicate detection with MinHash LSH, odd-sketch pruning and exact shingle-set verification.

Identical texts collapse into one *node*. LSH buckets with the same lowest node are merged into one
*cell*, so a cluster of near duplicates is compared a few times rather than once per band. Each cell
is split into blocks of bounded size, and a task compares one or two blocks, called a *tile*.
Candidate pairs are never shuffled: a task emits only the edges that merge separate components.

The first pass compares within blocks. It runs in linear time and merges any cluster whose members
are mutually similar. The second pass compares across blocks, but only for nodes still outside their
cell's largest component, so no candidate that could change a component is skipped. It compares
sketches first, and fetches texts only for nodes that have a likely match.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from playledger.llm.common.arrays import from_binary, segment_sums, to_binary, to_lists
from playledger.llm.common.documents import (
    select_chosen_rows,
    doc_id,
    text_hash,
    document_text,
)
from playledger.llm.common.tasks import Columns, map_groups, map_texts
from playledger.llm.dedup.components import LINKS_SCHEMA, connected_components
from playledger.llm.dedup.sketches import Similarity
from playledger.operators.joins import lookup_join
from playledger.operators.lineage import Workspace, workspace, materialize_to_parquet
from playledger.operators.skew import get_shuffle_partitions

# A text uses one unit of block capacity (the "places" column) per this many shingles.
_SHINGLES_PER_PLACE = 2048
# Capacity multiplier for blocks that hold only sketches.
_SKETCHES_PER_TEXT = 4

_SKETCH_SCHEMA = "doc_id long, text_hash long, digest binary, n_shingles long, bands array<long>, sketch binary"
_MEMBERS_SCHEMA = "cell long, node long, component long, places long"
_TILE_KEY = ["cell", "low", "high"]


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Every
    edge is verified on the full texts; a pair exactly at the threshold is missed about once in a
    million. ``block_size`` bounds the work per task and does not affect the result.

    Texts that are null or have no words match nothing. A null id represents its component only if
    there is no other id. Each row is evaluated on its own text, even if its id is duplicated, and
    all rows sharing the smallest id are marked as kept. Empty input returns no rows. Other columns
    are ignored.
    """
    return _compute_dedup_decisions(docs, similarity, block_size).drop(
        "text_hash", "group"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = 256
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component, preserving all columns."""
    kept_groups = (
        _compute_dedup_decisions(docs, similarity, block_size)
        .filter("kept")
        .groupBy("group", "doc_id")
    )
    return select_chosen_rows(
        docs, kept_groups.agg(F.min("text_hash").alias("text_hash"))
    )


def _compute_dedup_decisions(
    docs: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    digest = unhex(sha2(document_text(), 256)).alias("digest")
    texts = docs.select(doc_id(), text_hash(), digest, document_text())
    with workspace(docs.sparkSession) as ws:
        sketches = ws.store(
            map_texts(texts, partial(_sketch_chunk, similarity), _SKETCH_SCHEMA)
        )
        nodes = ws.store(_build_nodes(sketches))
        components = _find_components(nodes, texts, similarity, block_size, ws)

        clustered = ws.store(
            _with_component(nodes.select("node", "digest", "first_id"), components)
        )
        canonical_ids = clustered.groupBy("component").agg(
            F.min("first_id").alias("leader_id")
        )
        assignments = lookup_join(clustered, canonical_ids, ["component"]).select(
            "digest", "component", "leader_id"
        )
        component_id = coalesce("leader_id", "doc_id")
        return materialize_to_parquet(
            lookup_join(
                sketches.drop("bands", "sketch"), assignments, ["digest"]
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
                "text_hash",
                coalesce("component", "text_hash").alias("group"),
            )
        )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node with a unique id for each distinct text that has shingles."""
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    return (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), *sketch_aggs)
        .withColumn("node", monotonically_increasing_id())
        .withColumn("places", ceil(col("n_shingles") / _SHINGLES_PER_PLACE))
    )


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_size: int,
    ws: Workspace,
) -> DataFrame:
    """Return the ``component`` of every ``node`` that is connected to a node with a lower id."""
    members = ws.store(_cell_members(nodes))
    candidates = nodes.join(members.select("node").distinct().hint("merge"), "node")
    node_data = ws.store(
        texts.dropDuplicates(["digest"])
        .join(candidates.hint("merge"), "digest")
        .select("node", "sketch", "text")
    )

    def map_tiles(
        tiles: DataFrame, payload: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        # Explode tiles after the join so that it shuffles each node's text only once per cell.
        exploded = (
            tiles.join(payload.hint("merge"), "node")
            .select("*", inline("tiles"))
            .drop("tiles")
        )
        # Fix the partition count to prevent coalescing: small partitions can be CPU-heavy here.
        partitioned = exploded.repartition(
            get_shuffle_partitions(tiles.sparkSession), *_TILE_KEY
        )
        return map_groups(partitioned, _TILE_KEY, partial(func, similarity), schema)

    def find_links(tiles: DataFrame) -> DataFrame:
        return ws.store(map_tiles(tiles, node_data, _link_tile, LINKS_SCHEMA))

    block_counts = members.groupBy("cell").agg(
        ceil(F.sum("places") / block_size).alias("blocks")
    )
    members = ws.store(lookup_join(members, block_counts, ["cell"]))
    components = connected_components(find_links(_tiles_within_blocks(members)), ws)
    multi_block_members = ws.store(
        _with_component(members.filter(col("blocks") > 1).drop("blocks"), components)
    )
    if multi_block_members.isEmpty():
        return components
    sketch_tiles = _tiles_across_blocks(
        multi_block_members, block_size * _SKETCHES_PER_TEXT
    )
    likely_matches = map_tiles(
        sketch_tiles, node_data.drop("text"), _filter_tile_candidates, _MEMBERS_SCHEMA
    ).distinct()
    cross_block_links = find_links(
        _tiles_across_blocks(ws.store(likely_matches), block_size)
    )
    return connected_components(components.union(cross_block_links), ws)


def _cell_members(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``cell`` in which it shares an LSH bucket with another node."""
    postings = nodes.select("node", "places", explode("bands").alias("band"))
    shared_buckets = (
        postings.groupBy("band")
        .agg(F.min("node").alias("cell"), count("*").alias("nodes"))
        .filter(col("nodes") > 1)
        .drop("nodes")
    )
    return (
        lookup_join(postings, shared_buckets, ["band"], "inner")
        .select("cell", "node", "places")
        .distinct()
    )


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Assign members to tiles, with one tile per block.

    In a cell that needs multiple blocks, each member is assigned to two half-size blocks so that
    the overlap connects them.
    """
    num_blocks = when(col("blocks") > 1, 4 * col("blocks")).otherwise(1)
    block_ids = array_distinct(
        array(*(_assign_block(num_blocks, seed) for seed in range(2)))
    )
    tiles = transform(block_ids, lambda block: _tile_struct(block, block)).alias(
        "tiles"
    )
    return members.select("cell", "node", col("node").alias("component"), tiles)


def _tiles_across_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that pair each node outside its cell's largest component with all other members."""
    cell_stats = (
        members.groupBy("cell", "component")
        .agg(F.sum("places").alias("places"))
        .groupBy("cell")
        .agg(
            max_by("component", "places").alias("largest"),
            ceil(F.max("places") / block_size).alias("settled_blocks"),
            ceil((F.sum("places") - F.max("places")) / block_size).alias(
                "stray_blocks"
            ),
        )
        .filter(col("stray_blocks") > 0)
    )
    is_unmerged = col("component") != col("largest")
    unmerged_blocks = col("stray_blocks")
    block = when(is_unmerged, _assign_block(unmerged_blocks)).otherwise(
        unmerged_blocks + _assign_block("settled_blocks")
    )
    num_tiles = when(is_unmerged, unmerged_blocks + col("settled_blocks")).otherwise(
        unmerged_blocks
    )
    tiles = transform(
        sequence(lit(0), num_tiles - 1),
        lambda other_block: _tile_struct(block, other_block),
    )
    return lookup_join(members, cell_stats, ["cell"], "inner").select(
        *members.columns, tiles.alias("tiles")
    )


def _tile_struct(block: Column, other_block: Column) -> Column:
    low = least(block, other_block)
    high = greatest(block, other_block)
    return struct(block.alias("block"), low.alias("low"), high.alias("high"))


def _assign_block(num_blocks: Column | str, seed: int = 0) -> Column:
    return pmod(xxhash64("cell", "node", lit(seed)), num_blocks)


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components.hint("merge"), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _sketch_chunk(similarity: Similarity, chunk: pa.RecordBatch) -> Columns:
    shingle_counts, bands, sketches = similarity.summarise(chunk["text"])
    return {name: chunk[name] for name in ("doc_id", "text_hash", "digest")} | {
        "n_shingles": shingle_counts,
        "bands": to_lists(bands.ravel(), np.full(len(chunk), bands.shape[1])),
        "sketch": to_binary(
            sketches.ravel(), np.arange(len(chunk) + 1) * sketches.shape[1]
        ),
    }


def _candidate_pairs(similarity: Similarity, tile: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the row indices of both blocks and a mask of the pairs that pass the odd-sketch filter."""
    labels = tile["component"].to_numpy()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side].to_numpy()) for side in ("low", "high")
    )
    sketches = np.frombuffer(from_binary(tile["sketch"])[0], np.uint64).reshape(
        len(tile), -1
    )
    candidate_mask = similarity.may_reach(
        similarity.estimates(sketches[left], sketches[right])
    )
    candidate_mask &= labels[left, None] != labels[right]
    return (
        left,
        right,
        np.triu(candidate_mask) if np.array_equal(left, right) else candidate_mask,
    )


def _filter_tile_candidates(similarity: Similarity, tile: pa.Table) -> Columns:
    """Return the tile's members that have a likely match in another component."""
    left, right, candidate_mask = _candidate_pairs(similarity, tile)
    candidates = tile.take(
        np.union1d(left[candidate_mask.any(axis=1)], right[candidate_mask.any(axis=0)])
    )
    return dict(zip(candidates.column_names, candidates.columns))


def _link_tile(similarity: Similarity, tile: pa.Table) -> Columns:
    """Return a minimal set of edges that merges the tile's components containing similar texts."""
    labels, (left, right, candidate_mask) = tile[
        "component"
    ].to_numpy(), _candidate_pairs(similarity, tile)
    links = {"node": [], "component": []}
    if not candidate_mask.any():
        return links

    shingle_sets = similarity.full_sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_to_row = np.full(sizes.sum(), -1)
    merged_labels = labels.copy()
    for row, is_candidate in zip(left, candidate_mask):
        candidates = right[is_candidate & (merged_labels[right] != merged_labels[row])]
        if not len(candidates):
            continue
        shingle_to_row[shingle_sets[row]] = row
        overlaps = segment_sums(
            shingle_to_row[np.concatenate([shingle_sets[i] for i in candidates])]
            == row,
            sizes[candidates],
        )
        for match_row in candidates[
            similarity.reaches(overlaps, sizes[row] + sizes[candidates] - overlaps)
        ]:
            if merged_labels[match_row] != merged_labels[row]:
                merged_labels[merged_labels == merged_labels[match_row]] = (
                    merged_labels[row]
                )
                links["node"].append(labels[match_row])
                links["component"].append(labels[row])
    return links
