"""Graph models over track transitions and artist similarity."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    log1p,
    xxhash64,
)

from playledger.audience.sessions import NEXT_TRACK
from playledger.audience.similarity import related_artists
from playledger.functions import vectors
from playledger.operators import graphs
from playledger.operators.joins import LookupTable, lookup_join
from playledger.operators.lineage import checkpoint
from playledger.operators.plays import TRACK_KEY, filter_not_null
from playledger.operators.ranking import most_frequent


def compute_track_pagerank(transitions_df: DataFrame) -> DataFrame:
    """Compute each track's PageRank ``score``, with edges weighted by transition count."""
    tracks_df, edges_df = _build_track_graph(transitions_df)
    return tracks_df.join(graphs.pagerank(edges_df), "node").drop("node")


def compute_track_embeddings(
    transitions_df: DataFrame, dimensions: int = 32, steps: int = 4
) -> DataFrame:
    """Compute a unit-length embedding for each track in the transition graph.

    Tracks played in similar contexts get similar embeddings. Counts are log-scaled so that one
    listener's repeat plays do not dominate a track's embedding.
    """
    tracks_df, edges_df = _build_track_graph(transitions_df)
    adjacency_df = checkpoint(
        graphs.symmetrize_pairs(edges_df, src="dst")
        .groupBy("src", "dst")
        .agg(log1p(F.sum("weight")).alias("weight"))
    )
    groups_df = tracks_df.select("node", xxhash64("artist_name").alias("group"))
    vectors_df = graphs.compute_diffusion_embeddings(
        adjacency_df, dimensions, steps, groups=groups_df
    )
    return tracks_df.join(vectors_df, "node").select(
        *TRACK_KEY, col("vector").alias("embedding")
    )


def find_similar_tracks(
    embeddings_df: DataFrame, artist: str, title: str, limit: int = 20
) -> DataFrame:
    """Return the tracks nearest to a seed track by cosine similarity of their embeddings."""
    is_seed = (col("artist_name") == artist) & (col("track_name") == title)
    return (
        embeddings_df.filter(~is_seed)
        .withColumn("seed", embeddings_df.filter(is_seed).select("embedding").scalar())
        .filter(isnotnull("seed"))
        .select(*TRACK_KEY, vectors.dot("embedding", "seed").alias("similarity"))
        .orderBy(desc("similarity"), *TRACK_KEY)
        .limit(limit)
    )


def detect_artist_communities(facts_df: DataFrame) -> DataFrame:
    """Return each played artist's community and its size.

    Runs label propagation on the audience similarity graph. An artist with too few listeners to
    have related artists joins the community its listeners play most, or else forms a singleton.
    Each community is named after the member whose name sorts first.
    """
    plays_df = filter_not_null(facts_df, "artist_name")
    counts_df = checkpoint(plays_df.groupBy("artist_name", "listener_id").count())
    edges_df = related_artists(counts_df).select(
        "related_artist", "artist_name", "jaccard"
    )
    labels_df = graphs.propagate_labels(
        checkpoint(edges_df.toDF("src", "dst", "weight"))
    )
    label_lookup = LookupTable.of(labels_df.toDF("artist_name", "label"))

    counts_df = label_lookup.join_to(counts_df, ["artist_name"])
    top_label_df = _most_played_label(
        filter_not_null(counts_df, "label"), "listener_id"
    )
    fallback_df = lookup_join(
        counts_df.filter(isnull("label")).drop("label"), top_label_df, ["listener_id"]
    )
    members_df = checkpoint(
        _most_played_label(fallback_df, "artist_name")
        .withColumn("label", coalesce("label", "artist_name"))
        .unionByName(label_lookup.rows)
    )
    communities_df = members_df.groupBy("label").agg(
        F.min("artist_name").alias("community"), F.count("*").alias("community_size")
    )
    return lookup_join(members_df, communities_df, ["label"]).drop("label")


def _most_played_label(counts_df: DataFrame, group_key: str) -> DataFrame:
    totals_df = counts_df.groupBy(group_key, "label").agg(F.sum("count").alias("plays"))
    return totals_df.groupBy(group_key).agg(
        most_frequent(col("label"), "plays").alias("label")
    )


def _build_track_graph(transitions_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return track nodes and edges. Node ids are 64-bit hashes to keep titles out of iterations."""
    transitions_df = checkpoint(transitions_df)
    endpoints_df = transitions_df.select(*TRACK_KEY).union(
        transitions_df.select(*NEXT_TRACK)
    )
    tracks_df = checkpoint(endpoints_df.distinct())
    seed = _find_collision_free_seed(tracks_df)
    edges_df = transitions_df.select(
        xxhash64(seed, *TRACK_KEY).alias("src"),
        xxhash64(seed, *NEXT_TRACK).alias("dst"),
        col("transition_count").alias("weight"),
    )
    return tracks_df.withColumn("node", xxhash64(seed, *TRACK_KEY)), edges_df


def _find_collision_free_seed(tracks_df: DataFrame) -> Column:
    """Find a seed with no hash collisions between tracks. The first seed almost always works."""

    def is_collision_free(seed: Column) -> bool:
        return (
            tracks_df.groupBy(xxhash64(seed, *TRACK_KEY))
            .count()
            .filter(col("count") > 1)
            .isEmpty()
        )

    return next(seed for seed in map(lit, count()) if is_collision_free(seed))
