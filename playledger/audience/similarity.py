"""Jaccard similarity of artists by shared listeners, and of listeners by shared tracks."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from playledger.operators.joins import LookupTable
from playledger.operators.lineage import checkpoint
from playledger.operators.overlap import nearest_sets, similar_pairs
from playledger.operators.plays import TRACK_KEY, filter_not_null


def related_artists(
    facts: DataFrame, limit: int = 10, min_listeners: int = 2
) -> DataFrame:
    """For each artist, return the artists with the most similar listener sets.

    Artists are encoded as numeric ids in name order, so the pairs do not have to carry names.
    """
    plays = filter_not_null(facts, "artist_name")
    artist_listeners = checkpoint(
        plays.select("artist_name", col("listener_id").alias("item")).distinct()
    )
    names = artist_listeners.select("artist_name").distinct().orderBy("artist_name")
    artist_lookup = LookupTable.of(
        names.withColumn("owner", monotonically_increasing_id())
    )
    audiences = artist_lookup.join_to(artist_listeners, ["artist_name"]).select(
        "owner", "item"
    )
    named_pairs = id_pairs = checkpoint(nearest_sets(audiences, limit, min_listeners))
    for id_col, name_col in (("a", "artist_name"), ("b", "related_artist")):
        side_lookup = artist_lookup.renamed(owner=id_col, artist_name=name_col)
        named_pairs = side_lookup.join_to(named_pairs, [id_col], keys_from=id_pairs)
    return named_pairs.select(
        "artist_name", "rank", "related_artist", "shared", "jaccard"
    ).toDF(
        "artist_name", "related_rank", "related_artist", "shared_listeners", "jaccard"
    )


def similar_listeners(
    facts: DataFrame, threshold: Fraction = Fraction(1, 2), min_tracks: int = 10
) -> DataFrame:
    """Find all listener pairs whose track sets have a Jaccard similarity of at least ``threshold``.

    Tracks are encoded as 64-bit hashes of their names to avoid shuffling long titles.
    """
    listener_tracks = filter_not_null(facts, *TRACK_KEY).select(
        col("listener_id").alias("owner"), xxhash64(*TRACK_KEY).alias("item")
    )
    return similar_pairs(listener_tracks.distinct(), threshold, min_tracks).toDF(
        "listener_a", "listener_b", "shared_tracks", "jaccard"
    )
