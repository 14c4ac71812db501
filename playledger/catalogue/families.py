"""Families of releases: singles, albums, reissues and compilations that share tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from playledger.operators.components import connected_components
from playledger.operators.joins import lookup_join
from playledger.operators.lineage import checkpoint
from playledger.operators.plays import TRACK_KEY


def album_families(albums: DataFrame, listings: DataFrame) -> DataFrame:
    """Group each artist's editions into families: connected components over shared tracks.

    Each edition gets an edge only to the lowest-id edition with the same track. This yields the
    same components as linking all pairs, with only one edge per listing.
    """
    tracks = checkpoint(listings.select(*TRACK_KEY, "album_id"))
    shared_tracks = (
        tracks.groupBy(*TRACK_KEY)
        .agg(F.min("album_id").alias("first_id"), F.max("album_id").alias("last_id"))
        .filter(col("first_id") != col("last_id"))
    )
    edges = lookup_join(tracks, shared_tracks, TRACK_KEY, "inner").select(
        col("artist_name").alias("scope"),
        col("album_id").alias("a"),
        col("first_id").alias("b"),
    )
    components = checkpoint(connected_components(edges).toDF("album_id", "family_id"))
    sizes = components.groupBy("family_id").agg(count("*").alias("family_size"))
    return albums.join(
        lookup_join(components, sizes, ["family_id"]), "album_id", "left"
    ).select(
        "album_id",
        coalesce("family_id", "album_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )
