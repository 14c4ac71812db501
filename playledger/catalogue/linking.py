"""Record linkage: resolve plays to catalogue ids so they can be joined by key instead of name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, min_by, struct, when

from playledger.catalogue.matching import LISTING_KEY
from playledger.functions.columns import evaluate_once
from playledger.functions.text import canonical_title, null_if_empty
from playledger.operators.joins import lookup_join
from playledger.operators.lineage import checkpoint
from playledger.operators.plays import filter_not_null


def link_plays(
    facts: DataFrame, albums: DataFrame, album_tracks: DataFrame
) -> DataFrame:
    """Add the best matching listing's ``album_id``, ``track_id`` and ``match_kind`` to each play.

    A listing matches if artist, album and title are equal after normalizing case, whitespace and
    Unicode form. Candidates are ranked by 'exact' spelling over 'variant', then same release
    country as the play, then earliest release date, then lowest id. Plays with no candidate are
    'unmatched'. Names are compared once per distinct spelling, not once per play.
    """
    listings = lookup_join(album_tracks, albums, ["album_id"], "inner")
    sort_key = struct(isnull("release_date"), "release_date", "track_id", "album_id")
    candidates = (
        _explode_join_keys(listings)
        .groupBy("key")
        .agg(F.min(sort_key).alias("listing"))
    )

    # Struct equality is null-safe per field, so plays with a null country still match in the join.
    spelling = struct(*LISTING_KEY, "release_country").alias("spelling")
    spellings = facts.select(spelling).distinct().select("spelling", "spelling.*")
    lookup_keys = checkpoint(_explode_join_keys(spellings).select("spelling", "key"))
    is_variant = col("key.is_variant")
    listing = col("listing")
    link = struct(
        listing["album_id"].alias("album_id"),
        listing["track_id"].alias("track_id"),
        when(is_variant, "variant").otherwise("exact").alias("match_kind"),
    )
    best_matches = (
        lookup_join(lookup_keys, candidates, ["key"], "inner")
        .groupBy("spelling")
        .agg(min_by(link, struct(is_variant, isnull("key.country"))).alias("link"))
        .select("spelling", "link.*")
    )
    linked = lookup_join(facts.select("*", spelling), best_matches, ["spelling"]).drop(
        "spelling"
    )
    return linked.fillna({"match_kind": "unmatched"})


def _explode_join_keys(df: DataFrame) -> DataFrame:
    """Explode to one row per join ``key``: raw or canonical names, with or without the country."""
    canonical = evaluate_once(array(*map(canonical_title, LISTING_KEY)))
    join_keys = (
        struct(
            lit(is_variant).alias("is_variant"),
            names.alias("names"),
            country.alias("country"),
        )
        for is_variant, names in (
            (False, array(*LISTING_KEY)),
            (True, col("canonical")),
        )
        for country in (null_if_empty("release_country"), lit(None).cast("string"))
    )
    normalized = filter_not_null(df, *LISTING_KEY).withColumn("canonical", canonical)
    return normalized.withColumn("key", explode(array(*join_keys)))
