"""Match plays to the catalogue by name.

The catalogue has one album row per edition and one track row per listing, so it is deduplicated
by name before joining to plays. This prevents join fan-out from double-counting plays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from playledger.functions import ratios, rules
from playledger.functions.columns import Operand, any_of, zero_if_null
from playledger.functions.text import null_if_empty
from playledger.operators.joins import lookup_join
from playledger.operators.lineage import checkpoint, checkpoint_measuring
from playledger.operators.plays import ALBUM_KEY, filter_not_null

LISTING_KEY = (*ALBUM_KEY, "track_name")
RELEASE_FIELDS = ("release_year", "release_country", "album_type")


def build_listings(albums: DataFrame, album_tracks: DataFrame) -> DataFrame:
    """Inner-join tracks with a non-null title to their albums, adding artist and album names."""
    tracks = filter_not_null(album_tracks, "track_name").select(
        "album_id", "track_name", "length_ms"
    )
    return lookup_join(
        tracks, albums.select("album_id", *ALBUM_KEY), ["album_id"], "inner"
    )


def fill_release_fields(facts: DataFrame, albums: DataFrame) -> DataFrame:
    """Return plays missing a release year, country or format, filled from the first album edition.

    Existing values are never overwritten; ``filled_fields`` counts the values filled in.
    """
    has_null = any_of(isnull(field) for field in RELEASE_FIELDS)
    has_empty_text = (col("release_country") == "") | (col("album_type") == "")
    incomplete = facts.filter(has_null | has_empty_text).select(
        "play_id", *ALBUM_KEY, _release_fields(col("release_year")).alias("own")
    )
    sort_key = struct(isnull("release_date"), "release_date", "album_id")
    first_editions = albums.groupBy(*ALBUM_KEY).agg(
        min_by(_release_fields(F.year("release_date")), sort_key).alias("listed")
    )
    original, fallback = col("own"), col("listed")
    filled_flags = (
        original[field].isNull() & fallback[field].isNotNull()
        for field in RELEASE_FIELDS
    )
    return lookup_join(incomplete, first_editions, ALBUM_KEY).select(
        "play_id",
        *ALBUM_KEY,
        *(
            coalesce(original[field], fallback[field]).alias(field)
            for field in RELEASE_FIELDS
        ),
        sum(flag.cast("int") for flag in filled_flags).alias("filled_fields"),
    )


def true_length_completion(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute completion from each track's longest listed length and the three-minute estimate."""
    lengths = (
        listings.filter(col("length_ms") > 0)
        .groupBy(*LISTING_KEY)
        .agg(F.max("length_ms").alias("length_ms"))
    )
    # Complete plays of a track share a duration, so pre-aggregating by it leaves few rows to join.
    durations = checkpoint(
        filter_not_null(facts, *LISTING_KEY).groupBy(*LISTING_KEY, "played_ms").count()
    )
    play_count = F.sum("count")

    def completion_pct(length_ms: Operand) -> Column:
        total_capped_ms = F.sum(rules.capped_played_ms(length_ms) * col("count"))
        return rules.completion_from_totals(total_capped_ms, play_count, length_ms)

    return (
        lookup_join(durations, lengths, LISTING_KEY)
        .groupBy(*LISTING_KEY, "length_ms")
        .agg(
            play_count.alias("play_count"),
            completion_pct(rules.NOMINAL_LENGTH_MS).alias("nominal_pct"),
            completion_pct("length_ms").alias("true_pct"),
        )
        .select(*LISTING_KEY, "play_count", "length_ms", "nominal_pct", "true_pct")
    )


def catalogue_coverage(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """Find catalogue tracks with no plays, and played tracks missing from the catalogue."""
    is_unlisted = col("listed_count") == 0
    is_unplayed = col("play_count") == 0
    status = when(is_unlisted, "unlisted").otherwise("unplayed")
    return (
        _count_listings_and_plays(
            filter_not_null(facts, *LISTING_KEY), listings, *LISTING_KEY
        )
        .filter(is_unlisted | is_unplayed)
        .select(*LISTING_KEY, status.alias("status"), "play_count")
    )


def format_supply_vs_listening(facts: DataFrame, albums: DataFrame) -> DataFrame:
    """Compare each album format's share of the catalogue with its share of plays."""
    format_counts, totals = checkpoint_measuring(
        _count_listings_and_plays(facts, albums, "album_type"),
        albums=zero_if_null(F.sum("listed_count")),
        plays=zero_if_null(F.sum("play_count")),
    )
    return format_counts.select(
        "album_type",
        col("listed_count").alias("album_count"),
        "play_count",
        ratios.percent("listed_count", totals["albums"]).alias("album_pct"),
        ratios.percent("play_count", totals["plays"]).alias("play_pct"),
    )


def exclusive_release_plays(facts: DataFrame, albums: DataFrame) -> DataFrame:
    """Compare plays of country-exclusive and multi-country albums in each country.

    Plays are matched on album name and release country. Exclusive means released in exactly one
    *known* country: editions whose country is null or empty are ignored.
    """
    join_keys = [*ALBUM_KEY, "release_country"]
    album_countries = (
        albums.filter(col("release_country") != "")
        .select(join_keys)
        .distinct()
        # Each album's window partition has only one row per country.
        .withColumn(
            "is_exclusive", count("*").over(Window.partitionBy(*ALBUM_KEY)) == 1
        )
    )
    play_count = zero_if_null(F.sum("count"))
    return (
        album_countries.join(facts.groupBy(join_keys).count(), join_keys, "left")
        .groupBy("release_country", "is_exclusive")
        .agg(
            count("*").alias("album_count"),
            play_count.alias("play_count"),
            ratios.rounded_ratio(play_count, count("*")).alias("plays_per_album"),
        )
    )


def _count_listings_and_plays(
    plays: DataFrame, listings: DataFrame, *key_cols: str
) -> DataFrame:
    """Compute ``listed_count`` and ``play_count`` for each key in either input, including nulls.

    Unioning the inputs needs only one shuffle of partial counts and avoids an outer join.
    """
    return (
        plays.select(*key_cols, lit(True).alias("is_play"))
        .union(listings.select(*key_cols, lit(False)))
        .groupBy(*key_cols)
        .agg(
            count_if(~col("is_play")).alias("listed_count"),
            count_if("is_play").alias("play_count"),
        )
    )


def _release_fields(year: Column) -> Column:
    """Build a struct of the ``RELEASE_FIELDS``, with empty strings converted to null."""
    return struct(
        year.alias("release_year"),
        null_if_empty("release_country").alias("release_country"),
        null_if_empty("album_type").alias("album_type"),
    )
