"""Catalogue queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from playledger.catalogue import families, linking, matching, releases
from playledger.sources.files import unique_folder_path
from playledger.sources.stored import store
from playledger.sources.tables import read_fact_plays, read_table, read_timed_plays


def fill_release_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in plays' missing release year, country or format from the catalogue."""
    return matching.fill_release_fields(
        read_fact_plays(spark, data_dir), _read_albums(spark, data_dir)
    )


def link_plays_to_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every play with its catalogue album and track ids, and return the id mapping."""
    facts = read_fact_plays(spark, data_dir)
    tracks = read_table(spark, data_dir, "album_tracks")
    linked = linking.link_plays(facts, _read_albums(spark, data_dir), tracks)
    stored = store(linked, unique_folder_path(spark, "linked-plays"))
    return stored.select("play_id", "received_at", "album_id", "track_id", "match_kind")


def true_length_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each played track's completion rate against its actual length and three minutes."""
    facts = read_fact_plays(spark, data_dir)
    return matching.true_length_completion(facts, _read_listings(spark, data_dir))


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks that are listed but never played, or played but not listed."""
    return matching.catalogue_coverage(
        read_fact_plays(spark, data_dir), _read_listings(spark, data_dir)
    )


def format_supply_vs_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each format's share of the catalogue with its share of plays."""
    facts = read_fact_plays(spark, data_dir)
    return matching.format_supply_vs_listening(facts, _read_albums(spark, data_dir))


def exclusive_release_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare plays of country-exclusive and multi-country albums in each country."""
    facts = read_fact_plays(spark, data_dir)
    return matching.exclusive_release_plays(facts, _read_albums(spark, data_dir))


def post_release_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by format and week since the album's release."""
    return releases.post_release_decay(
        read_timed_plays(spark, data_dir), _read_albums(spark, data_dir)
    )


def release_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential decay to each album's first twelve weeks of plays."""
    return releases.release_decay_fit(
        read_timed_plays(spark, data_dir), _read_albums(spark, data_dir)
    )


def release_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an artist's plays in the four weeks before and after each release."""
    return releases.release_lift(
        read_timed_plays(spark, data_dir), _read_albums(spark, data_dir)
    )


def album_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group editions into families that share tracks, directly or transitively."""
    return families.album_families(
        _read_albums(spark, data_dir), _read_listings(spark, data_dir)
    )


def _read_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "albums")


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.build_listings(
        _read_albums(spark, data_dir), read_table(spark, data_dir, "album_tracks")
    )
