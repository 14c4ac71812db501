"""Recommend tracks that a listener has not played yet.

A track's score is the listener's affinity for its artist (``taste``, a recency-weighted play count)
times the track's ``share`` of that artist's popularity across all listeners. Tracks by artists the
listener has not played rank last, ordered by global popularity.

To find the top scores without scoring every track, each track is ranked by popularity in two
candidate pools (the ``shelf`` column): its artist's pool and the global pool.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    explode,
    isnull,
    least,
    lit,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from playledger.operators.joins import lookup_join
from playledger.operators.lineage import checkpoint
from playledger.operators.plays import TRACK_KEY, filter_not_null
from playledger.operators.ranking import top_per_group
from playledger.operators.sequences import Sequences

# Baseline added to each play's time-decayed weight, so old plays never decay to zero.
LONG_TERM_INTEREST_WEIGHT = 0.02

_ALL_TRACKS = 0

# Candidate ranks are generated in blocks of this size to spread very large histories across tasks.
_BLOCK = 10_000


def recommend_tracks(
    plays_df: DataFrame, cut_off: date, slots: int = 10, half_life_days: int = 60
) -> DataFrame:
    """Return each listener's top ``slots`` unplayed tracks, using plays ending before ``cut_off``.

    Avoids a cross join of listeners and tracks. If a listener has played n tracks in a pool, its
    best unplayed tracks are among the first n + ``slots``, so scoring those gives the exact top k.
    """
    half_lives = datediff(lit(cut_off), "play_day") / half_life_days
    played_df = checkpoint(
        filter_not_null(plays_df, *TRACK_KEY)
        .filter(col("play_day") < cut_off)
        .groupBy("listener_id", *TRACK_KEY)
        .agg(
            F.sum(LONG_TERM_INTEREST_WEIGHT + F.pow(0.5, half_lives)).alias("attention")
        )
    )
    is_fallback = col("shelf") == _ALL_TRACKS
    score = when(is_fallback, -col("place")).otherwise(col("taste") * col("share"))
    candidates_df = lookup_join(
        _get_candidate_ranks(played_df, slots),
        _rank_candidate_pools(played_df),
        ["shelf", "place"],
        "inner",
    )
    # A single aggregation deduplicates candidates across both pools and identifies played tracks.
    unplayed_df = (
        candidates_df.select("listener_id", *TRACK_KEY, score.alias("score"))
        .unionByName(played_df, allowMissingColumns=True)
        .groupBy("listener_id", *TRACK_KEY)
        .agg(F.max("score").alias("score"), F.max("attention").alias("attention"))
        .filter(isnull("attention"))
    )
    top_df = top_per_group(
        unplayed_df, ["listener_id"], [desc("score"), *TRACK_KEY], slots, "slot"
    )
    return top_df.select("listener_id", "slot", *TRACK_KEY)


def _rank_candidate_pools(played_df: DataFrame) -> DataFrame:
    """Return each track's rank (``place``) and popularity ``share`` within each of its pools.

    The square root keeps one heavy listener from outweighing many casual ones.
    """
    popularity = col("appeal")
    tracks_df = checkpoint(
        played_df.groupBy(*TRACK_KEY).agg(F.sum(sqrt("attention")).alias("appeal"))
    )
    pools_df = _explode_candidate_pools(tracks_df).withColumn("obscurity", -popularity)
    ranked_df = (
        Sequences.of(pools_df, ["shelf"], ["obscurity", *TRACK_KEY])
        .with_position("place")
        .rows
    )
    totals_df = pools_df.groupBy("shelf").agg(F.sum(popularity).alias("shelf_appeal"))
    return lookup_join(ranked_df, totals_df, ["shelf"]).select(
        "shelf", "place", *TRACK_KEY, (popularity / col("shelf_appeal")).alias("share")
    )


def _get_candidate_ranks(played_df: DataFrame, slots: int) -> DataFrame:
    """Return the ranks to score for each listener and each pool they have played from."""
    block_end = least(col("block") + _BLOCK - 1, "depth")
    return (
        _explode_candidate_pools(played_df)
        .groupBy("listener_id", "shelf")
        .agg(F.sum("attention").alias("taste"), (count("*") + slots).alias("depth"))
        .withColumn("block", explode(sequence(lit(1), "depth", lit(_BLOCK))))
        .repartition("listener_id", "shelf", "block")
        .withColumn("place", explode(sequence("block", block_end)))
        .select("listener_id", "shelf", "taste", "place")
    )


def _explode_candidate_pools(tracks: DataFrame) -> DataFrame:
    pool_ids = array(xxhash64("artist_name"), lit(_ALL_TRACKS))
    return tracks.withColumn("shelf", explode(pool_ids))
