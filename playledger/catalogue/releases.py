"""Release impact metrics: lift in an artist's plays and post-release decay.

Plays are pre-aggregated by day before joining to the catalogue. This limits skew: even for the
most played album or artist, rows in a join or window scale with days rather than plays.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    exp,
    floor,
    isnotnull,
    ln,
    regr_intercept,
    regr_slope,
    try_divide,
    unix_date,
)

from playledger.functions.columns import zero_if_null
from playledger.operators.joins import lookup_join
from playledger.operators.lineage import checkpoint
from playledger.operators.plays import ALBUM_KEY, filter_not_null
from playledger.operators.series import daily_counts
from playledger.operators.totals import overall


def release_dates(albums: DataFrame) -> DataFrame:
    """Return each album's earliest release date, ignoring editions without a date."""
    dated = filter_not_null(albums, "release_date")
    return dated.groupBy(*ALBUM_KEY).agg(F.min("release_date").alias("release_date"))


def daily_plays_since_release(
    timed_plays: DataFrame, releases: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate plays by album, ``group_cols`` and ``day_no`` (days since :func:`release_dates`)."""
    return (
        timed_plays.groupBy(*ALBUM_KEY, *group_cols, "play_day")
        .agg(
            count("*").alias("play_count"), F.sum("played_ms").alias("total_played_ms")
        )
        .join(releases, list(ALBUM_KEY))
        .withColumn("day_no", datediff("play_day", "release_date"))
    )


def post_release_decay(timed_plays: DataFrame, albums: DataFrame) -> DataFrame:
    """Count plays by format and week since release; pre-release weeks are negative."""
    return (
        _weekly_plays(timed_plays, albums, "album_type")
        .groupBy("album_type", "week_no")
        .agg(F.sum("plays").alias("play_count"), count("*").alias("album_count"))
        .withColumn("plays_per_album", col("play_count") / col("album_count"))
    )


def release_decay_fit(
    timed_plays: DataFrame, albums: DataFrame, num_weeks: int = 12, min_weeks: int = 4
) -> DataFrame:
    """Fit ``plays = opening_plays * weekly_factor ** week`` to each album's first weeks.

    Uses least squares regression on log play counts. Weeks with no plays are excluded.
    """
    return (
        _weekly_plays(timed_plays, albums)
        .filter(col("week_no").between(0, num_weeks - 1))
        .groupBy(*ALBUM_KEY)
        .agg(
            count("*").cast("int").alias("week_count"),
            exp(regr_intercept(ln("plays"), "week_no")).alias("opening_plays"),
            exp(regr_slope(ln("plays"), "week_no")).alias("weekly_factor"),
        )
        .filter(col("week_count") >= min_weeks)
    )


def release_lift(
    timed_plays: DataFrame, albums: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compare an artist's plays before each edition's release with those from release day onward.

    Editions are excluded unless both windows fall entirely within the observed date range. Release
    dates are unioned into the artist's daily series, so both sums use sliding windows and no range
    join is needed.
    """
    daily = checkpoint(daily_counts(timed_plays, "artist_name"))
    earliest = overall(daily, date_add(F.min("play_day"), window_days))
    latest = overall(daily, date_sub(F.max("play_day"), window_days - 1))
    join_keys = ["artist_name", "release_date"]
    editions = albums.filter(col("release_date").between(earliest, latest))
    release_days = (
        editions.select(join_keys)
        .distinct()
        .withColumn("play_day", col("release_date"))
    )

    artist_window = Window.partitionBy("artist_name").orderBy(unix_date("play_day"))
    before = F.sum("play_count").over(artist_window.rangeBetween(-window_days, -1))
    after = F.sum("play_count").over(artist_window.rangeBetween(0, window_days - 1))
    window_sums = (
        filter_not_null(daily, "artist_name")
        .unionByName(release_days, allowMissingColumns=True)
        .withColumns(
            {"plays_before": zero_if_null(before), "plays_after": zero_if_null(after)}
        )
        .filter(isnotnull("release_date"))
        .select(*join_keys, "plays_before", "plays_after")
    )
    return lookup_join(
        editions.select("album_id", *join_keys), window_sums, join_keys
    ).select(
        "album_id",
        *window_sums.columns,
        try_divide("plays_after", "plays_before").alias("lift")
    )


def _weekly_plays(
    timed_plays: DataFrame, albums: DataFrame, *group_cols: str
) -> DataFrame:
    return (
        daily_plays_since_release(timed_plays, release_dates(albums), *group_cols)
        .groupBy(
            *ALBUM_KEY,
            *group_cols,
            floor(col("day_no") / 7).cast("int").alias("week_no")
        )
        .agg(F.sum("play_count").alias("plays"))
    )
