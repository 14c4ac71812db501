"""Metrics for interpreting the charts: formats, markets, retention and tempo."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    least,
    length,
    lit,
    sequence,
    when,
)

from playledger.functions import dates, ratios, rules
from playledger.functions.columns import int_div
from playledger.operators.lineage import checkpoint, checkpoint_measuring
from playledger.operators.plays import TRACK_KEY, filter_not_null
from playledger.operators.ranking import (
    rank_histogram,
    top_per_group,
    with_descending_rank,
)
from playledger.operators.totals import overall

# Minimum completion rate for full-length editorial playlists; it rounds to 100%.
EDITORIAL_COMPLETION_PCT = 99.5


def formats_per_year(plays: DataFrame) -> DataFrame:
    """Count distinct album formats per release year."""
    by_year = filter_not_null(plays, "release_year").groupBy("release_year")
    return by_year.agg(count_distinct("album_type").alias("format_count"))


def artist_market_concentration(facts: DataFrame, limit: int = 2) -> DataFrame:
    """Return each artist's top release countries, with their shares of the artist's albums."""
    country_counts = (
        filter_not_null(facts, "artist_name", "album_name")
        .filter(col("release_country") != "")
        .groupBy("artist_name", "release_country")
        .agg(count_distinct("album_name").alias("album_count"))
        # Each window partition has at most one row per country.
        .withColumn(
            "all_albums", F.sum("album_count").over(Window.partitionBy("artist_name"))
        )
    )
    sort_order = [desc("album_count"), "release_country"]
    return top_per_group(
        country_counts, ["artist_name"], sort_order, limit, "market_rank"
    ).select(
        "artist_name",
        "market_rank",
        "release_country",
        "album_count",
        ratios.rounded_percent("album_count", "all_albums", places=1).alias(
            "album_pct"
        ),
    )


def two_minute_share(facts: DataFrame) -> DataFrame:
    """Compute the share of listens that last at least two minutes."""
    conversions = count_if(col("played_ms") >= rules.CONVERSION_MS)
    return facts.agg(
        count("*").alias("play_count"),
        conversions.alias("two_minute_plays"),
        ratios.rounded_percent(conversions, count("*"), places=1).alias(
            "two_minute_pct"
        ),
    )


def duration_zones_raw(raw_plays: DataFrame) -> DataFrame:
    """Count raw plays per duration zone, including bounces and intro skips.

    Plays with a null duration fall in the last zone and are also counted in ``unknown_cnt``.
    """
    return (
        raw_plays.filter(rules.has_end_time())
        .groupBy(rules.duration_zone().alias("duration_zone"))
        .agg(
            count("*").alias("log_cnt"),
            count_if(isnull("played_ms")).alias("unknown_cnt"),
        )
    )


def retention_curve(
    raw_plays: DataFrame, step_seconds: int = 10, max_seconds: int = 300
) -> DataFrame:
    """Compute the share of plays, including skips, that reach each duration threshold per format.

    Plays are pre-aggregated by whole seconds played, so only the counts are exploded by threshold.
    """
    seconds = least(int_div("played_ms", 1_000), lit(max_seconds))
    thresholds = sequence(lit(0), lit(max_seconds), lit(step_seconds))
    is_retained = col("seconds") >= col("second_mark")
    retained_count = F.sum(when(is_retained, col("count")).otherwise(0))
    return (
        raw_plays.filter(rules.has_end_time() & (col("played_ms") >= 0))
        .groupBy("album_type", seconds.alias("seconds"))
        .count()
        .withColumn("second_mark", explode(thresholds))
        .groupBy("album_type", "second_mark")
        .agg(
            retained_count.alias("plays_reaching"),
            ratios.percent(retained_count, F.sum("count")).alias("reaching_pct"),
        )
    )


def frequency_vs_completion(facts: DataFrame) -> DataFrame:
    """Rank every title by play count and by completion rate, to compare the two rankings."""
    title_stats = checkpoint(_aggregate_plays_and_completion(facts, "track_name"))
    return with_descending_rank(
        title_stats, frequency_rank="play_count", completion_rank="completion_pct"
    )


def completion_by_popularity(facts: DataFrame) -> DataFrame:
    """Compute the completion rate per popularity bucket across the whole catalogue.

    Tracks are bucketed by play count in powers of two: 1, 2-3, 4-7 and so on. A bucket's completion
    rate is the mean over all its plays.
    """
    highest_bit = length(F.bin("plays")) - 1
    return (
        filter_not_null(facts, *TRACK_KEY)
        .groupBy(*TRACK_KEY)
        .agg(count("*").alias("plays"), F.sum(rules.capped_played_ms()).alias("heard"))
        .groupBy(F.pow(2, highest_bit).cast("long").alias("fewest_plays"))
        .agg(
            count("*").alias("track_count"),
            F.sum("plays").alias("play_count"),
            rules.completion_from_totals(F.sum("heard"), F.sum("plays")).alias(
                "completion_pct"
            ),
        )
    )


def placement_candidates(facts: DataFrame, top_percent: int = 10) -> DataFrame:
    """Assign the most played tracks to editorial or short-form placements by completion rate.

    A track qualifies if fewer than ``top_percent`` percent of tracks have more plays, so ties are
    included. The cutoff comes from the play count histogram, which avoids sorting the tracks.
    """
    track_stats, metrics = checkpoint_measuring(
        _aggregate_plays_and_completion(filter_not_null(facts, *TRACK_KEY), *TRACK_KEY),
        tracks=count("*"),
    )
    higher_ranked_count = col("rank") - 1
    qualifying_counts = rank_histogram(track_stats, "play_count").filter(
        higher_ranked_count * 100 < metrics["tracks"] * top_percent
    )
    is_editorial = col("completion_pct") >= EDITORIAL_COMPLETION_PCT
    top_tracks = track_stats.filter(
        col("play_count") >= overall(qualifying_counts, F.min("play_count"))
    )
    return top_tracks.withColumn(
        "placement", when(is_editorial, "editorial").otherwise("short_form")
    )


def weekday_bpm_flatness(facts: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of pseudo-BPM by weekday for each artist."""
    artist_window = Window.partitionBy("artist_name")
    weekday_stats = (
        filter_not_null(facts, *TRACK_KEY)
        .filter(col("end_day").isin(*dates.WEEKDAYS))
        .groupBy("artist_name", "end_day")
        .agg(
            count("*").alias("plays"),
            F.sum("bpm").alias("total"),
            F.sum(col("bpm") * col("bpm")).alias("squares"),
        )
        # Each window partition has at most seven rows.
        .withColumn("week_plays", F.sum("plays").over(artist_window))
        .withColumn("week_total", F.sum("total").over(artist_window))
    )
    day_mean = col("total") / col("plays")
    scaled_deviation = _exact_difference(
        ("total", "week_plays"), ("week_total", "plays")
    )
    ss_between = F.sum((scaled_deviation / col("week_plays")) ** 2 / col("plays"))
    ss_within = F.sum(
        _exact_difference(("squares", "plays"), ("total", "total")) / col("plays")
    )
    play_count = F.sum("plays")
    day_count = count("*")
    f_statistic = (ss_between / (day_count - 1)) / (
        ss_within / (play_count - day_count)
    )
    return weekday_stats.groupBy("artist_name").agg(
        play_count.alias("play_count"),
        day_count.cast("int").alias("day_count"),
        F.min(day_mean).alias("lowest_day_bpm"),
        F.max(day_mean).alias("highest_day_bpm"),
        when((day_count > 1) & (ss_within > 0), f_statistic).alias("f_statistic"),
    )


def _exact_difference(
    left_factors: tuple[str, str], right_factors: tuple[str, str]
) -> Column:
    """Subtract two integer products in decimal arithmetic, then cast the result to double.

    Equal weekday means therefore give an F-statistic of exactly 0, and a constant tempo produces
    no floating-point error.
    """
    left, right = (
        col(a).cast("decimal(19, 0)") * col(b) for a, b in (left_factors, right_factors)
    )
    return (left - right).cast("double")


def _aggregate_plays_and_completion(facts: DataFrame, *group_cols: str) -> DataFrame:
    return facts.groupBy(*group_cols).agg(
        count("*").alias("play_count"), rules.mean_completion().alias("completion_pct")
    )
