"""Listening trends by month, by weekday and hour, and by day.

Plays are pre-aggregated by period, so each window partition has at most one row per period. Its
size is bounded by the date range regardless of how many plays the key has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from playledger.functions import dates, ratios
from playledger.operators.plays import TRACK_KEY, filter_not_null
from playledger.operators.series import daily_counts, fill_missing_days

HOURS_PER_DAY = 24


def year_month_volume(facts: DataFrame) -> DataFrame:
    """Count plays per year and month, with the change from the previous calendar month."""
    month_index = dates.month_index()
    previous_month_plays = F.sum("stream_velocity").over(
        Window.orderBy(month_index).rangeBetween(-1, -1)
    )
    change = col("stream_velocity") - col("previous_velocity")
    return (
        facts.groupBy("year", "month")
        .agg(count("*").alias("stream_velocity"))
        .withColumn(
            "previous_velocity", when(month_index.isNotNull(), previous_month_plays)
        )
        .withColumn("change_pct", ratios.percent(change, "previous_velocity"))
    )


def peak_trough_month(facts: DataFrame) -> DataFrame:
    """Return the months with the most and fewest plays, by month of year and by year-month.

    Ties resolve to the earliest month. The two groupings can differ because month-of-year totals
    are summed across years.
    """
    period = struct("year", "month", "play_count")
    return (
        facts.filter(col("month").between(1, 12))
        .groupBy("year", "month")
        .count()
        .groupingSets([("month",), ("year", "month")], "year", "month")
        .agg(F.sum("count").alias("play_count"))
        .groupBy(when(isnull("year"), "month").otherwise("year_month").alias("basis"))
        .agg(
            min_by(period, struct(-col("play_count"), "year", "month")).alias("peak"),
            min_by(period, struct("play_count", "year", "month")).alias("trough"),
        )
        .unpivot("basis", ["peak", "trough"], "extreme", "period")
        .select("basis", "extreme", "period.*")
    )


def seasonal_index(timed_plays: DataFrame) -> DataFrame:
    """Compute plays per day for each month of year, relative to the overall mean.

    Dividing by the number of days with plays normalises for month length, partial coverage and
    months that occur in more than one year.
    """
    play_count = col("play_count")
    day_count = col("day_count")
    global_window = Window.partitionBy()
    overall_mean = F.sum(play_count).over(global_window) / F.sum(day_count).over(
        global_window
    )
    return (
        daily_counts(timed_plays)
        .groupBy(F.month("play_day").alias("month"))
        .agg(count("*").alias("day_count"), F.sum(play_count).alias("play_count"))
        .withColumn("plays_per_day", play_count / day_count)
        .withColumn("seasonal_index", col("plays_per_day") / overall_mean)
    )


def summarize_formats_by_month(
    facts: DataFrame, start: tuple[int, int], end: tuple[int, int]
) -> DataFrame:
    """Aggregate plays and hours per month and format over an inclusive (year, month) range.

    The filter uses only partition columns, which enables partition pruning on a stored fact table.
    """
    start_index, end_index = (year * 12 + month for year, month in (start, end))
    return (
        facts.filter(dates.month_index().between(start_index, end_index))
        .groupBy("year", "month", "album_type")
        .agg(
            count("*").alias("play_count"),
            ratios.ms_to_hours(F.sum("played_ms")).alias("total_played_h"),
        )
    )


def weekday_hour_profile(time_counts: DataFrame) -> DataFrame:
    """Roll up the hourly summary to all 168 hours of the week, including hours with no plays."""
    observed_hours = (
        time_counts.filter(col("end_day").isin(*dates.WEEKDAYS))
        .filter(col("end_hour_utc").between(0, HOURS_PER_DAY - 1))
        .select("end_day", "end_hour_utc", "number_of_streams", "total_time_played_ms")
    )
    zero_filled_hours = time_counts.sparkSession.range(
        HOURS_PER_DAY, numPartitions=1
    ).select(explode(dates.weekday_names()), col("id").cast("int"), lit(0), lit(0))
    play_count = F.sum("number_of_streams")
    weekday_total = F.sum("play_count").over(Window.partitionBy("end_day"))
    return (
        observed_hours.union(zero_filled_hours)
        .groupBy("end_day", "end_hour_utc")
        .agg(
            play_count.alias("play_count"),
            ratios.minutes(F.sum("total_time_played_ms"), play_count).alias(
                "average_min_played"
            ),
        )
        .withColumn("day_pct", ratios.percent("play_count", weekday_total))
    )


def daily_volume_trend(timed_plays: DataFrame) -> DataFrame:
    """Return gap-filled daily plays per artist, with a 7-day moving average and running total."""
    daily_plays = daily_counts(
        filter_not_null(timed_plays, "artist_name"), "artist_name"
    )
    artist_window = Window.partitionBy("artist_name").orderBy("play_day")
    return fill_missing_days(daily_plays, "artist_name").withColumns(
        {
            "mean_7d": avg("play_count").over(artist_window.rowsBetween(-6, 0)),
            "running_plays": F.sum("play_count").over(artist_window),
        }
    )


def track_lifespan(timed_plays: DataFrame) -> DataFrame:
    """Return each track's first, peak and last play dates, and when it reached half its plays."""
    play_count = col("play_count")
    day = col("play_day")
    running_window = Window.partitionBy(*TRACK_KEY).orderBy(day)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        daily_counts(filter_not_null(timed_plays, *TRACK_KEY), *TRACK_KEY)
        .withColumn(
            "is_past_half",
            2 * F.sum(play_count).over(running_window)
            >= F.sum(play_count).over(full_window),
        )
        .withColumn("is_peak", play_count == F.max(play_count).over(full_window))
        .groupBy(*TRACK_KEY)
        .agg(
            F.sum(play_count).alias("play_count"),
            count("*").alias("active_days"),
            F.min(day).alias("first_day"),
            F.min(when(col("is_peak"), day)).alias("peak_day"),
            F.min(when(col("is_past_half"), day)).alias("half_day"),
            F.max(day).alias("last_day"),
        )
    )
