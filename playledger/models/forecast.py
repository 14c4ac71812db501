"""Forecast daily play counts.

Plays are aggregated by day first, so every window function runs over one row per calendar day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    isnotnull,
    lag,
    lit,
    try_divide,
    weekday,
    when,
)

from playledger.functions.columns import zero_if_null
from playledger.operators.series import fill_missing_days

# 52 weeks, so that year-over-year comparisons fall on the same weekday.
YEAR_DAYS = 364
SMOOTHING_DAYS = 28


def forecast_daily_plays(
    plays_df: DataFrame, cut_off: date, horizon_days: int = 28, half_life_days: int = 10
) -> DataFrame:
    """Return forecast and actual daily plays from ``cut_off``, fitted on earlier plays only.

    The forecast is the product of the recent level, a weekday factor and a seasonal factor. To
    prevent leakage, the model reads only ``past``, which is null from the cut-off on. The seasonal
    factor requires a year and four weeks of history and defaults to 1 otherwise.
    """
    offset = col("offset")
    forecast = col("level") * col("weekday") * col("season")
    return (
        _build_daily_series(plays_df, cut_off, horizon_days)
        .withColumn("offset", datediff("play_day", lit(cut_off)))
        .withColumn("past", when(offset < 0, col("play_count")))
        .withColumns(
            {"weekday": _weekday_factor(), "smoothed": _centered_moving_average()}
        )
        .withColumns(
            {"level": _recent_level(half_life_days), "season": _seasonal_factor()}
        )
        .filter(offset.between(0, horizon_days - 1))
        .select(
            "play_day",
            col("play_count").alias("actual_plays"),
            forecast.alias("forecast_plays"),
        )
    )


def _build_daily_series(
    plays_df: DataFrame, cut_off: date, horizon_days: int
) -> DataFrame:
    """Return gap-filled daily counts from the first play through at least the forecast horizon."""
    horizon_df = plays_df.sparkSession.range(horizon_days, numPartitions=1).select(
        date_add(lit(cut_off), col("id").cast("int")), lit(False)
    )
    flagged_df = plays_df.select("play_day", lit(True).alias("is_play")).union(
        horizon_df
    )
    return fill_missing_days(
        flagged_df.groupBy("play_day").agg(count_if("is_play").alias("play_count"))
    )


def _weekday_factor() -> Column:
    """Return the ratio of the weekday's mean play count to the overall daily mean."""
    by_weekday = Window.partitionBy(weekday("play_day"))
    return _ratio_or_one(
        avg("past").over(by_weekday), avg("past").over(Window.partitionBy())
    )


def _recent_level(half_life_days: int) -> Column:
    """Return the exponentially weighted mean of daily plays, adjusted for weekday effects."""
    all_days = Window.partitionBy()
    weight = when(isnotnull("past"), F.pow(2, col("offset") / half_life_days))
    observed, expected = (
        F.sum(weight * col(name)).over(all_days) for name in ("past", "weekday")
    )
    return zero_if_null(try_divide(observed, expected))


def _centered_moving_average() -> Column:
    """Return the centered four-week moving average, or null unless all its days have plays.

    This stops an isolated old play from making the period before data collection look like a
    seasonal low.
    """
    half_width = SMOOTHING_DAYS // 2
    window = Window.orderBy("offset").rowsBetween(-half_width, half_width - 1)
    active_days = count_if(col("past") > 0).over(window)
    return when(active_days == SMOOTHING_DAYS, avg("past").over(window))


def _seasonal_factor() -> Column:
    """Return the prior-year ratio of smoothed volume around a day to that before the cut-off."""
    prior_year = lag("smoothed", YEAR_DAYS).over(Window.orderBy("offset"))
    is_baseline = col("offset") == -YEAR_DAYS - SMOOTHING_DAYS // 2
    baseline = F.max(when(is_baseline, col("smoothed"))).over(Window.partitionBy())
    return _ratio_or_one(prior_year, baseline)


def _ratio_or_one(value: Column, baseline: Column) -> Column:
    """Return ``value / baseline``, defaulting to 1 when there is too little history to compute it."""
    return coalesce(try_divide(value, baseline), lit(1.0))
