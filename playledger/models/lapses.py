"""Predict listener churn."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    log1p,
    when,
)

from playledger.models.logistic import LogisticModel
from playledger.operators.lineage import checkpoint
from playledger.operators.series import daily_counts

RECENT_DAYS = 28

# Smoothing term added to a listener's active span, so one active day does not imply daily activity.
_PACE_PRIOR_DAYS = 14


def predict_churn(
    plays_df: DataFrame, cut_off: date, horizon_days: int = 60
) -> DataFrame:
    """Predict the churn probability of each listener with plays before ``cut_off``.

    The model is trained on activity features as of ``horizon_days`` before the cut-off, labeled by
    whether the listener then stayed inactive until the cut-off. Later plays only populate
    ``lapsed`` (never played again), the ground truth for evaluation.
    """
    daily_df = checkpoint(daily_counts(plays_df, "listener_id"))
    history_df = daily_df.filter(col("play_day") < cut_off)
    train_df = _build_features_as_of(history_df, cut_off - timedelta(days=horizon_days))
    model = LogisticModel.fit(train_df, list(_activity_aggregates()), "lapsed")
    return _build_features_as_of(daily_df, cut_off).select(
        "listener_id",
        "history_plays",
        "lapsed",
        model.probability().alias("lapse_probability"),
    )


def _activity_aggregates() -> dict[str, Column]:
    """Return aggregates over a listener's active days; ``age`` is days before the as-of date."""
    idle_days = F.min("age")
    tenure = F.max("age")
    active_days = count("age")
    return {
        "idle": idle_days,
        "tenure": tenure,
        "active_days": active_days,
        "recent_days": count_if(col("age") <= RECENT_DAYS),
        # Expected active days in the current idle period, given the historical activity rate.
        "missed_days": idle_days
        * active_days
        / (tenure - idle_days + _PACE_PRIOR_DAYS),
    }


def _build_features_as_of(daily_df: DataFrame, as_of_date: date) -> DataFrame:
    """Build activity features and the churn label for listeners seen before ``as_of_date``."""
    is_past = col("play_day") < as_of_date
    return (
        daily_df.withColumn("age", when(is_past, datediff(lit(as_of_date), "play_day")))
        .groupBy("listener_id")
        .agg(
            F.sum(when(is_past, col("play_count"))).alias("history_plays"),
            bool_and(is_past).alias("lapsed"),
            *(
                log1p(feature).alias(name)
                for name, feature in _activity_aggregates().items()
            ),
        )
        .filter(isnotnull("history_plays"))
    )
