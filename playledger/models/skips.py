"""Predict which plays are skipped within 30 seconds."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ln, xxhash64

from playledger.functions import rules
from playledger.functions.columns import zero_if_null
from playledger.models.logistic import LogisticModel
from playledger.operators.joins import LookupTable
from playledger.operators.lineage import checkpoint, checkpoint_measuring
from playledger.operators.plays import TRACK_KEY, filter_not_null, filter_valid_end_time

# Entities with a skip rate feature, mapped to their key columns.
ENTITY_KEYS = {
    "listener": ("listener_id",),
    "track": TRACK_KEY,
    "artist": ("artist_name",),
}

# Pseudo-count of plays used to smooth each entity's skip rate towards the overall rate.
PRIOR_PLAYS = 20


def build_skip_examples(raw_df: DataFrame) -> DataFrame:
    """Return ``skipped`` and entity keys per distinct delivery with a valid end time and duration.

    Keys are hashed so that a null name is treated like any other entity.
    """
    keys = (xxhash64(*columns).alias(name) for name, columns in ENTITY_KEYS.items())
    return (
        filter_valid_end_time(filter_not_null(raw_df, "played_ms"))
        .select(
            "play_id",
            "received_at",
            "play_day",
            rules.is_skip().alias("skipped"),
            *keys,
        )
        .distinct()
    )


@dataclass(frozen=True)
class SkipRates:
    """Skip rates per listener, track and artist in the training data."""

    overall: float
    tables: dict[str, LookupTable]

    def with_odds(
        self, examples_df: DataFrame, are_training: bool = False
    ) -> DataFrame:
        """Add each entity's smoothed skip log-odds, using the overall rate for unseen entities.

        Training examples use leave-one-out rates to prevent target leakage.
        """
        skips = zero_if_null("skips") + PRIOR_PLAYS * self.overall
        plays = zero_if_null("plays") + PRIOR_PLAYS
        if are_training:
            skips = skips - col("skipped").cast("int")
            plays = plays - 1
        features_df = examples_df
        for name, table in self.tables.items():
            features_df = (
                table.join_to(features_df, [name], keys_from=examples_df)
                .withColumn(f"{name}_odds", ln(skips / (plays - skips)))
                .drop("skips", "plays")
            )
        return features_df


@dataclass(frozen=True)
class SkipModel:
    """A logistic regression on the historical skip rates of a play's listener, track and artist."""

    rates: SkipRates
    regression: LogisticModel

    @classmethod
    def fit(cls, examples_df: DataFrame) -> Self:
        """Fit on :func:`build_skip_examples` output, merging equivalent examples into weighted rows."""
        plays = F.sum("repeats")
        skips = F.sum(col("repeats") * col("skipped").cast("int"))
        weighted_df, metrics = checkpoint_measuring(
            examples_df.groupBy(*ENTITY_KEYS, "skipped").agg(
                count("*").alias("repeats")
            ),
            rate=(zero_if_null(skips) + 1) / (zero_if_null(plays) + 2),
        )
        counts = (plays.alias("plays"), skips.alias("skips"))
        tables = {
            name: LookupTable.of(weighted_df.groupBy(name).agg(*counts))
            for name in ENTITY_KEYS
        }
        rates = SkipRates(metrics["rate"], tables)
        train_df = rates.with_odds(weighted_df, are_training=True)
        feature_cols = [f"{name}_odds" for name in ENTITY_KEYS]
        return cls(
            rates,
            LogisticModel.fit(train_df, feature_cols, "skipped", repeats="repeats"),
        )

    def score(self, examples_df: DataFrame) -> DataFrame:
        """Add ``skip_probability``, which depends only on each example's entity keys."""
        features_df = self.rates.with_odds(examples_df)
        return features_df.withColumn("skip_probability", self.regression.probability())


def predict_skips(raw_df: DataFrame, cut_off: date) -> DataFrame:
    """Train on plays that end before ``cut_off`` and score the remaining plays."""
    examples_df = build_skip_examples(raw_df)
    model = SkipModel.fit(examples_df.filter(col("play_day") < cut_off))
    # Checkpoint because each rate table too large to broadcast triggers another scan of these rows.
    holdout_df = checkpoint(examples_df.filter(col("play_day") >= cut_off))
    return model.score(holdout_df).select(
        "play_id", "received_at", "skipped", "skip_probability"
    )
