"""Logistic regression fitted with MLlib and scored as a native column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, rint

from playledger.functions.columns import Operand, as_column, zero_if_null
from playledger.operators.lineage import checkpoint_measuring


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression, stored as an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        repeats: Operand = 1,
        reg_param: float = 0.01,
    ) -> Self:
        """Fit the boolean ``label_col`` on log-scale features, weighting each row by ``repeats``.

        Features are rounded to the nearest 0.1 and aggregated, so each optimizer iteration scans
        the non-empty bins rather than every example. If either class is missing, returns an
        intercept-only model of the smoothed positive rate.
        """
        binned_cols = (
            (rint(col(feature) * 10) / 10).alias(feature) for feature in feature_cols
        )
        binned_df, metrics = checkpoint_measuring(
            train_df.groupBy(
                col(label_col).cast("double").alias("label"), *binned_cols
            ).agg(F.sum(as_column(repeats)).alias("count")),
            examples=zero_if_null(F.sum("count")),
            positives=zero_if_null(F.sum(col("label") * col("count"))),
        )
        positives = metrics["positives"]
        negatives = metrics["examples"] - metrics["positives"]
        if not (positives and negatives):
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        estimator = LogisticRegression(weightCol="count", regParam=reg_param, tol=1e-4)
        model = estimator.fit(
            binned_df.withColumn("features", array_to_vector(array(*feature_cols)))
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (weight * col(feature) for feature, weight in self.weights.items())
        log_odds = sum(terms, lit(self.intercept))
        return 1 / (1 + exp(-log_odds))
