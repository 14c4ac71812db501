"""Cluster track titles into background and deliberate listening modes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, ln, stddev_pop, when

from playledger.functions import ratios, rules
from playledger.operators.lineage import checkpoint_measuring
from playledger.operators.plays import filter_not_null

DELIBERATE = "deliberate"
BACKGROUND = "background"


def cluster_listening_modes(facts_df: DataFrame, seed: int = 1) -> DataFrame:
    """Split titles into two k-means clusters by standardized log play count and completion rate.

    The cluster with the higher completion rate is labeled 'deliberate', the other 'background'.
    """
    completion = ratios.percent(
        F.sum(rules.capped_played_ms()), count("*") * rules.NOMINAL_LENGTH_MS
    )
    features = (ln("play_count"), col("completion_pct"))
    titles_df, metrics = checkpoint_measuring(
        filter_not_null(facts_df, "track_name")
        .groupBy("track_name")
        .agg(count("*").alias("play_count"), completion.alias("completion_pct")),
        means=array(*map(avg, features)),
        deviations=array(*map(_stable_stddev, features)),
    )
    if not any(metrics["deviations"]):
        return titles_df.withColumn("listening_mode", lit(DELIBERATE))

    scaled_features = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(
            features, metrics["means"], metrics["deviations"]
        )
    )
    features_df = titles_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=2, seed=seed, initSteps=3, maxIter=200, tol=1e-3).fit(features_df)
    centroid_completions = [centroid[1] for centroid in model.clusterCenters()]
    is_deliberate = col("prediction") == centroid_completions.index(
        max(centroid_completions)
    )
    mode = when(is_deliberate, DELIBERATE).otherwise(BACKGROUND)
    return model.transform(features_df).select(
        *titles_df.columns, mode.alias("listening_mode")
    )


def _stable_stddev(feature: Column) -> Column:
    """Return the population standard deviation, or exactly 0 for a constant feature."""
    return when(F.min(feature) < F.max(feature), stddev_pop(feature)).otherwise(0.0)
