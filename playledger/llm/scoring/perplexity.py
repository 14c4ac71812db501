"""A quality classifier that rejects documents with high perplexity under a model of trusted text.

Perplexity varies widely between languages, so each language has its own threshold (as in Wenzek et
al., 2020). The threshold is a quantile over that language's held-out trusted documents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, lit, when, xxhash64

from playledger.llm.common.documents import doc_id
from playledger.llm.scoring.kneser_ney import KneserNeyModel
from playledger.operators.joins import LookupTable, lookup_join
from playledger.operators.lineage import checkpoint
from playledger.operators.totals import overall

# Buckets per unit of log10 perplexity. Quantiles are exact at this resolution.
_GRID_STEPS = 1000


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.99,
    *,
    min_language_docs: int = 100,
    order: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept`` per row.

    All trusted documents are used, without sampling. They are split by ID hash into a training set
    (``in_training``) and a holdout set, since thresholds must come from unseen text. A null
    language, or one with fewer than ``min_language_docs`` holdout documents, falls back to the
    global threshold. If the holdout set is empty, the threshold is null and every row is kept.

    Texts are scored in full, and null or empty text is scored as a single end token. The threshold
    is inclusive. A null ID is never trusted. Duplicate rows are all scored and counted. Empty input
    gives no rows. Other columns are ignored.
    """
    trusted = trusted_ids.select(doc_id()).dropna().distinct()
    in_training = xxhash64("doc_id") < 0
    split_lookup = LookupTable.of(trusted.withColumn("in_training", in_training))
    docs = docs.select(doc_id(), col("lang").cast("string"), "text")
    # Filter to the training split before the join to avoid shuffling the remaining texts.
    training_docs = split_lookup.join_to(docs.filter(in_training), ["doc_id"], "semi")
    model = KneserNeyModel.train(training_docs, order)

    scored = model.score(docs, col("doc_id"), col("lang"))
    log_perplexity = -col("log10_probability") / col("n_tokens")
    scored_with_split = checkpoint(
        split_lookup.join_to(scored, ["doc_id"]).withColumn("surprise", log_perplexity)
    )

    # Bucketing bounds the aggregation state to a few thousand counts, regardless of input size.
    bucketed = (ceil(col("surprise") * _GRID_STEPS) / _GRID_STEPS).alias("surprise")
    holdout = scored_with_split.filter(~col("in_training")).select("lang", bucketed)
    cutoff = expr(f"percentile_disc({quantile:f}) WITHIN GROUP (ORDER BY surprise)")
    lang_thresholds = holdout.groupBy("lang").agg(
        when(count("*") >= min_language_docs, cutoff).alias("limit")
    )
    threshold = coalesce("limit", overall(holdout, cutoff))
    return (
        lookup_join(scored_with_split, lang_thresholds, ["lang"])
        .withColumn("limit", threshold)
        .select(
            "doc_id",
            "lang",
            "n_tokens",
            F.pow(10.0, "surprise").alias("perplexity"),
            F.pow(10.0, "limit").alias("threshold"),
            coalesce(col("surprise") <= col("limit"), lit(True)).alias("kept"),
            coalesce("in_training", lit(False)).alias("in_training"),
        )
    )
