"""Queries that run the corpus operators with production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from playledger.llm.common.documents import in_fold, read_documents, read_labels
from playledger.llm.dedup.exact import find_exact_duplicates
from playledger.llm.dedup.near import find_near_duplicates
from playledger.llm.dedup.sketches import Similarity
from playledger.llm.mixing import unimax_mixture, schedule_sources
from playledger.llm.scoring.language_model import LanguageModel
from playledger.llm.scoring.perplexity import classify_by_perplexity
from playledger.llm.screening.lexicon_learning import learn_lexicon
from playledger.llm.screening.licences import scan_licences
from playledger.llm.screening.quality_rules import apply_rules
from playledger.llm.screening.toxicity import score_toxicity
from playledger.llm.tokens.encoding import default_vocabulary
from playledger.llm.tokens.files import read_token_files, write_token_files
from playledger.llm.tokens.packing import pack_documents
from playledger.sources.files import unique_folder_path


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a UniMax mixture that samples 80% of the text."""
    docs = read_documents(spark, data_dir)
    return schedule_sources(docs, unimax_mixture(docs)).drop("text_hash")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by perplexity, keeping up to the per-language p99 of trusted text."""
    trusted = read_labels(spark, data_dir).filter(col("quality") == 1)
    return classify_by_perplexity(read_documents(spark, data_dir), trusted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of document pieces packed into 2,048-token sequences, with EOS id 1."""
    docs = read_documents(spark, data_dir)
    return pack_documents(
        docs, default_vocabulary(), end_id=1, window=2048
    ).layout.drop("piece_id")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences per document. ``base`` columns and positions cover exact key phrases only."""

    def join_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    phrases = F.filter("matches", lambda match: match["is_key_phrase"])
    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["start"]).alias("first_word"),
        array_max(phrases["start"]).alias("last_word"),
        join_labels(phrases).alias("base_labels"),
        join_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with 1/4 of the labels held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    lexicon = learn_lexicon(docs, read_labels(spark, data_dir).filter(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
        size("matches").alias("n_matches"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, with EOS id 0 after each document, and read them back."""
    output_dir = unique_folder_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir), output_dir, default_vocabulary(), end_id=0
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates linked by Jaccard similarity of at least 0.85 on 3-word shingles."""
    similarity = Similarity(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_documents(spark, data_dir), similarity)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and quality rule results; ``base_failed`` flags short or repetitive text."""
    results = apply_rules(read_documents(spark, data_dir))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = arrays_overlap(
        "failed_rules", lit(["n_words", "repeated_word_share"])
    )
    reasons = array_join("failed_rules", ",").alias("failed_rules")
    return results.select(
        "doc_id", *counts, base_failed.alias("base_failed"), "kept", reasons
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalisation."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with 1/7 held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = LanguageModel.train(
        docs.filter(~held_out), unique_folder_path(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )
