"""Learn a toxicity lexicon from labelled documents."""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    explode_outer,
    first,
    length,
    lit,
    lower,
    regexp_extract_all,
    when,
    xxhash64,
)

from playledger.llm.common.documents import doc_id, document_text
from playledger.llm.common.tasks import Columns, map_texts
from playledger.llm.screening.toxicity import (
    MISSPELLING_CONFIDENCE,
    Lexicon,
    find_terms,
)
from playledger.operators.lineage import Workspace, workspace

# Priors: the expected number of toxic terms, and the fraction of documents containing a term that
# are toxic.
_EXPECTED_TERMS = 200
_TERM_PRECISION = 0.95

_MAX_TERM_CHARS = 40
_MAX_CANDIDATES = 100_000
_MAX_BENIGN_WORDS = 100_000
_MIN_STRENGTH = 0.1
_MIN_PURITY = 0.5

_VARIANTS_SCHEMA = "term string, word string, toxic boolean"


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 200_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Learn the top ``max_terms`` terms from a sample of at most ``max_labels`` labelled ids.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1) and is sampled by a hash of the id.
    Labels with a null in either column are ignored. Identical texts are deduplicated and treated as
    toxic if any copy is labelled toxic. The lexicon is empty unless both classes are present.
    """
    any_toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    valid_labels = (
        labels.select(doc_id(), "toxic").dropna().groupBy("doc_id").agg(any_toxic)
    )
    sample = valid_labels.orderBy(xxhash64("doc_id")).limit(max_labels)
    labelled = docs.select(doc_id(), document_text()).join(broadcast(sample), "doc_id")
    with workspace(docs.sparkSession) as ws:
        examples = ws.store(labelled.groupBy("text").agg(any_toxic))
        base_rate = examples.agg(avg(col("toxic").cast("int"))).first()[0]
        if base_rate in (None, 0, 1):
            return Lexicon({})
        return _learn_misspellings(
            _terms(examples, base_rate, max_terms, ws), examples, ws
        )


def _terms(
    examples: DataFrame, base_rate: float, limit: int, ws: Workspace
) -> dict[str, float]:
    """Return the words associated with toxic labels beyond chance, with their strengths."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    uses = examples.select(
        xxhash64("text").alias("example"), "toxic", words.alias("words")
    )
    uses = uses.select(
        "example", "toxic", explode_outer(array_distinct("words")).alias("word")
    )
    uses = uses.filter(length("word") <= _MAX_TERM_CHARS)
    word_counts = ws.store(uses.groupBy("word").agg(*_tally()))

    prior = math.log(_EXPECTED_TERMS / max(word_counts.count(), 10 * _EXPECTED_TERMS))
    n_toxic = col("toxic")
    n_benign = col("harmless")
    by_odds = [desc("odds"), "word"]
    evidence = n_toxic * math.log(_TERM_PRECISION / base_rate)
    evidence += n_benign * math.log((1 - _TERM_PRECISION) / (1 - base_rate))

    def select_top_words(df: DataFrame, weight: Column, top_k: int) -> DataFrame:
        """Select the top words by log odds of being a term, scaling the evidence by ``weight``."""
        strength = (n_toxic + 0.5) / (n_toxic + n_benign + 1) / (1 + exp(-col("odds")))
        scored = df.withColumn("odds", prior + weight * evidence).withColumn(
            "strength", strength
        )
        return (
            scored.filter(col("strength") >= _MIN_STRENGTH)
            .orderBy(*by_odds)
            .limit(top_k)
        )

    # Near-duplicates of one toxic text make all its rare words look like terms. To correct for
    # this, examples where a word co-occurs with the same higher-ranked top word count as a single
    # observation (the "occasion" column), and a term needs at least two observations.
    candidates = select_top_words(word_counts, lit(1), _MAX_CANDIDATES)
    top_word = first("word").over(Window.partitionBy("example").orderBy(*by_odds))
    dedup_key = when(top_word == col("word"), col("example")).otherwise(
        xxhash64(top_word)
    )
    observation_counts = (
        uses.filter("toxic")
        .select("example", "word")
        .join(broadcast(candidates), "word")
        .withColumn("occasion", dedup_key)
        .groupBy(*word_counts.columns)
        .agg(count_distinct("occasion").alias("occasions"))
        .filter(col("occasions") > 1)
    )
    terms = select_top_words(observation_counts, col("occasions") / n_toxic, limit)
    return dict(terms.select("word", "strength").collect())


def _learn_misspellings(
    terms: dict[str, float], examples: DataFrame, ws: Workspace
) -> Lexicon:
    """Learn which fuzzy matches of the terms are benign, and the confidence in unseen variants.

    The more of a term's observed variants are benign, the more likely an unseen one is benign too.
    """
    matches = map_texts(
        examples, partial(_find_variants, tuple(terms)), _VARIANTS_SCHEMA
    )
    variants = ws.store(matches.groupBy("term", "word").agg(*_tally()))
    is_benign = col("harmless") > col("toxic")
    purity = (count_if(~is_benign) + 1) / (count("*") + 1)
    purity_by_term = dict(variants.groupBy("term").agg(purity).collect())

    def compute_strengths(term: str) -> tuple[float, ...]:
        term_purity = purity_by_term.get(term, 1)
        variant_strength = (
            term_purity * terms[term] if term_purity >= _MIN_PURITY else 0.0
        )
        return terms[term], *(
            variant_strength * prior for prior in MISSPELLING_CONFIDENCE
        )

    ranked_benign = (
        variants.filter(is_benign).orderBy(desc("harmless"), "word").select("word")
    )
    benign_words = frozenset(
        word for (word,) in ranked_benign.limit(_MAX_BENIGN_WORDS).collect()
    )
    return Lexicon({term: compute_strengths(term) for term in terms}, benign_words)


def _tally() -> list[Column]:
    return [count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("harmless")]


def _find_variants(terms: tuple[str, ...], chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    matches = {
        (match.row, texts[match.row][match.start : match.end].lower()): match.term
        for match in find_terms(texts, terms)
        if match.edits
    }
    return {
        "term": list(matches.values()),
        "word": [word for _, word in matches],
        "toxic": chunk["toxic"].take(pa.array([row for row, _ in matches], pa.int64())),
    }
