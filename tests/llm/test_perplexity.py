import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col

from playledger.llm import queries
from playledger.llm.common.documents import read_labels
from playledger.llm.scoring import exchange
from playledger.llm.scoring.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    modified_discounts,
)
from playledger.llm.scoring.perplexity import classify_by_perplexity
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, split_words

START, END = "start mark", "end mark"


class ReferenceModel:
    """Textbook recursive implementation of modified Kneser-Ney smoothing over word tuples."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = (0, *modified_discounts(Counter(counts.values())))
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [*[START] * (self.order - 1), *split_words(text), END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def chance(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.after[()]) + 1)
        )
        if not (word_counts := self.after.get(ngram[:-1])):
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = word_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(word_count, 3)] for word_count in word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(word_counts.values())


def get_training_doc_ids(trusted_ids) -> list[int]:
    return sorted(
        doc_id for (doc_id,) in collect_rows(trusted_ids.filter("xxhash64(doc_id) < 0"))
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert modified_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert modified_discounts({1: 9, 2: 3}) == FALLBACK_DISCOUNTS
    assert modified_discounts({1: 100, 2: 1, 3: 50, 4: 1}) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(spark, at_scale, order):
    train_texts = [
        *(generate_prose(seed) for seed in range(60)),
        "",
        None,
        "the the the the",
    ]
    eval_texts = [
        train_texts[0],
        generate_prose(77),
        "unheard of words",
        "",
        None,
        "THE",
    ]
    model = KneserNeyModel.train(documents(spark, enumerate(train_texts)), order)
    scores = sorted(
        collect_rows(
            model.score(documents(spark, enumerate(eval_texts)), col("doc_id"))
        )
    )

    reference = ReferenceModel(train_texts, order)
    for (_, num_tokens, score), ngrams in zip(
        scores, map(reference.grams, eval_texts), strict=True
    ):
        expected = sum(math.log10(reference.chance(ngram)) for ngram in ngrams)
        assert (num_tokens, score) == (len(ngrams), pytest.approx(expected, abs=1e-3))
    context = ("of", "the")[: order - 1]
    assert sum(
        reference.chance((*context, w)) for w in [*reference.after[()], "new"]
    ) == pytest.approx(1)


def test_quantile_threshold_is_calibrated_per_language(spark):
    def generate_foreign_text(seed: int) -> str:
        return " ".join(
            f"{word}{i % 9}" for i, word in enumerate(generate_prose(seed).split())
        )

    rows = [(n, generate_prose(n), "en") for n in range(200)]
    rows += [(n, generate_foreign_text(n), "xx") for n in range(200, 300)]
    # The same unseen text is kept under its own language but rejected when labelled as English.
    rows += [
        (900, generate_foreign_text(1), "xx"),
        (901, generate_foreign_text(1), "en"),
        (902, generate_prose(902), None),
    ]
    trusted_ids = spark.range(300).toDF("doc_id")
    docs = documents(spark, rows)
    result = classify_by_perplexity(
        docs, trusted_ids, 0.9, min_language_docs=50
    ).collect()

    assert sorted(
        row.doc_id for row in result if row.in_training
    ) == get_training_doc_ids(trusted_ids)
    by_id = {row.doc_id: row for row in result}
    assert [by_id[doc_id].kept for doc_id in (900, 901, 902)] == [True, False, True]
    calibration_rows = [
        row for row in result if row.doc_id < 300 and not row.in_training
    ]
    for probe in (by_id[900], by_id[901], by_id[902]):
        perplexities = sorted(
            row.perplexity for row in calibration_rows if probe.lang in (row.lang, None)
        )
        assert probe.threshold == pytest.approx(
            perplexities[math.ceil(0.9 * len(perplexities)) - 1], rel=0.003
        )


def test_model_uses_entire_training_split_of_large_trusted_set(spark):
    trusted_ids = spark.range(9_000).toDF("doc_id")
    docs = documents(spark, [(doc_id, f"word{doc_id}") for doc_id in range(9_000)])
    result = classify_by_perplexity(docs, trusted_ids).collect()

    unseen_perplexity = max(row.perplexity for row in result)
    low_perplexity_ids = sorted(
        row.doc_id for row in result if row.perplexity < 0.9 * unseen_perplexity
    )
    assert low_perplexity_ids == sorted(row.doc_id for row in result if row.in_training)
    assert low_perplexity_ids == get_training_doc_ids(trusted_ids)


@pytest.mark.parametrize("order", [2, 4])
def test_batched_scoring_of_hot_ngrams_matches_reference_model(
    spark, monkeypatch, order
):
    monkeypatch.setattr(exchange, "TURN_BYTES", 100)
    skewed_text = " ".join(
        f"out of the {word}" for word in generate_prose(99, 600).split()
    )
    train_texts = [
        *(generate_prose(seed) for seed in range(10)),
        skewed_text,
        *["", "out of"] * 200,
    ]
    eval_texts = ["out of the blue " * 7, "the out of", "unheard of", "", None]
    model = KneserNeyModel.train(documents(spark, enumerate(train_texts)), order)
    scores = sorted(
        collect_rows(
            model.score(documents(spark, enumerate(eval_texts)), col("doc_id"))
        )
    )

    reference = ReferenceModel(train_texts, order)
    expected = [
        sum(math.log10(reference.chance(ngram)) for ngram in reference.grams(t))
        for t in eval_texts
    ]
    assert [score for *_, score in scores] == pytest.approx(expected, abs=1e-3)


def test_keeps_all_documents_when_trusted_set_is_empty(spark):
    result = classify_by_perplexity(
        documents(spark, [(1, "a b")]), spark.range(0).toDF("doc_id")
    )
    assert collect_rows(result) == [(1, "en", 3, 1.0, None, True, False)]


def test_classifies_every_edge_case_row(spark, odd_dir):
    result = queries.perplexity_verdicts(spark, odd_dir).collect()
    expected = [
        (doc_id, lang, len(split_words(text)) + 1)
        for doc_id, text, lang, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert all(1 < row.perplexity < math.inf for row in result)
    assert all(row.kept == (row.perplexity <= row.threshold) for row in result)


def test_predictions_agree_with_held_out_labels(spark, large_dir):
    labels = read_labels(spark, large_dir)
    docs = spark.read.parquet(f"{large_dir}/documents.parquet")
    predictions = classify_by_perplexity(
        docs, labels.filter("quality = 1 AND doc_id < 7000")
    )
    held_out = predictions.join(labels.filter("doc_id >= 7000"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.35
