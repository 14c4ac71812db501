import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from playledger.llm import queries
from playledger.llm.common.documents import WHITESPACE, read_labels
from playledger.llm.screening.quality_rules import Rule, apply_rules, filter_by_rules
from tests.building import physical_plan
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    split_words,
    write_corpus,
)

# Synthetic low-quality texts, keyed by the rule each one is designed to violate.
FAILING_TEXTS = {
    "n_words": generate_prose(1, 19),
    "mean_word_length": " ".join(
        word if len(word) < 4 else word * 5 for word in generate_prose(2).split()
    ),
    "symbols_per_word": generate_prose(3).replace(" ", "$ "),
    "capital_share": generate_prose(4).upper(),
    "letterless_word_share": generate_prose(5, 40)
    + " "
    + " ".join(map(str, range(100, 140))),
    "stop_word_share": " ".join(f"word{i}" for i in range(60)),
    "repeated_word_share": " ".join(generate_prose(6, 30).split() * 2),
    "repeated_line_share": "".join(f"menu\nhome\nthe item{i}\n" for i in range(20)),
    "bullet_line_share": "".join(f"- the item{i} is here\n" for i in range(20)),
    "ellipsis_line_share": "".join(f"the item{i} is here...\n" for i in range(20)),
}


def reference_counts(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def test_counts_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a\n", "B\r\n", "#", " \n"]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ]
    result_df = queries.rule_verdicts(
        spark, write_corpus(tmp_path, documents(spark, rows))
    )
    expected = [(row[0], *reference_counts(row[1])) for row in rows]
    assert_same_rows(collect_rows(result_df.drop("kept", "failed_rules")), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_rejects_its_failing_text(spark):
    result_df = apply_rules(
        documents(spark, enumerate([*FAILING_TEXTS.values(), generate_prose(9)]))
    )
    *failing_rows, clean_row = result_df.orderBy("doc_id").collect()
    assert all(
        rule in row.failed_rules and not row.kept
        for rule, row in zip(FAILING_TEXTS, failing_rows)
    )
    assert clean_row.kept and clean_row.failed_rules == []


def test_thresholds_are_inclusive(spark):
    docs_df = documents(spark, [(n, generate_prose(n, n)) for n in (2, 3, 4, 5)])
    filtered_df = filter_by_rules(docs_df, [Rule("n_words", low=3, high=4)])
    assert sorted(row.doc_id for row in filtered_df.collect()) == [3, 4]


@pytest.mark.parametrize("lang", [None, "fi"])
def test_stop_word_rule_skips_unsupported_languages(spark, lang):
    docs_df = documents(spark, [(1, FAILING_TEXTS["stop_word_share"], lang)])
    assert (
        apply_rules(docs_df).first().kept
        and apply_rules(docs_df.drop("lang")).first().kept
    )


def test_filter_matches_apply_rules_and_preserves_schema(odd_docs):
    filtered_df = filter_by_rules(odd_docs)
    assert filtered_df.schema == odd_docs.schema
    expected_df = apply_rules(odd_docs).filter("kept")
    assert_same_rows(
        collect_rows(filtered_df.select("doc_id")),
        collect_rows(expected_df.select("doc_id")),
    )
    assert filter_by_rules(odd_docs, []).count() == len(EDGE_CASE_ROWS)


def test_rules_split_each_text_once_without_shuffle_or_python_udf(spark, odd_dir):
    plan = physical_plan(queries.rule_verdicts(spark, odd_dir))
    assert plan.count(f"[^{WHITESPACE}]+") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_rule_results_match_quality_labels(spark, sample_dir):
    labeled_df = queries.rule_verdicts(spark, sample_dir).join(
        read_labels(spark, sample_dir), "doc_id"
    )
    pass_rate = avg(col("kept").cast("int"))
    rate_by_label = dict(
        labeled_df.filter("n_words >= 20").groupBy("quality").agg(pass_rate).collect()
    )
    assert rate_by_label[1] > 0.97 and rate_by_label[0] < 0.05
