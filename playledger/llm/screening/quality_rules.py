"""Heuristic quality rules: a table of thresholds, compiled into one expression over the text.

The metrics follow Rae et al. (2021), appendix A. They use built-in functions only and need no
shuffle, so the rules run in the scan stage.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from playledger.functions.columns import any_of
from playledger.llm.common.documents import WHITESPACE, doc_id, let, document_text

# Repetition is detected over word n-grams, with n = 2 ** _WINDOW_DOUBLINGS.
_WINDOW_DOUBLINGS = 3

# The most common function words of each language that the stop-word rule supports.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on are as with be at by this from have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur",
}


class Rule(NamedTuple):
    """Inclusive lower and upper bounds for a count or ratio."""

    measure: str
    low: float | None = None
    high: float | None = None


# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

RULES = (
    Rule("n_words", low=20),
    Rule("mean_word_length", low=2, high=12),
    Rule("symbols_per_word", high=0.1),
    Rule("capital_share", high=0.3),
    Rule("letterless_word_share", high=0.3),
    Rule("stop_word_share", low=0.02),
    Rule("repeated_word_share", high=0.3),
    Rule("repeated_line_share", high=0.5),
    Rule("bullet_line_share", high=0.9),
    Rule("ellipsis_line_share", high=0.3),
)


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, the counts, ``failed_rules`` (metric names) and ``kept`` for each row.

    Rows are processed independently, so null ids and duplicate rows are preserved, and empty input
    returns no rows. A null text is treated as empty, with counts of 0. Texts are never truncated.
    Thresholds are inclusive. A rule is skipped if its ratio has a zero denominator, and the
    stop-word rule is skipped if ``lang`` is missing, null or not in ``STOP_WORDS``. Other columns
    are ignored.
    """
    counts_df = docs.select(doc_id(), _counts(docs).alias("counts"))
    failed_rules = _failed_rules(col("counts"), rules)
    results_df = counts_df.select(
        "doc_id", "counts.*", failed_rules.alias("failed_rules")
    )
    return results_df.withColumn("kept", F.size("failed_rules") == 0)


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass :func:`apply_rules`, with all columns unchanged."""
    return docs.filter(
        let(_counts(docs), lambda counts: F.size(_failed_rules(counts, rules)) == 0)
    )


def _failed_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    def check_rule(rule: Rule) -> Column:
        operands = [counts[name] for name in RATIOS.get(rule.measure, [rule.measure])]
        value = try_divide(*operands) if rule.measure in RATIOS else operands[0]
        return when(any_of([value < rule.low, value > rule.high]), rule.measure)

    return array_compact(array(*map(check_rule, rules)).cast("array<string>"))


def _counts(docs: DataFrame) -> Column:
    """Build a struct of all counts used by the rules, splitting the text only once."""
    text = document_text()
    lang = col("lang") if "lang" in docs.columns else lit(None)
    is_supported_lang = lang.cast("string").isin(*STOP_WORDS)
    combined = " ".join(STOP_WORDS.values())
    stop_words = sorted(
        {*combined.split(), *combined.title().split(), *combined.upper().split()}
    )

    def count_matches(items: Column, pattern: str) -> Column:
        return F.size(F.filter(items, lambda item: item.rlike(pattern)))

    def build_counts(words: Column, lines: Column) -> Column:
        matched_stop_words = F.filter(words, lambda word: word.isin(stop_words))
        counts = {
            "n_words": F.size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": F.size(words) - count_matches(words, r"\p{L}"),
            "n_stop_words": when(is_supported_lang, F.size(matched_stop_words)),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_matches(lines, r"^\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(f"[^{WHITESPACE}]+"), 0)
    text_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
    )
    return let(
        all_words,
        lambda words: let(text_lines, lambda lines: build_counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate 8-grams, which are compared by 64-bit hash."""
    n = 1 << _WINDOW_DOUBLINGS

    def double_ngram_size(size: int, ngrams: Column) -> Column:
        halves = (
            F.slice(ngrams, start, F.size(ngrams) - size) for start in (1, 1 + size)
        )
        return zip_with(*halves, lambda left, right: xxhash64(left, right))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return any_of(
                entry["hash"] == get(sorted_entries, i + d)["hash"] for d in (-1, 1)
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        deltas = transform(starts, lambda s, i: least(s - get(starts, i - 1), lit(n)))
        return aggregate(deltas, lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        entries = transform(
            ngrams, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        # Fast path: most texts have no duplicate n-grams, which a hash set detects without sorting.
        all_distinct = F.size(array_distinct(ngrams)) == F.size(ngrams)
        starts = let(sort_array(entries), find_duplicate_starts)
        return when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    hashes = transform(words, lambda word: xxhash64(word))
    for step in range(_WINDOW_DOUBLINGS):
        hashes = let(hashes, partial(double_ngram_size, 1 << step))
    return when(F.size(words) > n, let(hashes, count_repeats)).otherwise(0)
