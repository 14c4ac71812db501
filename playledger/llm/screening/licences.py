"""Detect licence notices using a positional inverted index of their rare words.

Each template is indexed by its anchors (the few words with the highest inverse document frequency,
or IDF) and their offsets. An anchor found in a text gives a candidate start for its template. If a
second anchor occurs at the expected offset, the passage is checked for the template's mandatory
phrases and scored. The index is a literal in the query plan, so the scan needs no join, shuffle or
Python UDF.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    exists,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from playledger.functions.columns import int_div
from playledger.llm.common.documents import ascii_lower, doc_id, let, document_text
from playledger.llm.screening.licence_templates import TEMPLATES, Template
from playledger.llm.screening.quality_rules import STOP_WORDS

# A run of digits, lower-case ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

ANCHORS_PER_TEMPLATE = 4
# Tolerance for words inserted into or deleted from a notice.
DRIFT_WORDS = 4

_POSTINGS_TYPE = "map<string, array<struct<template int, offset int>>>"
_ENTRIES_TYPE = """array<struct<
    label string, length int, drift int, phrases array<string>,
    anchors array<struct<word string, offset int>>,
    weights array<struct<word string, idf double>>
>>"""


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.6
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all licence ``matches`` in the full text of each row.

    A match has a ``start`` (zero-based word offset), a ``label``, a ``score`` (the IDF-weighted
    fraction of the template's words that are present) and ``is_key_phrase``. Matches are sorted by
    start and then label. A null or empty text has no words and no matches. Rows are processed
    independently, so null ids and duplicate rows are preserved, and empty input returns no rows.
    Other columns are ignored.
    """
    index = _TemplateIndex(templates)

    def scan(words: Column) -> Column:
        n_words = size(words).cast("long").alias("n_words")
        return struct(n_words, index.matches(words, min_score).alias("matches"))

    all_words = regexp_extract_all(ascii_lower(document_text()), lit(WORD_PATTERN), 0)
    return docs.select(doc_id(), inline(array(let(all_words, scan))))


class _TemplateIndex:
    """A searchable index that holds templates and their postings as literal columns."""

    def __init__(self, templates: Sequence[Template]):
        if not templates or not all(
            _tokenize(template.wording) for template in templates
        ):
            raise ValueError("give at least one template, each with at least one word")
        doc_freq = Counter(
            word for t in templates for word in set(_tokenize(t.wording))
        )
        idf = {
            word: math.log(1 + len(templates) / count)
            for word, count in doc_freq.items()
        }
        entries = [_build_index_entry(template, idf) for template in templates]
        postings = defaultdict(list)
        for i, entry in enumerate(entries):
            for anchor in entry["anchors"]:
                postings[anchor["word"]].append(
                    {"template": i, "offset": anchor["offset"]}
                )
        self.size = len(entries)
        self.anchor_words = list(postings)
        self.entries = from_json(lit(json.dumps(entries)), _ENTRIES_TYPE)
        self.postings = from_json(lit(json.dumps(postings)), _POSTINGS_TYPE)

    def matches(self, words: Column, min_score: float) -> Column:
        """Return the deduplicated matches in ``words`` that score at least ``min_score``."""

        def score_candidate(candidate: Column) -> Column:
            template_id = pmod(candidate, lit(self.size))
            start = int_div(candidate - template_id, self.size).cast("int")
            return let(
                self.entries[template_id.cast("int")],
                lambda entry: struct(
                    template_id.alias("number"),
                    start.alias("start"),
                    entry["label"].alias("label"),
                    entry["drift"].alias("drift"),
                    _match_score(words, start, entry).alias("score"),
                ),
            )

        scored = transform(self._candidates(words), score_candidate)
        found = F.filter(scored, lambda match: match["score"] >= min_score)
        return let(sort_array(found), _deduplicate_matches)

    def _candidates(self, words: Column) -> Column:
        """Return distinct (start, template) candidates, each packed into a long for hashing."""

        def lookup(word: Column, pos: Column) -> Column:
            def pack(posting: Column) -> Column:
                return (pos - posting["offset"]).cast("long") * self.size + posting[
                    "template"
                ]

            return when(
                word.isin(self.anchor_words), transform(self.postings[word], pack)
            )

        return array_distinct(flatten(array_compact(transform(words, lookup))))


def _anchors_align(words: Column, start: Column, entry: Column) -> Column:
    """Check that two anchors (or the only one) are within the allowed drift of their offsets."""
    shifts = sequence(-entry["drift"], entry["drift"])

    def is_aligned(anchor: Column) -> Column:
        expected_pos = start + anchor["offset"]
        return exists(
            shifts, lambda shift: get(words, expected_pos + shift) == anchor["word"]
        )

    anchors = entry["anchors"]
    return size(F.filter(anchors, is_aligned)) >= least(size(anchors), lit(2))


def _match_score(words: Column, start: Column, entry: Column) -> Column:
    """Return the IDF-weighted fraction of template words present, or null if there is no match."""

    def sum_idf(weights: Column) -> Column:
        return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight["idf"])

    def score_passage(passage: Column) -> Column:
        present = F.filter(
            entry["weights"], lambda weight: passage.contains(weight["word"])
        )
        has_all_phrases = forall(
            entry["phrases"], lambda phrase: passage.contains(phrase)
        )
        return when(has_all_phrases, sum_idf(present) / sum_idf(entry["weights"]))

    positions = sequence(
        start - entry["drift"], start + entry["length"] - 1 + entry["drift"]
    )
    window_words = transform(positions, lambda pos: get(words, pos))
    padded_passage = concat_ws(" ", lit(""), window_words, lit(""))
    return when(_anchors_align(words, start, entry), let(padded_passage, score_passage))


def _deduplicate_matches(found: Column) -> Column:
    """Merge consecutive matches of a template whose starts are within the allowed drift.

    ``found`` must be sorted by template and then start.
    """

    def is_distinct(match: Column, i: Column) -> Column:
        previous = get(found, i - 1)
        within_drift = match["start"] - previous["start"] <= match["drift"]
        return (i == 0) | (previous["number"] != match["number"]) | ~within_drift

    def format_match(match: Column) -> Column:
        return struct(
            greatest(match["start"], lit(0)).cast("long").alias("start"),
            match["label"].alias("label"),
            match["score"].alias("score"),
            (match["drift"] == 0).alias("is_key_phrase"),
        )

    return sort_array(transform(F.filter(found, is_distinct), format_match))


def _build_index_entry(template: Template, idf: dict[str, float]) -> dict:
    """Build a template's index entry. Search strings are space-padded to match whole words."""
    words = _tokenize(template.wording)
    distinct = list(dict.fromkeys(words))
    # Exclude stop words: they can have a high IDF among a few templates but are common in texts.
    content_words = [
        word for word in distinct if word not in STOP_WORDS["en"].split()
    ] or distinct
    anchors = sorted(content_words, key=idf.get, reverse=True)[:ANCHORS_PER_TEMPLATE]
    return {
        "label": template.label,
        "length": len(words),
        "drift": DRIFT_WORDS if template.mandatory else 0,
        "phrases": [
            f" {' '.join(_tokenize(p))} "
            for p in template.mandatory or [template.wording]
        ],
        "anchors": [{"word": word, "offset": words.index(word)} for word in anchors],
        "weights": [{"word": f" {word} ", "idf": idf[word]} for word in distinct],
    }


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())
