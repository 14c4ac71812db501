"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Each abusive use of a term is independent evidence, and counts twice if directed at the reader.
Of the matches in quotations or reported speech, only the strongest counts, at a reduced weight.
"""

import math
import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playledger.llm.common.arrays import lengths_to_offsets
from playledger.llm.common.documents import doc_id, document_text
from playledger.llm.common.tasks import Columns, map_texts
from playledger.llm.screening.automaton import LexiconAutomaton

# Characters that mask a letter within a word, as in "f*ol".
MASK_CHARS = "*@$"

# Prior confidence in matches at edit distance 1 and 2, before any adjustment from labels.
MISSPELLING_CONFIDENCE = (0.8, 0.4)

QUOTATION_WEIGHT = 0.2
WINDOW_CHARS = 120

# Patterns for the same-line context around a term, in English, German, French or Spanish.
_OPEN_QUOTE = re.compile(
    r"""(?:[“„«‘]|(?<![^\s(\[:])["'](?=\S))(?:[^"'”“»’]|(?<=\w)['’](?=\w))*$"""
)
_CLOSING_QUOTE = re.compile(r"""[”“»]|(?<!\s)["'’](?!\w)""")
_REPORTED_SPEECH = re.compile(
    r"\b(?:said|says|wrote|called (?:him|her|them|me|us)|the (?:word|term|insult)s?"
    r"|sagte|schrieb|nannte|das wort|a dit|a écrit|le mot|dijo|escribió|llamó|la palabra)\b"
    r"(?:[ ,:]+\w+){0,4}[ ,:]+$",
    re.IGNORECASE,
)
_SECOND_PERSON = r"\b(?:you|your|yourself|du bist|dich|dein|tu es|toi|vous|eres|tú)\b"
_SECOND_PERSON_BEFORE = re.compile(
    _SECOND_PERSON + r"(?:[ ,'’]+\w+){0,4}[ ,]+$", re.IGNORECASE
)
_SECOND_PERSON_AFTER = re.compile(
    r"(?:[ ,]+\w+){0,2}[ ,]+" + _SECOND_PERSON, re.IGNORECASE
)

_SCORES_SCHEMA = """doc_id long, score double, matches array<struct<
    start long, end long, term string, edits int, context string, strength double
>>"""


@dataclass(frozen=True)
class Lexicon:
    """Lower-case toxic terms, and an allowlist of benign words that resemble their misspellings.

    ``strengths`` maps each term to the probability that a match indicates toxicity, at edit
    distance 0, 1 and 2.
    """

    strengths: Mapping[str, tuple[float, ...]]
    innocent_words: frozenset[str] = frozenset()

    @classmethod
    def of(
        cls,
        terms: Iterable[str],
        innocent_words: Iterable[str] = (),
        strength: float = 0.9,
    ) -> Self:
        """Build a lexicon from word lists."""
        strengths = (
            strength,
            *(strength * confidence for confidence in MISSPELLING_CONFIDENCE),
        )
        benign_words = frozenset(map(str.lower, innocent_words))
        return cls(dict.fromkeys(map(str.lower, terms), strengths), benign_words)


class TermMatch(NamedTuple):
    """An exact or fuzzy term match, with the index of its text and its span in code points."""

    row: int
    start: int
    end: int
    term: str
    edits: int


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the underlying ``matches`` for each row.

    A match's ``context`` is ``directed``, ``plain`` or ``quoted``. Texts are never truncated. The
    score is 0 if the text is null or empty, or the lexicon is empty. Ties in edit distance resolve
    to the first term. Rows are processed independently, so null ids and duplicate rows are
    preserved, and empty input returns no rows. Other columns are ignored.
    """
    return map_texts(
        docs.select(doc_id(), document_text()),
        partial(_score_chunk, lexicon),
        _SCORES_SCHEMA,
    )


def find_terms(texts: list[str], terms: tuple[str, ...]) -> Iterator[TermMatch]:
    """Find every word in ``texts`` that matches a term within its allowed edit distance."""
    code_points = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    in_word = _is_alphanumeric()[code_points]
    is_mask = np.isin(code_points[1:-1], list(map(ord, MASK_CHARS)), kind="sort")
    in_word[1:-1] |= is_mask & in_word[:-2] & in_word[2:]
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T

    term_ids, edits = _get_automaton(terms).match(code_points, starts, ends)
    matched = np.flatnonzero(term_ids >= 0)
    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
    rows = np.searchsorted(text_starts, starts[matched], "right") - 1
    spans = (
        (offsets[matched] - text_starts[rows]).tolist() for offsets in (starts, ends)
    )
    matched_terms = (terms[term_id] for term_id in term_ids[matched])
    return map(TermMatch, rows.tolist(), *spans, matched_terms, edits[matched].tolist())


def classify_context(text: str, start: int, end: int) -> str:
    """Classify a match as quoted, directed or plain, using a context window on the same line."""
    window_start = max(start - WINDOW_CHARS, 0)
    _, line_break, before = text[window_start:start].rpartition("\n")
    after = text[end : end + WINDOW_CHARS].partition("\n")[0]
    is_block_quote = before.startswith(">") and (line_break or window_start == 0)
    if (
        is_block_quote
        or _CLOSING_QUOTE.search(after)
        and _OPEN_QUOTE.search(before + text[start])
    ):
        return "quoted"
    if _SECOND_PERSON_BEFORE.search(before) or _SECOND_PERSON_AFTER.match(after):
        return "directed"
    return "quoted" if _REPORTED_SPEECH.search(before) else "plain"


def _score_chunk(lexicon: Lexicon, chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    matches = [[] for _ in texts]
    for row, start, end, term, edits in find_terms(texts, tuple(lexicon.strengths)):
        strength = lexicon.strengths[term][edits]
        if strength and texts[row][start:end].lower() not in lexicon.innocent_words:
            matches[row].append(
                (
                    start,
                    end,
                    term,
                    edits,
                    classify_context(texts[row], start, end),
                    strength,
                )
            )
    return {
        "doc_id": chunk["doc_id"],
        "score": list(map(_combine_scores, matches)),
        "matches": matches,
    }


def _combine_scores(matches: list[tuple]) -> float:
    weights = {"directed": 2, "plain": 1, "quoted": 0}
    p_benign = math.prod(
        (1 - strength) ** weights[context] for *_, context, strength in matches
    )
    quoted = max(
        (strength for *_, context, strength in matches if context == "quoted"),
        default=0,
    )
    return 1.0 - p_benign * (1 - QUOTATION_WEIGHT * quoted)


@lru_cache(maxsize=1)
def _get_automaton(terms: tuple[str, ...]) -> LexiconAutomaton:
    """Return the automaton, cached per Python worker so its states are reused across tasks."""
    return LexiconAutomaton(terms)


@cache
def _is_alphanumeric() -> np.ndarray:
    return np.strings.isalnum(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
