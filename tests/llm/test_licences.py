import random
import re

import pytest

from playledger.llm import queries
from playledger.llm.screening.licence_templates import NOTICES, Template
from playledger.llm.screening.licences import scan_licences
from tests.building import physical_plan
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, write_corpus

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
PERMISSION_NOTICE = next(
    notice.wording for notice in NOTICES if "free of charge" in notice.mandatory
)


def reference_match_stats(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = {
        start: label
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def collect_matches(spark, *texts: str, **options) -> list[list]:
    scanned = scan_licences(documents(spark, enumerate(texts)), **options)
    return [row.matches for row in scanned.orderBy("doc_id").collect()]


def test_key_phrases_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = (
        "cc |CC-|by |By_|general public\n|license.|all rights |reserved|é".split("|")
    )
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ]
    rows.append((99, "cc by " * 20_000))
    result = queries.licence_labels(
        spark, write_corpus(tmp_path, documents(spark, rows))
    )
    actual = collect_rows(result)
    assert_same_rows(
        [row[:6] for row in actual],
        [(row[0], *reference_match_stats(row[1])) for row in rows],
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0.6 <= score <= 1 if labels else score == 0


def test_every_notice_is_detected_at_its_insertion_offset(spark):
    matches_by_doc = collect_matches(
        spark,
        *(
            f"{generate_prose(1, 30)}\n{t.wording}\n{generate_prose(2)}"
            for t in NOTICES
        ),
    )
    for notice, matches in zip(NOTICES, matches_by_doc):
        assert (30, notice.label, 1.0, False) in matches


def test_reworded_notice_matches_once_with_lower_score(spark):
    reworded = PERMISSION_NOTICE.replace("any person", "any natural or legal person")
    reworded = reworded.replace("associated", "its")
    [[match]] = collect_matches(spark, "/* " + reworded.replace(", ", ",\n * "))
    assert match.label == "mit" and 0.8 < match.score < 1


@pytest.mark.parametrize(
    "text",
    [
        PERMISSION_NOTICE.replace("free of charge", "for a charge"),
        f"mit {generate_prose(1, 30)} license",
        "Apache helicopters need no license in version 2.0 of the game",
        generate_prose(3, 2_000),
    ],
    ids=["mandatory phrase missing", "words far apart", "words out of order", "clean"],
)
def test_near_misses_produce_no_false_positives(spark, text):
    assert collect_matches(spark, text) == [[]]


def test_lists_all_licences_in_a_document(spark, tmp_path):
    text = (
        "CC BY-NC 4.0. Code: GNU General Public License, version 3, or the MIT license."
    )
    data_dir = write_corpus(tmp_path, documents(spark, [(1, text)]))
    row = queries.licence_labels(spark, data_dir).first()
    assert (row.base_labels, row.labels) == (
        "cc-by,gpl",
        "cc-by,cc-by-nc,gpl,gpl-3.0,mit",
    )


def test_custom_templates_replace_defaults(spark):
    matches_by_doc = collect_matches(
        spark, "MIT License. Confidential!", templates=[Template("own", "confidential")]
    )
    assert matches_by_doc == [[(2, "own", 1.0, True)]]


def test_plan_constant_folds_index_and_has_no_shuffle_or_python_udf(spark, odd_dir):
    plan = physical_plan(queries.licence_labels(spark, odd_dir))
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Exchange|Python|Arrow|from_json", plan)
