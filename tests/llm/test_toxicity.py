import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg

from playledger.llm import queries
from playledger.llm.common.documents import in_fold, read_labels
from playledger.llm.screening import automaton
from playledger.llm.screening.lexicon_learning import learn_lexicon
from playledger.llm.screening.toxicity import (
    Lexicon,
    classify_context,
    find_terms,
    score_toxicity,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_prose,
    write_corpus,
)

# The insults and their misspellings are synthetic test data and do not target anyone.
LEXICON = Lexicon.of(["nitwit", "blockhead", "dolt", "oaf"], innocent_words=["bolt"])
LABELS_SCHEMA = "doc_id long, toxic int"

spellings = st.text("abcé", min_size=1, max_size=11)


@cache
def distance(a: str, b: str) -> int:
    """Return the edit distance: insertions, deletions, substitutions, adjacent transpositions."""
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


def collect_scores(
    spark, texts: list[str | None], lexicon: Lexicon = LEXICON
) -> list[float]:
    scored_df = score_toxicity(documents(spark, enumerate(texts)), lexicon)
    return [score for _, score in sorted(collect_rows(scored_df.drop("matches")))]


@given(st.lists(spellings, max_size=6, unique=True), st.lists(spellings), st.randoms())
@settings(deadline=None)
def test_automaton_matches_brute_force_edit_distance(terms, words, rng):
    for word in terms * 6:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", "a", "z", word[pos : pos + 2][::-1]])
                + word[pos + 1 :]
            )
        words.append(word or "z")
    expected = []
    for row_index, word in enumerate(words):
        candidates = [
            t for t in terms if distance(word, t) <= automaton.allowed_edits(t)
        ]
        if term := min(candidates, key=lambda term: distance(word, term), default=None):
            expected.append((row_index, 0, len(word), term, distance(word, term)))
    assert list(find_terms([*map(str.upper, words), ""], tuple(terms))) == expected


def test_full_transition_table_resets_without_changing_results(monkeypatch):
    texts = ["nitwti, Bl0ckhed! d*lt oaf$$$ oak"]
    terms = tuple(LEXICON.strengths)
    expected = [("nitwit", 1), ("blockhead", 2), ("dolt", 1), ("oaf", 0)]
    monkeypatch.setattr(automaton, "_MAX_TABLE_ENTRIES", 0)
    assert all(
        [match[3:] for match in find_terms(texts, terms)] == expected for _ in range(2)
    )


@pytest.mark.parametrize(
    ("text", "context"),
    [
        ("nitwit", "plain"),
        ("You are such a nitwit.", "directed"),
        ("What a nitwit you are", "directed"),
        ('She wrote back: "you\'re a nitwit", and left.', "quoted"),
        ("„nitwit“ ist kein Lob", "quoted"),
        ("The word nitwit is dated.", "quoted"),
        ("They called him a nitwit.", "quoted"),
        ("Earlier:\n> you nitwit\nPlease stop.", "quoted"),
        ('"Fine" thinks the nitwit "fine"', "plain"),
        ("It's the nitwit of the players' union", "plain"),
        ('An open " and\nthe nitwit"', "plain"),
        ("Thank you. Some nitwit broke it.", "plain"),
    ],
)
def test_classify_context_distinguishes_quotation_from_abuse(text, context):
    start = text.index("nitwit")
    assert classify_context(text, start, start + len("nitwit")) == context


def test_scores_rank_abuse_over_misspelling_over_quotation(spark):
    texts = [
        "you nitwit",
        f"{generate_prose(1, 50_000)} nitwit",
        "a n1twit",
        '"nitwit" ' * 50,
        "a bolt",
        None,
    ]
    directed, plain, misspelled, quoted, benign, empty = collect_scores(spark, texts)
    assert 1 >= directed > plain > misspelled > 0.3 > quoted > benign == empty == 0


def test_learn_lexicon_finds_toxic_terms_and_ignores_cooccurring_words(spark):
    rng = random.Random(1)
    insults = ["nitwit", "blockhead", "dolt"]
    cooccurring_words = " ".join(
        f"bystander{letter * 3}" for letter in "abcdefghijklmnopqrst"
    )
    toxic_texts = [
        f"{generate_prose(seed)} {rng.choice(insults)}" for seed in range(40)
    ]
    toxic_texts += [
        f"{replace_words(generate_prose(99), 1, seed)} {cooccurring_words} {' '.join(insults)}"
        for seed in range(15)
    ]
    benign_texts = [
        f"{generate_prose(seed)} {rng.choice(['bolt', ''])}" for seed in range(100, 400)
    ]
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + benign_texts))
    ]
    lexicon = learn_lexicon(
        documents(spark, enumerate(toxic_texts + benign_texts)),
        make_df(spark, LABELS_SCHEMA, labels),
    )

    assert (
        set(list(lexicon.strengths)[:3]) == set(insults)
        and "bolt" in lexicon.innocent_words
    )
    assert not any(term.startswith("bystander") for term in lexicon.strengths)
    misspelled, benign = collect_scores(spark, ["what a d0lt", "what a bolt"], lexicon)
    assert misspelled > 0.3 and benign == 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {
        row.doc_id
        for row in spark.range(200).toDF("doc_id").filter(in_fold(2, 4)).collect()
    }
    docs_df = documents(
        spark,
        [(n, generate_prose(n) + " nitwit" * (n in held_out_ids)) for n in range(200)],
    )
    data_dir = write_corpus(
        tmp_path, docs_df, [(n, 1, int(n in held_out_ids)) for n in range(200)]
    )
    result_df = queries.toxicity_scores(spark, data_dir).select(
        "doc_id", "held_out", "score"
    )
    assert_same_rows(
        collect_rows(result_df), [(n, n in held_out_ids, 0.0) for n in range(200)]
    )


def test_scores_every_edge_case_row(spark, odd_dir):
    rows = queries.toxicity_scores(spark, odd_dir).collect()
    assert_same_rows([row[:1] for row in rows], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_predictions_match_held_out_labels(spark, large_dir):
    held_out_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labeled_df = held_out_df.join(read_labels(spark, large_dir), "doc_id")
    flagged_rates = dict(labeled_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert flagged_rates[1] > 0.9 and flagged_rates[0] < 0.05
