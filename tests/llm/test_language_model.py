import math
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from playledger.llm import queries
from playledger.llm.scoring import exchange, routing, varints
from playledger.llm.scoring.elias_fano import EliasFano
from playledger.llm.scoring.language_model import LanguageModel
from playledger.llm.scoring.payloads import BitFields, Varints
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, split_words

numbers = st.integers(0, 63).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=200)
)


def quantised(value: float, least_code: int = 0) -> float:
    code = max(round(255 * math.sqrt(math.log10(value) / -12)), least_code)
    return 10 ** (-12 * (code / 255) ** 2)


class ReferenceModel:
    """Reference n-gram model with absolute discounting, using None as the start and end token."""

    def __init__(self, texts: list[str | None], order: int = 3, discount: float = 0.75):
        self.order, self.discount = order, discount
        self.words, self.grams = Counter(), Counter()
        for text in texts:
            tokens = (None, *split_words(text), None)
            self.words.update(tokens[1:])
            for length in range(2, order + 1):
                self.grams.update(zip(*(tokens[offset:] for offset in range(length))))
        self.totals, self.followers = Counter(), Counter(
            ngram[:-1] for ngram in self.grams
        )
        for ngram, count in self.grams.items():
            self.totals[ngram[:-1]] += count

    def score(self, text: str | None, rounded=quantised) -> tuple:
        tokens = (None, *split_words(text), None)
        normaliser = self.words.total() + len(self.words) + 1
        unigram_score = score = 0.0
        for position, token in enumerate(tokens[1:], 1):
            prob = (self.words[token] + 1) / normaliser
            unigram_score += math.log10(prob)
            for context_length in range(1, min(self.order - 1, position) + 1):
                if total := self.totals[
                    context := tokens[position - context_length : position]
                ]:
                    discounted_prob = (
                        self.grams[(*context, token)] - self.discount
                    ) / total
                    prob *= rounded(self.discount * self.followers[context] / total)
                    prob += rounded(discounted_prob, 1) if discounted_prob > 0 else 0
            score += math.log10(min(prob, 1))
        num_in_vocab = sum(token in self.words for token in tokens[1:])
        return len(tokens) - 1, num_in_vocab, unigram_score, score


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_varint_round_trip(values):
    assert (
        varints.decode(varints.encode(np.array(values, np.int64))[0]).tolist() == values
    )


@pytest.mark.parametrize(
    "coding", [Varints(4), BitFields([20, 20, 20, 3]), BitFields([31] * 4)]
)
@given(st.lists(numbers, min_size=1, max_size=4))
@settings(deadline=None)
def test_payload_round_trip(coding, parts):
    parts = [
        np.array(part[: len(part) // 4 * 4], np.int64).reshape(-1, 4) for part in parts
    ]
    rows = np.concatenate(parts)
    offsets = np.cumsum([0, *map(len, parts)])
    payloads = coding.payloads(rows, offsets)
    assert np.array_equal(coding.rows(payloads), rows)
    assert np.array_equal(coding.row_edges(payloads), offsets)
    assert np.array_equal(coding.rows(payloads[::-1]), np.concatenate(parts[::-1]))


@given(numbers, numbers, st.integers(0, 20))
def test_word_codes_match_ranks_despite_slot_collisions(ranked, other_words, zero_bits):
    ranked = list(
        dict.fromkeys(word >> zero_bits << zero_bits for word in [2**62, *ranked])
    )
    routes = routing.Routing.ranking(np.array(ranked), np.empty(0, np.int64))
    words = ranked + other_words
    expected = [ranked.index(word) if word in ranked else word for word in words]
    assert routes.word_codes(np.array(words)).tolist() == expected


@given(numbers, numbers, numbers)
@settings(deadline=None)
def test_elias_fano_matches_sorted_array(stored_probes, other_values, extra_probes):
    values = np.sort(np.array(stored_probes + other_values, np.int64))
    encoded = EliasFano.of(values)
    probes = np.array(stored_probes + extra_probes, np.int64)
    assert np.array_equal(encoded.values_at(np.arange(len(values))), values)
    indices, is_equal = encoded.successors(probes)
    assert np.array_equal(indices, np.searchsorted(values, probes))
    assert is_equal.tolist() == [
        value in stored_probes + other_values for value in stored_probes + extra_probes
    ]


@given(numbers, numbers, st.data())
@settings(deadline=None)
def test_elias_fano_searches_within_a_range(values_a, values_b, data):
    values = np.sort(np.array(values_a + values_b, np.int64))
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    probes = np.append(values, values // 2)
    indices, is_equal = EliasFano.of(values).successors(probes, start, stop)
    assert np.array_equal(indices, start + np.searchsorted(values[start:stop], probes))
    assert np.array_equal(is_equal, np.isin(probes, values[start:stop]))


def test_elias_fano_has_low_space_overhead():
    values = np.cumsum(np.random.default_rng(1).integers(0, 64, 100_000))
    assert 8 * sum(part.nbytes for part in EliasFano.of(values)) < 11 * len(values)


@pytest.mark.parametrize(
    ("order", "discount", "shard_tokens"),
    [(2, 0.75, 10**6), (3, 1.0, 500), (5, 0.5, 10**6)],
)
def test_scores_match_brute_force(spark, tmp_path, order, discount, shard_tokens):
    # One bigram is the prefix of a third of all n-grams, so its subtree has to be split.
    skewed_text = " ".join(
        f"of the {word}" for word in generate_prose(99, 1_500).split()
    )
    train_texts = [
        *(generate_prose(seed % 30) for seed in range(40)),
        skewed_text,
        "",
        None,
        "the",
    ]
    eval_texts = [
        generate_prose(77),
        "of the unheard of the",
        "",
        train_texts[0],
        skewed_text,
    ]
    model_dir = str(tmp_path / "model")
    LanguageModel.train(
        documents(spark, enumerate(train_texts)),
        model_dir,
        order,
        discount,
        shard_tokens,
    )
    scores = LanguageModel.load(spark, model_dir).score(
        documents(spark, enumerate(eval_texts))
    )

    reference = ReferenceModel(train_texts, order, discount)
    assert_same_rows(
        collect_rows(scores),
        [(n, *reference.score(text)) for n, text in enumerate(eval_texts)],
    )
    exact_score = reference.score(eval_texts[0], rounded=lambda value, *_: value)[-1]
    assert reference.score(eval_texts[0])[-1] == pytest.approx(exact_score, rel=0.005)


@pytest.mark.parametrize(("order", "discount"), [(3, 0.75), (4, 1.0)])
def test_rare_and_unseen_words_after_hot_prefixes_match_brute_force(
    spark, tmp_path, monkeypatch, order, discount
):
    # The repeated phrase always has the same continuation, so most shards lack its prefixes.
    train_texts = [*(generate_prose(seed % 6) for seed in range(9)), "la di da " * 500]
    eval_texts = [
        generate_prose(3),
        generate_prose(77),
        *(f"la di da {n} la di {n} la {n}" for n in range(30)),
    ]
    monkeypatch.setattr(routing, "MAX_RANKED_WORDS", 10)
    model_dir = str(tmp_path / "model")
    model = LanguageModel.train(
        documents(spark, enumerate(train_texts)), model_dir, order, discount
    )
    reference = ReferenceModel(train_texts, order, discount)
    expected = [
        (doc_id, *reference.score(text)) for doc_id, text in enumerate(eval_texts)
    ]
    assert_same_rows(
        collect_rows(model.score(documents(spark, enumerate(eval_texts)))), expected
    )


def test_shard_deduplicates_prefix_lookups_across_requests(
    spark, tmp_path, monkeypatch
):
    text = " ".join(
        f"word{i}" for i in np.random.default_rng(1).integers(0, 20, 20_000)
    )
    model = LanguageModel.train(documents(spark, [(0, text)]), str(tmp_path / "model"))
    messages = []
    send = exchange.send
    lookup_counts = []
    successors = EliasFano.successors

    def spy_send(*args):
        messages.append(send(*args))
        return messages[-1]

    def spy_successors(sequence, values, *bounds):
        lookup_counts.append(len(values))
        return successors(sequence, values, *bounds)

    monkeypatch.setattr(exchange, "send", spy_send)
    model.score(documents(spark, [(0, text)]))
    batches = messages[0].filter("shard = 0").toArrow().combine_chunks().to_batches()
    monkeypatch.setattr(EliasFano, "successors", spy_successors)
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    list(model._reply(iter(batches)))
    num_requests = sum(
        model._ask(pa.record_batch({"doc_id": [0], "text": [text]})).shards == 0
    )
    assert 0 < num_requests <= sum(lookup_counts) < 1.2 * num_requests


def test_passage_seen_once_scores_much_higher_than_reversed_passage(spark, tmp_path):
    words = [f"word{i}" for i in range(50)]
    texts = [" ".join(words), " ".join(reversed(words))]
    model = LanguageModel.train(
        documents(spark, [(0, texts[0])]), str(tmp_path / "model")
    )
    seen, unseen = sorted(model.score(documents(spark, enumerate(texts))).collect())
    assert seen.score - unseen.score > len(words)


def test_batched_scoring_processes_each_row_once(spark, tmp_path, monkeypatch):
    texts = [*(generate_prose(seed % 25) for seed in range(30)), "", None]
    docs = documents(spark, enumerate(texts))
    model = LanguageModel.train(docs, str(tmp_path / "model"))
    batch_sizes, send = [], exchange.send

    def spy_send(batch, *args):
        batch_sizes.append(batch.count())
        return send(batch, *args)

    monkeypatch.setattr(exchange, "send", spy_send)
    monkeypatch.setattr(exchange, "TURN_BYTES", 100)
    reference = ReferenceModel(texts)
    expected = [(doc_id, *reference.score(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(collect_rows(model.score(docs)), expected)
    assert sum(batch_sizes) == len(texts) and max(batch_sizes) < 0.6 * len(texts)


def test_edge_case_rows_match_brute_force(spark, odd_dir):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    reference = ReferenceModel(
        [text for doc_id, text, *_ in EDGE_CASE_ROWS if not is_held_out(doc_id)]
    )
    scored = [(doc_id, reference.score(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = [
        (n, is_held_out(n), *stats[:2], reference.words.total(), *stats[2:])
        for n, stats in scored
    ]
    assert_same_rows(
        collect_rows(queries.language_model_scores(spark, odd_dir)), expected
    )


def test_model_trained_on_empty_corpus_returns_zero_log_probability(spark, tmp_path):
    model = LanguageModel.train(documents(spark, []), str(tmp_path / "model"))
    assert collect_rows(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    with pytest.raises(FileExistsError):
        LanguageModel.train(documents(spark, []), model.folder)


def test_ngram_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = queries.language_model_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
