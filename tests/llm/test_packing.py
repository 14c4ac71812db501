import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc

from playledger.llm import queries
from playledger.llm.tokens import packing
from playledger.llm.tokens.packing import pack_documents
from playledger.llm.tokens.packing_plan import (
    best_fit,
    exact_fits,
    least_squares_repeats,
    plan_sequences,
)
from playledger.operators.lineage import materialize_to_parquet
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.llm.plain import ids_to_bytes, encode_text

counts = st.sampled_from([0, 0, 1, 2, 3, 50, 10**11])
histograms = st.lists(counts, min_size=1, max_size=24).map(
    lambda bins: np.array([0, *bins])
)


def test_exact_fits_returns_all_combinations_that_fill_the_window():
    lengths = [12, 9, 7, 5, 4, 3, 1]
    candidates = (
        c for depth in (1, 2, 3) for c in combinations_with_replacement(lengths, depth)
    )
    assert sorted(exact_fits(12, 3, frozenset(lengths))) == sorted(
        c for c in candidates if sum(c) == 12
    )


@given(histograms)
@settings(deadline=None)
def test_least_squares_repeats_satisfy_kkt_conditions(histogram):
    patterns = list(
        exact_fits(len(histogram) - 1, 3, frozenset(np.flatnonzero(histogram).tolist()))
    )
    repeats = least_squares_repeats(patterns, histogram)
    packing_matrix = np.array(
        [np.bincount(c, minlength=len(histogram)) for c in patterns]
    ).reshape(-1, len(histogram))
    neg_gradient = (
        packing_matrix
        @ (histogram - repeats @ packing_matrix)
        / max(histogram.sum(), 1)
    )
    assert (
        (repeats >= 0).all()
        and (neg_gradient < 1e-6).all()
        and (neg_gradient[repeats > 0] > -1e-6).all()
    )


@given(histograms, st.integers(1, 4))
@settings(deadline=None)
def test_plan_has_one_slot_per_piece(histogram, depth):
    slot_counts = np.zeros_like(histogram)
    for lengths, repeats in plan_sequences(histogram, depth).items():
        assert repeats > 0 and sum(lengths) < len(histogram)
        np.add.at(slot_counts, list(lengths), repeats)
    assert np.array_equal(slot_counts, histogram)


def test_least_squares_finds_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert plan_sequences(histogram, 3) == {(4, 3, 3): 600}
    assert best_fit(histogram).total() == 700


@pytest.mark.parametrize("window", [100, 1000, 2048])
def test_every_token_of_edge_case_rows_is_packed_exactly_once(
    odd_docs, vocabulary, window
):
    pieces = (
        pack_documents(odd_docs, vocabulary, 1, window)
        .pieces()
        .orderBy("offset")
        .collect()
    )
    expected = [
        (row[0], start, len(ids), ids_to_bytes(ids[start : start + window]))
        for row in EDGE_CASE_ROWS
        for ids in [encode_text(row[1], vocabulary, 1)]
        for start in range(0, len(ids), window)
    ]
    assert_same_rows(
        [(p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces], expected
    )
    seq_lengths = defaultdict(int)
    for piece in pieces:
        assert (piece.length, piece.ids_crc32) == (
            len(piece.ids) // 4,
            zlib.crc32(piece.ids),
        )
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= window
    )


@pytest.mark.parametrize("origin", ["shuffle", "join", "files"])
def test_equal_length_pieces_preserve_input_order(spark, vocabulary, origin):
    docs = materialize_to_parquet(
        documents(spark, [(n, generate_prose(n, 1 + n % 30)) for n in range(400)])
    )
    if origin == "join":
        docs = docs.join(materialize_to_parquet(docs.select("doc_id")), "doc_id")
    docs = docs.repartitionByRange(7, desc("doc_id")).sortWithinPartitions(
        desc("doc_id")
    )
    packed = pack_documents(
        materialize_to_parquet(docs) if origin == "files" else docs, vocabulary, 1, 40
    )

    keys_by_length = defaultdict(list)
    for piece in packed.layout.orderBy("sequence_id", "offset").collect():
        keys_by_length[piece.length].append((-piece.doc_id, piece.start))
    assert len(keys_by_length) == 40 and all(
        keys == sorted(keys) for keys in keys_by_length.values()
    )


def test_layout_is_independent_of_sequence_batch_size(
    odd_docs, vocabulary, monkeypatch
):
    expected = collect_rows(pack_documents(odd_docs, vocabulary, 1, 100).layout)
    monkeypatch.setattr(packing, "STRETCH_SEQUENCES", 3)
    assert_same_rows(
        collect_rows(pack_documents(odd_docs, vocabulary, 1, 100).layout), expected
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, vocabulary):
    texts = {1: "a" + " a" * 6, 2: "b" + " b" * 8}
    packed = pack_documents(
        documents(spark, texts.items()), vocabulary, end_id=1, window=12
    )
    sequences = {
        row.doc_ids[0]: row.ids for row in packed.sequences(pad_id=300).collect()
    }
    eight_tokens, ten_tokens = (
        encode_text(text, vocabulary, 1) for text in texts.values()
    )
    assert sequences == {
        1: ids_to_bytes(eight_tokens),
        2: ids_to_bytes([*ten_tokens, 300, 300]),
    }


def test_sample_corpus_has_high_packing_efficiency(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir)
    num_tokens, num_sequences = pieces.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert num_tokens / (2048 * num_sequences) > 0.985
