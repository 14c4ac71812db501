import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import queries
from playledger.llm.tokens import encoding
from playledger.llm.tokens.files import read_token_files, write_token_files
from playledger.llm.tokens.simple8b import BLOCK_IDS, BITS_PER_SLOT, SLOTS, EncodedIds
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.llm.plain import ids_to_bytes, encode_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　",
    *"ab1.é—語😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
)


def assert_encodes_like_the_library(texts: list[str], vocabulary: str) -> None:
    ids, lengths = encoding.encode_texts(
        pa.array(["skipped", *texts])[1:], vocabulary, 7
    )
    expected = [encode_text(text, vocabulary, 7) for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths))[:-1]
    ] == expected


@given(texts=edge_case_texts)
@settings(max_examples=400, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    assert_encodes_like_the_library(texts, vocabulary)


def test_words_are_reencoded_after_cache_eviction(vocabulary, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 200)
    for seed in (1, 2, 1):
        assert_encodes_like_the_library([generate_prose(seed)], vocabulary)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert_encodes_like_the_library(
        ["", "Two  Words\n", generate_prose(1)], tokenizer_path
    )


@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8), st.data()
)
@settings(deadline=None)
def test_any_id_range_round_trips(segment_specs, data):
    rng = np.random.default_rng(1)
    segments = [
        rng.integers(0, 1 << bits, count, np.uint32)
        for bits, count in [*segment_specs, (0, 0)]
    ]
    ids = np.concatenate(segments)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    for encoded in (
        EncodedIds.of(ids),
        EncodedIds.joined([EncodedIds.of(segment) for segment in segments]),
    ):
        assert np.array_equal(encoded.decode(0, len(ids)), ids)
        assert np.array_equal(encoded.decode(start, stop), ids[start:stop])


@pytest.mark.parametrize("selector", range(2, 15))
def test_chooses_densest_selector_that_fits(selector):
    max_id = (1 << int(BITS_PER_SLOT[selector])) - 2
    encoded = EncodedIds.of(np.full(3 * SLOTS[selector], max_id, np.uint32))
    assert (encoded.words >> 60).tolist() == [selector] * 3


def test_outliers_are_escaped_without_increasing_bit_width():
    ids = np.full(BLOCK_IDS, 9, np.uint32)
    ids[::100] = 2**32 - 1
    encoded = EncodedIds.of(ids)
    assert (
        encoded.escapes.tolist() == [2**32 - 1] * 11
        and len(encoded.words) == BLOCK_IDS // 15 + 1
    )
    assert np.array_equal(encoded.decode(0, BLOCK_IDS), ids)


def test_blocks_decode_independently():
    ids = np.arange(3 * BLOCK_IDS, dtype=np.uint32)
    encoded = EncodedIds.of(ids)
    encoded.words[: encoded.offsets[1, 1]] = encoded.words[encoded.offsets[2, 1] :] = 0
    assert np.array_equal(
        encoded.decode(BLOCK_IDS, 2 * BLOCK_IDS), ids[BLOCK_IDS : 2 * BLOCK_IDS]
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, odd_dir, vocabulary):
    rows = collect_rows(queries.stored_tokens(spark, odd_dir).orderBy("start"))
    doc_ids, starts, lengths, checksums = zip(*rows)
    encoded = [(row[0], encode_text(row[1], vocabulary, 0)) for row in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(ids), zlib.crc32(ids_to_bytes(ids))) for doc_id, ids in encoded
    ]
    assert_same_rows(list(zip(doc_ids, lengths, checksums)), expected)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == [0, *accumulate(lengths[:-1])]


def test_large_ranges_span_files_and_orphan_files_are_ignored(
    spark, tmp_path, vocabulary
):
    long_text = " ".join([generate_prose(1, 1_000)] * 250)
    output_dir = tmp_path / "token files"
    docs_df = documents(spark, [*[(1, long_text)] * 4, (0, "first")], tasks=1)
    write_token_files(docs_df, str(output_dir), vocabulary, end_id=0, file_ids=1_000)
    assert len(list(output_dir.glob("*.s8b"))) == 3
    (output_dir / "part-999999-000000.s8b").write_bytes(b"left by a failed task")
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    first_ids, long_ids = (
        ids_to_bytes(encode_text(text, vocabulary, 0)) for text in ("first", long_text)
    )
    assert [row.ids for row in stored_rows] == [first_ids, *[long_ids] * 4]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), vocabulary, end_id=0)
