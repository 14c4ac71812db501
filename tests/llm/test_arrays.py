import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from playledger.llm.common import array_files
from playledger.llm.common.arrays import factorize, argsort_rows
from playledger.llm.common.tasks import slice_by_size
from playledger.llm.common.words import TokenizedTexts, hash_words
from tests.llm.corpus import split_words


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)))
def test_factorize_assigns_codes_in_order_of_appearance(values):
    codes, first_indices = factorize(np.array(values, np.int64))
    distinct = list(dict.fromkeys(values))
    assert codes.tolist() == [distinct.index(value) for value in values]
    assert first_indices.tolist() == [values.index(value) for value in distinct]


@given(st.lists(st.text(" \t\n\v\f\r\x1c\x85\xa0aAÉ"), min_size=1))
@settings(deadline=None)
def test_words_are_split_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.of(pa.array(texts))
    assert tokenized.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert tokenized.vocabulary.take(tokenized.numbers).to_pylist() == split_words(
        " ".join(texts)
    )


@given(st.lists(st.text(" \t\n\v\f\r\x00\x1c\x85\xa0aAÉ"), min_size=1))
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, lengths = hash_words(pa.array(["sliced off", *texts])[1:])
    assert lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        factorize(hashes)[0].tolist()
        == TokenizedTexts.of(pa.array(texts)).numbers.tolist()
    )


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_word_hash_depends_on_every_byte(kind):
    words = ["a" * size for size in range(1, 70)]
    words += [
        w[:n] + c + w[n + 1 :] for w in words for n in range(len(w)) for c in "\x00b"
    ]
    hashes, _ = hash_words(pa.array([" ".join(words)], kind))
    assert len(set(hashes)) == len(words) and hashes.min() >= 0
    assert np.array_equal(hash_words(pa.array(words, kind))[0], hashes)


@given(st.sampled_from([1, 2**12, 2**25, 2**50]), st.integers(1, 5), st.data())
def test_argsort_rows_sorts_lexicographically(max_value, width, data):
    rows = data.draw(
        st.lists(
            st.tuples(*[st.sampled_from([0, 1, max_value - 1, max_value])] * width)
        )
    )
    order = argsort_rows(np.array(rows, np.int64).reshape(-1, width).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


def test_slice_by_size_covers_all_items_without_splitting_any():
    assert slice_by_size(np.array([4, 4, 4, 50, 0, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert slice_by_size(np.array([], np.int64), 10) == []


@pytest.mark.parametrize("is_remote", [False, True])
def test_array_file_round_trip(tmp_path, monkeypatch, is_remote):
    if is_remote:
        remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        monkeypatch.setattr(
            array_files, "_resolve", lambda _: (remote_fs, "bucket/arrays")
        )
    arrays = {
        "odd": np.arange(3, dtype="u1"),
        "none": np.empty(0),
        "grid": np.eye(2, dtype="<i8"),
    }
    array_files.write_arrays(f"file:{tmp_path}/new/arrays", arrays)
    np.testing.assert_equal(array_files.mmap_arrays(f"{tmp_path}/new/arrays"), arrays)
