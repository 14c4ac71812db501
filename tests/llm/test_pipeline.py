from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from playledger.llm.__main__ import QUERIES, main
from playledger.llm.common.documents import select_chosen_rows, doc_id, text_hash
from playledger.operators.lineage import materialize_to_parquet
from tests.building import physical_plan
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, replace_words, generate_prose, write_corpus
from tests.llm.plain import encode_text


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path, vocabulary):
    clean = [
        (n, generate_prose(n, 200), "en", "hot" if n < 70 else f"site{n % 3}")
        for n in range(100)
    ]
    low_quality = [(200, "too short"), (201, generate_prose(201).replace(" ", " | "))]
    exact_duplicates = [
        (300, generate_prose(1, 200)),
        (301, generate_prose(2, 200).replace(" ", "  ")),
    ]
    near_duplicates = [
        (400, replace_words(generate_prose(3, 200), 2, 1)),
        (401, replace_words(generate_prose(3, 200), 2, 2)),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents(spark, clean + low_quality + exact_duplicates + near_duplicates),
    )

    docs, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, data_dir))
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert [ids[100:] for ids in ids_by_stage[:3]] == [
        [300, 301, 400, 401],
        [400, 401],
        [],
    ]
    assert ids_by_stage[2] == list(range(100)) and ids_by_stage[3][-30:] == list(
        range(70, 100)
    )
    assert 79 <= len(ids_by_stage[3]) <= 82

    token_counts = corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    expected = [
        (n, len(encode_text(clean[n][1], vocabulary, 1))) for n in ids_by_stage[3]
    ]
    assert_same_rows(collect_rows(token_counts), expected)


@pytest.mark.parametrize(
    ("sizes", "kept"),
    [
        ([50], [50]),
        ([50, 50], [50, 50]),
        ([46, 50, 54], [46, 46, 46]),
        ([10, 90], [10, 70]),
    ],
    ids=["alone", "equal", "nearly equal", "one dominant"],
)
def test_mixing_downsamples_only_as_required_by_weights(spark, sizes, kept):
    sources = [f"s{i}" for i, size in enumerate(sizes) for _ in range(size)]
    docs = documents(
        spark, [(n, f"{n:010}", "en", source) for n, source in enumerate(sources)]
    )
    source_counts = Counter(
        row.source for row in corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    )
    assert [source_counts[source] for source in sorted(source_counts)] == kept


def test_sources_stay_interleaved_in_packed_sequences(spark):
    # Only the first source has texts that fill whole sequences, so packing could separate the two.
    rows = [(n, generate_prose(n, 1_500 + n), "en", "books") for n in range(100)]
    rows += [
        (n, generate_prose(n, 100 + n % 100), "en", "posts") for n in range(100, 1_100)
    ]
    mixed = materialize_to_parquet(
        corpus_pipeline.mix_to_weights(spark, documents(spark, rows), "")
    )
    pieces = corpus_pipeline.pack_sequences(spark, mixed, "").drop("ids").collect()

    num_sequences = 1 + max(piece.sequence_id for piece in pieces)
    token_counts = Counter()
    for piece in pieces:
        token_counts[
            4 * piece.sequence_id // num_sequences, rows[piece.doc_id][3]
        ] += piece.length
    for quarter in range(4):
        book_tokens = token_counts[quarter, "books"]
        post_tokens = token_counts[quarter, "posts"]
        assert 0.35 < book_tokens / (book_tokens + post_tokens) < 0.65


def test_stages_preserve_schema_and_values_of_edge_case_rows(spark, odd_docs, odd_dir):
    input_rows = Counter(collect_rows(odd_docs))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, odd_docs, odd_dir)
        assert result.dtypes == odd_docs.dtypes, name
        assert Counter() < Counter(collect_rows(result)) < input_rows, name


def test_select_chosen_rows_shuffles_documents_once(odd_docs):
    selected_keys = materialize_to_parquet(odd_docs.select(doc_id(), text_hash()))
    assert (
        physical_plan(select_chosen_rows(odd_docs, selected_keys)).count("Exchange")
        == 2
    )


def test_empty_tables_give_empty_results(spark, no_docs_dir):
    jobs = [corpus_pipeline.run, *QUERIES.values()]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda job: job(spark, no_docs_dir).collect(), jobs))
            == [[]] * 11
        )


def test_invalid_utf8_is_read_as_replacement_characters(spark, tmp_path):
    # Simulate text truncated in the middle of a multi-byte character.
    malformed_text = when(col("doc_id") == 1, lit(b"caf\xc3").cast("string")).otherwise(
        col("text")
    )
    docs = documents(spark, [(1, None), (2, "caf\ufffd")]).withColumn(
        "text", malformed_text
    )
    main(["stored_tokens", write_corpus(tmp_path, docs), str(tmp_path / "out")], spark)
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert collect_rows(stored.groupBy("ids_crc32").count().select("count")) == [(2,)]
