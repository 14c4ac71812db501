import pytest

from playledger.llm.tokens.encoding import default_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_clashing_columns,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Directory of edge-case documents with colliding column names and null or duplicate labels."""
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(1, 46)]
    labels += [(10, 0, 0), (11, None, None), (None, 1, 1), (999, 1, 1)]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), docs, labels)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")


@pytest.fixture(scope="session")
def no_docs_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), documents(spark, []))


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return default_vocabulary()
