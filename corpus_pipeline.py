"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of input tables. All
stages except the last return rows of their input with every column unchanged, regardless of name.
In every stage, null text is treated as empty, text is never truncated, null ids are passed through,
and empty input produces empty output. See the operators' docstrings for other edge cases.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from playledger.llm.common.documents import read_documents
from playledger.llm.dedup.exact import drop_exact_duplicates
from playledger.llm.dedup.near import drop_near_duplicates
from playledger.llm.dedup.sketches import Similarity
from playledger.llm.mixing import unimax_mixture, mix_sources
from playledger.llm.screening.quality_rules import filter_by_rules
from playledger.llm.tokens.encoding import default_vocabulary
from playledger.llm.tokens.packing import pack_documents
from playledger.operators.lineage import workspace, materialize_to_parquet
from playledger.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including empty documents."""
    return filter_by_rules(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id even if rows are identical."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave as much data as the sources can supply at UniMax weights for an 80% budget."""
    return mix_sources(docs, unimax_mixture(docs, share=0.8, fill=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each chunk's token ids and position."""
    return pack_documents(docs, default_vocabulary(), end_id=1, window=2048).pieces()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize_to_parquet(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
