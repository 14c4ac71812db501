"""Corpus table readers, and column expressions on a document's ``doc_id`` and ``text``."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    input_file_block_start,
    input_file_name,
    lit,
    make_valid_utf8,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    transform,
    translate,
    xxhash64,
)

# Word delimiters, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def doc_id() -> Column:
    """Return the document id as a bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the document text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(document_text()).alias("text_hash")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id assigns a row to ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def input_split(docs: DataFrame) -> Column:
    """Return an identifier for each row's input split. Identifiers sort in table order.

    Spark assigns files to tasks by size, so the order of a sorted table must be recovered from the
    file name and offset. The output of a shuffle or join is ordered by partition id instead.
    """
    partition_id = format_string("%010d", spark_partition_id())
    split = format_string(
        "%s %020d %s", input_file_name(), input_file_block_start(), partition_id
    )
    try:
        docs.select(split)
    except AnalysisException as exc:
        if exc.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        split = partition_id
    return split.alias("split")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def select_chosen_rows(
    docs: DataFrame, selected_keys: DataFrame, *order_by: str
) -> DataFrame:
    """Return one full row of ``docs`` per ``doc_id`` and ``text_hash`` pair in ``selected_keys``.

    The join is null-safe on the id. Ties between rows with the same id and text are broken by a
    hash of the other columns, and each task drops such duplicates before the shuffle. Pairs in
    ``selected_keys`` must be unique, and the result is sorted by its ``order_by`` columns.
    """
    join_key = concat_ws(":", "doc_id", "text_hash").alias("key")
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    matched = (
        docs.select(struct("*").alias("row"), doc_id(), text_hash())
        .select("row", join_key)
        .withColumn(
            "repeat", row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
        )
        .filter(col("repeat") == 1)
        .join(selected_keys.select(join_key, *order_by).hint("merge"), "key")
    )
    return (matched.orderBy(*order_by) if order_by else matched).select("row.*")
