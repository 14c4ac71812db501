"""Read and write raw CSV exports: one record per line, with an explicit schema.

Parsing is permissive and never fails on content. Extra fields are ignored; empty or missing fields
and invalid integers become null. Header lines are not skipped, because a file may have none or
several; the cleaning step detects them by content.

Lines are parsed with ``split`` and regular expressions. Spark's CSV parser would fail the job on a
line with too many commas, truncate a line at U+FFFF and drop the spaces after a closing quote.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from playledger import schemas
from playledger.functions.columns import evaluate_once
from playledger.sources.files import require_only_output

# Quoted values may contain line breaks, so a catalog table must read each file in a single task.
ROWS_PER_TEXT_FILE = 100_000

# The content of a quoted field: non-quote characters or escaped (doubled) quotes.
_QUOTED_TEXT = '(?:[^"]++|"")*+'

# Any field in the quoted dialect. An unclosed quote extends to the end of the line.
_FIELD = f'(?:"{_QUOTED_TEXT}"?+)?+[^,]*+'

# Well-formed fields that are guaranteed to parse correctly.
_VALID_TEXT = f'(?:"{_QUOTED_TEXT}"|[^",][^,]*+)?+'
_VALID_INTEGER = r"(?:-?\d{1,9})?+"


class Dialect(Enum):
    """The CSV dialect used to split a line into fields."""

    QUOTED = "quoted"
    """Quoted fields may contain commas and doubled quotes; text after the closing quote is kept."""

    PLAIN = "plain"
    """Every comma is a delimiter; quotes are literal characters."""


# Catalog table CSV options per dialect. The null sentinel never occurs in the data, so only empty
# unquoted fields are read as null and empty strings are preserved.
CSV_TABLE_OPTIONS = {
    Dialect.QUOTED: {
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": "\x1anull",
    },
    Dialect.PLAIN: {"quote": ""},
}


def read_exports(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect.QUOTED,
    schema: StructType = schemas.EXPORT,
) -> DataFrame:
    """Read a CSV file, directory or glob. Large files are split across tasks at line boundaries."""
    return parse_lines(spark.read.text(path), "value", schema, dialect).drop("value")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw files as unparsed ``line_text`` rows, with the source file path as ``file_id``."""
    return (
        spark.read.text(path)
        .select("_metadata.file_path", "value")
        .toDF("file_id", "line_text")
    )


def stream_exports(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream CSV files from a directory; ``options`` are passed to Spark's file source."""
    return parse_lines(spark.readStream.options(**options).text(path), "value").drop(
        "value"
    )


def write_text(df: DataFrame, path: str, dialect: Dialect) -> None:
    """Write ``df`` as CSV without a header, overwriting existing output.

    The quoted dialect quotes all strings. In the plain dialect, values must not contain commas.
    """
    require_only_output(df.sparkSession, path)

    def serialize_field(field: StructField) -> Column:
        text = col(field.name).cast("string")
        if dialect is Dialect.QUOTED and field.dataType == schemas.TEXT:
            text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return coalesce(text, lit(""))

    lines = df.select(concat_ws(",", *map(serialize_field, df.schema)))
    lines.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_TEXT_FILE).text(
        path
    )


def land_lines(lines: DataFrame, path: str) -> None:
    """Append archived export lines to a landing directory as text files, one per task.

    Each line is an independent record, so the original file boundaries need not be restored. This
    avoids a shuffle and prevents a very large export from being written by a single task.
    """
    lines.select("line_text").write.mode("append").text(path)


def parse_lines(
    lines: DataFrame,
    line_col: str = "line_text",
    schema: StructType = schemas.EXPORT,
    dialect: Dialect = Dialect.QUOTED,
) -> DataFrame:
    """Parse the string column ``line_col`` and append one column per schema field."""
    split_df = lines.withColumn(
        "fields", evaluate_once(split_fields(line_col, len(schema), dialect))
    )
    parsed_cols = (
        _cast_field(get("fields", i), field) for i, field in enumerate(schema)
    )
    return split_df.select(*lines.columns, *parsed_cols)


def field_count(line_col: str) -> Column:
    """Count the fields in a quoted-dialect line, including empty ones."""
    return regexp_count(concat(lit(","), line_col), lit(f",{_FIELD}"))


def passes_fast_validation(line_col: str) -> Column:
    """Return a cheap predicate that accepts nearly all valid export lines and no malformed ones."""
    field_patterns = (
        _VALID_TEXT if field.dataType == schemas.TEXT else _VALID_INTEGER
        for field in schemas.EXPORT
    )
    return col(line_col).rlike(rf"^{','.join(field_patterns)}\z")


def split_fields(
    line_col: str, num_fields: int, dialect: Dialect = Dialect.QUOTED
) -> Column:
    """Split a line into an array of field strings; only the first ``num_fields`` are reliable."""
    comma_split = split(line_col, ",", num_fields + 1)
    if dialect is Dialect.PLAIN:
        return comma_split

    def unquote(field: Column) -> Column:
        body, suffix = (
            regexp_extract(field, f'(?s)"({_QUOTED_TEXT})"?(.*)', n) for n in (1, 2)
        )
        text = concat(replace(body, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), text).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line_col), lit(f",({_FIELD})"))
    return when(col(line_col).contains('"'), transform(fields, unquote)).otherwise(
        comma_split
    )


def _cast_field(text: Column, field: StructField) -> Column:
    # A cast alone would also accept a number with leading or trailing whitespace.
    is_valid = (
        text != "" if field.dataType == schemas.TEXT else text.rlike(r"^[+-]?\d++\z")
    )
    return when(is_valid, text.try_cast(field.dataType)).alias(field.name)
