"""Data quality checks on raw export lines that distinguish corrupt exports from skipped plays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, get, isnotnull, isnull, when

from playledger import schemas
from playledger.functions import rules
from playledger.functions.columns import any_of, evaluate_once
from playledger.schemas import TEXT
from playledger.sources.exports import (
    field_count,
    split_fields,
    passes_fast_validation,
    parse_lines,
)
from playledger.sources.stored import store

LINE_CLASSES = ("empty", *rules.CLEANING_STATUSES)


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines that violate the export schema, each with the first matching failure reason.

    Empty lines, headers and short plays are not malformed. A single regex validates most lines;
    only the rest are parsed, as both typed values and strings, to detect failed casts.
    """
    candidates = lines.filter(
        (col("line_text") != "") & ~passes_fast_validation("line_text")
    )
    raw_fields = evaluate_once(split_fields("line_text", len(schemas.EXPORT)))
    parsed = parse_lines(candidates).withColumns(
        {"fields": field_count("line_text"), "written": raw_fields}
    )
    has_cast_failure = any_of(
        isnull(field.name) & (get("written", index) != "")
        for index, field in enumerate(schemas.EXPORT)
        if field.dataType != TEXT
    )
    reason = (
        when(col("fields") < len(schemas.EXPORT), "too_few_fields")
        .when(col("fields") > len(schemas.EXPORT), "too_many_fields")
        .when(has_cast_failure, "bad_integer")
    )
    metadata_cols = lines.drop("line_text").columns
    return (
        parsed.filter(~rules.is_header())
        .select(*metadata_cols, evaluate_once(reason).alias("reason"), "line_text")
        .filter(isnotnull("reason"))
    )


def quarantine(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with the malformed lines and return them."""
    return store(find_malformed_lines(lines), output_dir)


def file_outcomes(lines: DataFrame) -> DataFrame:
    """Count the empty, header, unusable, short-play and kept lines in each export file."""
    status = when(col("line_text") == "", "empty").otherwise(rules.cleaning_status())
    counts = (
        count_if(col("verdict") == name).alias(f"{name}_lines") for name in LINE_CLASSES
    )
    return (
        parse_lines(lines)
        .select("file_id", status.alias("verdict"))
        .groupBy("file_id")
        .agg(count("*").alias("line_count"), *counts)
    )
