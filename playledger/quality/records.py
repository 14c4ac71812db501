"""Data quality metrics for raw play records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    day,
    get,
    hour,
    inline,
    isnull,
    lit,
    month,
    pmod,
    struct,
    weekday,
    year,
)

from playledger import schemas
from playledger.functions import dates, ratios, rules, text
from playledger.functions.columns import zero_if_null
from playledger.operators.joins import lookup_join
from playledger.operators.lineage import checkpoint
from playledger.operators.plays import (
    TRACK_KEY,
    filter_not_null,
    filter_valid_end_time,
    drop_header_rows,
)
from playledger.operators.ranking import most_frequent
from playledger.operators.sieves import BloomFilter
from playledger.operators.totals import overall

# Exports use a fixed UTC-8 offset for the Pacific hour, ignoring daylight saving time.
PACIFIC_OFFSET_HOURS = -8


def missing_values(raw_plays: DataFrame) -> DataFrame:
    """Count nulls and empty strings per export field. Whitespace and placeholders like 'NA' are not missing."""
    counts = {
        name: {
            "null_count": count_if(isnull(name)),
            "empty_count": count_if(_is_empty(name)),
            "record_count": count("*"),
        }
        for name in schemas.EXPORT.names
    }
    return _aggregate_per_field(drop_header_rows(raw_plays), counts)


def duplicate_rows(raw_plays: DataFrame) -> DataFrame:
    """Count duplicate records, matching on the listener and all export fields.

    A first pass counts hashes, so only candidate duplicates are retained and compared in full.
    """
    records = drop_header_rows(raw_plays).select("listener_id", *schemas.EXPORT.names)
    group_size = col("count")
    duplicate_count = col("duplicate_records")
    return (
        BloomFilter.of_repeated(records)
        .candidates(records)
        .groupBy(records.columns)
        .count()
        .agg(
            zero_if_null(F.sum(group_size - 1)).alias("duplicate_records"),
            count_if(group_size > 1).alias("repeated_groups"),
        )
        .withColumn("record_count", zero_if_null(overall(records, count("*"))))
        .select(
            "record_count",
            (col("record_count") - duplicate_count).alias("distinct_records"),
            duplicate_count,
            "repeated_groups",
        )
    )


def cleaning_outcome(raw_plays: DataFrame) -> DataFrame:
    """Count records retained and removed by cleaning, separating skips from unusable records."""
    status = col("verdict")
    record_count = count_if(status != "header")
    retained_count = count_if(status == "kept")
    return raw_plays.select(rules.cleaning_status().alias("verdict")).agg(
        record_count.alias("raw_records"),
        count_if(status == "unusable").alias("removed_unusable"),
        count_if(status == "short").alias("removed_short"),
        retained_count.alias("retained"),
        ratios.rounded_percent(record_count - retained_count, record_count).alias(
            "removed_pct"
        ),
        ratios.rounded_percent(retained_count, record_count).alias("retained_pct"),
    )


def derived_field_check(raw_plays: DataFrame) -> DataFrame:
    """Validate the derived calendar and duration fields against their source columns."""
    expected = {
        "end_year": year("play_day"),
        "end_month": month("play_day"),
        "end_date": day("play_day"),
        "end_day": get(dates.weekday_names(), weekday("play_day")),
        "end_hour_utc": hour("ended_at"),
        "end_hour_pst": pmod(hour("ended_at") + PACIFIC_OFFSET_HOURS, 24),
    }
    checks = {name: col(name) == value for name, value in expected.items()} | {
        "played_min": text.matches_duration(
            "played_min", "played_ms", ratios.MS_PER_MINUTE
        ),
        "played_h": text.matches_duration("played_h", "played_ms", ratios.MS_PER_HOUR),
    }

    def build_counts(name: str) -> dict[str, Column]:
        ok_count = count_if(checks[name])
        missing_count = count_if(isnull(name) | _is_empty(name))
        wrong_count = count("*") - ok_count - missing_count
        return {
            "ok_count": ok_count,
            "wrong_count": wrong_count,
            "missing_count": missing_count,
        }

    valid_plays = filter_valid_end_time(raw_plays.filter(col("played_ms") >= 0))
    return _aggregate_per_field(
        valid_plays, {name: build_counts(name) for name in checks}
    )


def title_variants(facts: DataFrame) -> DataFrame:
    """Return each artist's titles that have multiple spellings, with the most played spelling.

    Spellings are variants if they differ only in Unicode form, case or spaces. Plays are aggregated
    first, so each distinct spelling is normalised once rather than once per play.
    """
    spellings = checkpoint(
        filter_not_null(facts, *TRACK_KEY)
        .groupBy(*TRACK_KEY)
        .agg(count("*").alias("play_count"))
        .withColumn("title", text.canonical_title("track_name"))
    )
    variant_groups = (
        spellings.groupBy("artist_name", "title")
        .agg(
            count("*").alias("variants"),
            F.sum("play_count").alias("group_plays"),
            most_frequent(col("track_name"), "play_count").alias("preferred_name"),
        )
        .filter(col("variants") > 1)
    )
    return lookup_join(
        spellings, variant_groups, ["artist_name", "title"], "inner"
    ).drop("title", "variants")


def _aggregate_per_field(
    df: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute each field's named aggregates in one pass, returning one row per ``field_name``."""
    field_structs = (
        struct(
            lit(field).alias("field_name"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        for field, aggregates in metrics.items()
    )
    return df.agg(array(*field_structs).alias("fields")).select(inline("fields"))


def _is_empty(field: str) -> Column:
    """Check whether an export field is an empty string."""
    return (
        col(field) == ""
        if schemas.EXPORT[field].dataType == schemas.TEXT
        else lit(False)
    )
