"""Normalise end time formats and recompute the calendar fields derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    day,
    format_string,
    hour,
    lit,
    minute,
    month,
    pmod,
    regexp_replace,
    substring_index,
    weekday,
    when,
    year,
)

from playledger import schemas
from playledger.concurrency import run_concurrently
from playledger.functions import dates
from playledger.functions.columns import all_of, evaluate_once
from playledger.sources.stored import StoredTable

# Hours behind UTC for the exports' Pacific hour. The offset ignores daylight saving time.
PST_HOURS_BEHIND = 8

# Month/day/year, month-day-year or year-month-day, followed by a time with optional seconds.
_END_TIME_PATTERN = (
    r"^(?:\d\d?([/-])\d\d?\1(?!0000)\d{4}|(?!0000)\d{4}-\d\d?-\d\d?)"
    r" (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?\z"
)

_REPAIRED_PLAY_SCHEMA = schemas.build_schema(*schemas.PLAY, status=schemas.TEXT)


def repair_times(plays: DataFrame) -> DataFrame:
    """Normalise ``end_time`` to MM/dd/yyyy HH:mm and recompute the six calendar fields from it.

    ``status`` is 'unchanged', 'repaired' or 'unreadable'. Unreadable rows have an invalid end time
    or an unsupported format and are left unmodified. The repair is idempotent.
    """
    parsed = plays.withColumn("_ended", evaluate_once(_parse_end_time()))
    end_ts = col("_ended")
    time_parts = (
        month(end_ts),
        day(end_ts),
        year(end_ts),
        hour(end_ts),
        minute(end_ts),
    )
    repairs = {
        "end_time": format_string("%02d/%02d/%04d %02d:%02d", *time_parts),
        "end_year": year(end_ts),
        "end_month": month(end_ts),
        "end_date": day(end_ts),
        "end_day": dates.weekday_names()[weekday(end_ts)],
        "end_hour_utc": hour(end_ts),
        "end_hour_pst": pmod(hour(end_ts) - PST_HOURS_BEHIND, lit(24)),
    }
    is_unchanged = all_of(
        col(name).eqNullSafe(value) for name, value in repairs.items()
    )
    status = (
        when(end_ts.isNull(), "unreadable")
        .when(is_unchanged, "unchanged")
        .otherwise("repaired")
    )
    fields = {
        name: when(end_ts.isNull(), col(name)).otherwise(value)
        for name, value in repairs.items()
    }
    return parsed.withColumns(fields | {"status": status}).drop("_ended")


def write_repaired_plays(listens: DataFrame, output_dir: str) -> DataFrame:
    """Repair end times and overwrite ``<output_dir>/plays`` and ``<output_dir>/quarantine``.

    Valid plays are partitioned by corrected year and month; unparseable plays are quarantined.
    Returns the union of both stored tables.
    """
    spark = listens.sparkSession
    repaired = repair_times(listens)
    plays_table = StoredTable(
        spark, f"{output_dir}/plays", _REPAIRED_PLAY_SCHEMA, ("end_year", "end_month")
    )
    quarantine_table = StoredTable(
        spark, f"{output_dir}/quarantine", _REPAIRED_PLAY_SCHEMA
    )
    is_unparseable = col("status") == "unreadable"
    run_concurrently(
        spark,
        [
            lambda: plays_table.replace(repaired.filter(~is_unparseable)),
            lambda: quarantine_table.replace(
                repaired.filter(is_unparseable).hint("rebalance")
            ),
        ],
    )
    return plays_table.read().union(quarantine_table.read())


def _parse_end_time() -> Column:
    """Parse ``end_time`` as a timestamp truncated to the minute; null if malformed or invalid."""
    year_first = regexp_replace(
        "end_time", r"^(\d\d?)[/-](\d\d?)[/-](\d{4})", "$3-$1-$2"
    )
    without_seconds = substring_index(year_first, ":", 2)
    return when(
        col("end_time").rlike(_END_TIME_PATTERN),
        without_seconds.try_cast("timestamp_ntz"),
    )
