"""Date and time expressions. Times are UTC wall-clock values and ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    lit,
    nullifzero,
    substring,
    when,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The only accepted end_time format, and a regex for it that also validates the time of day.
END_TIME_FORMAT = "MM/dd/yyyy HH:mm"
_END_TIME_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4} (?:[01]\d|2[0-3]):[0-5]\d\z"


def parsed_end_day() -> Column:
    """Parse the date from ``end_time``; null unless it is a valid MM/dd/yyyy HH:mm timestamp.

    The value is built from substrings because Spark's format-based parsers either raise on
    malformed input or depend on the session time zone.
    """
    iso_date = concat_ws(
        "-",
        _end_time_substring("yyyy"),
        _end_time_substring("MM"),
        _end_time_substring("dd"),
    )
    return when(col("end_time").rlike(_END_TIME_PATTERN), iso_date.try_cast("date"))


def parsed_end_time(day: Column | None = None) -> Column:
    """Parse ``end_time`` as a timestamp. Pass :func:`parsed_end_day` as ``day`` if precomputed."""
    midnight = (parsed_end_day() if day is None else day).cast("timestamp_ntz")
    minutes = _end_time_substring("HH").try_cast("int") * 60 + _end_time_substring(
        "mm"
    ).try_cast("int")
    return midnight + minutes.cast("interval minute")


def raw_day_of_month() -> Column:
    """Extract the day field of ``end_time`` as an integer; null unless it is two digits."""
    day = _end_time_substring("dd")
    return when(day.rlike(r"\d\d"), day.cast("int"))


def weekday_names() -> Column:
    """Return an array literal of weekday names, starting with Monday."""
    return lit(list(WEEKDAYS))


def weekday_number(col_name: str = "end_day") -> Column:
    """Map 'Monday' through 'Sunday' to 1 through 7; null unless the name matches exactly."""
    return nullifzero(array_position(weekday_names(), col(col_name))).cast("int")


def month_index() -> Column:
    """Return a sequential calendar month index; null unless ``month`` is between 1 and 12."""
    month = col("month")
    return when(month.between(1, 12), col("year").cast("long") * 12 + month)


def _end_time_substring(field: str) -> Column:
    """Extract the substring of ``end_time`` at the position of ``field`` in ``END_TIME_FORMAT``."""
    return substring("end_time", END_TIME_FORMAT.index(field) + 1, len(field))
