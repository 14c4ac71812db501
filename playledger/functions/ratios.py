"""Ratios of counts and sums, with exact rounding.

A floating-point quotient can round the wrong way at a tie (1.005 is stored as 1.00499...). These
helpers round using integer arithmetic, so two layers with the same totals always report the same
value. Numerators and denominators of rounded ratios must be non-negative.
"""

from pyspark.sql import Column
from pyspark.sql.functions import nullifzero, try_divide

from playledger.functions.columns import Operand, as_column, int_div

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000


def rounded_ratio(
    numerator: Operand, denominator: Operand, places: int = 2, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator`` rounded half up; null if the denominator is 0."""
    scale = 10**places
    dividend = as_column(numerator).cast("decimal(30, 0)") * (2 * factor * scale)
    divisor = nullifzero(as_column(denominator)).cast("decimal(36, 0)")
    return int_div(dividend + divisor, divisor * 2) / float(scale)


def rounded_percent(part: Operand, whole: Operand, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half up; null if ``whole`` is 0."""
    return rounded_ratio(part, whole, places, factor=100)


def percent(part: Operand, whole: Operand) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``; null if ``whole`` is 0."""
    return try_divide(as_column(part) * 100.0, as_column(whole))


def minutes(ms: Operand, play_count: Operand = 1) -> Column:
    """Convert milliseconds to minutes (two decimals), optionally averaged over ``play_count``."""
    return rounded_ratio(ms, as_column(play_count).cast("long") * MS_PER_MINUTE)


def ms_to_hours(ms: Operand) -> Column:
    """Convert milliseconds to hours (two decimals)."""
    return rounded_ratio(ms, MS_PER_HOUR)
