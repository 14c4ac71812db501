"""Column expressions for free text and for numbers exported as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    greatest,
    java_method,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring,
    substring_index,
    trim,
    when,
)

from playledger.functions.columns import int_div

# Durations are compared in fixed-point ticks, where one tick is 1e-7 / 9 of a unit. Any number of
# milliseconds is an integer number of ticks, whether the unit is minutes or hours.
_DECIMAL_PLACES = 7
_TICKS_PER_UNIT = 9 * 10**_DECIMAL_PLACES


def null_if_empty(name: str) -> Column:
    """Replace empty strings in the named column with null."""
    return nullif(name, lit(""))


def canonical_title(name: str) -> Column:
    """Normalize a title: apply Unicode NFC, lowercase, trim and collapse repeated spaces.

    Spark has no Unicode normalization function, so non-ASCII text goes through the ICU library
    that Spark bundles for collations.
    """
    title = col(name)
    icu_normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), title, lit(False)
    )
    nfc_title = when(
        octet_length(title) > char_length(title), icu_normalized
    ).otherwise(title)
    return regexp_replace(trim(lower(nfc_title)), " +", " ")


def matches_duration(text_col: str, ms_col: str, unit_ms: int) -> Column:
    """Return true if plain decimal ``text_col`` differs from ``ms_col / unit_ms`` by under 0.01.

    The comparison is exact for any number of digits. Values in ``ms_col`` must be non-negative.
    """
    if _TICKS_PER_UNIT % unit_ms:
        raise ValueError(
            f"durations in units of {unit_ms} ms cannot be compared exactly"
        )
    integer_part = substring_index(text_col, ".", 1)
    fraction_digits = substr(text_col, octet_length(integer_part) + 2)

    integer_diff = integer_part.try_cast("long") - int_div(ms_col, unit_ms)
    # A difference that overflows a byte is far outside the tolerance and yields null.
    integer_diff_ticks = integer_diff.try_cast("byte").cast("long") * _TICKS_PER_UNIT
    fraction_ticks = rpad(fraction_digits, _DECIMAL_PLACES, "0").try_cast("long") * 9
    expected_fraction_ticks = col(ms_col) % unit_ms * (_TICKS_PER_UNIT // unit_ms)
    residual_ticks = _tick_midpoint(substr(fraction_digits, lit(_DECIMAL_PLACES + 1)))
    diff_ticks = (
        integer_diff_ticks + fraction_ticks + residual_ticks - expected_fraction_ticks
    )

    is_plain_decimal = col(text_col).rlike(r"^\d++(\.\d++)?\z")
    return when(is_plain_decimal, F.abs(diff_ticks) < _TICKS_PER_UNIT // 100)


def _tick_midpoint(digits: Column) -> Column:
    """Map the digits after the seventh decimal place to their tick's midpoint; 0 if all zeros.

    Tick boundaries are 0.111..., 0.222... and so on, which no finite decimal equals. Comparing the
    midpoint with an integer tick count therefore gives the same result as using the exact digits.
    """
    first_digit = substring(digits, 1, 1)
    exceeds_boundary = digits > repeat(first_digit, octet_length(digits))
    midpoint = first_digit.try_cast("int") + when(exceeds_boundary, 0.5).otherwise(-0.5)
    return when(digits == "", 0.0).otherwise(greatest(midpoint, lit(0.0)))
