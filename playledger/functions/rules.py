"""The business rules for a single play: what counts as a listen and how it is measured."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    make_dt_interval,
    when,
)

from playledger.functions.columns import Operand, as_column
from playledger.functions.ratios import rounded_percent

# A header row parsed as data has the column name in its first field.
HEADER_MARKER = "end_time"

# The statuses that cleaning can assign to a row.
CLEANING_STATUSES = ("header", "unusable", "short", "kept")

# Plays of up to this length are skips, not listens.
SKIP_LIMIT_MS = 30_000

# A play that reaches this length counts as a conversion.
CONVERSION_MS = 120_000

# Exports do not include track length. Completion assumes the first value, while the album summary
# displays the second; consumers rely on both although they differ.
NOMINAL_LENGTH_MS = 180_000
DISPLAYED_SONG_LENGTH = "3:30"

# Listening duration buckets, as (label, exclusive upper bound in ms).
DURATION_ZONES = (
    ("0-10s (Bounce)", 10_000),
    ("10-30s (Intro Filter)", SKIP_LIMIT_MS),
    ("30s-2m (Dropout)", CONVERSION_MS),
    ("2m+ (Conversion)", None),
)

# Pseudo-BPM: the minimum tempo, the increment per title character and the modulus.
BPM_MIN = 80
BPM_PER_CHARACTER = 3
BPM_SPAN = 60

# A listener's plays belong to the same session if they end at most this far apart.
SESSION_GAP_MINUTES = 30


def is_header() -> Column:
    """Return true for header rows; never null."""
    return col("end_time").eqNullSafe(HEADER_MARKER)


def has_end_time() -> Column:
    """Return true for non-header rows with a non-null ``end_time``, even if it is malformed."""
    return col("end_time") != HEADER_MARKER


def is_skip() -> Column:
    """Return true for plays too short to count as a listen."""
    return col("played_ms") <= SKIP_LIMIT_MS


def is_listen() -> Column:
    """Return true for rows that pass cleaning. Both predicates are pushed down to the file scan."""
    return has_end_time() & ~is_skip()


def cleaning_status() -> Column:
    """Classify a row with the first matching status in ``CLEANING_STATUSES``."""
    return (
        when(is_header(), "header")
        .when(isnull("end_time") | isnull("played_ms"), "unusable")
        .when(is_skip(), "short")
        .otherwise("kept")
    )


def pseudo_bpm() -> Column:
    """Return a synthetic tempo from 80 to 137, based only on title length, not the audio."""
    return BPM_MIN + char_length("track_name") * BPM_PER_CHARACTER % BPM_SPAN


def duration_zone() -> Column:
    """Return the label of a play's duration bucket. Null durations fall in the last bucket."""
    *bounded_zones, (last_label, _) = DURATION_ZONES
    labels = (
        when(col("played_ms") < upper_ms, label) for label, upper_ms in bounded_zones
    )
    return coalesce(*labels, lit(last_label))


def session_gap() -> Column:
    """Return the maximum gap between plays in a session, as an interval."""
    return make_dt_interval(mins=lit(SESSION_GAP_MINUTES))


def capped_played_ms(length_ms: Operand = NOMINAL_LENGTH_MS) -> Column:
    """Return ``played_ms`` capped at the track length."""
    return least("played_ms", as_column(length_ms))


def completion_from_totals(
    total_capped_ms: Operand,
    play_count: Operand,
    length_ms: Operand = NOMINAL_LENGTH_MS,
) -> Column:
    """Compute mean completion percentage from summed :func:`capped_played_ms` and a play count."""
    return rounded_percent(
        total_capped_ms,
        as_column(play_count).cast("decimal(18, 0)") * as_column(length_ms),
    )


def mean_completion(length_ms: Operand = NOMINAL_LENGTH_MS) -> Column:
    """Return an aggregate expression for the mean completion percentage of a group's listens."""
    return completion_from_totals(
        F.sum(capped_played_ms(length_ms)), count("*"), length_ms
    )
