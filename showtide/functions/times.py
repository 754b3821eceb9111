"""Expressions for `timestamp_ntz` values. None of them depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
WEEK_SECONDS = 7 * DAY_SECONDS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"

# Supported formats: yyyy-MM-dd HH:mm:ss and dd.MM.yyyy HH:mm:ss. Year 0 is rejected as an invalid calendar year.
_YEAR_FIRST_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DAY_FIRST_PATTERN = r"^\d\d\.\d\d\.(?!0000)\d\d\d\d \d\d:\d\d:\d\d\z"

# About 100,000 years: exceeds the range of parseable timestamps without overflowing the timestamp type.
_MAX_INTERVAL_SECONDS = 3_200_000_000_000


def parse_time(column: str) -> Column:
    """Parse a string column in either supported format, returning null if invalid. Dotted dates are always day first.

    Both formats use a cast, which is much faster than pattern-based parsing and avoids time zone conversion.
    """
    text = f"trim(`{column}`)"
    day, month, year, time = (
        f"substr({text}, {pos}, {length})"
        for pos, length in ((1, 2), (4, 2), (7, 4), (11, 9))
    )
    iso_text = f"concat({year}, '-', {month}, '-', {day}, {time})"
    when_clauses = f"WHEN {text} RLIKE r'{_YEAR_FIRST_PATTERN}' THEN {text} WHEN {text} RLIKE r'{_DAY_FIRST_PATTERN}' THEN {iso_text}"
    return F.expr(f"try_cast(CASE {when_clauses} END AS timestamp_ntz)")


def time_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. A plain `lit` would convert the value using the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds(column: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return F.expr(f"cast(`{column}` - {_EPOCH} AS long)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp. This is the inverse of `epoch_seconds`."""
    return F.expr(_EPOCH) + seconds.cast("interval second")


def epoch_week(column: str) -> Column:
    """Return whole weeks since the first Monday of 1970: a partition key that, unlike the ISO week, never repeats."""
    return F.floor((epoch_seconds(column) - 4 * DAY_SECONDS) / WEEK_SECONDS).cast("int")


def add_seconds(timestamp: Column | str, seconds: Column | str) -> Column:
    """Add `seconds` to `timestamp`, clamping extreme intervals to avoid overflow."""
    seconds = _to_column(seconds)
    clamped = F.greatest(
        F.least(seconds, F.lit(_MAX_INTERVAL_SECONDS)), F.lit(-_MAX_INTERVAL_SECONDS)
    )
    return _to_column(timestamp) + F.when(seconds.isNotNull(), clamped).cast(
        "interval second"
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of days from `start` to `end`."""
    return (_to_column(end) - _to_column(start)).cast("long") / DAY_SECONDS


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
