"""Column expressions for session durations.

Despite its name, an exposure's `timestamp` column holds the session duration,
formatted as minutes and seconds (`mm:ss.s`).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_TYPE = "decimal(18,6)"
MICROS_PER_SECOND = 1_000_000

_FIELD_TYPE = "decimal(15,6)"
_FIELD = r" *-?[0-9]{1,9}(?:[.][0-9]{1,6})? *"
_DURATION = rf"\A{_FIELD}:{_FIELD}(?::|\z)"


def exact_seconds(column: str = "timestamp", *, strict: bool = False) -> Column:
    """Parse a `minutes:seconds` duration into seconds as an exact decimal.

    Extra fields are ignored, neither field is capped at 59, and a sign applies only to its own field.
    Null input returns null. Malformed input returns null, or fails the job if `strict` is set.
    """
    text = F.col(column)
    minutes = F.substring_index(text, ":", 1).cast(_FIELD_TYPE)
    seconds = F.substring_index(F.substring_index(text, ":", 2), ":", -1).cast(
        _FIELD_TYPE
    )
    parsed = F.when(text.rlike(_DURATION), (minutes * 60 + seconds).cast(SECONDS_TYPE))
    if not strict:
        return parsed
    return parsed.when(
        text.isNotNull(), F.raise_error(F.concat(F.lit("malformed duration: "), text))
    )


def exact_micros(column: str = "timestamp") -> Column:
    """Parse a duration into integer microseconds, using the same rules as `exact_seconds`.

    Each field has at most fifteen digits, so a double has enough precision and is much cheaper
    to parse than a decimal.
    """
    text = F.col(column)
    fields = F.substring_index(text, ":", 1), F.substring_index(
        F.substring_index(text, ":", 2), ":", -1
    )
    minutes, seconds = (
        F.rint(field.cast("double") * MICROS_PER_SECOND).cast("bigint")
        for field in fields
    )
    return F.when(text.rlike(_DURATION), minutes * 60 + seconds)


def session_seconds(column: str = "timestamp") -> Column:
    """Parse a duration into seconds as a double, using the same rules as `exact_seconds`."""
    return (exact_micros(column) * F.lit(1 / Decimal(MICROS_PER_SECOND))).cast("double")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two `timestamp_ntz` values, regardless of the session time zone."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` value to exact seconds since the Unix epoch."""
    return seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)
