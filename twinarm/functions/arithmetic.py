"""Arithmetic expressions that are exact where reports require it and return null for undefined results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def total(column: Column | str) -> Column:
    """Return a sum aggregate that yields 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, divisor)


def rounded_ratio(
    numerator: Column, denominator: Column, *, precision: int, scale: int
) -> Column:
    """Return the ratio of two integers as a decimal, rounded half away from zero.

    Uses integer arithmetic until the last step to avoid double rounding, which could round a value
    just below the midpoint the wrong way. Returns null unless the denominator is positive.
    """
    numerator = numerator.cast(INTEGER_DECIMAL_TYPE)
    denominator = denominator.cast(INTEGER_DECIMAL_TYPE)
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    unscaled_value = integer_divide(
        numerator * (2 * 10**scale) + rounding_offset, denominator * 2
    )
    ratio = unscaled_value * F.lit(Decimal(1).scaleb(-scale))
    return F.when(denominator > 0, ratio.cast(f"decimal({precision},{scale})"))


def z_score(difference: Column, variance: Column) -> Column:
    """Return the difference divided by its standard deviation, or null if the variance is not positive."""
    return F.when(variance > 0, difference / F.sqrt(variance))


def log_odds(probability: Column) -> Column:
    """Return the log-odds (logit) of a probability strictly between 0 and 1."""
    return F.log(probability / (1 - probability))


def logistic(predictor: Column) -> Column:
    """Apply the logistic (sigmoid) function, the inverse of `log_odds`."""
    return 1 / (1 + F.exp(-predictor))
