"""Exact order statistics of session duration.

Spark's built-in `percentile` collects all distinct values of a group in one task. Here users are
counted per distinct duration and cumulative counts are computed in parallel, after which any
quantile is a plain aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import total
from twinarm.functions.durations import exact_seconds
from twinarm.operators.running import with_running_sums
from twinarm.scratch import checkpoint_dataframe


def session_histogram(
    users: DataFrame, by: Sequence[str], *measures: Column
) -> DataFrame:
    """Return one row per group and exact `seconds`, with `measures` and the user count `timed`.

    Users without a parseable duration form a row with null `seconds` and zero `timed`. Each distinct string is
    parsed only once, then rows with the same parsed duration are summed, so `measures` must be counts or sums.
    """
    raw_counts = users.groupBy(*by, "timestamp").agg(
        F.count("*").alias("timed"), *measures
    )
    sums = (
        F.sum(name).alias(name)
        for name in raw_counts.columns
        if name not in (*by, "timestamp", "timed")
    )
    bins = raw_counts.withColumn("seconds", exact_seconds()).groupBy(*by, "seconds")
    return checkpoint_dataframe(
        bins.agg(
            total(F.when(F.isnotnull("seconds"), F.col("timed"))).alias("timed"), *sums
        )
    )


def with_cumulative_counts(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `shorter`, the number of users in the group with a strictly shorter duration, and `timed_overall`."""
    cumulative = with_running_sums(histogram, by, "seconds", ["timed"])
    return cumulative.withColumn("shorter", F.col("timed_so_far") - F.col("timed"))


def quantile(fraction: str) -> Column:
    """Aggregate a cumulative histogram to the exact decimal quantile at position `fraction * (n - 1)`.

    Positions are zero-based, and fractional positions are linearly interpolated.
    """
    # Scale ranks by the denominator to avoid per-row decimal arithmetic.
    numerator, denominator = Decimal(fraction).as_integer_ratio()
    position = (F.col("timed_overall") - 1) * numerator
    rank_offset = F.col("shorter") * denominator - position
    lower, upper = (
        F.max(F.when(rank_offset < bound, F.col("seconds")))
        for bound in (1, denominator)
    )
    return lower + (upper - lower) * (
        F.max(position % denominator).cast("int") * F.lit(1 / Decimal(denominator))
    )


def mean_seconds() -> Column:
    """Aggregate a histogram to the mean duration, using an exact sum."""
    return F.try_divide(
        F.sum(F.col("seconds") * F.col("timed")).cast("double"), F.sum("timed")
    )
