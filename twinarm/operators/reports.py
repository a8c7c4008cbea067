"""Row-level reports on conversion and time on page.

Reports count joined rows rather than distinct users. All three accept `joined_moments`; for `conversion`
alone, `populations.weighted_outcomes` is cheaper. `by` adds lookup columns to a report's grouping keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import (
    INTEGER_DECIMAL_TYPE,
    integer_divide,
    rounded_ratio,
)
from twinarm.functions.durations import MICROS_PER_SECOND, exact_micros
from twinarm.operators.grouping import apply_by_user
from twinarm.operators.populations import lookup_weights

_ARM_AND_OUTCOME = ("group", "converted")

# A duration in microseconds is `high * _BASE + low`. Its square is stored as three partial products, each
# with its own scale factor, so their sums cannot overflow a decimal at any representable row count.
_BASE = 10**9
_SQUARE_PARTS = {"high_high": _BASE**2, "high_low": 2 * _BASE, "low_low": 1}


def conversion(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report each arm's row count, conversions and conversion percentage of non-null outcomes, to four decimals."""
    weight = F.col("weight")
    conversions = F.sum(F.col("converted") * weight)
    outcome_count = F.sum(F.when(F.isnotnull("converted"), weight))
    return (
        rows.groupBy(*by, "group")
        .agg(
            F.sum(weight).alias("total_users"),
            conversions.alias("conversions"),
            rounded_ratio(
                conversions * 100, outcome_count, precision=18, scale=4
            ).alias("conversion_rate_pct"),
        )
        .orderBy("group", *map(F.asc_nulls_last, by))
    )


def _merge_moments(
    moments: DataFrame, by: Sequence[str], multiplier: Column | None = None
) -> DataFrame:
    """Merge partial moments per `by`, arm and outcome, optionally weighting each row by `multiplier`."""
    sum_cols = ("weight", "timed", "micros", *_SQUARE_PARTS)
    return moments.groupBy(*by, *_ARM_AND_OUTCOME).agg(
        F.min("shortest").alias("shortest"),
        F.max("longest").alias("longest"),
        *(
            F.sum(name if multiplier is None else F.col(name) * multiplier).alias(name)
            for name in sum_cols
        ),
    )


def _per_row_moments(rows: DataFrame) -> DataFrame:
    """Initialise each exposure's moment columns from its `micros`."""
    micros = F.col("micros")
    high = integer_divide(micros, F.lit(_BASE))
    low = micros % _BASE
    terms = dict(
        zip(("micros", *_SQUARE_PARTS), (micros, high * high, high * low, low * low))
    )
    return rows.withColumns(
        {
            "shortest": micros,
            "longest": micros,
            "weight": F.lit(1),
            "timed": F.when(micros.isNotNull(), 1),
            **{name: term.cast(INTEGER_DECIMAL_TYPE) for name, term in terms.items()},
        }
    )


def duration_moments(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate weighted exposures per `by`, arm and outcome into statistics that can be merged exactly.

    These are the total `weight`, and the min, max, count, sum and sum of squares of the durations in microseconds.
    """
    durations = rows.withColumnRenamed("weight", "times").withColumn(
        "micros", exact_micros()
    )
    return _merge_moments(_per_row_moments(durations), by, F.col("times"))


def joined_moments(
    clean: DataFrame, countries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `duration_moments` of the exposures inner-joined to the lookup.

    Moment rows are several times wider than exposure rows, so they are computed after the join.
    The lookup is pre-aggregated per user, and so are the exposures of skewed users, so a user with
    many rows on both sides costs the sum of the row counts rather than their product.
    """

    def join_weights(rows: DataFrame, lookup: DataFrame) -> DataFrame:
        weights = lookup_weights(lookup, by).withColumnRenamed("weight", "times")
        return rows.join(weights.hint("merge"), "user_id").drop("user_id")

    def join_then_agg(exposures: DataFrame, lookup: DataFrame) -> DataFrame:
        return _merge_moments(
            _per_row_moments(join_weights(exposures, lookup)), [*by, "times"]
        )

    def agg_then_join(exposures: DataFrame, lookup: DataFrame) -> DataFrame:
        return join_weights(
            _merge_moments(_per_row_moments(exposures), ["user_id"]), lookup
        )

    durations = clean.select(
        "user_id", *_ARM_AND_OUTCOME, exact_micros().alias("micros")
    )
    join_inputs = (
        df.filter(F.isnotnull("user_id"))
        for df in (durations, countries.select("user_id", *by))
    )
    return _merge_moments(
        apply_by_user(join_then_agg, *join_inputs, for_busy=agg_then_join),
        by,
        F.col("times"),
    )


def _sample_stddev() -> Column:
    """Compute the sample standard deviation in seconds from `duration_moments`.

    The variance is the mean square minus the squared mean. Both are split into integer quotients and
    remainders before subtracting, which avoids catastrophic cancellation for any durations and row count.
    """
    n = F.col("timed")

    def divmod_by_count(total: Column) -> tuple[Column, Column]:
        return integer_divide(total, n).cast(INTEGER_DECIMAL_TYPE), (total % n).cast(
            INTEGER_DECIMAL_TYPE
        )

    mean, mean_remainder = divmod_by_count(F.col("micros"))
    quotient = -mean * mean
    remainder = -2 * mean * mean_remainder
    for name, factor in _SQUARE_PARTS.items():
        part_quotient, part_remainder = divmod_by_count(F.col(name))
        quotient = quotient + part_quotient * factor
        remainder = remainder + part_remainder * factor
    carry, remainder = divmod_by_count(remainder)
    variance = (
        (quotient + carry)
        + remainder.cast("double") / n
        - F.pow(mean_remainder.cast("double") / n, 2)
    )
    stddev = F.when(
        n > 1,
        F.sqrt(F.greatest(variance, F.lit(0.0)) * n / (n - 1)) / MICROS_PER_SECOND,
    )
    # The cast drops floating-point error in the square root so that exact ties round correctly.
    return stddev.cast("decimal(28,10)")


def _aggregate_by_arm_and_outcome(
    moments: DataFrame, by: Sequence[str], *measures: Column
) -> DataFrame:
    report = _merge_moments(moments, by).select(*by, *_ARM_AND_OUTCOME, *measures)
    return report.orderBy(*map(F.asc_nulls_last, (*_ARM_AND_OUTCOME, *by)))


def time_on_page(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report the unrounded mean of the parseable durations per arm and outcome."""
    mean = F.col("micros").cast("double") / F.col("timed") / MICROS_PER_SECOND
    return _aggregate_by_arm_and_outcome(moments, by, mean.alias("avg_seconds_on_page"))


def session_stats(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report the min, max, mean and sample standard deviation of durations per arm and outcome, to two decimals."""

    def to_seconds(micros_col: str, n: Column) -> Column:
        return rounded_ratio(
            F.col(micros_col),
            n.cast(INTEGER_DECIMAL_TYPE) * MICROS_PER_SECOND,
            precision=18,
            scale=2,
        )

    return _aggregate_by_arm_and_outcome(
        moments,
        by,
        to_seconds("shortest", F.lit(1)).alias("min_seconds"),
        to_seconds("longest", F.lit(1)).alias("max_seconds"),
        to_seconds("micros", F.col("timed")).alias("avg_seconds"),
        _sample_stddev().cast("decimal(18,2)").alias("stddev_seconds"),
    )
