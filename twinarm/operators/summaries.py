"""Descriptive statistics for the output of `populations.deduplicate_users`. Results are not rounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import total
from twinarm.functions.assignment import ARMS, CONTROL, TREATMENT, in_arm
from twinarm.operators.quantiles import (
    mean_seconds,
    quantile,
    with_cumulative_counts,
    session_histogram,
)
from twinarm.scratch import checkpoint_dataframe


def _conversion_measures(
    users: Column, conversions: Column, rate: Column
) -> list[Column]:
    return [
        users.alias("total_users"),
        conversions.alias("conversions"),
        rate.alias("conversion_rate"),
        (rate * 100).alias("conversion_rate_pct"),
    ]


def _central_tendency_measures() -> list[Column]:
    return [
        mean_seconds().alias("avg_session_seconds"),
        quantile("0.5").cast("double").alias("median_session_seconds"),
    ]


def group_summary(users: DataFrame) -> DataFrame:
    """Return the non-null user count, conversions, conversion rate, and mean and median session length per arm."""
    histogram_df = session_histogram(
        users,
        ["group"],
        F.count("user_id").alias("identified"),
        F.count("converted").alias("outcomes"),
        F.sum("converted").alias("converted"),
    )
    rate = F.try_divide(F.sum("converted"), F.sum("outcomes"))
    return (
        with_cumulative_counts(histogram_df, ["group"])
        .groupBy("group")
        .agg(
            *_conversion_measures(F.sum("identified"), total("converted"), rate),
            *_central_tendency_measures(),
        )
    )


def country_summary(users: DataFrame) -> DataFrame:
    """Return the non-null user count, conversions, conversion rate and mean session length per country and arm."""
    return (
        users.groupBy("country", "group")
        .agg(
            *_conversion_measures(
                F.count("user_id"), total("converted"), F.avg("converted")
            ),
            F.avg("session_seconds").alias("avg_session_seconds"),
        )
        .orderBy(F.asc_nulls_last("country"), "group")
    )


def session_summary(users: DataFrame) -> DataFrame:
    """Return the mean, median, minimum and maximum session length per arm and outcome."""
    group_cols = ["group", "converted"]
    return (
        with_cumulative_counts(session_histogram(users, group_cols), group_cols)
        .groupBy(*group_cols)
        .agg(
            *_central_tendency_measures(),
            F.min("seconds").cast("double").alias("min_session_seconds"),
            F.max("seconds").cast("double").alias("max_session_seconds"),
        )
    )


def rate_pct(arm: str) -> Column:
    """Return an aggregate expression for the arm's conversion rate as a percentage, ignoring null outcomes."""
    return F.avg(F.when(in_arm(arm), F.col("converted"))) * 100


def country_pivot(users: DataFrame) -> DataFrame:
    """Return conversion percentages by country, with one column per arm."""
    return users.groupBy("country").agg(*(rate_pct(arm).alias(arm) for arm in ARMS))


def country_lift(users: DataFrame) -> DataFrame:
    """Return `country_pivot` with the lift (treatment minus control), sorted by ascending lift."""
    lift_col = "treatment_minus_control_pct_points"
    return (
        country_pivot(users)
        .withColumn(lift_col, F.col(TREATMENT) - F.col(CONTROL))
        .orderBy(F.asc_nulls_last(lift_col), F.asc_nulls_last("country"))
    )


def arms_by_country(users: DataFrame) -> DataFrame:
    """Count users by non-null country, with one column per arm."""
    return (
        users.filter(F.isnotnull("country"))
        .groupBy("country")
        .agg(*(F.count_if(in_arm(arm)).alias(arm) for arm in ARMS))
    )


def crosstab(users: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Count users for every combination of two columns' values, including combinations with a zero count.

    Rows with a null in either column are dropped. `column_key` should be the low-cardinality column.
    """
    counts_df = checkpoint_dataframe(
        users.dropna(subset=[row_key, column_key]).groupBy(row_key, column_key).count()
    )
    column_values = counts_df.agg(F.collect_set(column_key)).scalar()
    zeros_df = (
        counts_df.select(row_key)
        .distinct()
        .withColumn("levels", column_values)
        .select(row_key, F.explode("levels").alias(column_key), F.lit(0).alias("count"))
    )
    return (
        counts_df.unionByName(zeros_df)
        .groupBy(row_key, column_key)
        .agg(F.sum("count").alias("users"))
    )
