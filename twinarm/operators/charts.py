"""Chart data for an analysis, ready for any plotting tool."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.functions.assignment import ARMS
from twinarm.functions.durations import exact_seconds
from twinarm.functions.rows import explode_labelled_rows
from twinarm.operators.quantiles import (
    quantile,
    with_cumulative_counts,
    session_histogram,
)
from twinarm.scratch import stage_to_parquet

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
FENCE_FACTOR = Decimal("1.5")


def bar_series(users: DataFrame) -> DataFrame:
    """Return one row per bar: conversion rate by arm and by country and arm, and mean duration by arm and outcome."""

    def build_bar(
        x: Column, hue: Column, sum_col: str, count_col: str
    ) -> dict[str, Column]:
        return {
            "x": x,
            "hue": hue.cast("string"),
            "amount": F.col(sum_col),
            "count": F.col(count_col),
        }

    aggregates = users.groupBy("country", "group", "converted").agg(
        (F.sum("converted") * 100.0).alias("percent"),
        F.count("converted").alias("outcomes"),
        F.sum("session_seconds").alias("seconds"),
        F.count("session_seconds").alias("timed"),
    )
    group = F.col("group")
    charts = {
        "rate_by_group": build_bar(group, F.lit(None), "percent", "outcomes"),
        "rate_by_country_group": build_bar(
            F.col("country"), group, "percent", "outcomes"
        ),
        "seconds_by_group_converted": build_bar(
            group, F.col("converted"), "seconds", "timed"
        ),
    }
    return (
        aggregates.select(explode_labelled_rows("chart", charts))
        .filter(
            F.isnotnull("x")
            & (F.isnotnull("hue") | (F.col("chart") == "rate_by_group"))
        )
        .groupBy("chart", "x", "hue")
        .agg(F.try_divide(F.sum("amount"), F.sum("count")).alias("y"))
        .filter(F.isnotnull("y"))
    )


def _with_fences(df: DataFrame, histogram: DataFrame) -> DataFrame:
    """Join each row to its arm's exact quartiles and Tukey fences. The broadcast side has at most two rows."""
    q1, q3 = F.col("q1"), F.col("q3")
    fence_offset = (q3 - q1) * F.lit(FENCE_FACTOR)
    fences = (
        with_cumulative_counts(
            histogram.filter(F.col("group").isin(*ARMS) & F.isnotnull("seconds")),
            ["group"],
        )
        .groupBy("group")
        .agg(
            quantile("0.25").alias("q1"),
            quantile("0.5").alias("median"),
            quantile("0.75").alias("q3"),
        )
        .withColumns({"low_fence": q1 - fence_offset, "high_fence": q3 + fence_offset})
    )
    return df.join(F.broadcast(fences), "group")


def _inside_fences() -> Column:
    return F.col("seconds").between(F.col("low_fence"), F.col("high_fence"))


def session_boxplot(users: DataFrame) -> DataFrame:
    """Compute the session duration quartiles, whiskers and outlier count for each arm."""
    histogram = session_histogram(users, ["group"])
    inlier_seconds = F.when(_inside_fences(), F.col("seconds"))
    boxplot_stats = (
        _with_fences(histogram, histogram)
        .groupBy("group", "q1", "median", "q3")
        .agg(
            F.least(F.min(inlier_seconds), "q1").alias("whisker_low"),
            F.greatest(F.max(inlier_seconds), "q3").alias("whisker_high"),
            F.sum(F.when(_inside_fences(), 0).otherwise(F.col("timed"))).alias(
                "n_outliers"
            ),
        )
    )
    stat_cols = ("q1", "median", "q3", "whisker_low", "whisker_high")
    return boxplot_stats.withColumns(
        {name: F.col(name).cast("double") for name in stat_cols}
    )


def session_outliers(users: DataFrame) -> DataFrame:
    """Return users whose session duration is outside their arm's Tukey fences, with the `side` and `fence` crossed."""
    users = stage_to_parquet(users.select("user_id", "group", "country", "timestamp"))
    users_with_fences = _with_fences(
        users.withColumn("seconds", exact_seconds()),
        session_histogram(users, ["group"]),
    )
    is_low = F.col("seconds") < F.col("low_fence")
    return users_with_fences.filter(~_inside_fences()).select(
        "user_id",
        "group",
        "country",
        F.col("seconds").cast("double").alias("session_seconds"),
        F.when(is_low, "low").otherwise("high").alias("side"),
        F.when(is_low, F.col("low_fence"))
        .otherwise(F.col("high_fence"))
        .cast("double")
        .alias("fence"),
    )
