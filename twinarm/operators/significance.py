"""Significance tests for the difference in conversion between arms, overall and by country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinarm.functions import proportions
from twinarm.functions.arithmetic import total
from twinarm.functions.assignment import ARMS, CONTROL, TREATMENT
from twinarm.functions.distributions import normal_p_value
from twinarm.functions.rows import explode_labelled_rows
from twinarm.operators.running import with_running_max, with_running_sums
from twinarm.operators.summaries import rate_pct
from twinarm.scratch import checkpoint_dataframe

SIGNIFICANCE_LEVEL = 0.05


def count_arms(users: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count users and conversions per arm, in the wide format used by this module's `with_*` functions."""
    return users.groupBy(*group_cols).agg(*proportions.arm_totals())


def with_z_test(totals_df: DataFrame) -> DataFrame:
    """Add `lift_pct_points` and the `z` and `p_value` of a pooled two-sided z-test; null where undefined."""
    results_df = totals_df.withColumns(
        {"lift_pct_points": proportions.lift() * 100, "z": proportions.pooled_z()}
    )
    return results_df.withColumn("p_value", normal_p_value(F.col("z")))


def with_interval(totals_df: DataFrame) -> DataFrame:
    """Add Newcombe's 95% confidence interval for the lift, in percentage points."""
    low, high = proportions.newcombe_interval()
    return totals_df.withColumns(
        {"ci_low_pct_points": low * 100, "ci_high_pct_points": high * 100}
    )


def with_decision(
    results_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Add `decision`: `roll_out` if the lift is positive and significant, otherwise `keep_old_page`."""
    should_roll_out = (F.col("lift_pct_points") > 0) & (F.col("p_value") < alpha)
    return results_df.withColumn(
        "decision", F.when(should_roll_out, "roll_out").otherwise("keep_old_page")
    )


def with_holm(results_df: DataFrame) -> DataFrame:
    """Add `p_holm`, the Holm step-down adjusted p-value, computed over all rows with a non-null `p_value`."""
    results_df = checkpoint_dataframe(results_df)
    counts_df = (
        results_df.filter(F.isnotnull("p_value"))
        .groupBy("p_value")
        .agg(F.count("*").alias("tests"))
    )
    remaining_tests = F.col("tests_overall") - F.col("tests_so_far") + F.col("tests")
    scaled_df = with_running_sums(counts_df, [], "p_value", ["tests"]).select(
        "p_value",
        F.least(F.col("p_value") * remaining_tests, F.lit(1.0)).alias("scaled"),
    )
    adjusted_df = with_running_max(
        checkpoint_dataframe(scaled_df), [], "p_value", "scaled"
    )
    return results_df.join(adjusted_df, "p_value", "left").select(
        *results_df.columns, F.col("scaled_so_far").alias("p_holm")
    )


def ab_test_result(users: DataFrame) -> DataFrame:
    """Return both conversion rates, the lift, its z-test and confidence interval as seven `metric`/`value` rows.

    The rates and their difference exclude null outcomes; the test and the interval treat
    those users as not converted.
    """
    totals_df = users.agg(
        *proportions.arm_totals(), *(rate_pct(arm).alias(arm) for arm in ARMS)
    )
    metrics = {
        "control_conversion_rate_pct": F.col(CONTROL),
        "treatment_conversion_rate_pct": F.col(TREATMENT),
        "treatment_minus_control_pct_points": F.col(TREATMENT) - F.col(CONTROL),
        "z_statistic": F.col("z"),
        "p_value": F.col("p_value"),
        "95pct_ci_low_pct_points": F.col("ci_low_pct_points"),
        "95pct_ci_high_pct_points": F.col("ci_high_pct_points"),
    }
    rows = explode_labelled_rows(
        "metric", {name: {"value": value} for name, value in metrics.items()}
    )
    return with_interval(with_z_test(totals_df)).select(rows)


def summarize_findings(
    users: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Classify the new page as `better`, `worse` or `inconclusive`, per country and overall (null country).

    `users` must have a `clean_rows` column. The overall row is returned even for empty input.
    """
    aggs = [total("clean_rows").alias("clean_rows"), *proportions.summed_arm_totals()]
    country_df = checkpoint_dataframe(
        users.groupBy("country").agg(aggs[0], *proportions.arm_totals())
    )
    totals_df = country_df.filter(F.isnotnull("country")).unionByName(
        country_df.agg(*aggs), allowMissingColumns=True
    )
    direction = F.when(F.col("lift_pct_points") > 0, "better").otherwise("worse")
    finding = F.when(F.col("p_value") < alpha, direction).otherwise("inconclusive")
    return with_z_test(totals_df).drop("z").withColumn("finding", finding)


def country_significance(users: DataFrame) -> DataFrame:
    """Return the z-test, confidence interval and Holm-adjusted p-value for each non-null country with both arms."""
    totals_df = count_arms(users.filter(F.isnotnull("country")), ["country"]).filter(
        proportions.has_both_arms()
    )
    return with_holm(with_interval(with_z_test(totals_df)))


def country_adjusted_lift(users: DataFrame) -> DataFrame:
    """Return the mean lift weighted by country size, its standard error, and the Mantel-Haenszel odds ratio.

    Only `converted = 1` is a success. Null country is its own stratum; strata with only one arm are dropped.
    """
    outcomes_df = users.withColumn("converted", (F.col("converted") == 1).cast("int"))
    strata_df = count_arms(outcomes_df, ["country"]).filter(proportions.has_both_arms())
    size = proportions.pooled_size()
    variance = sum(
        proportions.conversion_rate(arm)
        * (1 - proportions.conversion_rate(arm))
        / proportions.size(arm)
        for arm in ARMS
    )
    return strata_df.agg(
        F.count("*").alias("strata"),
        total(size).alias("users"),
        (F.sum(size * proportions.lift()) / F.sum(size) * 100).alias("lift_pct_points"),
        (F.sqrt(F.sum(F.pow(size, 2) * variance)) / F.sum(size) * 100).alias(
            "std_err_pct_points"
        ),
        proportions.mantel_haenszel_odds_ratio().alias("odds_ratio"),
    )
