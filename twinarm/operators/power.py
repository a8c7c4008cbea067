"""Power analysis and sample size estimation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinarm.functions.assignment import CONTROL, in_arm
from twinarm.functions.proportions import arm_totals, summed_arm_totals
from twinarm.scratch import checkpoint_dataframe

RELATIVE_LIFTS_PCT = (1, 2, 5, 10)

# The squared sum of the normal quantiles for a two-sided 5% test and for 80% power.
POWER_FACTOR = 7.848879734349


def retest_sample_size(
    users: DataFrame, relative_lifts_pct: Sequence[int] = RELATIVE_LIFTS_PCT
) -> DataFrame:
    """Compute the sample size per arm required to detect each relative lift over the control rate.

    Each lift has a row per known country, and an overall row with a null country.
    `smaller_arm_users` gives the current experiment's size for comparison.
    """
    outcome_count = F.count(F.when(in_arm(CONTROL), F.col("converted"))).alias(
        "control_outcomes"
    )
    country_totals = checkpoint_dataframe(
        users.groupBy("country").agg(*arm_totals(), outcome_count)
    )
    overall_totals = country_totals.agg(
        *summed_arm_totals(), F.sum("control_outcomes").alias("control_outcomes")
    )
    totals = country_totals.filter(F.isnotnull("country")).unionByName(
        overall_totals, allowMissingColumns=True
    )

    baseline = F.try_divide("control_conversions", "control_outcomes")
    target = baseline * (1 + F.col("relative_lift_pct") / 100)
    delta = target - baseline
    sample_size = F.try_divide(
        POWER_FACTOR * (baseline * (1 - baseline) + target * (1 - target)),
        delta * delta,
    )
    return totals.withColumn(
        "relative_lift_pct", F.explode(F.lit(list(relative_lifts_pct)))
    ).select(
        "country",
        "relative_lift_pct",
        baseline.alias("baseline_rate"),
        F.when((baseline > 0) & (target < 1), F.ceil(sample_size)).alias(
            "required_users_per_arm"
        ),
        F.least("control_users", "treatment_users").alias("smaller_arm_users"),
    )
