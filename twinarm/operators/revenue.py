"""Purchase attribution and revenue lift tests for the follow-up experiments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import z_score, total
from twinarm.functions.assignment import ARMS, CONTROL, TREATMENT, in_arm
from twinarm.functions.distributions import normal_p_value, zero_if_negligible
from twinarm.operators.cleaning import clean_exposures
from twinarm.operators.follow_up import PARTICIPANT_KEY, filter_attributable_events
from twinarm.operators.joins import salted_join

ATTRIBUTION_WINDOW = timedelta(hours=168)


def single_arm_participants(feed: DataFrame) -> DataFrame:
    """Return each experiment's users with clean exposures in only one arm, with that `group` and first `exposed_at`."""
    return (
        filter_attributable_events(clean_exposures(feed))
        .groupBy(*PARTICIPANT_KEY)
        .agg(
            F.min("exposed_at").alias("exposed_at"),
            *(F.bool_or(in_arm(arm)).alias(arm) for arm in ARMS),
        )
        .filter(F.col(CONTROL) != F.col(TREATMENT))
        .select(
            *PARTICIPANT_KEY,
            F.when(F.col(TREATMENT), TREATMENT).otherwise(CONTROL).alias("group"),
            "exposed_at",
        )
    )


def attribute_purchases(
    participants: DataFrame,
    purchases: DataFrame,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Attribute each distinct purchase to every experiment where it falls within `window` after the buyer's exposure.

    A participant has one row per experiment, but purchases may be skewed by buyer, so the join is salted.
    Most purchases match nothing, so re-exported rows are deduplicated after the join.
    """
    delay = F.col("purchased_at") - F.col("exposed_at")
    return (
        salted_join(purchases, participants, ["user_id"], right_is_aggregated=True)
        .filter((delay >= F.lit(timedelta())) & (delay < F.lit(window)))
        .select(
            *PARTICIPANT_KEY, "group", "purchase_id", "purchased_at", "amount_cents"
        )
        .distinct()
    )


def revenue_test(participants: DataFrame, attributed_purchases: DataFrame) -> DataFrame:
    """Return each experiment's users, buyers and revenue by arm, with an unpooled z-test of per-user revenue lift."""
    user_totals = (
        participants.unionByName(attributed_purchases, allowMissingColumns=True)
        .groupBy(*PARTICIPANT_KEY, "group")
        .agg(
            F.count("purchase_id").alias("purchases"),
            total("amount_cents").alias("revenue"),
        )
    )

    def arm_revenue(arm: str) -> Column:
        return F.when(in_arm(arm), F.col("revenue"))

    lift = F.avg(arm_revenue(TREATMENT)) - F.avg(arm_revenue(CONTROL))
    variance = sum(
        F.try_divide(F.var_samp(arm_revenue(arm)), F.count(arm_revenue(arm)))
        for arm in ARMS
    )
    experiment_stats = user_totals.groupBy("experiment_id").agg(
        *(F.count(arm_revenue(arm)).alias(f"{arm}_users") for arm in ARMS),
        *(
            F.count_if(in_arm(arm) & (F.col("purchases") > 0)).alias(f"{arm}_buyers")
            for arm in ARMS
        ),
        *(total(arm_revenue(arm)).alias(f"{arm}_revenue_cents") for arm in ARMS),
        lift.alias("lift_cents"),
        F.sqrt(variance).alias("std_err_cents"),
        z_score(lift, variance).alias("z"),
    )
    return experiment_stats.withColumn(
        "p_value", zero_if_negligible(normal_p_value(F.col("z")))
    ).drop("z")
