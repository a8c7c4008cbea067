"""Assignment independence and interaction effect checks for experiments with overlapping users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import z_score, total
from twinarm.functions.assignment import TREATMENT, in_arm
from twinarm.functions.distributions import (
    chi_square_p_value,
    normal_p_value,
    zero_if_negligible,
)

# Maps each cell (arm in experiment A, then arm in experiment B) to its sign in the interaction contrast.
_CELL_SIGNS = {"cc": 1, "ct": -1, "tc": -1, "tt": 1}


def _count_overlapping_users(participants: DataFrame) -> DataFrame:
    """Count users and their conversions in A for each cell of each ordered experiment pair (A, B).

    Each user has one entry per experiment, regardless of visit count. Users with identical entries are aggregated
    before exploding into pairs, so the pair count scales with the number of experiments rather than with traffic.
    """
    arm = F.when(in_arm(TREATMENT), "t").otherwise("c")
    entry = F.struct(
        "experiment_id",
        arm.alias("arm"),
        F.col("converted").eqNullSafe(1).alias("converted"),
    )
    users = F.col("count")
    cell = F.concat("a.arm", "b.arm")
    return (
        participants.groupBy("user_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .filter(F.size("entries") > 1)
        .groupBy("entries")
        .count()
        .withColumn("a", F.explode("entries"))
        .withColumn("b", F.explode(F.array_remove("entries", F.col("a"))))
        .groupBy(
            *(
                F.col(f"{side}.experiment_id").alias(f"experiment_{side}")
                for side in "ab"
            )
        )
        .agg(
            *(
                total(F.when(cell == name, users)).alias(f"{name}_users")
                for name in _CELL_SIGNS
            ),
            *(
                total(F.when((cell == name) & F.col("a.converted"), users)).alias(
                    f"{name}_won"
                )
                for name in _CELL_SIGNS
            ),
        )
    )


def _yates_statistic() -> Column:
    """Return the 2x2 chi-square statistic with Yates' continuity correction, or null if a marginal total is zero."""
    cc, ct, tc, tt = (F.col(f"{name}_users").cast("double") for name in _CELL_SIGNS)
    total_users = cc + ct + tc + tt
    corrected_diff = F.greatest(F.abs(cc * tt - ct * tc) - total_users / 2, F.lit(0.0))
    return F.try_divide(
        total_users * corrected_diff * corrected_diff,
        (cc + ct) * (tc + tt) * (cc + tc) * (ct + tt),
    )


def experiment_interference(participants: DataFrame) -> DataFrame:
    """Return interference statistics for each ordered pair of experiments (A, B) that share a participant.

    `assignment_p_value` tests whether their arm assignments are independent. The interaction is A's lift among
    B's treatment users minus A's lift among B's control users; it is null if any cell is empty.
    """
    rates = {name: F.try_divide(f"{name}_won", f"{name}_users") for name in _CELL_SIGNS}
    interaction = sum(sign * rates[name] for name, sign in _CELL_SIGNS.items())
    variance = sum(
        F.try_divide(rate * (1 - rate), f"{name}_users") for name, rate in rates.items()
    )
    return _count_overlapping_users(participants).select(
        "experiment_a",
        "experiment_b",
        *(f"{name}_users" for name in _CELL_SIGNS),
        zero_if_negligible(chi_square_p_value(_yates_statistic(), F.lit(1))).alias(
            "assignment_p_value"
        ),
        (interaction * 100).alias("interaction_pct_points"),
        (F.sqrt(variance) * 100).alias("std_err_pct_points"),
        zero_if_negligible(normal_p_value(z_score(interaction, variance))).alias(
            "interaction_p_value"
        ),
    )
