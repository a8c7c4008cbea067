"""Sensitivity analyses that test whether the result is robust to data preparation choices.

All variants of an analysis are computed from a single per-user aggregation.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import z_score, total
from twinarm.functions.assignment import (
    ARMS,
    CONTROL,
    TREATMENT,
    arm_for_page,
    in_arm,
    page_matches_arm,
)
from twinarm.functions.distributions import normal_p_value
from twinarm.functions.proportions import (
    ARM_TOTALS,
    lift,
    conversion_rate,
    size,
    summed_arm_totals,
)
from twinarm.functions.rows import first_row, explode_labelled_rows
from twinarm.operators.populations import (
    EXPOSURE_ORDER,
    arm_totals_per_user,
    deduplicate_users,
)
from twinarm.operators.significance import SIGNIFICANCE_LEVEL, with_z_test

# Maps each arm total's column name to a single user's contribution to it.
Contribution = dict[str, Column]

# Relative tolerance for floating-point cancellation: a sum this small compared to its terms is treated as zero.
_CANCELLATION_TOLERANCE = 1e-14


def _user_contribution(arm: Column, converted: Column) -> Contribution:
    return {
        **{f"{label}_users": F.when(arm == label, 1) for label in ARMS},
        **{f"{label}_conversions": F.when(arm == label, converted) for label in ARMS},
    }


def _z_test_variants(
    per_user_df: DataFrame, label_col: str, variants: dict[str, Contribution]
) -> DataFrame:
    totals_df = per_user_df.agg(
        *(
            total(exprs[name]).alias(f"{variant}_{name}")
            for variant, exprs in variants.items()
            for name in ARM_TOTALS
        )
    )
    rows = {
        variant: {name: F.col(f"{variant}_{name}") for name in ARM_TOTALS}
        for variant in variants
    }
    return with_z_test(totals_df.select(explode_labelled_rows(label_col, rows)))


def dedup_sensitivity(
    clean_df: DataFrame, countries_df: DataFrame, *, users: DataFrame | None = None
) -> DataFrame:
    """Run the z-test on the `clean` rows, their `inner` and left (`joined`) joins, and the deduplicated `users`.

    If `deduplicate_users(..., counted=True)` is already computed for these tables, pass it as `users` to reuse it.
    """
    if users is None:
        users = deduplicate_users(clean_df, countries_df, counted=True)

    def weight_totals(weight: Column) -> Contribution:
        return {name: F.col(name) * weight for name in ARM_TOTALS}

    populations = {
        "clean": weight_totals(F.lit(1)),
        "inner": weight_totals(F.col("lookup_rows")),
        "joined": weight_totals(F.coalesce("lookup_rows", F.lit(1))),
        "users": _user_contribution(F.col("group"), F.col("converted")),
    }
    results_df = _z_test_variants(users, "population", populations)
    return results_df.withColumn(
        "significant", F.coalesce(F.col("p_value") < SIGNIFICANCE_LEVEL, F.lit(False))
    )


def clustered_conversion_test(clean_df: DataFrame) -> DataFrame:
    """Test the lift in conversions per 100 exposures, with the standard error clustered by user.

    Treating repeat visits as independent overstates significance, while keeping only each user's
    first visit discards data. The delta method avoids both (Deng, Knoblich and Lu, KDD 2018). A
    user exposed to both arms is one cluster, and all exposures with a null id form one cluster.
    """
    per_user_df = arm_totals_per_user(clean_df)
    # The variance is a quadratic form in each user's four totals, so their pairwise products are sufficient.
    pairs = list(combinations_with_replacement(ARM_TOTALS, 2))
    sums_df = per_user_df.agg(
        F.count("*").alias("users"),
        *summed_arm_totals(),
        *(
            F.sum(F.col(a).cast("double") * F.col(b)).alias(f"{a}_{b}")
            for a, b in pairs
        ),
    )
    gradient = {}
    for arm, sign in ((CONTROL, -1), (TREATMENT, 1)):
        gradient[f"{arm}_conversions"] = F.try_divide(F.lit(sign), size(arm))
        gradient[f"{arm}_users"] = (
            -conversion_rate(arm) * gradient[f"{arm}_conversions"]
        )
    terms = [
        gradient[a] * gradient[b] * F.col(f"{a}_{b}") * (1 if a == b else 2)
        for a, b in pairs
    ]
    variance = F.when(
        sum(terms) <= _CANCELLATION_TOLERANCE * sum(map(F.abs, terms)), 0.0
    ).otherwise(sum(terms))
    results_df = sums_df.withColumn("variance", variance).select(
        "users",
        *(F.col(name).alias(name.replace("_users", "_rows")) for name in ARM_TOTALS),
        (lift() * 100).alias("lift_pct_points"),
        (F.sqrt("variance") * 100).alias("std_err_pct_points"),
        z_score(lift(), F.col("variance")).alias("z"),
    )
    return results_df.withColumn("p_value", normal_p_value(F.col("z")))


def cleaning_sensitivity(exposures_df: DataFrame) -> DataFrame:
    """Run the z-test on the first row per non-null user id under four rules for arm/page mismatches.

    `as_assigned` uses the assigned arm and `as_served` infers the arm from the page. `matched` keeps
    rows where the two agree, and `single_arm` also drops users with matching rows in both arms.
    """
    is_match = page_matches_arm()
    per_user_df = (
        exposures_df.filter(F.isnotnull("user_id"))
        .withColumn("page_arm", arm_for_page())
        .groupBy("user_id")
        .agg(
            first_row(EXPOSURE_ORDER, where=F.col("group").isin(*ARMS)).alias(
                "assigned"
            ),
            first_row(
                ("timestamp", "page_arm", "converted"), where=F.isnotnull("page_arm")
            ).alias("served"),
            first_row(EXPOSURE_ORDER, where=is_match).alias("matched"),
            (
                F.bool_or(is_match & in_arm(CONTROL))
                & F.bool_or(is_match & in_arm(TREATMENT))
            ).alias("in_both"),
        )
    )
    rules = {
        "as_assigned": _user_contribution(
            F.col("assigned.group"), F.col("assigned.converted")
        ),
        "as_served": _user_contribution(
            F.col("served.page_arm"), F.col("served.converted")
        ),
        "matched": _user_contribution(
            F.col("matched.group"), F.col("matched.converted")
        ),
        "single_arm": _user_contribution(
            F.when(~F.col("in_both"), F.col("matched.group")),
            F.col("matched.converted"),
        ),
    }
    return _z_test_variants(per_user_df, "rule", rules)
