"""Column expressions for comparing control and treatment conversion rates.

`arm_totals` aggregates users into four count columns, which the other functions reference by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import z_score, total
from twinarm.functions.assignment import ARMS, CONTROL, TREATMENT, in_arm

ARM_TOTALS = (
    "control_users",
    "treatment_users",
    "control_conversions",
    "treatment_conversions",
)

# The 97.5th percentile of the standard normal distribution.
Z_95 = 1.959963984540054


def arm_totals(
    users: Column | int = 1, conversions: Column | None = None
) -> list[Column]:
    """Return aggregate expressions for each arm's user and conversion counts, treating null as 0.

    By default, each row represents one user and `converted` holds their conversion count.
    """
    counts = {
        "users": users,
        "conversions": F.col("converted") if conversions is None else conversions,
    }
    return [
        total(F.when(in_arm(arm), count)).alias(f"{arm}_{name}")
        for name, count in counts.items()
        for arm in ARMS
    ]


def summed_arm_totals() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated arm totals."""
    return [total(name).alias(name) for name in ARM_TOTALS]


def size(arm: str) -> Column:
    """Return the arm's user count as a double, so that products of counts cannot overflow."""
    return F.col(f"{arm}_users").cast("double")


def successes(arm: str) -> Column:
    """Return the arm's conversion count as a double."""
    return F.col(f"{arm}_conversions").cast("double")


def failures(arm: str) -> Column:
    """Return the number of users in the arm who did not convert."""
    return size(arm) - successes(arm)


def conversion_rate(arm: str) -> Column:
    """Return the arm's conversions per user, or null if the arm is empty."""
    return F.try_divide(f"{arm}_conversions", f"{arm}_users")


def pooled_size() -> Column:
    """Return the total user count across both arms."""
    return F.col("control_users") + F.col("treatment_users")


def pooled_rate() -> Column:
    """Return the conversion rate across both arms."""
    return F.try_divide(successes(CONTROL) + successes(TREATMENT), pooled_size())


def has_both_arms() -> Column:
    """Check whether both arms have at least one user."""
    return F.least("control_users", "treatment_users") > 0


def lift() -> Column:
    """Return the absolute lift: the treatment conversion rate minus the control rate."""
    return conversion_rate(TREATMENT) - conversion_rate(CONTROL)


def pooled_variance() -> Column:
    """Return the variance of the lift under the null hypothesis of equal rates, or null if an arm is empty."""
    rate = pooled_rate()
    return (
        rate * (1 - rate) * F.try_divide(pooled_size(), size(CONTROL) * size(TREATMENT))
    )


def pooled_z() -> Column:
    """Return the pooled two-proportion z-statistic for the lift, without continuity correction."""
    return z_score(lift(), pooled_variance())


def _wilson_margins(arm: str, z: float) -> tuple[Column, Column]:
    """Return the lower and upper margins of the Wilson score interval around the arm's observed rate."""
    n, rate = size(arm), conversion_rate(arm)
    adjusted_variance = n * rate * (1 - rate) + z * z / 4
    half_width = F.when(adjusted_variance >= 0, z * F.sqrt(adjusted_variance))
    center_shift = (0.5 - rate) * (z * z)
    denominator = n + z * z
    return (half_width - center_shift) / denominator, (
        half_width + center_shift
    ) / denominator


def newcombe_interval(z: float = Z_95) -> tuple[Column, Column]:
    """Return the hybrid score confidence interval for the lift (Newcombe 1998, Statistics in Medicine 17:873)."""
    control_lower_margin, control_upper_margin = _wilson_margins(CONTROL, z)
    treatment_lower_margin, treatment_upper_margin = _wilson_margins(TREATMENT, z)
    difference = lift()
    return (
        difference - F.hypot(treatment_lower_margin, control_upper_margin),
        difference + F.hypot(treatment_upper_margin, control_lower_margin),
    )


def mantel_haenszel_odds_ratio() -> Column:
    """Aggregate strata into the Mantel-Haenszel odds ratio of conversion, treatment versus control."""
    numerator = F.sum(successes(TREATMENT) * failures(CONTROL) / pooled_size())
    denominator = F.sum(failures(TREATMENT) * successes(CONTROL) / pooled_size())
    return F.try_divide(numerator, denominator)
