"""Tail probabilities for significance tests.

Spark SQL has no special functions, but it ships with Apache Commons Math and can call it by
reflection. This keeps p-value computation in the JVM. P-values are only computed on aggregated rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smaller p-values are unreliable because the underlying approximations break down in the extreme tail.
MIN_P_VALUE = 1e-12

# Grid for double-exponential quadrature (Takahasi and Mori, 1974): -4.5 to 4 in steps of 1/32.
_QUADRATURE_STEP = 1 / 32
_QUADRATURE_POINTS = (-144, 128)


def _call_special_function(java_class: str, method: str, *args: Column) -> Column:
    return F.try_reflect(
        F.lit(f"org.apache.commons.math3.special.{java_class}"),
        F.lit(method),
        *(arg.cast("double") for arg in args),
    ).cast("double")


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def chi_square_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper-tail chi-square probability, or 1 for zero degrees of freedom."""
    upper_tail = _call_special_function(
        "Gamma", "regularizedGammaQ", degrees_of_freedom / 2, statistic / 2
    )
    return F.when(degrees_of_freedom == 0, 1.0).otherwise(upper_tail)


def student_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of `t` under Student's t-distribution.

    With `a` as half the degrees of freedom and `u = log(1 + t^2 / 2a)`, the tail is proportional to the
    integral of `exp(-a v) / sqrt(1 - exp(-v))` from `u` to infinity. This is accurate to twelve digits for any
    degrees of freedom, unlike the incomplete beta function, whose argument rounds to 1 for large samples.
    """
    shape = degrees_of_freedom / 2

    def integrate_from(start: Column) -> Column:
        def add_term(acc: Column, index: Column) -> Column:
            point = index * _QUADRATURE_STEP
            offset = F.exp(point - F.exp(-point))
            return acc + offset * (1 + F.exp(-point)) * F.exp(-offset) / F.sqrt(
                -F.expm1(-start - offset / shape)
            )

        return F.exp(-shape * start) * F.aggregate(
            F.sequence(*map(F.lit, _QUADRATURE_POINTS)), F.lit(0.0), add_term
        )

    return integrate_from(F.log1p(t * t / degrees_of_freedom)) / integrate_from(
        F.lit(0.0)
    )


def zero_if_negligible(p_value: Column) -> Column:
    """Return the p-value, or 0 if it is below `MIN_P_VALUE`."""
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
