"""Maximum likelihood estimation for logistic models with per-country intercepts and a few shared slopes.

One-hot encoding would make each iteration quadratic in the number of countries and require solving
the normal equations on one machine. Instead, the intercepts are kept in a DataFrame with one row per
country and eliminated from the Newton step, leaving a system with one equation per slope.
Every input country must have both outcomes in both arms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import log_odds, logistic
from twinarm.functions.assignment import ARMS, CONTROL, TREATMENT
from twinarm.functions.proportions import (
    mantel_haenszel_odds_ratio,
    pooled_rate,
    pooled_size,
    size,
    successes,
)
from twinarm.operators.joins import fits_broadcast, join_dimension
from twinarm.scratch import checkpoint_dataframe

MAX_STEPS = 99

_STEPS_PER_CHECKPOINT = 3
_STEP_TOLERANCE = 1e-8
# Convergence threshold for the squared Newton decrement (the squared step length in standard errors).
_DECREMENT_TOLERANCE = 1e-14
# A relative decrease in log-likelihood this small is floating-point error rather than an overshoot.
_LIKELIHOOD_NOISE = 1e-10


@dataclass(frozen=True)
class LogisticFit:
    """The result of a converged logistic regression.

    Attributes:
        slopes: Coefficients shared by all countries.
        covariance: Covariance matrix of the slopes.
        countries: One row per `country` with its `users`, its `intercept`, the intercept's Fisher
            information (`weight`), and its weighted feature means (the array `centre`).
    """

    slopes: np.ndarray
    covariance: np.ndarray
    countries: DataFrame


def with_fitted_rates(totals: DataFrame) -> DataFrame:
    """Add each arm's `_fitted` rate and Fisher information `_weight` to arm totals with an `effect` column.

    For a given log odds ratio, the maximum likelihood intercept makes total fitted conversions equal total
    observed conversions. This gives a quadratic in the treatment arm's fitted conversions, solved in closed form.
    """
    odds_ratio = F.exp("effect")
    conversions = successes(CONTROL) + successes(TREATMENT)
    linear_coef = (
        size(CONTROL) - conversions + odds_ratio * (size(TREATMENT) + conversions)
    )
    constant = odds_ratio * size(TREATMENT) * conversions
    root = (
        2
        * constant
        / (
            linear_coef
            + F.sqrt(linear_coef * linear_coef + 4 * (1 - odds_ratio) * constant)
        )
    )

    fitted_conversions = {
        CONTROL: conversions - F.col("_root"),
        TREATMENT: F.col("_root"),
    }
    rates = {f"{arm}_fitted": fitted_conversions[arm] / size(arm) for arm in ARMS}
    weights = {
        f"{arm}_weight": fitted_conversions[arm] * (1 - rates[f"{arm}_fitted"])
        for arm in ARMS
    }
    return (
        totals.withColumn("_root", root).withColumns({**rates, **weights}).drop("_root")
    )


def fit_arm_effects(
    totals: DataFrame, group_cols: Sequence[str], max_iter: int = MAX_STEPS
) -> DataFrame:
    """Fit a logistic model on arm and country to per-country arm totals, for all groups in `group_cols` at once.

    Returns one row per group with the treatment `effect`, its Fisher `information`, a `converged` flag,
    `n_obs` and `n_countries`. Uses Newton's method on the effect's profile likelihood, starting from the
    Mantel-Haenszel estimate. Steps are clipped to [-1, 1] so that they always improve the likelihood.
    """
    score = F.sum(successes(TREATMENT) - size(TREATMENT) * F.col("treatment_fitted"))
    information = F.sum(
        1 / (1 / F.col("control_weight") + 1 / F.col("treatment_weight"))
    )
    step = F.least(F.greatest(score / information, F.lit(-1.0)), F.lit(1.0))
    update_aggs = [
        (F.max("effect") + step).alias("effect"),
        information.alias("information"),
        (F.abs(step) < _STEP_TOLERANCE).alias("converged"),
        F.sum(pooled_size()).alias("n_obs"),
        F.count("*").alias("n_countries"),
    ]

    fits = totals.groupBy(*group_cols).agg(
        F.log(mantel_haenszel_odds_ratio()).alias("effect")
    )
    for iteration in range(1, max_iter + 1):
        effects = fits.select(*group_cols, "effect")
        joined = (
            totals.join(effects, list(group_cols))
            if group_cols
            else totals.withColumn("effect", effects.scalar())
        )
        fits = with_fitted_rates(joined).groupBy(*group_cols).agg(*update_aggs)
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            fits = checkpoint_dataframe(fits)
            if fits.filter(~F.col("converged")).isEmpty():
                break
    return fits


def _country_derivatives(features: Sequence[str]) -> list[Column]:
    """Build per-country aggregates for the log-likelihood and its derivatives, with the intercept eliminated."""
    feature_cols = [F.col(name) for name in features]
    users = F.col("users")
    conversions = F.col("conversions")
    linear_predictor = sum(
        (F.col("slopes")[i] * x for i, x in enumerate(feature_cols)), F.col("intercept")
    )
    fitted_rate = logistic(linear_predictor)
    weight = users * fitted_rate * (1 - fitted_rate)
    residual = conversions - users * fitted_rate
    log_partition = F.greatest(linear_predictor, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(linear_predictor))
    )

    weighted_sums = [F.sum(weight * x) for x in feature_cols]
    weighted_means = [
        F.try_divide(weighted_sum, F.sum(weight)) for weighted_sum in weighted_sums
    ]
    scores = [
        F.sum(residual * x) - F.sum(residual) * mean
        for x, mean in zip(feature_cols, weighted_means)
    ]
    information = [
        F.sum(weight * x_i * x_j) - sum_i * mean_j
        for x_i, sum_i in zip(feature_cols, weighted_sums)
        for x_j, mean_j in zip(feature_cols, weighted_means)
    ]
    return [
        F.sum(users).alias("users"),
        F.max("intercept").alias("intercept"),
        F.sum(conversions * linear_predictor - users * log_partition).alias(
            "log_likelihood"
        ),
        F.sum(weight).alias("weight"),
        F.try_divide(F.sum(residual), F.sum(weight)).alias("own_step"),
        F.array(*weighted_means).alias("centre"),
        F.array(*scores).alias("score"),
        F.array(*information).alias("information"),
    ]


def _update_intercepts(
    countries: DataFrame, step: np.ndarray, step_size: float
) -> DataFrame:
    """Apply each intercept's Newton update, given the `step` for the slopes and scaled by `step_size`."""
    slope_adjustment = sum(
        F.col("centre")[i] * delta for i, delta in enumerate(step.tolist())
    )
    return countries.withColumn(
        "intercept",
        F.col("intercept") + (F.col("own_step") - slope_adjustment) * step_size,
    )


def fit_shared_slopes(
    cells: DataFrame,
    features: Sequence[str],
    totals: DataFrame,
    max_iter: int = MAX_STEPS,
) -> LogisticFit | None:
    """Fit shared slopes for numeric features with the damped Newton method. Return None if it does not converge.

    `cells` contains `country`, the features, `users` and `conversions`, and is scanned once per iteration.
    `totals` contains the arm totals of the countries to fit; cells from other countries are ignored.
    """
    num_features = len(features)
    country_aggs = _country_derivatives(features)
    global_aggs = [
        F.sum("log_likelihood").alias("log_likelihood"),
        F.min("weight").alias("least_weight"),
        F.sum(F.pow("own_step", 2) * F.col("weight")).alias("intercept_decrement"),
        F.array(*(F.sum(F.col("score")[i]) for i in range(num_features))).alias(
            "score"
        ),
        F.array(
            *(F.sum(F.col("information")[i]) for i in range(num_features**2))
        ).alias("information"),
    ]

    candidate = totals.select("country", log_odds(pooled_rate()).alias("intercept"))
    broadcast = fits_broadcast(candidate)
    accepted = candidate
    best_log_likelihood = -math.inf
    converged = False
    slopes = np.zeros(num_features)
    step = np.zeros(num_features)
    step_size = 1.0
    for _ in range(max_iter):
        candidate_slopes = slopes + step_size * step
        parameters = candidate.select(
            "country", "intercept", F.lit(candidate_slopes.tolist()).alias("slopes")
        )
        joined = join_dimension(cells, parameters, ["country"], broadcast=broadcast)
        country_stats = checkpoint_dataframe(
            joined.groupBy("country").agg(*country_aggs)
        )
        summary = country_stats.agg(*global_aggs).first()

        if (
            summary.least_weight > 0
            and summary.log_likelihood >= best_log_likelihood * (1 + _LIKELIHOOD_NOISE)
        ):
            try:
                covariance = np.linalg.inv(
                    np.reshape(summary.information, (num_features, num_features))
                )
            except np.linalg.LinAlgError:
                return None
            accepted = country_stats
            best_log_likelihood = summary.log_likelihood
            slopes = candidate_slopes
            step = covariance @ summary.score
            step_size = 1.0
            if converged:
                return LogisticFit(
                    slopes + step,
                    covariance,
                    _update_intercepts(accepted, step, step_size),
                )
            # Iterate once more after convergence: with an extreme value, even a negligible step changes the covariance.
            converged = (
                abs(step @ summary.score) + summary.intercept_decrement
                < _DECREMENT_TOLERANCE
            )
        else:
            step_size /= 2
        candidate = _update_intercepts(accepted, step, step_size)
    return None
