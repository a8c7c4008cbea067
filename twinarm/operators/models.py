"""Unpenalised logistic regression models of conversion.

Only users with `converted` 0 or 1 are fitted. Models with a country term use the countries that
have both outcomes in both arms, because any other would drive a coefficient to infinity; excluded
countries are written to a logged path. The baselines are the control arm and the first country in
byte order. Users are aggregated to counts first, which leaves the likelihood unchanged.
"""

from __future__ import annotations

import logging
import reprlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import log_odds, logistic
from twinarm.functions.assignment import ARMS, CONTROL, TREATMENT, in_arm
from twinarm.functions.distributions import (
    chi_square_p_value,
    normal_p_value,
    zero_if_negligible,
)
from twinarm.functions.durations import SECONDS_TYPE
from twinarm.functions.proportions import (
    arm_totals,
    failures,
    has_both_arms,
    pooled_rate,
    pooled_size,
    conversion_rate,
    successes,
    summed_arm_totals,
)
from twinarm.functions.rows import explode_labelled_rows
from twinarm.operators.joins import join_dimension
from twinarm.operators.logistic import (
    MAX_STEPS,
    LogisticFit,
    fit_arm_effects,
    fit_shared_slopes,
    with_fitted_rates,
)
from twinarm.operators.significance import count_arms
from twinarm.scratch import (
    checkpoint_dataframe,
    scratch_path,
    stage_to_parquet,
    temporary_path,
)
from twinarm.session import create_local_dataframe

logger = logging.getLogger(__name__)

INTERCEPT_TERM = "Intercept"
ARM_TERM = f"C(group)[T.{TREATMENT}]"
DURATION_TERM = "session_minutes"
TERMS_SCHEMA = "term string, coef double, std_err double, p_value double, n_obs bigint"

_EXAMPLES_IN_A_WARNING = 5


def _save_and_warn(findings: DataFrame, message: str) -> None:
    """If `findings` is non-empty, write it to Parquet and log the row count, path and a few examples."""
    if examples := [
        ", ".join(map(reprlib.repr, row))
        for row in findings.take(_EXAMPLES_IN_A_WARNING)
    ]:
        path = scratch_path(findings.sparkSession, "model-findings")
        metrics = Observation()
        findings.observe(metrics, F.count("*").alias("rows")).write.parquet(path)
        logger.warning(
            "%s: %d, all listed in %s, such as %s",
            message,
            metrics.get["rows"],
            path,
            "; ".join(examples),
        )


def _filter_binary_outcomes(users: DataFrame) -> DataFrame:
    return users.filter(F.col("converted").isin(0, 1))


def _has_both_outcomes() -> Column:
    return F.least(*(count(arm) for count in (successes, failures) for arm in ARMS)) > 0


def _exclusion_reason() -> Column:
    return (
        F.when(F.isnull("country"), "unknown_country")
        .when(~has_both_arms(), "empty_arm")
        .when(~_has_both_outcomes(), "one_outcome_in_an_arm")
    )


def _country_totals(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return checkpoint_dataframe(
        count_arms(_filter_binary_outcomes(users), [*by, "country"])
    )


def _filter_estimable(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Filter the totals to estimable countries and report the excluded ones."""
    reason = _exclusion_reason()
    excluded = totals.filter(reason.isNotNull()).select(
        *by, "country", reason.alias("reason")
    )
    _save_and_warn(excluded, "countries left out of the model")
    return totals.filter(reason.isNull())


def countries_left_out(users: DataFrame) -> DataFrame:
    """Return the countries excluded from the models, with their arm totals and the `reason`."""
    totals = count_arms(_filter_binary_outcomes(users), ["country"])
    return totals.withColumn("reason", _exclusion_reason()).filter(
        F.isnotnull("reason")
    )


def _log_odds(arm: str) -> Column:
    return F.log(successes(arm) / failures(arm))


def _log_odds_variance(arm: str) -> Column:
    return 1 / successes(arm) + 1 / failures(arm)


def _estimate_struct(coef: Column, variance: Column) -> Column:
    return F.struct(coef.alias("coef"), variance.alias("variance"))


def _log_odds_ratio() -> Column:
    """Estimate the treatment log odds ratio and its variance from one row of arm totals."""
    variance = _log_odds_variance(TREATMENT) + _log_odds_variance(CONTROL)
    return _estimate_struct(_log_odds(TREATMENT) - _log_odds(CONTROL), variance)


def _log_likelihood(control_rate: Column, treatment_rate: Column) -> Column:
    """Return the log-likelihood of one row of arm totals under the given rates."""
    rates = {CONTROL: control_rate, TREATMENT: treatment_rate}
    return sum(
        successes(arm) * F.log(rates[arm]) + failures(arm) * F.log1p(-rates[arm])
        for arm in ARMS
    )


def _saturated_log_likelihood() -> Column:
    return _log_likelihood(conversion_rate(CONTROL), conversion_rate(TREATMENT))


def _additive_log_likelihood() -> Column:
    return _log_likelihood(F.col("control_fitted"), F.col("treatment_fitted"))


def _zero_small_p_value(p_value: Column) -> Column:
    return zero_if_negligible(p_value)


def _wald_p_value(coef: Column, variance: Column) -> Column:
    return _zero_small_p_value(normal_p_value(coef / F.sqrt(variance)))


def _term_struct(
    name: Column | str, coef: Column | float, variance: Column | float
) -> Column:
    return F.struct(
        F.lit(name).alias("term"),
        F.lit(coef).alias("coef"),
        F.lit(variance).alias("variance"),
    )


def _country_term(prefix: str = "") -> Column:
    return F.concat(F.lit(f"{prefix}C(country)[T."), F.col("country"), F.lit("]"))


def _term_table(df: DataFrame, terms: Column, n_obs: Column) -> DataFrame:
    """Explode each row's array of terms into the coefficient table that every model returns."""
    return df.select(F.inline(terms), n_obs.alias("n_obs")).select(
        "term",
        "coef",
        F.sqrt("variance").alias("std_err"),
        _wald_p_value(F.col("coef"), F.col("variance")).alias("p_value"),
        "n_obs",
    )


def _country_term_table(
    countries: DataFrame,
    baseline_terms: Sequence[Column],
    contrast_terms: Sequence[Column],
) -> DataFrame:
    """Build the coefficient table from one row per country. Terms can reference the first country as `baseline`."""
    baseline = countries.agg(
        F.min_by(F.struct("*"), "country").withField("n_obs", F.sum("users"))
    )
    is_baseline = F.col("country") == F.col("baseline.country")
    terms = F.when(is_baseline, F.array(*baseline_terms)).otherwise(
        F.array(*contrast_terms)
    )
    return _term_table(
        countries.withColumn("baseline", baseline.scalar()),
        terms,
        F.col("baseline.n_obs"),
    )


def _fit_term_table(fit: LogisticFit, slope_names: Sequence[str]) -> DataFrame:
    def variance_from_slopes(vector: Sequence[Column]) -> Column:
        return sum(
            vector[i] * vector[j] * float(cov)
            for (i, j), cov in np.ndenumerate(fit.covariance)
        )

    centre = [F.col("centre")[i] for i in range(len(slope_names))]
    offset = [
        feature_mean - F.col("baseline.centre")[i]
        for i, feature_mean in enumerate(centre)
    ]
    intercept = _term_struct(
        INTERCEPT_TERM,
        F.col("intercept"),
        1 / F.col("weight") + variance_from_slopes(centre),
    )
    slopes = map(
        _term_struct,
        slope_names,
        fit.slopes.tolist(),
        fit.covariance.diagonal().tolist(),
    )
    contrast = _term_struct(
        _country_term(),
        F.col("intercept") - F.col("baseline.intercept"),
        1 / F.col("weight")
        + 1 / F.col("baseline.weight")
        + variance_from_slopes(offset),
    )
    countries = fit.countries.select(
        "country", "users", "intercept", "weight", "centre"
    )
    return _country_term_table(countries, [intercept, *slopes], [contrast])


def _empty_term_table(users: DataFrame) -> DataFrame:
    return create_local_dataframe(users.sparkSession, [], TERMS_SCHEMA)


def _fit_additive(
    countries: DataFrame, max_steps: int = MAX_STEPS
) -> LogisticFit | None:
    """Fit arm and country without interaction. The result's `countries` includes totals and fitted rates."""
    arm_fit = fit_arm_effects(countries, (), max_steps).first()
    if not arm_fit.converged:
        reason = "did not converge" if arm_fit.n_countries else "has no country to fit"
        logger.warning("the model of arm and country %s", reason)
        return None
    weight = F.col("control_weight") + F.col("treatment_weight")
    fitted = with_fitted_rates(
        countries.withColumn("effect", F.lit(arm_fit.effect))
    ).withColumns(
        {
            "users": pooled_size(),
            "intercept": log_odds(F.col("control_fitted")),
            "weight": weight,
            "centre": F.array(F.col("treatment_weight") / weight),
        }
    )
    return LogisticFit(
        np.array([arm_fit.effect]), np.array([[1 / arm_fit.information]]), fitted
    )


def logit_group(users: DataFrame) -> DataFrame:
    """Regress conversion on arm alone. Return no rows if an arm is empty or has only one outcome."""
    totals = checkpoint_dataframe(count_arms(_filter_binary_outcomes(users)))
    counts = totals.first()
    for arm in ARMS:
        arm_users = counts[f"{arm}_users"]
        conversions = counts[f"{arm}_conversions"]
        if conversions in (0, arm_users):
            logger.warning(
                "no finite fit: the %s arm is %s",
                arm,
                "perfectly separated" if arm_users else "empty",
            )
    effect = _log_odds_ratio()
    terms = F.array(
        _term_struct(INTERCEPT_TERM, _log_odds(CONTROL), _log_odds_variance(CONTROL)),
        _term_struct(ARM_TERM, effect["coef"], effect["variance"]),
    )
    return _term_table(totals.filter(_has_both_outcomes()), terms, pooled_size())


def logit_group_country(users: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Regress conversion on arm and country. Return no rows if the fit does not converge."""
    fit = _fit_additive(_filter_estimable(_country_totals(users)), max_steps)
    return _fit_term_table(fit, [ARM_TERM]) if fit else _empty_term_table(users)


def logit_interaction(users: DataFrame) -> DataFrame:
    """Regress conversion on arm, country and their interaction. The arm term is the effect in the baseline country.

    The model is saturated, so its coefficients are differences of observed log odds. This
    closed-form solution needs no iteration and cannot fail to converge.
    """

    def baseline_contrast(name: Column, estimate_col: str) -> Column:
        estimate = F.col(estimate_col)
        baseline = F.col(f"baseline.{estimate_col}")
        return _term_struct(
            name,
            estimate["coef"] - baseline["coef"],
            estimate["variance"] + baseline["variance"],
        )

    countries = _filter_estimable(_country_totals(users)).select(
        "country",
        pooled_size().alias("users"),
        _estimate_struct(_log_odds(CONTROL), _log_odds_variance(CONTROL)).alias(
            "level"
        ),
        _log_odds_ratio().alias("effect"),
    )
    baseline_terms = [
        _term_struct(INTERCEPT_TERM, F.col("level.coef"), F.col("level.variance")),
        _term_struct(ARM_TERM, F.col("effect.coef"), F.col("effect.variance")),
    ]
    contrast_terms = [
        baseline_contrast(_country_term(), "level"),
        baseline_contrast(_country_term(f"{ARM_TERM}:"), "effect"),
    ]
    return _country_term_table(countries, baseline_terms, contrast_terms)


def regression_summary(users: DataFrame) -> DataFrame:
    """Return the arm coefficient, its p-value and the AIC for each of the three models, or nulls if it has no fit.

    The arm-only model includes users that the other two exclude, so its AIC is not comparable with
    theirs. `nested_model_tests` compares them on the same sample.
    """

    def summarise(
        model: str,
        fitted: DataFrame,
        effect: Column,
        n_params: Column,
        log_likelihood: Column,
    ) -> DataFrame:
        aic = 2 * n_params - 2 * F.sum(log_likelihood)
        return fitted.agg(effect.alias("arm"), aic.alias("aic")).select(
            F.lit(model).alias("model"),
            F.col("arm.coef").alias("group_coef"),
            _wald_p_value(F.col("arm.coef"), F.col("arm.variance")).alias(
                "group_p_value"
            ),
            "aic",
        )

    totals = _country_totals(users)
    overall_totals = totals.agg(*summed_arm_totals()).filter(_has_both_outcomes())
    countries = _filter_estimable(totals)
    observed_effect = _log_odds_ratio()
    saturated_ll = _saturated_log_likelihood()
    n_countries = F.count("*")

    if fit := _fit_additive(countries):
        effect = _estimate_struct(
            F.lit(fit.slopes.item()), F.lit(fit.covariance.item())
        )
        additive = summarise(
            "group_plus_country",
            fit.countries,
            effect,
            n_countries + 1,
            _additive_log_likelihood(),
        )
    else:
        additive = create_local_dataframe(
            users.sparkSession, [("group_plus_country",)], "model string"
        )
    baseline_effect = F.min_by(observed_effect, "country")
    return (
        summarise(
            "group_only",
            overall_totals,
            F.first(observed_effect),
            F.lit(2),
            saturated_ll,
        )
        .unionByName(additive, allowMissingColumns=True)
        .unionByName(
            summarise(
                "group_country_interaction",
                countries,
                baseline_effect,
                2 * n_countries,
                saturated_ll,
            )
        )
    )


def nested_model_tests(users: DataFrame) -> DataFrame:
    """Run likelihood-ratio tests for adding the arm, then the country, then their interaction."""
    fit = _fit_additive(_filter_estimable(_country_totals(users)))
    if not fit:
        schema = "added_terms string, lr_statistic double, degrees_of_freedom bigint, p_value double, n_obs bigint"
        return create_local_dataframe(users.sparkSession, [], schema)

    def likelihood_ratio_test(
        full_col: str, reduced_col: str, dof: Column
    ) -> dict[str, Column]:
        statistic = F.greatest(2 * (F.col(full_col) - F.col(reduced_col)), F.lit(0.0))
        return {
            "lr_statistic": F.when(dof > 0, statistic).otherwise(0.0),
            "degrees_of_freedom": dof,
        }

    log_likelihoods = fit.countries.agg(
        *summed_arm_totals(),
        (F.count("*") - 1).alias("contrasts"),
        F.sum(_additive_log_likelihood()).alias("additive"),
        F.sum(_saturated_log_likelihood()).alias("saturated"),
    ).withColumns(
        {
            "flat": _log_likelihood(pooled_rate(), pooled_rate()),
            "by_arm": _saturated_log_likelihood(),
        }
    )
    tests = {
        "group": likelihood_ratio_test("by_arm", "flat", F.lit(1).cast("bigint")),
        "country": likelihood_ratio_test("additive", "by_arm", F.col("contrasts")),
        "interaction": likelihood_ratio_test(
            "saturated", "additive", F.col("contrasts")
        ),
    }
    p_value = _zero_small_p_value(
        chi_square_p_value(F.col("lr_statistic"), F.col("degrees_of_freedom"))
    )
    return log_likelihoods.select(
        explode_labelled_rows("added_terms", tests), pooled_size().alias("n_obs")
    ).select(
        "added_terms",
        "lr_statistic",
        "degrees_of_freedom",
        p_value.alias("p_value"),
        "n_obs",
    )


def _threshold_ranges(duration: Column) -> Column:
    """Build a per-country aggregate. `sorts` is true if each arm has a `duration` threshold separating its outcomes.

    If so, the treatment threshold minus the control threshold can range from `least_shift` to `most_shift`.
    """
    lower, upper = {}, {}
    for arm in ARMS:
        lower[arm] = F.max(
            F.when(in_arm(arm) & (F.col("conversions") < F.col("users")), duration)
        )
        upper[arm] = F.min(F.when(in_arm(arm) & (F.col("conversions") > 0), duration))
    return F.struct(
        (
            (lower[CONTROL] <= upper[CONTROL]) & (lower[TREATMENT] <= upper[TREATMENT])
        ).alias("sorts"),
        (lower[TREATMENT] - upper[CONTROL]).alias("least_shift"),
        (upper[TREATMENT] - lower[CONTROL]).alias("most_shift"),
    )


def _has_duration_separation(countries: DataFrame, directions: Sequence[str]) -> bool:
    """Whether session length sorts the outcomes so well that no unique finite fit exists.

    That is so if the arms' thresholds can differ by the same amount in every country. Lengths that
    merely repeat the arm and the country meet this condition too, and so does having no country.
    """
    separation_checks = [
        F.bool_and(f"{name}.sorts")
        & (F.max(f"{name}.least_shift") <= F.min(f"{name}.most_shift"))
        for name in directions
    ]
    return any(countries.agg(F.count("*") == 0, *separation_checks).first())


def logit_with_duration(users: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Regress conversion on arm, country and unbinned session minutes. Return no rows without a unique finite fit."""
    seconds = F.col("session_seconds")
    duration_counts = (
        _filter_binary_outcomes(users)
        .filter(seconds.isNotNull())
        .groupBy("country", "group", "session_seconds")
        .agg(F.count("*").alias("users"), F.sum("converted").alias("conversions"))
    )
    directions = {
        "rising": seconds.cast(SECONDS_TYPE),
        "falling": -seconds.cast(SECONDS_TYPE),
    }
    features = {"treated": in_arm(TREATMENT).cast("double"), "minutes": seconds / 60}

    with temporary_path(users.sparkSession, "lengths") as path:
        staged_counts = stage_to_parquet(duration_counts, path)
        totals = staged_counts.groupBy("country").agg(
            *arm_totals(F.col("users"), F.col("conversions")),
            *(
                _threshold_ranges(duration).alias(name)
                for name, duration in directions.items()
            ),
        )
        countries = _filter_estimable(checkpoint_dataframe(totals))
        if _has_duration_separation(countries, list(directions)):
            logger.warning("the model with session length has no unique finite fit")
            return _empty_term_table(users)
        fit = fit_shared_slopes(
            staged_counts.withColumns(features), list(features), countries, max_steps
        )
    if not fit:
        logger.warning("the model with session length did not converge")
        return _empty_term_table(users)
    return _fit_term_table(fit, [ARM_TERM, DURATION_TERM])


def logit_per_experiment(
    participants: DataFrame, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Estimate the treatment effect by fitting the arm and country model separately for each experiment.

    Experiments whose fit does not converge are logged and have null estimates.
    """
    by = ["experiment_id"]
    fits = fit_arm_effects(
        _filter_estimable(_country_totals(participants, by), by), by, max_steps
    )
    _save_and_warn(
        fits.filter(~F.col("converged")).select(*by),
        "the fit did not converge for experiments",
    )
    coef, variance = (
        F.when(F.col("converged"), value)
        for value in (F.col("effect"), 1 / F.col("information"))
    )
    return fits.select(
        *by,
        "n_obs",
        "n_countries",
        coef.alias("group_coef"),
        F.sqrt(variance).alias("std_err"),
        _wald_p_value(coef, variance).alias("p_value"),
    )


def train_conversion_model(users: DataFrame) -> DataFrame:
    """Fit the arm and country model and return each `country` with its `intercept` and the treatment `effect`."""
    if fit := _fit_additive(_filter_estimable(_country_totals(users))):
        return fit.countries.select("country", "intercept", "effect")
    return create_local_dataframe(
        users.sparkSession, [], "country string, intercept double, effect double"
    )


def score_users(users: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each user's conversion probability under each arm, or null if their country is not in the model."""
    joined = join_dimension(
        users.select("user_id", "group", "country"), model, ["country"], "left"
    )
    return joined.select(
        "user_id",
        "group",
        "country",
        logistic(F.col("intercept")).alias("p_control"),
        logistic(F.col("intercept") + F.col("effect")).alias("p_treatment"),
    )
