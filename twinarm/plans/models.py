"""Logistic regression models of conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinarm.jobs.analysis import train_and_score
from twinarm.operators import follow_up, models
from twinarm.plans.common import read_users
from twinarm.plans.common_sql import (
    ARM_TOTALS,
    LOCATED_PARTICIPANTS,
    POPULATIONS,
    chi_square_tail,
    normal_tails,
    zero_if_negligible,
)
from twinarm.sources.catalog import scratch_schema
from twinarm.sources.inputs import read_input


def _log_likelihood(p0: str, p1: str) -> str:
    return f"(x0 * ln({p0}) + y0 * ln(1 - {p0}) + x1 * ln({p1}) + y1 * ln(1 - {p1}))"


_SATURATED = _log_likelihood("x0 / (x0 + y0)", "x1 / (x1 + y1)")
_WALD_P_VALUE = zero_if_negligible(normal_tails("coef / sqrt(variance)"))
_TERM_COLUMNS = f"term, coef, sqrt(variance) AS std_err, {_WALD_P_VALUE} AS p_value, n_obs::BIGINT AS n_obs"


def _cells_sql(population_sql: str, group_keys: str) -> str:
    """Build SQL for the contingency counts, control log-odds and log odds ratio of each group.

    `x` counts conversions and `y` non-conversions, for control (0) and treatment (1).
    Groups with a zero count in any of the four cells are excluded.
    """
    return f"""
        SELECT *, ln(x0 / y0) AS level, 1 / x0 + 1 / y0 AS level_variance,
               ln(x1 / y1) - level AS effect, level_variance + 1 / x1 + 1 / y1 AS effect_variance
        FROM (
            SELECT {group_keys}, count(*) AS n,
                   count(*) FILTER ("group" = 'control' AND converted = 1) AS x0,
                   count(*) FILTER ("group" = 'control' AND converted = 0) AS y0,
                   count(*) FILTER ("group" = 'treatment' AND converted = 1) AS x1,
                   count(*) FILTER ("group" = 'treatment' AND converted = 0) AS y1
            FROM ({population_sql}) WHERE converted IN (0, 1) GROUP BY {group_keys} HAVING least(x0, y0, x1, y1) > 0
        )
    """


def _additive_sql(population: str) -> str:
    """Build CTEs that fit the additive logistic model by Newton-Raphson iteration.

    The `fitted` CTE holds each country's intercept `a` and each experiment's treatment effect `b`.
    """
    derivatives_sql = """
        SELECT *, 1 / (1 + exp(-a)) AS p0, 1 / (1 + exp(-a - b)) AS p1,
               x0 - (x0 + y0) * p0 AS r0, x1 - (x1 + y1) * p1 AS r1,
               (x0 + y0) * p0 * (1 - p0) AS w0, (x1 + y1) * p1 * (1 - p1) AS w1, w0 + w1 AS w
        FROM newton
    """
    return f"""
        cells AS ({_cells_sql(f"SELECT * FROM ({population}) WHERE country IS NOT NULL", "experiment_id, country")}),
        newton AS (
            SELECT 0 AS step, experiment_id, country, n, x0, y0, x1, y1, ln((x0 + x1) / (y0 + y1)) AS a, 0::DOUBLE AS b
            FROM cells
            UNION ALL
            SELECT step + 1, experiment_id, country, n, x0, y0, x1, y1, a + (r0 + r1 - w1 * change) / w, b + change
            FROM (
                SELECT *, sum((r1 * w0 - r0 * w1) / w) OVER test / sum(w0 * w1 / w) OVER test AS change
                FROM ({derivatives_sql} WHERE step < 25) WINDOW test AS (PARTITION BY experiment_id)
            )
        ),
        fitted AS (
            SELECT *, 1 / sum(w0 * w1 / w) OVER test AS b_variance, sum(n) OVER test AS n_obs
            FROM ({derivatives_sql} WHERE step = 25) WINDOW test AS (PARTITION BY experiment_id)
        )
    """


_MAIN_TEST = "SELECT 0 AS experiment_id, * FROM users"
_MODELS = f"{POPULATIONS}, overall AS ({_cells_sql(_MAIN_TEST, 'experiment_id')}), {_additive_sql(_MAIN_TEST)}"


def logit_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect on the log-odds of conversion."""
    return models.logit_group(read_users(spark, data_dir))


LOGIT_GROUP_SQL = f"""
    {_MODELS}
    SELECT {_TERM_COLUMNS} FROM (
        SELECT 'Intercept' AS term, level AS coef, level_variance AS variance, n AS n_obs FROM overall
        UNION ALL SELECT 'C(group)[T.treatment]', effect, effect_variance, n FROM overall
    )
"""


def logit_group_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect, controlling for country."""
    return models.logit_group_country(read_users(spark, data_dir))


LOGIT_GROUP_COUNTRY_SQL = f"""
    {_MODELS},
    compared AS (SELECT *, first(fitted) OVER (ORDER BY country) AS base FROM fitted)
    SELECT {_TERM_COLUMNS} FROM (
        SELECT 'Intercept' AS term, a AS coef, 1 / w + pow(w1 / w, 2) * b_variance AS variance, n_obs
        FROM compared WHERE country = base.country
        UNION ALL
        SELECT 'C(group)[T.treatment]', b, b_variance, n_obs FROM compared WHERE country = base.country
        UNION ALL
        SELECT 'C(country)[T.' || country || ']', a - base.a,
               1 / w + 1 / base.w + pow(w1 / w - base.w1 / base.w, 2) * b_variance, n_obs
        FROM compared WHERE country <> base.country
    )
"""


def logit_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an arm-by-country interaction model to test whether the treatment effect varies by country."""
    return models.logit_interaction(read_users(spark, data_dir))


LOGIT_INTERACTION_SQL = f"""
    {_MODELS},
    compared AS (SELECT *, first(cells) OVER (ORDER BY country) AS base, sum(n) OVER () AS n_obs FROM cells)
    SELECT {_TERM_COLUMNS} FROM (
        SELECT 'Intercept' AS term, level AS coef, level_variance AS variance, n_obs
        FROM compared WHERE country = base.country
        UNION ALL
        SELECT 'C(group)[T.treatment]', effect, effect_variance, n_obs FROM compared WHERE country = base.country
        UNION ALL
        SELECT 'C(country)[T.' || country || ']', level - base.level, level_variance + base.level_variance, n_obs
        FROM compared WHERE country <> base.country
        UNION ALL
        SELECT 'C(group)[T.treatment]:C(country)[T.' || country || ']', effect - base.effect,
               effect_variance + base.effect_variance, n_obs
        FROM compared WHERE country <> base.country
    )
"""


def regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the treatment coefficient, its p-value and the AIC for each of the three models."""
    return models.regression_summary(read_users(spark, data_dir))


REGRESSION_SUMMARY_SQL = f"""
    {_MODELS}
    SELECT model, coef AS group_coef, {_WALD_P_VALUE} AS group_p_value, aic FROM (
        SELECT 'group_only' AS model, max(effect) AS coef, max(effect_variance) AS variance,
               4 - 2 * sum({_SATURATED}) AS aic
        FROM overall
        UNION ALL
        SELECT 'group_plus_country', max(b), max(b_variance),
               2 * (count(*) + 1) - 2 * sum({_log_likelihood("p0", "p1")})
        FROM fitted
        UNION ALL
        SELECT 'group_country_interaction', arg_min(effect, country), arg_min(effect_variance, country),
               4 * count(*) - 2 * sum({_SATURATED})
        FROM cells
    )
"""


def nested_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run likelihood-ratio tests for arm, country and their interaction, fitting all models on the same population."""
    return models.nested_model_tests(read_users(spark, data_dir))


NESTED_MODEL_TESTS_SQL = f"""
    {_MODELS},
    sums AS (
        SELECT sum(x0) AS x0, sum(y0) AS y0, sum(x1) AS x1, sum(y1) AS y1, sum(n)::BIGINT AS n_obs,
               count(*) - 1 AS contrasts, sum(x0 + x1) / sum(n) AS pool,
               sum({_log_likelihood("p0", "p1")}) AS additive, sum({_SATURATED}) AS saturated
        FROM fitted GROUP BY experiment_id
    ),
    gains AS (
        SELECT 'group' AS added_terms, {_SATURATED} - {_log_likelihood("pool", "pool")} AS gain, 1 AS added, n_obs
        FROM sums
        UNION ALL SELECT 'country', additive - {_SATURATED}, contrasts, n_obs FROM sums
        UNION ALL SELECT 'interaction', saturated - additive, contrasts, n_obs FROM sums
    )
    SELECT added_terms, if(added > 0, greatest(2 * gain, 0), 0) AS lr_statistic, added AS degrees_of_freedom,
           {zero_if_negligible(chi_square_tail("2 * gain", "added"))} AS p_value, n_obs
    FROM gains
"""


def countries_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries excluded from the models, with their counts and exclusion reason."""
    return models.countries_left_out(read_users(spark, data_dir))


COUNTRIES_LEFT_OUT_SQL = f"""
    {POPULATIONS}
    SELECT country, {ARM_TOTALS},
           CASE WHEN country IS NULL THEN 'unknown_country' WHEN count(DISTINCT "group") < 2 THEN 'empty_arm'
                ELSE 'one_outcome_in_an_arm' END AS reason
    FROM users WHERE converted IN (0, 1)
    GROUP BY country HAVING country IS NULL OR count(DISTINCT ("group", converted)) < 4
"""


def logit_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress conversion on arm, country and session duration to check whether engagement explains any effect."""
    return models.logit_with_duration(read_users(spark, data_dir))


def logit_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the country-adjusted treatment effect for each follow-up experiment."""
    feed, countries = (
        read_input(spark, data_dir, name) for name in ("ab_feed", "countries")
    )
    return models.logit_per_experiment(
        follow_up.with_primary_country(follow_up.participants(feed), countries)
    )


LOGIT_PER_EXPERIMENT_SQL = f"""
    WITH RECURSIVE {_additive_sql(LOCATED_PARTICIPANTS)}
    SELECT experiment_id, n_obs, n_countries, coef AS group_coef, sqrt(variance) AS std_err, {_WALD_P_VALUE} AS p_value
    FROM (
        SELECT experiment_id, sum(n)::BIGINT AS n_obs, count(*) AS n_countries,
               max(b) AS coef, max(b_variance) AS variance
        FROM fitted GROUP BY experiment_id
    )
"""


def user_conversion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the arm and country model, then save each user's conversion probability under both arms."""
    return train_and_score(
        read_users(spark, data_dir), scratch_schema(spark, "scoring")
    )


USER_CONVERSION_SCORES_SQL = f"""
    {_MODELS}
    SELECT user_id, "group", country, p0 AS p_control, p1 AS p_treatment FROM users LEFT JOIN fitted USING (country)
"""
