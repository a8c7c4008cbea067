"""Hypothesis tests for the treatment effect on conversion and session duration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinarm.jobs.analysis import run_user_level_analysis
from twinarm.operators import engagement, independence, power, sensitivity, significance
from twinarm.plans.common import (
    read_clean_exposures,
    read_clean_and_countries,
    read_users,
)
from twinarm.plans.common_sql import (
    ARM_TOTALS,
    POPULATIONS,
    chi_square_tail,
    normal_tails,
    with_interval,
    with_z_test,
)
from twinarm.sources.catalog import scratch_schema
from twinarm.sources.inputs import read_input

_USER_TOTALS = f"SELECT {ARM_TOTALS} FROM users"


def ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user and conversion counts per arm with a pooled two-proportion z-test."""
    return significance.with_z_test(
        significance.count_arms(read_users(spark, data_dir))
    )


ZTEST_SQL = f"{POPULATIONS} {with_z_test(_USER_TOTALS)}"


def newcombe_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user and conversion counts per arm with the 95% Newcombe confidence interval for the lift."""
    return significance.with_interval(
        significance.count_arms(read_users(spark, data_dir))
    )


NEWCOMBE_CI_SQL = f"{POPULATIONS} {with_interval(_USER_TOTALS)}"


def ab_test_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the A/B test with both conversion rates, the lift, its z-test and its confidence interval."""
    return significance.ab_test_result(read_users(spark, data_dir))


AB_TEST_RESULT_SQL = f"""
    {POPULATIONS}
    SELECT metric, value FROM (
        SELECT (SELECT 100 * avg(converted) FROM users WHERE "group" = 'control') AS control_conversion_rate_pct,
               (SELECT 100 * avg(converted) FROM users WHERE "group" = 'treatment') AS treatment_conversion_rate_pct,
               (SELECT 100 * (avg(converted) FILTER ("group" = 'treatment')
                              - avg(converted) FILTER ("group" = 'control'))
                FROM users) AS treatment_minus_control_pct_points,
               z AS z_statistic, p_value,
               ci_low_pct_points AS "95pct_ci_low_pct_points", ci_high_pct_points AS "95pct_ci_high_pct_points"
        FROM ({with_interval(with_z_test(_USER_TOTALS))})
    ) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
"""


def _independence_sql(column: str) -> str:
    return f"""
        {POPULATIONS},
        cells AS (
            SELECT country, {column} AS level, count(*) AS n FROM users
            WHERE country IS NOT NULL AND level IS NOT NULL GROUP BY ALL
        ),
        grid AS (SELECT DISTINCT country, unnest((SELECT list(DISTINCT level) FROM cells)) AS level FROM cells),
        compared AS (
            SELECT coalesce(n, 0) AS observed,
                   sum(n) OVER (PARTITION BY country) * sum(n) OVER (PARTITION BY level) / sum(n) OVER () AS expected,
                   (count(DISTINCT country) OVER () - 1) * (count(DISTINCT level) OVER () - 1) AS freedom
            FROM grid LEFT JOIN cells USING (country, level)
        )
        SELECT chi2, {chi_square_tail("chi2", "degrees_of_freedom")} AS p_value, degrees_of_freedom FROM (
            SELECT sum(pow(greatest(abs(observed - expected) - if(freedom = 1, 0.5, 0), 0), 2) / expected) AS chi2,
                   max(freedom) AS degrees_of_freedom
            FROM compared
        )
    """


def chi2_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of arm balance across countries."""
    return independence.independence_test(
        read_users(spark, data_dir), "country", "group"
    )


CHI2_BALANCE_SQL = _independence_sql('"group"')


def chi2_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between country and conversion."""
    return independence.independence_test(
        read_users(spark, data_dir), "country", "converted"
    )


CHI2_CONVERSION_SQL = _independence_sql("converted")


def country_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square tests of country against arm and against conversion in one pass over the users."""
    return independence.country_tests(read_users(spark, data_dir))


COUNTRY_TESTS_SQL = f"""
    SELECT 'country_vs_group_balance' AS test, * FROM ({CHI2_BALANCE_SQL})
    UNION ALL
    SELECT 'country_vs_conversion_rate', * FROM ({CHI2_CONVERSION_SQL})
"""


def country_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift per country, with confidence intervals and a Holm correction for multiple comparisons."""
    return significance.country_significance(read_users(spark, data_dir))


_COUNTRY_TOTALS = f"""
    SELECT country, {ARM_TOTALS} FROM users WHERE country IS NOT NULL
    GROUP BY country HAVING count(DISTINCT "group") = 2
"""
COUNTRY_SIGNIFICANCE_SQL = f"""
    {POPULATIONS}
    SELECT * EXCLUDE (scaled),
           CASE WHEN p_value IS NOT NULL THEN least(max(scaled) OVER (ORDER BY p_value), 1) END AS p_holm
    FROM (
        SELECT *, p_value * (count(p_value) OVER () - row_number() OVER (ORDER BY p_value) + 1) AS scaled
        FROM ({with_interval(with_z_test(_COUNTRY_TOTALS))})
    )
"""


def country_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate overall lift, stratified by country to adjust for differences in the arms' country mix."""
    return significance.country_adjusted_lift(read_users(spark, data_dir))


COUNTRY_ADJUSTED_LIFT_SQL = f"""
    {POPULATIONS}
    SELECT count(*) AS strata, coalesce(sum(n), 0)::BIGINT AS users,
           100 * sum(w * (r1 - r0)) AS lift_pct_points,
           100 * sqrt(sum(w * w * (r0 * (1 - r0) / n0 + r1 * (1 - r1) / n1))) AS std_err_pct_points,
           sum(x1 * (n0 - x0) / n) / nullif(sum(x0 * (n1 - x1) / n), 0) AS odds_ratio
    FROM (
        SELECT count(*) AS n, n / sum(n) OVER () AS w,
               count(*) FILTER ("group" = 'control') AS n0, count(*) FILTER ("group" = 'treatment') AS n1,
               count(*) FILTER ("group" = 'control' AND converted = 1) AS x0, x0 / n0 AS r0,
               count(*) FILTER ("group" = 'treatment' AND converted = 1) AS x1, x1 / n1 AS r1
        FROM users GROUP BY country HAVING n0 > 0 AND n1 > 0
    )
"""


def dedup_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the result is sensitive to duplicate user IDs or the join type."""
    return sensitivity.dedup_sensitivity(*read_clean_and_countries(spark, data_dir))


_POPULATION_TOTALS = f"""
    SELECT 'clean' AS population, {ARM_TOTALS} FROM clean
    UNION ALL SELECT 'inner', {ARM_TOTALS} FROM matched
    UNION ALL SELECT 'joined', {ARM_TOTALS} FROM joined
    UNION ALL SELECT 'users', {ARM_TOTALS} FROM users
"""
DEDUP_SENSITIVITY_SQL = f"""
    {POPULATIONS} SELECT *, coalesce(p_value < 0.05, false) AS significant FROM ({with_z_test(_POPULATION_TOTALS)})
"""


def clustered_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test exposure-level lift with standard errors clustered by user, since repeat visits are not independent."""
    return sensitivity.clustered_conversion_test(read_clean_exposures(spark, data_dir))


CLUSTERED_CONVERSION_TEST_SQL = f"""
    {POPULATIONS},
    residuals AS (
        SELECT user_id, if("group" = 'treatment', 1, -1)
                   * (coalesce(converted, 0) - avg(coalesce(converted, 0)) OVER arm) / count(*) OVER arm AS pull
        FROM clean WINDOW arm AS (PARTITION BY "group")
    ),
    clusters AS (SELECT sum(pull) AS pull FROM residuals GROUP BY user_id)
    SELECT *, {normal_tails("z")} AS p_value FROM (
        SELECT (SELECT count(*) FROM clusters) AS users, control_users AS control_rows,
               treatment_users AS treatment_rows, control_conversions, treatment_conversions, lift_pct_points,
               if(lift_pct_points IS NULL, NULL, spread) AS std_err_pct_points, lift_pct_points / nullif(spread, 0) AS z
        FROM (
            SELECT * EXCLUDE (z), (SELECT 100 * sqrt(sum(pull * pull)) FROM clusters) AS spread
            FROM ({with_z_test(f"SELECT {ARM_TOTALS} FROM clean")})
        )
    )
"""


def cleaning_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether dropping exposures with a page/arm mismatch biases the result."""
    return sensitivity.cleaning_sensitivity(read_input(spark, data_dir, "ab_data"))


_RULE_TOTALS = f"""
    SELECT rule, {ARM_TOTALS}
    FROM (VALUES ('as_assigned'), ('as_served'), ('matched'), ('single_arm')) AS rules (rule)
    LEFT JOIN (
        SELECT * FROM ruled WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY rule, user_id ORDER BY "timestamp", "group", converted) = 1
    ) USING (rule)
    GROUP BY rule
"""
CLEANING_SENSITIVITY_SQL = f"""
    {POPULATIONS},
    ruled AS (
        SELECT 'as_assigned' AS rule, * FROM ab_data WHERE "group" IN ('control', 'treatment')
        UNION ALL
        SELECT 'as_served', * REPLACE (if(landing_page = 'old_page', 'control', 'treatment') AS "group")
        FROM ab_data WHERE landing_page IN ('old_page', 'new_page')
        UNION ALL
        SELECT 'matched', * FROM clean
        UNION ALL
        SELECT 'single_arm', * FROM clean QUALIFY count(DISTINCT "group") OVER (PARTITION BY user_id) = 1
    )
    {with_z_test(_RULE_TOTALS)}
"""


def session_mean_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean session duration between arms with Welch's t-test, overall and by conversion outcome."""
    return engagement.session_mean_test(read_users(spark, data_dir))


def _beta_series(x: str, a: str, b: str) -> str:
    """Build a SQL series expansion of the regularised incomplete beta function for `x` <= 0.5."""
    return f"""list_sum(list_transform(range(2000), lambda k: exp(
        ({a} + k) * ln({x}) + {b} * ln(1 - {x}) + lgamma({a} + {b} + k) - lgamma({b}) - lgamma({a} + k + 1))))"""


SESSION_MEAN_TEST_SQL = f"""
    {POPULATIONS},
    segments (segment, outcome) AS (VALUES ('all', NULL), ('converters', 1), ('non_converters', 0)),
    lengths AS (
        SELECT segment, if("group" = 'control', session_seconds, NULL) AS old,
               if("group" = 'treatment', session_seconds, NULL) AS new
        FROM segments LEFT JOIN users ON outcome IS NULL OR outcome = converted
    ),
    welch AS (
        SELECT segment, count(old) AS control_users, count(new) AS treatment_users,
               avg(old) AS control_mean, avg(new) AS treatment_mean,
               var_samp(old) / control_users AS v0, var_samp(new) / treatment_users AS v1,
               (treatment_mean - control_mean) / sqrt(nullif(v0 + v1, 0)) AS t,
               pow(v0 + v1, 2) / nullif(v0 * v0 / (control_users - 1) + v1 * v1 / (treatment_users - 1), 0)
                   AS degrees_of_freedom
        FROM lengths GROUP BY segment
    )
    SELECT * EXCLUDE (v0, v1, y),
           CASE WHEN y = 0 THEN 1 WHEN y <= 0.5 THEN 1 - {_beta_series("y", "0.5", "degrees_of_freedom / 2")}
                ELSE {_beta_series("(1 - y)", "degrees_of_freedom / 2", "0.5")} END AS p_value
    FROM (SELECT *, t * t / (degrees_of_freedom + t * t) AS y FROM welch)
"""


def session_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session duration between arms with the Mann-Whitney U test, which is robust to outliers."""
    return engagement.session_rank_test(read_users(spark, data_dir))


SESSION_RANK_TEST_SQL = f"""
    {POPULATIONS},
    lengths AS (
        SELECT count(*) FILTER ("group" = 'control') AS old, count(*) FILTER ("group" = 'treatment') AS new,
               sum(old) OVER (ORDER BY exact_seconds) - old / 2 AS beaten
        FROM users WHERE exact_seconds IS NOT NULL GROUP BY exact_seconds
    ),
    sums AS (
        SELECT coalesce(sum(old), 0)::BIGINT AS control_users, coalesce(sum(new), 0)::BIGINT AS treatment_users,
               nullif(control_users * treatment_users, 0) AS pairs, control_users + treatment_users AS n,
               if(pairs > 0, sum(new * beaten), NULL) AS u,
               pairs / 12 * (n + 1 - sum(pow(old + new, 3) - old - new) / (n * (n - 1))) AS variance
        FROM lengths
    )
    SELECT *, {normal_tails("z")} AS p_value FROM (
        SELECT control_users, treatment_users, u, u / pairs AS prob_treatment_longer,
               CASE WHEN variance > 0 THEN (u - pairs / 2) / sqrt(variance) END AS z
        FROM sums
    )
"""


def conversion_by_duration_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by session duration decile and arm."""
    return engagement.conversion_by_duration_decile(read_users(spark, data_dir))


CONVERSION_BY_DURATION_DECILE_SQL = f"""
    {POPULATIONS}
    SELECT decile, "group", count(*) AS users, coalesce(sum(converted), 0)::BIGINT AS conversions,
           100 * conversions / count(*) AS conversion_rate_pct,
           min(session_seconds) AS min_seconds, max(session_seconds) AS max_seconds
    FROM (
        SELECT *, (1 + 10 * (rank() OVER (ORDER BY exact_seconds) - 1) // count(*) OVER ())::INTEGER AS decile
        FROM users WHERE exact_seconds IS NOT NULL
    )
    GROUP BY decile, "group"
"""


def retest_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the required sample size per arm for a follow-up experiment, overall and per country."""
    return power.retest_sample_size(read_users(spark, data_dir))


RETEST_SAMPLE_SIZE_SQL = f"""
    {POPULATIONS},
    scopes AS (
        SELECT country, avg(converted) FILTER ("group" = 'control') AS p,
               least(count(*) FILTER ("group" = 'control'), count(*) FILTER ("group" = 'treatment'))
                   AS smaller_arm_users
        FROM users GROUP BY ROLLUP (country) HAVING country IS NOT NULL OR grouping(country) = 1
    ),
    lifts AS (SELECT *, unnest([1, 2, 5, 10]) AS relative_lift_pct FROM scopes)
    SELECT country, relative_lift_pct, p AS baseline_rate,
           CASE WHEN p > 0 AND q < 1
                THEN ceil(7.848879734349 * (p * (1 - p) + q * (1 - q)) / pow(q - p, 2))::BIGINT
           END AS required_users_per_arm,
           smaller_arm_users
    FROM (SELECT *, p * (1 + relative_lift_pct / 100) AS q FROM lifts)
"""


def user_level_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the user-level data with all its summaries, tests, models and charts; return the A/B test summary."""
    return run_user_level_analysis(
        *read_clean_and_countries(spark, data_dir), scratch_schema(spark, "analysis")
    )


USER_LEVEL_ANALYSIS_RUN_SQL = f"""
    {POPULATIONS}
    SELECT (SELECT count(*) FROM clean) AS clean_rows, (SELECT count(*) FROM joined) AS joined_rows,
           (SELECT count(user_id) FROM (SELECT user_id FROM joined GROUP BY user_id HAVING count(*) > 1))
               AS duplicate_ids,
           * EXCLUDE (lift_pct_points)
    FROM ({with_interval(with_z_test(_USER_TOTALS))})
"""
