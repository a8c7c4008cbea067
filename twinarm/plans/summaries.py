"""User-level summaries and chart data, computed on deduplicated users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinarm.operators import charts, summaries
from twinarm.plans.common import read_users
from twinarm.plans.common_sql import POPULATIONS

_USER_MEASURES = """
    count(user_id) AS total_users, coalesce(sum(converted), 0)::BIGINT AS conversions,
    avg(converted) AS conversion_rate, 100 * avg(converted) AS conversion_rate_pct,
    avg(exact_seconds) AS avg_session_seconds
"""

# Quartiles of integer microseconds are multiples of 0.25, so doubles represent them and the IQR fences exactly.
_FENCED_USERS = f"""
    {POPULATIONS},
    timed AS (
        SELECT *, (exact_seconds::DECIMAL(30, 6) * 1000000)::BIGINT AS micros FROM users WHERE micros IS NOT NULL
    ),
    boxes AS (
        SELECT "group", quantile_cont(micros, 0.25) AS lower, quantile_cont(micros, 0.5) AS middle,
               quantile_cont(micros, 0.75) AS upper,
               lower - 1.5 * (upper - lower) AS low_fence, upper + 1.5 * (upper - lower) AS high_fence
        FROM timed GROUP BY "group"
    ),
    fenced AS (SELECT *, micros BETWEEN low_fence AND high_fence AS inside FROM timed JOIN boxes USING ("group"))
"""


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion and session duration metrics per arm."""
    return summaries.group_summary(read_users(spark, data_dir))


GROUP_SUMMARY_SQL = f"""
    {POPULATIONS}
    SELECT "group", {_USER_MEASURES}, median(session_seconds) AS median_session_seconds FROM users GROUP BY "group"
"""


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion and session duration metrics per country and arm."""
    return summaries.country_summary(read_users(spark, data_dir))


COUNTRY_SUMMARY_SQL = f"""
    {POPULATIONS} SELECT country, "group", {_USER_MEASURES} FROM users GROUP BY ALL ORDER BY country, "group"
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session duration statistics per arm and conversion status."""
    return summaries.session_summary(read_users(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
    {POPULATIONS}
    SELECT "group", converted, avg(exact_seconds) AS avg_session_seconds,
           median(session_seconds) AS median_session_seconds,
           min(session_seconds) AS min_session_seconds, max(session_seconds) AS max_session_seconds
    FROM users GROUP BY ALL
"""


def country_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion percentages per country, pivoted by arm."""
    return summaries.country_pivot(read_users(spark, data_dir))


COUNTRY_PIVOT_SQL = f"""
    {POPULATIONS}
    SELECT country, 100 * avg(converted) FILTER ("group" = 'control') AS control,
           100 * avg(converted) FILTER ("group" = 'treatment') AS treatment
    FROM users GROUP BY country
"""


def country_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries ordered by the conversion lift of treatment over control."""
    return summaries.country_lift(read_users(spark, data_dir))


COUNTRY_LIFT_SQL = f"""
    SELECT *, treatment - control AS treatment_minus_control_pct_points FROM ({COUNTRY_PIVOT_SQL})
    ORDER BY treatment_minus_control_pct_points, country
"""


def crosstab_country_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by country and arm."""
    return summaries.arms_by_country(read_users(spark, data_dir))


CROSSTAB_COUNTRY_GROUP_SQL = f"""
    {POPULATIONS}
    SELECT country, count(*) FILTER ("group" = 'control') AS control,
           count(*) FILTER ("group" = 'treatment') AS treatment
    FROM users WHERE country IS NOT NULL GROUP BY country
"""


def crosstab_country_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by country and conversion status, including combinations with no users."""
    return summaries.crosstab(read_users(spark, data_dir), "country", "converted")


CROSSTAB_COUNTRY_CONVERTED_SQL = f"""
    {POPULATIONS},
    cells AS (
        SELECT country, converted, count(*) AS n FROM users
        WHERE country IS NOT NULL AND converted IS NOT NULL GROUP BY ALL
    ),
    grid AS (SELECT DISTINCT country, unnest((SELECT list(DISTINCT converted) FROM cells)) AS converted FROM cells)
    SELECT country, converted, coalesce(n, 0) AS users FROM grid LEFT JOIN cells USING (country, converted)
"""


def bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the three bar charts, one row per bar."""
    return charts.bar_series(read_users(spark, data_dir))


BAR_SERIES_SQL = f"""
    {POPULATIONS}
    SELECT * FROM (
        SELECT 'rate_by_group' AS chart, "group" AS x, NULL::VARCHAR AS hue, 100 * avg(converted) AS y
        FROM users GROUP BY "group"
        UNION ALL
        SELECT 'rate_by_country_group', country, "group", 100 * avg(converted)
        FROM users WHERE country IS NOT NULL GROUP BY country, "group"
        UNION ALL
        SELECT 'seconds_by_group_converted', "group", converted::VARCHAR, avg(exact_seconds)
        FROM users WHERE converted IS NOT NULL GROUP BY "group", converted
    ) WHERE y IS NOT NULL
"""


def session_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of session duration per arm."""
    return charts.session_boxplot(read_users(spark, data_dir))


SESSION_BOXPLOT_SQL = f"""
    {_FENCED_USERS}
    SELECT "group", lower / 1e6 AS q1, middle / 1e6 AS median, upper / 1e6 AS q3,
           least(min(micros) FILTER (inside), lower) / 1e6 AS whisker_low,
           greatest(max(micros) FILTER (inside), upper) / 1e6 AS whisker_high,
           count(*) FILTER (NOT inside) AS n_outliers
    FROM fenced GROUP BY "group", lower, middle, upper
"""


def session_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose session duration falls outside their arm's IQR fences."""
    return charts.session_outliers(read_users(spark, data_dir))


SESSION_OUTLIERS_SQL = f"""
    {_FENCED_USERS}
    SELECT user_id, "group", country, session_seconds, if(micros < low_fence, 'low', 'high') AS side,
           if(micros < low_fence, low_fence, high_fence) / 1e6 AS fence
    FROM fenced WHERE NOT inside
"""
