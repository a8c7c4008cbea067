"""Row-level reports over the inner join of clean exposures and the country lookup, without deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinarm.jobs.reporting import to_long_format, run_row_level_reports
from twinarm.operators import reports
from twinarm.plans.common import (
    BY_COUNTRY,
    read_clean_and_countries,
    read_durations,
    read_outcomes,
)
from twinarm.plans.common_sql import POPULATIONS, SECONDS, rounded_ratio
from twinarm.sources.catalog import scratch_schema

_CONVERSION = f"""
    count(*) AS total_users, sum(converted)::BIGINT AS conversions,
    {rounded_ratio("100 * sum(converted)", "count(converted)", 18, 4)} AS conversion_rate_pct
"""
_TIME_ON_PAGE = "avg(duration) AS avg_seconds_on_page"
_SESSION_STATS = f"""
    min(duration)::DECIMAL(18, 2) AS min_seconds, max(duration)::DECIMAL(18, 2) AS max_seconds,
    {rounded_ratio("sum(duration) * 1000000", "count(duration) * 1000000", 18, 2)} AS avg_seconds,
    stddev_samp(duration)::DECIMAL(28, 9)::DECIMAL(18, 2) AS stddev_seconds
"""


def _report_sql(group_keys: str, aggregations: str, sort_keys: str) -> str:
    return f"""
        {POPULATIONS}
        SELECT {group_keys}, {aggregations} FROM (SELECT *, {SECONDS} AS duration FROM matched)
        GROUP BY {group_keys} ORDER BY {sort_keys}
    """


def conversion_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, conversion count and conversion rate by arm."""
    return reports.conversion(read_outcomes(spark, data_dir))


CONVERSION_BY_ARM_SQL = _report_sql('"group"', _CONVERSION, '"group"')


def conversion_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, conversion count and conversion rate by country and arm."""
    return reports.conversion(read_outcomes(spark, data_dir, BY_COUNTRY), BY_COUNTRY)


CONVERSION_BY_COUNTRY_SQL = _report_sql(
    'country, "group"', _CONVERSION, '"group", country'
)


def time_on_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean time on page by arm and outcome."""
    return reports.time_on_page(read_durations(spark, data_dir))


TIME_ON_PAGE_SQL = _report_sql(
    '"group", converted', _TIME_ON_PAGE, '"group", converted'
)


def time_on_page_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean time on page by country, arm and outcome."""
    return reports.time_on_page(read_durations(spark, data_dir, BY_COUNTRY), BY_COUNTRY)


TIME_ON_PAGE_BY_COUNTRY_SQL = _report_sql(
    'country, "group", converted', _TIME_ON_PAGE, '"group", converted, country'
)


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of session duration by arm and outcome."""
    return reports.session_stats(read_durations(spark, data_dir))


SESSION_STATS_SQL = _report_sql(
    '"group", converted', _SESSION_STATS, '"group", converted'
)


def session_stats_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of session duration by country, arm and outcome."""
    return reports.session_stats(
        read_durations(spark, data_dir, BY_COUNTRY), BY_COUNTRY
    )


SESSION_STATS_BY_COUNTRY_SQL = _report_sql(
    'country, "group", converted', _SESSION_STATS, '"group", converted, country'
)


def row_level_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all six reports and return their union in long format, with one row per metric value."""
    report_dfs = run_row_level_reports(
        *read_clean_and_countries(spark, data_dir), scratch_schema(spark, "reports")
    )
    return to_long_format(report_dfs)


def _figures_sql(report_name: str, report_sql: str) -> str:
    metric_columns = "COLUMNS('total_users|conversion|seconds')"
    return f"""
        SELECT '{report_name}' AS report, *
        FROM (SELECT COLUMNS('^(country|group|converted)$'), {metric_columns}::DOUBLE FROM ({report_sql}))
        UNPIVOT INCLUDE NULLS (value FOR metric IN ({metric_columns}))
    """


ROW_LEVEL_REPORT_RUN_SQL = f"""
    SELECT report, country, "group", converted, metric, value FROM (
        {_figures_sql("conversion_by_arm", CONVERSION_BY_ARM_SQL)}
        UNION ALL BY NAME {_figures_sql("conversion_by_country", CONVERSION_BY_COUNTRY_SQL)}
        UNION ALL BY NAME {_figures_sql("time_on_page", TIME_ON_PAGE_SQL)}
        UNION ALL BY NAME {_figures_sql("time_on_page_by_country", TIME_ON_PAGE_BY_COUNTRY_SQL)}
        UNION ALL BY NAME {_figures_sql("session_stats", SESSION_STATS_SQL)}
        UNION ALL BY NAME {_figures_sql("session_stats_by_country", SESSION_STATS_BY_COUNTRY_SQL)}
    )
"""
