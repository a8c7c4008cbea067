"""Data quality checks for arm assignment, arm balance and duplicate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinarm.operators import audits
from twinarm.plans.common import (
    BY_COUNTRY,
    read_clean_exposures,
    read_clean_and_countries,
    read_outcomes,
)
from twinarm.plans.common_sql import (
    ARM_TOTALS,
    ASSIGNMENT_COUNTS,
    POPULATIONS,
    rounded_ratio,
)
from twinarm.sources.inputs import read_input

_SPLIT = f"""
    count(*) FILTER ("group" = 'control') AS control_count,
    count(*) FILTER ("group" = 'treatment') AS treatment_count,
    {rounded_ratio("100 * control_count", "count(*)", 5, 2)} AS control_pct,
    {rounded_ratio("100 * treatment_count", "count(*)", 5, 2)} AS treatment_pct
"""


def assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw exposures that served the correct and the incorrect page for their arm."""
    return audits.assignment_audit(read_input(spark, data_dir, "ab_data"))


ASSIGNMENT_AUDIT_SQL = f"SELECT {ASSIGNMENT_COUNTS} FROM ab_data"


def arm_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of clean exposures in each arm."""
    return audits.arm_split(read_clean_exposures(spark, data_dir))


ARM_SPLIT_SQL = f"{POPULATIONS} SELECT {_SPLIT} FROM clean"


def arm_split_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of joined exposures in each arm, per country."""
    return audits.arm_split(
        read_outcomes(spark, data_dir, BY_COUNTRY), BY_COUNTRY, weight="weight"
    )


ARM_SPLIT_BY_COUNTRY_SQL = f"""
    {POPULATIONS} SELECT country, {_SPLIT} FROM matched GROUP BY country
    ORDER BY control_count DESC, treatment_count DESC, country
"""


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lookup table's rows per country."""
    return audits.country_counts(read_input(spark, data_dir, "countries"))


COUNTRY_COUNTS_SQL = """
    SELECT country, count(*) AS count FROM countries GROUP BY country ORDER BY country DESC NULLS FIRST
"""


def population_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns and distinct users at each data preparation stage."""
    return audits.population_counts(
        audits.preparation_totals(*read_clean_and_countries(spark, data_dir))
    )


POPULATION_COUNTS_SQL = f"""
    {POPULATIONS}
    SELECT 'ab_data_clean' AS stage, count(*) AS row_count, 5 AS column_count,
           count(DISTINCT user_id) AS distinct_users FROM clean
    UNION ALL SELECT 'countries', count(*), 2, count(DISTINCT user_id) FROM countries
    UNION ALL SELECT 'joined', count(*), 6, count(DISTINCT user_id) FROM joined
    UNION ALL SELECT 'users', count(*), 7, count(DISTINCT user_id) FROM users
"""


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate user ids in the joined table and the extra rows they add."""
    return audits.duplicate_audit(
        audits.preparation_totals(*read_clean_and_countries(spark, data_dir))
    )


DUPLICATE_AUDIT_SQL = f"""
    {POPULATIONS}
    SELECT (SELECT count(*) FROM joined) - (SELECT count(*) FROM users) AS duplicate_rows,
           count(user_id) AS duplicate_ids
    FROM (SELECT user_id FROM joined GROUP BY user_id HAVING count(*) > 1)
"""


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user ids that are duplicated in the clean exposures or in the lookup table."""
    return audits.duplicate_ids(*read_clean_and_countries(spark, data_dir))


DUPLICATE_IDS_SQL = f"""
    {POPULATIONS}
    SELECT 'ab_data_clean' AS source_table, user_id, count(*) AS row_count, count(DISTINCT clean) AS distinct_rows
    FROM clean WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
    UNION ALL
    SELECT 'countries', user_id, count(*), count(DISTINCT countries)
    FROM countries WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
"""


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lookup join's coverage, including unmatched users, fan-out and conflicting countries."""
    return audits.lookup_coverage(*read_clean_and_countries(spark, data_dir))


LOOKUP_COVERAGE_SQL = f"""
    {POPULATIONS}
    SELECT CASE WHEN n IS NULL THEN 'no_lookup' WHEN m IS NULL THEN 'lookup_only' WHEN n = 1 THEN 'single'
                WHEN variety = 1 THEN 'repeated' ELSE 'conflicting' END AS status,
           count(*) AS users, coalesce(sum(m), 0)::BIGINT AS clean_rows, coalesce(sum(n), 0)::BIGINT AS lookup_rows,
           coalesce(sum(m * n), 0)::BIGINT AS inner_join_rows
    FROM (SELECT user_id, count(*) AS m FROM clean GROUP BY user_id)
    FULL JOIN (SELECT user_id, count(*) AS n, count(DISTINCT [country]) AS variety FROM countries GROUP BY user_id)
        USING (user_id)
    WHERE user_id IS NOT NULL GROUP BY status
"""


def cross_arm_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who were exposed to both arms, which contaminates the comparison."""
    return audits.cross_arm_users(read_clean_exposures(spark, data_dir))


CROSS_ARM_USERS_SQL = f"""
    {POPULATIONS}
    SELECT * RENAME (control_users AS control_rows, treatment_users AS treatment_rows)
    FROM (SELECT user_id, {ARM_TOTALS} FROM clean WHERE user_id IS NOT NULL
          GROUP BY user_id HAVING count(DISTINCT "group") = 2)
"""
