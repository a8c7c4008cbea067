"""Plans that clean, join and deduplicate raw exposures to build the analysis populations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinarm.functions.assignment import TREATMENT
from twinarm.jobs import cleaning
from twinarm.operators import populations
from twinarm.operators.cleaning import with_durations
from twinarm.plans.common import read_clean_and_countries, read_users
from twinarm.plans.common_sql import PAGE_MATCHES_ARM, POPULATIONS, SECONDS
from twinarm.sources.catalog import scratch_schema
from twinarm.sources.inputs import read_input


def audit_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the exposures whose page matches their arm, auditing the data before and after cleaning."""
    exposures, countries = (
        read_input(spark, data_dir, name) for name in ("ab_data", "countries")
    )
    return cleaning.audit_and_clean(
        exposures, countries, scratch_schema(spark, "clean")
    )


AUDIT_AND_CLEAN_SQL = f"{POPULATIONS} SELECT * FROM clean"


def rejected_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the exposures dropped during cleaning, each with its rejection reason."""
    return cleaning.quarantine_exposures(
        read_input(spark, data_dir, "ab_data"), scratch_schema(spark, "quarantine")
    )


REJECTED_EXPOSURES_SQL = f"""
    SELECT *, CASE WHEN "group" IS NULL OR landing_page IS NULL THEN 'missing_label'
                   WHEN "group" NOT IN ('control', 'treatment') THEN 'unknown_group'
                   WHEN landing_page NOT IN ('old_page', 'new_page') THEN 'unknown_page'
                   ELSE 'page_mismatch' END AS reason
    FROM ab_data WHERE {PAGE_MATCHES_ARM} IS NOT TRUE
"""


def parse_durations(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse raw exposure durations into seconds. Malformed values are flagged, or raise an error if `strict` is set."""
    return with_durations(
        read_input(spark, data_dir, "ab_data").select("user_id", "timestamp"),
        strict=strict,
    )


PARSE_DURATIONS_SQL = f"""
    SELECT user_id, "timestamp", {SECONDS} AS duration_seconds,
           duration_seconds::VARCHAR::DOUBLE AS session_seconds,
           CASE WHEN "timestamp" IS NULL THEN 'missing' WHEN duration_seconds IS NULL THEN 'malformed'
                ELSE 'ok' END AS status
    FROM ab_data
"""


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join clean exposures to the country lookup on `user_id`, keeping every matching pair."""
    return populations.with_countries(
        *read_clean_and_countries(spark, data_dir), "inner"
    )


JOIN_INNER_SQL = f"{POPULATIONS} SELECT * FROM matched"


def dedupe_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per user, with their country and session duration."""
    return read_users(spark, data_dir)


DEDUPE_USERS_SQL = f"{POPULATIONS} SELECT * EXCLUDE (exact_seconds) FROM users"


def arm_outcomes(spark: SparkSession, data_dir: str, arm: str = TREATMENT) -> DataFrame:
    """Return the conversion outcome of each user in the given arm."""
    return populations.arm_outcomes(read_users(spark, data_dir), arm)


ARM_OUTCOMES_SQL = f"""{POPULATIONS} SELECT user_id, converted FROM users WHERE "group" = 'treatment'"""
