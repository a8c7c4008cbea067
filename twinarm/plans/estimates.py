"""Sketch, bootstrap and sampling plans, whose results are approximate or depend on a random seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinarm.operators import bootstrap, sampling, sketches
from twinarm.plans.common import BY_COUNTRY, read_outcomes, read_users
from twinarm.sources.inputs import read_input


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users in the joined exposures per country and arm, with subtotals and a grand total."""
    return sketches.approx_distinct_users(
        read_outcomes(spark, data_dir, BY_COUNTRY, "left")
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session length percentiles per country and arm."""
    return sketches.approx_session_quantiles(read_users(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with at least 0.1% of the raw exposures that have an id, such as placeholder ids and crawlers."""
    return sketches.find_heavy_hitters(read_input(spark, data_dir, "ab_data"))


APPROX_HEAVY_USERS_SQL = """
    SELECT user_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM ab_data WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY 1000 * approx_rows >= total_rows
"""


def bootstrap_intervals(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Bootstrap confidence intervals for the arms' differences in conversion rate, mean and median session length."""
    return bootstrap.bootstrap_intervals(read_users(spark, data_dir), seed=seed)


def stratified_user_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a weighted sample of users that covers every country and arm and is small enough for a notebook."""
    return sampling.stratified_user_sample(read_users(spark, data_dir), seed=seed)
