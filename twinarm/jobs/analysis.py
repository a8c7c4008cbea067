"""Jobs for user-level analysis, conversion scoring and revenue attribution for follow-up tests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from twinarm.operators import (
    audits,
    charts,
    independence,
    models,
    revenue,
    significance,
    summaries,
)
from twinarm.operators.populations import USER_COUNTS, deduplicate_users
from twinarm.scratch import checkpoint_dataframe, stage_to_parquet, temporary_path
from twinarm.sources.catalog import save_table, save_tables

# Tables derived from the `users` table. The slowest are listed first so that they start first.
USER_RESULTS = {
    "regression_summary": models.regression_summary,
    "session_boxplot": charts.session_boxplot,
    "country_tests": independence.country_tests,
    "group_summary": summaries.group_summary,
    "session_summary": summaries.session_summary,
    "country_summary": summaries.country_summary,
    "country_lift": summaries.country_lift,
    "ab_test_result": significance.ab_test_result,
    "bar_series": charts.bar_series,
    "countries_left_out": models.countries_left_out,
}


def run_user_level_analysis(
    clean_df: DataFrame,
    countries: DataFrame,
    schema: str,
    *,
    users: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the `users` table and its audit and result tables, and return a one-row summary.

    Users are deduplicated once and saved, so all results describe the same population. If the output of
    `deduplicate_users` is already available for these inputs, pass it as `users`.
    """
    if users is None:
        users = deduplicate_users(clean_df, countries)
    totals = checkpoint_dataframe(audits.preparation_totals(clean_df, countries))
    users = save_table(users.drop(*USER_COUNTS), schema, "users")
    builders = {
        **{name: partial(build, users) for name, build in USER_RESULTS.items()},
        "population_counts": partial(audits.population_counts, totals),
        "duplicate_audit": partial(audits.duplicate_audit, totals),
    }
    save_tables(clean_df.sparkSession, schema, builders)

    counts = (
        totals.select(name).scalar().alias(name)
        for name in ("clean_rows", "joined_rows", "duplicate_ids")
    )
    test_result = significance.with_interval(
        significance.with_z_test(significance.count_arms(users))
    )
    return test_result.drop("lift_pct_points").select(*counts, "*")


def train_and_score(users: DataFrame, schema: str) -> DataFrame:
    """Train and save `conversion_model`, score all users with the saved model, and save `conversion_scores`."""
    with temporary_path(users.sparkSession, "users") as path:
        users = stage_to_parquet(
            users.select("user_id", "group", "country", "converted"), path
        )
        model = save_table(
            models.train_conversion_model(users), schema, "conversion_model"
        )
        return save_table(models.score_users(users, model), schema, "conversion_scores")


def attribute_revenue(feed: DataFrame, purchases: DataFrame, schema: str) -> DataFrame:
    """Save `attributed_purchases` for all follow-up tests, then save and return `revenue_tests`."""
    with temporary_path(feed.sparkSession, "participants") as path:
        participants = stage_to_parquet(revenue.single_arm_participants(feed), path)
        attributed = save_table(
            revenue.attribute_purchases(participants, purchases),
            schema,
            "attributed_purchases",
        )
        return save_table(
            revenue.revenue_test(participants, attributed), schema, "revenue_tests"
        )
