"""Tests for the physical plan properties that determine whether queries scale to large inputs."""

from __future__ import annotations

import re

import pytest

from tests.support import executed_plan, settings
from twinarm.plans.registry import PLANS

# Expected (exposures, lookup) scan counts for plans that run as a single lazy query.
EXPECTED_SCANS = {
    "ab_test_result": (1, 0),
    "approx_distinct_users": (1, 1),
    "bar_series": (1, 1),
    "cleaning_sensitivity": (1, 0),
    "conversion_by_country": (1, 1),
    "country_adjusted_lift": (1, 1),
    "dedup_sensitivity": (1, 1),
    "population_counts": (1, 1),
    "session_mean_test": (1, 0),
    "session_stats": (1, 1),
    "session_stats_by_country": (1, 1),
    "stratified_user_sample": (1, 1),
    "time_on_page": (1, 1),
    "time_on_page_by_country": (1, 1),
}


@pytest.fixture
def plan(spark, rough_dir):
    """Yield a function returning an executed plan by name. Auto-broadcast is disabled to mimic large inputs."""
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, large_input_conf):
        yield lambda name: executed_plan(PLANS[name](spark, rough_dir))


@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_plan_avoids_repeated_scans_python_udfs_and_cartesian_joins(plan, name):
    physical_plan = plan(name)
    assert (
        physical_plan.count("ab_data.parquet"),
        physical_plan.count("countries.parquet"),
    ) == EXPECTED_SCANS[name]
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", physical_plan)


def test_deduplication_partially_aggregates_each_side_before_a_single_shuffle(plan):
    physical_plan = plan("dedupe_users")
    assert physical_plan.count("Exchange") == 2
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(user_id.*\n.*partial_min", physical_plan
            )
        )
        == 2
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    physical_plan = plan("conversion_by_arm")
    assert re.search(r"PushedFilters: .*EqualTo\(group,control\)", physical_plan)
    assert set(re.findall(r"ReadSchema: struct<(.*)>", physical_plan)) == {
        "user_id:bigint,group:string,landing_page:string,converted:bigint",
        "user_id:bigint",
    }
