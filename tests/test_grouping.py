"""Check that per-user aggregations are exact and keep task and shuffle sizes bounded for any input split size."""

from __future__ import annotations

import pytest

from tests.support import assert_rows, bytes_shuffled, groups_per_task
from twinarm.operators import audits, grouping, reports, sensitivity
from twinarm.operators.populations import weighted_outcomes
from twinarm.scratch import stage_to_parquet

USERS = 100_000
REPEATS = 30_000
ROWS_PER_TASK = 5_000

# Enough for one exposure and one lookup row to be shuffled once.
BYTES_PER_USER = 100

SESSION_STATS = [
    ("control", 0, 60, 60, 60, 0),
    ("treatment", 1, 1800.5, 1800.5, 1800.5, 0),
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def clean(spark):
    """Build one partition with a row per user, then repeated user 0 and null IDs. Odd rows are in the treatment arm."""
    return spark.range(0, USERS + 2 * REPEATS, numPartitions=1).selectExpr(
        f"CASE WHEN id < {USERS} THEN id WHEN id < {USERS + REPEATS} THEN 0 END AS user_id",
        "if(id % 2 = 0, '01:00.0', '30:00.5') AS timestamp",
        "if(id % 2 = 0, 'control', 'treatment') AS group",
        "id % 2 AS converted",
    )


@pytest.fixture(scope="module")
def countries(spark):
    """Build a single-partition lookup mapping every user to the US, with conflicting UK rows for users 0 and 1."""
    return spark.range(0, USERS + 2, numPartitions=1).selectExpr(
        f"id % {USERS} AS user_id", f"if(id < {USERS}, 'US', 'UK') AS country"
    )


@pytest.fixture(scope="module")
def stored(clean, countries, tmp_path_factory):
    """Stage both tables to Parquet. Spark can group a single-partition range without a shuffle, hiding its cost."""
    folder = tmp_path_factory.mktemp("stored")
    return stage_to_parquet(clean, str(folder / "clean")), stage_to_parquet(
        countries, str(folder / "countries")
    )


def test_hot_keys_and_null_ids_are_processed_separately(clean):
    task_assignments = grouping.apply_by_user(
        lambda df: df.selectExpr("spark_partition_id() AS task"),
        clean,
        for_busy=lambda df: df.selectExpr("-1 AS task"),
    )
    rows_by_task = dict(task_assignments.groupBy("task").count().collect())
    assert rows_by_task.pop(-1) == 2 * REPEATS + 1
    assert sum(rows_by_task.values()) == USERS - 1
    assert max(rows_by_task.values()) <= ROWS_PER_TASK


def test_duplicate_ids_bounds_task_size(clean, countries):
    duplicates = audits.duplicate_ids(clean, countries)
    assert groups_per_task(duplicates) <= ROWS_PER_TASK
    assert_rows(
        duplicates,
        [
            ("ab_data_clean", 0, REPEATS + 1, 2),
            ("countries", 0, 2, 2),
            ("countries", 1, 2, 2),
        ],
    )


def test_lookup_coverage_bounds_task_size(clean, countries):
    coverage = audits.lookup_coverage(clean, countries)
    assert groups_per_task(coverage) <= ROWS_PER_TASK
    assert_rows(
        coverage,
        [
            ("single", *[USERS - 2] * 4),
            ("conflicting", 2, REPEATS + 2, 4, 2 * (REPEATS + 2)),
        ],
    )


def test_joined_moments_shuffles_narrow_rows_once(clean, countries):
    moments = reports.joined_moments(clean, countries, ["country"])
    assert bytes_shuffled(moments) <= USERS * BYTES_PER_USER
    assert groups_per_task(moments) <= ROWS_PER_TASK
    arm_sizes = {"US": (USERS + REPEATS) // 2, "UK": REPEATS // 2 + 1}
    expected = [
        (country, "control", row_count, 0, 0)
        for country, row_count in arm_sizes.items()
    ]
    expected += [
        (country, "treatment", row_count, row_count, 100)
        for country, row_count in arm_sizes.items()
    ]
    assert_rows(reports.conversion(moments, ["country"]), expected)


def test_session_stats_by_country_shuffles_narrow_rows_once(clean, countries):
    stats = reports.session_stats(
        reports.joined_moments(clean, countries, ["country"]), ["country"]
    )
    assert bytes_shuffled(stats) <= USERS * BYTES_PER_USER
    assert_rows(
        stats,
        [(country, *row) for row in SESSION_STATS for country in ("UK", "US")],
        ordered=True,
    )


def test_session_stats_by_country_from_parquet_shuffles_narrow_rows_once(stored):
    stats = reports.session_stats(
        reports.joined_moments(*stored, ["country"]), ["country"]
    )
    assert 0 < bytes_shuffled(stats) <= USERS * BYTES_PER_USER
    assert_rows(
        stats,
        [(country, *row) for row in SESSION_STATS for country in ("UK", "US")],
        ordered=True,
    )


def test_clustered_conversion_test_bounds_task_size(clean):
    result = sensitivity.clustered_conversion_test(clean)
    assert groups_per_task(result) <= ROWS_PER_TASK
    rows_per_arm = USERS // 2 + REPEATS
    assert_rows(
        result,
        [(USERS + 1, rows_per_arm, rows_per_arm, 0, rows_per_arm, 100, 0, None, None)],
    )


def test_cross_arm_users_bounds_task_size(clean):
    cross_arm_exposure = clean.filter("user_id = 3").selectExpr(
        "2L", "timestamp", "group", "converted"
    )
    result = audits.cross_arm_users(clean.union(cross_arm_exposure))
    assert groups_per_task(result) <= ROWS_PER_TASK
    assert_rows(
        result, [(0, REPEATS // 2 + 1, REPEATS // 2, 0, REPEATS // 2), (2, 1, 1, 0, 1)]
    )


def test_session_stats_shuffles_narrow_rows_once(clean, countries):
    stats = reports.session_stats(reports.joined_moments(clean, countries))
    assert bytes_shuffled(stats) <= USERS * BYTES_PER_USER
    assert_rows(stats, SESSION_STATS, ordered=True)


def test_session_stats_from_parquet_shuffles_narrow_rows_once(stored):
    stats = reports.session_stats(reports.joined_moments(*stored))
    assert 0 < bytes_shuffled(stats) <= USERS * BYTES_PER_USER
    assert_rows(stats, SESSION_STATS, ordered=True)


def test_weighted_outcomes_bounds_task_size_and_left_join_keeps_unmatched_rows(
    clean, countries
):
    weights = (
        weighted_outcomes(clean, countries, ["country"], "left")
        .groupBy("country")
        .sum("weight")
    )
    assert groups_per_task(weights) <= ROWS_PER_TASK
    assert_rows(
        weights, [("US", USERS + REPEATS), ("UK", REPEATS + 2), (None, REPEATS)]
    )
