"""Tests that plans produce hand-computed results on small input tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_rows, write_inputs
from twinarm.plans.registry import PLANS

OLD = ("control", "old_page")
NEW = ("treatment", "new_page")
NOON = datetime(2025, 3, 1, 12)
DAY = timedelta(days=1)


def make_event(
    event_id, experiment_id, user_id, labels, converted, exposed_at, stay=90
):
    left_at = exposed_at + timedelta(seconds=stay)
    return (
        event_id,
        experiment_id,
        user_id,
        "01:30.0",
        *labels,
        converted,
        exposed_at,
        left_at,
        exposed_at,
    )


MAIN_EXPERIMENT_TABLES = {
    "ab_data": [
        (1, "01:00.0", *OLD, 0),
        (1, "01:00.0", *OLD, 0),
        (2, "02:00.0", *OLD, 1),
        (3, "03:00.0", *NEW, 1),
        (3, "04:00.0", *OLD, 0),
        (4, "05:00.0", *NEW, 0),
        (5, "06:00.0", *NEW, 1),
        (6, "--:--", *OLD, 0),
        (7, "07:00.0", *NEW, 1),
        (8, "08:00.0", "control", "new_page", 1),
    ],
    "countries": [
        *((user_id, "US") for user_id in (1, 2, 2, 3, 4, 5)),
        (3, "UK"),
        (6, "UK"),
        (8, "CA"),
        (None, None),
    ],
    "csv_files": [("data/t.csv", "user_id,a,b"), ("more/T.csv", "b,User ID,c")],
    "csv_lines": [
        (50, "data/t.csv", "x"),
        (10, "data/t.csv", "1,2,3"),
        (20, "data/t.csv", " "),
        (30, "more/T.csv", '1,2,"3,4"'),
        (40, "more/T.csv", "1,2,3,4"),
    ],
}

# Eight users are in both experiments. In the first, user 1 returns in the other arm and user 9 sees the wrong page.
FOLLOW_UP_TABLES = {
    "experiments": [(1, "A", NOON, NOON + 2 * DAY, None), (2, "B", NOON, None, 0.25)],
    "countries": [(user_id, "US") for user_id in range(10)],
    "ab_feed": 2
    * [
        *(
            make_event(
                n,
                1,
                n,
                OLD if n < 5 else NEW,
                int(n in (1, 5, 6, 7)),
                NOON + (1 - n % 2) * DAY,
            )
            for n in range(1, 9)
        ),
        make_event(9, 1, 9, ("control", "new_page"), 1, NOON),
        make_event(10, 1, 1, NEW, 1, NOON + 5 * DAY),
        *(
            make_event(
                20 + n,
                2,
                n,
                OLD if n in (1, 2, 5, 8) else NEW,
                0,
                NOON + DAY / 960,
                stay=600,
            )
            for n in range(1, 9)
        ),
    ],
    "purchases": [
        (1, 2, NOON + DAY, 300),
        (1, 2, NOON + DAY, 300),
        (2, 5, NOON + 7 * DAY, 500),
        (3, 6, NOON + 2 * DAY, None),
        (4, 7, NOON + 2 * DAY, 800),
        (5, 8, NOON - DAY, 900),
    ],
}


def two_sided_p_value(z):
    return math.erfc(abs(z) / math.sqrt(2))


def expected_z_test(n_control, n_treatment, control_conversions, treatment_conversions):
    """Return the four counts, the lift in percentage points, and z and p from a pooled two-proportion z-test."""
    lift = treatment_conversions / n_treatment - control_conversions / n_control
    pooled_rate = (control_conversions + treatment_conversions) / (
        n_control + n_treatment
    )
    z = (
        lift
        / math.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_control + 1 / n_treatment))
        if pooled_rate
        else None
    )
    return (
        n_control,
        n_treatment,
        control_conversions,
        treatment_conversions,
        100 * lift,
        z,
        z and two_sided_p_value(z),
    )


MAIN_EXPERIMENT_RESULTS = {
    "lookup_coverage": [
        ("no_lookup", 1, 1, 0, 0),
        ("lookup_only", 1, 0, 1, 0),
        ("single", 4, 5, 4, 5),
        ("repeated", 1, 1, 2, 2),
        ("conflicting", 1, 2, 2, 4),
    ],
    "cross_arm_users": [(3, 1, 1, 0, 1)],
    "duplicate_ids": [
        ("ab_data_clean", 1, 2, 1),
        ("ab_data_clean", 3, 2, 2),
        ("countries", 2, 2, 1),
        ("countries", 3, 2, 2),
    ],
    "country_counts": [(None, 1), ("US", 6), ("UK", 2), ("CA", 1)],
    "arm_split_by_country": [
        ("US", 5, 3, 62.5, 37.5),
        ("UK", 2, 1, Decimal("66.67"), Decimal("33.33")),
    ],
    "arm_outcomes": [(3, 1), (4, 0), (5, 1), (7, 1)],
    "time_on_page": [
        ("control", 0, 150),
        ("control", 1, 120),
        ("treatment", 0, 300),
        ("treatment", 1, 240),
    ],
    "time_on_page_by_country": [
        ("UK", "control", 0, 240),
        ("US", "control", 0, 120),
        ("US", "control", 1, 120),
        ("US", "treatment", 0, 300),
        ("UK", "treatment", 1, 180),
        ("US", "treatment", 1, 270),
    ],
    "country_summary": [
        ("UK", "control", 1, 0, 0, 0, None),
        ("UK", "treatment", 1, 1, 1, 100, 180),
        ("US", "control", 2, 1, 0.5, 50, 90),
        ("US", "treatment", 2, 1, 0.5, 50, 330),
        (None, "treatment", 1, 1, 1, 100, 420),
    ],
    "crosstab_country_group": [("UK", 1, 1), ("US", 2, 2)],
    "crosstab_country_converted": [
        ("UK", 0, 1),
        ("UK", 1, 1),
        ("US", 0, 2),
        ("US", 1, 2),
    ],
    "bar_series": [
        ("rate_by_group", "control", None, 100 / 3),
        ("rate_by_group", "treatment", None, 75),
        ("rate_by_country_group", "UK", "control", 0),
        ("rate_by_country_group", "UK", "treatment", 100),
        ("rate_by_country_group", "US", "control", 50),
        ("rate_by_country_group", "US", "treatment", 50),
        ("seconds_by_group_converted", "control", "0", 60),
        ("seconds_by_group_converted", "control", "1", 120),
        ("seconds_by_group_converted", "treatment", "0", 300),
        ("seconds_by_group_converted", "treatment", "1", 320),
    ],
    "country_adjusted_lift": [(2, 6, 100 / 3, 100 / 3, 3)],
    "dedup_sensitivity": [
        ("clean", *expected_z_test(5, 4, 1, 3), False),
        ("inner", *expected_z_test(7, 4, 2, 3), False),
        ("joined", *expected_z_test(7, 5, 2, 4), False),
        ("users", *expected_z_test(3, 4, 1, 3), False),
    ],
    "cleaning_sensitivity": [
        ("as_assigned", *expected_z_test(4, 4, 2, 3)),
        ("as_served", *expected_z_test(3, 5, 1, 4)),
        ("matched", *expected_z_test(3, 4, 1, 3)),
        ("single_arm", *expected_z_test(3, 3, 1, 2)),
    ],
    "conversion_by_duration_decile": [
        (1, "control", 1, 0, 0, 60, 60),
        (2, "control", 1, 1, 100, 120, 120),
        (4, "treatment", 1, 1, 100, 180, 180),
        (6, "treatment", 1, 0, 0, 300, 300),
        (7, "treatment", 1, 1, 100, 360, 360),
        (9, "treatment", 1, 1, 100, 420, 420),
    ],
    "append_header_drift": [
        ("data/t.csv", "t", "data/t.csv", [], [], False, 2, 1, 0),
        ("more/T.csv", "t", "data/t.csv", ["a"], ["c"], True, 2, 0, 1),
    ],
    "csv_quarantine": [
        (50, "data/t.csv", 4, "bad_user_id", "x"),
        (40, "more/T.csv", 3, "surplus_fields", "1,2,3,4"),
    ],
}

FOLLOW_UP_RESULTS = {
    "experiment_scorecard": [
        (1, "A", *expected_z_test(4, 4, 1, 3), -13.549, 78.908, "keep_old_page"),
        (2, "B", *expected_z_test(4, 4, 0, 0), -48.989, 48.989, "keep_old_page"),
    ],
    "daily_cumulative_readout": [
        (1, date(2025, 3, 1), 4, *expected_z_test(2, 2, 1, 2)),
        (1, date(2025, 3, 2), 4, *expected_z_test(4, 4, 1, 3)),
        (2, date(2025, 3, 1), 8, *expected_z_test(4, 4, 0, 0)),
    ],
    "sample_ratio_check": [
        (1, 5, 4, 0.5, 4 / 9, 1 / 9, two_sided_p_value(1 / 3), False),
        (2, 4, 4, 0.25, 0.5, 8 / 3, two_sided_p_value(math.sqrt(8 / 3)), False),
    ],
    "duration_meaning_check": [
        (1, 10, 10, 10, 0, "duration"),
        (2, 8, 8, 0, 8, "clock"),
    ],
    "logit_per_experiment": [
        (
            1,
            8,
            1,
            math.log(9),
            math.sqrt(8 / 3),
            two_sided_p_value(math.log(9) / math.sqrt(8 / 3)),
        )
    ],
    "experiment_interference": [
        (1, 2, 2, 2, 2, 2, 1, 100, 50, two_sided_p_value(2)),
        (2, 1, 2, 2, 2, 2, 1, 0, 0, None),
    ],
    "revenue_attribution": [
        (
            1,
            3,
            4,
            1,
            2,
            300,
            800,
            100,
            math.sqrt(50_000),
            two_sided_p_value(100 / math.sqrt(50_000)),
        ),
        (2, 4, 4, 2, 2, 800, 800, 0, math.sqrt(55_000), 1),
    ],
}


@pytest.mark.parametrize("name", MAIN_EXPERIMENT_RESULTS)
def test_main_experiment_plan_matches_expected(spark, tmp_path, name):
    assert_rows(
        PLANS[name](spark, write_inputs(tmp_path, MAIN_EXPERIMENT_TABLES)),
        MAIN_EXPERIMENT_RESULTS[name],
    )


@pytest.mark.parametrize("name", FOLLOW_UP_RESULTS)
def test_follow_up_experiment_plan_matches_expected(spark, tmp_path, name):
    assert_rows(
        PLANS[name](spark, write_inputs(tmp_path, FOLLOW_UP_TABLES)),
        FOLLOW_UP_RESULTS[name],
        tolerance=1e-3,
    )
