"""Check hypothesis tests and confidence intervals against worked examples and mathematical identities."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_EXPERIMENT_COUNTS,
    assert_rows,
    users_from_counts,
    users_from_session_lengths,
)
from twinarm.functions.distributions import (
    chi_square_p_value,
    normal_p_value,
    student_p_value,
)
from twinarm.operators import charts, engagement, summaries
from twinarm.operators.independence import country_tests, independence_test
from twinarm.operators.power import retest_sample_size
from twinarm.operators.quantiles import (
    quantile,
    with_cumulative_counts,
    session_histogram,
)
from twinarm.operators.significance import (
    ab_test_result,
    with_decision,
    with_holm,
    with_interval,
    with_z_test,
)

TOTALS_SCHEMA = "control_users bigint, control_conversions bigint, treatment_users bigint, treatment_conversions bigint"


def test_ab_test_result_for_large_experiment(spark):
    values = ab_test_result(users_from_counts(spark, LARGE_EXPERIMENT_COUNTS)).select(
        "value"
    )
    expected = [
        12.038630,
        11.880725,
        -0.157906,
        -1.311608,
        0.189653,
        -0.393874,
        0.078060,
    ]
    assert_rows(values, zip(expected), ordered=True, tolerance=5e-7)


def test_country_tests_for_large_experiment(spark):
    expected = [
        ("country_vs_group_balance", 1.766534, 0.413430, 2),
        ("country_vs_conversion_rate", 3.191871, 0.202719, 2),
    ]
    assert_rows(
        country_tests(users_from_counts(spark, LARGE_EXPERIMENT_COUNTS)),
        expected,
        tolerance=5e-7,
    )


def test_interval_matches_newcombes_examples(frame):
    result = with_interval(frame([(80, 48, 70, 56), (20, 0, 10, 0)], TOTALS_SCHEMA))
    bounds = result.select("ci_low_pct_points", "ci_high_pct_points")
    assert_rows(bounds, [(5.2431, 33.3873), (-16.1125, 27.7533)], tolerance=5e-5)


def test_undefined_statistics_are_null_and_never_recommend_rollout(frame):
    result = with_decision(
        with_interval(
            with_z_test(frame([(0, 0, 10, 5), (10, 10, 5, 5)], TOTALS_SCHEMA))
        )
    )
    empty_arm, no_variance = result.collect()
    assert empty_arm[4:] == (None, None, None, None, None, "keep_old_page")
    assert (no_variance.z, no_variance.p_value, no_variance.decision) == (
        None,
        None,
        "keep_old_page",
    )
    assert no_variance.ci_low_pct_points < 0 < no_variance.ci_high_pct_points


def test_result_is_symmetric_under_arm_swap_with_trillions_of_users(frame):
    control = (4 * 10**12, 480 * 10**9)
    treatment = (3 * 10**12, 360_002 * 10**6)
    original, swapped = with_decision(
        with_interval(
            with_z_test(
                frame([control + treatment, treatment + control], TOTALS_SCHEMA)
            )
        )
    ).collect()
    assert (original.z, original.p_value) == pytest.approx(
        (-swapped.z, swapped.p_value)
    )
    assert original.ci_low_pct_points == pytest.approx(-swapped.ci_high_pct_points)
    assert (original.decision, swapped.decision) == ("roll_out", "keep_old_page")


def test_holm_adjustment_steps_down_and_adjusts_ties_equally(frame):
    expected = [
        (0.001, 0.006),
        (0.01, 0.05),
        (0.01, 0.05),
        (0.012, 0.05),
        (0.6, 1.0),
        (0.7, 1.0),
        (None, None),
    ]
    assert_rows(
        with_holm(frame([row[:1] for row in expected], "p_value double")), expected
    )


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        ([[10, 20], [20, 10]], (5.4, 0.020137, 1)),
        ([[10, 0], [0, 10]], (16.2, 0.000057, 1)),
        ([[5, 5], [5, 6]], (0, 1, 1)),
        ([[10, 0], [5, 5], [0, 10]], (20, 0.0000454, 2)),
        ([[3, 4]], (0, 1, 0)),
        ([], (None, None, None)),
    ],
)
def test_chi_square_independence(frame, table, expected):
    users = [
        (row, column)
        for (row, column), count in np.ndenumerate(table)
        for _ in range(count)
    ] + [(None, 0)]
    assert_rows(
        independence_test(frame(users, "a bigint, b bigint"), "a", "b"),
        [expected],
        tolerance=5e-7,
    )


def test_tail_probabilities_match_closed_forms(frame):
    points = [0.0, 0.01, 0.9, 2.0, 7.0, 30.0]
    x = F.col("x")
    p_values = frame(zip(points), "x double").select(
        normal_p_value(-x),
        chi_square_p_value(x, F.lit(2)),
        student_p_value(x, F.lit(1.0)),
        student_p_value(-x, F.lit(2.0)),
        student_p_value(x, F.lit(1e12)),
    )
    for point, row in zip(points, p_values.collect()):
        normal = math.erfc(point / math.sqrt(2))
        cauchy = 1 - 2 * math.atan(point) / math.pi
        t_two_dof = 1 - point / math.sqrt(2 + point**2)
        # Use Fisher's expansion: even at 1e12 degrees of freedom, the far tail differs from the normal in the 7th digit.
        t_large_dof = (
            normal
            + math.exp(-(point**2) / 2)
            / math.sqrt(2 * math.pi)
            * (point**3 + point)
            / 2e12
        )
        assert tuple(row) == pytest.approx(
            (normal, math.exp(-point / 2), cauchy, t_two_dof, t_large_dof),
            rel=1e-9,
            abs=0,
        )


def test_boxplot_interpolates_quartiles_and_uses_inclusive_fences(spark):
    users = users_from_session_lengths(
        spark,
        control=[*range(1, 10), 100],
        treatment=[-0.2, 0.1, 0.2, 0.3, 0.600001, None],
    )
    assert_rows(
        charts.session_boxplot(users),
        [
            ("control", 3.25, 5.5, 7.75, 1, 9, 1),
            ("treatment", 0.1, 0.2, 0.3, -0.2, 0.3, 1),
        ],
    )
    outliers = charts.session_outliers(users).select(
        "group", "session_seconds", "side", "fence"
    )
    assert_rows(
        outliers, [("control", 100, "high", 14.5), ("treatment", 0.600001, "high", 0.6)]
    )


def test_medians_and_ranks_match_brute_force(spark):
    rng = random.Random(1)
    control, treatment = (
        [round(rng.lognormvariate(3, 2), rng.choice([0, 6])) for _ in range(size)]
        for size in (400, 301)
    )
    users = users_from_session_lengths(spark, control=control, treatment=treatment)
    medians = summaries.session_summary(users).select("group", "median_session_seconds")
    assert_rows(
        medians, [("control", np.median(control)), ("treatment", np.median(treatment))]
    )
    assert engagement.session_rank_test(users).first().u == sum(
        (b > a) + (b == a) / 2 for a in control for b in treatment
    )


def test_quantiles_are_exact_decimals(spark):
    users = users_from_session_lengths(
        spark, control=[0.000001, 0.000002, 5, 999999999.5]
    )
    probabilities = ["0", "0.25", "0.5", "0.999", "1"]
    expected = ["0.000001", "0.00000175", "2.500001", "996999999.5165", "999999999.5"]
    assert_rows(
        with_cumulative_counts(session_histogram(users, []), []).agg(
            *map(quantile, probabilities)
        ),
        [map(Decimal, expected)],
    )


def test_session_tests_are_undefined_for_zero_variance(spark):
    users = users_from_session_lengths(
        spark, control=[0.1] * 50, treatment=[0.1] * 70
    ).repartition(7)
    assert_rows(engagement.session_rank_test(users), [(50, 70, 1750, 0.5, None, None)])
    overall = engagement.session_mean_test(users).filter("segment = 'all'")
    assert_rows(overall, [("all", 50, 70, 0.1, 0.1, None, None, None)])


def test_welch_with_one_constant_arm_uses_other_arms_degrees_of_freedom(spark):
    result = engagement.session_mean_test(
        users_from_session_lengths(spark, control=[5, 5, 5], treatment=[6, 8])
    ).first()
    assert result[-3:] == pytest.approx((2, 1, 1 - 2 * math.atan(2) / math.pi))


def test_sample_size_for_relative_lift_on_ten_percent_baseline(spark):
    sizes = retest_sample_size(
        users_from_counts(spark, {"US": (100, 10, 80, 30)}), [10, 900]
    )
    assert_rows(
        sizes.filter("country IS NULL"),
        [(None, 10, 0.1, 14749, 80), (None, 900, 0.1, None, 80)],
    )
