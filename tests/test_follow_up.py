"""Check error rates of the sequential, history-adjusted and clustered tests on simulations with known effects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from twinarm.operators.follow_up import history_adjusted_lift, sequential_readout
from twinarm.operators.sensitivity import clustered_conversion_test


def uniform_random_sql(salt):
    """Return a SQL expression for a deterministic, uniformly distributed value per row."""
    return f"(xxhash64('{salt}', id) / pow(2, 64) + 0.5)"


def simulate_feed(spark, num_experiments, users_per_experiment, rate_expr):
    """Simulate 40 days of exposures, with the conversion probability given by the SQL expression `rate_expr`."""
    return (
        spark.range(num_experiments * users_per_experiment)
        .selectExpr("id", f"{uniform_random_sql('arm')} < 0.5 AS treated")
        .selectExpr(
            "id AS event_id",
            "id AS user_id",
            f"id div {users_per_experiment} AS experiment_id",
            "if(treated, 'treatment', 'control') AS group",
            "if(treated, 'new_page', 'old_page') AS landing_page",
            f"bigint({uniform_random_sql('outcome')} < {rate_expr}) AS converted",
            "TIMESTAMP_NTZ '2025-03-01 12:00:00' + make_dt_interval(int(id % 40)) AS exposed_at",
        )
    )


def test_daily_peeking_inflates_false_positives_for_fixed_horizon_but_not_sequential_test(
    spark,
):
    feed = simulate_feed(
        spark, 200, 4_000, "if(treated AND id >= 150 * 4000, 0.3, 0.2)"
    )
    rejections = (
        sequential_readout(feed, typical_lift=0.05)
        .groupBy("experiment_id")
        .agg(
            F.bool_or(F.col("p_value") < 0.05).alias("ordinary"),
            F.bool_or("can_stop").alias("sequential"),
        )
        .toPandas()
    )
    no_effect = rejections[rejections.experiment_id < 150]
    with_effect = rejections[rejections.experiment_id >= 150]
    assert no_effect.ordinary.mean() > 0.2
    assert no_effect.sequential.mean() <= 0.05
    assert with_effect.sequential.all()


def test_history_adjustment_reduces_variance_without_bias(spark):
    feed = simulate_feed(
        spark, 200, 1_000, "if(id % 2 = 0, 0.8, 0.1) + if(treated, 0.05, 0)"
    )
    history = spark.range(200_000).selectExpr(
        "id AS user_id", "1 - id % 2 AS converted"
    )
    results = history_adjusted_lift(feed, history).toPandas()
    assert results.adjusted_lift_pct_points.mean() == pytest.approx(5, abs=0.5)
    assert results.adjusted_lift_pct_points.std() == pytest.approx(
        results.std_err_pct_points.mean(), rel=0.15
    )
    assert results.variance_reduction.mean() == pytest.approx(0.49, abs=0.02)


def test_duplicating_exposures_does_not_change_clustered_z_score(spark):
    exposures = simulate_feed(spark, 1, 2_000, "if(treated, 0.25, 0.2)")
    base, duplicated = (
        clustered_conversion_test(df).first()
        for df in (exposures, exposures.union(exposures))
    )
    p_control = base.control_conversions / base.control_rows
    p_treatment = base.treatment_conversions / base.treatment_rows
    unpooled_var = (
        p_control * (1 - p_control) / base.control_rows
        + p_treatment * (1 - p_treatment) / base.treatment_rows
    )
    assert base.std_err_pct_points == pytest.approx(100 * unpooled_var**0.5)
    assert (duplicated.control_rows, duplicated.z) == (
        2 * base.control_rows,
        pytest.approx(base.z),
    )
