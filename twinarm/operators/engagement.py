"""Compare session duration between arms and analyse its association with conversion.

Users without a parseable duration are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import integer_divide, z_score, total
from twinarm.functions.assignment import ARMS, CONTROL, TREATMENT, in_arm
from twinarm.functions.distributions import normal_p_value, student_p_value
from twinarm.functions.proportions import arm_totals, has_both_arms, size
from twinarm.functions.rows import explode_labelled_rows
from twinarm.operators.quantiles import with_cumulative_counts, session_histogram


def _moments(seconds: Column) -> Column:
    # Equal values must give a variance of exactly zero, which floating-point arithmetic does not guarantee.
    variance = F.when(F.min(seconds) == F.max(seconds), 0.0).otherwise(
        F.var_samp(seconds)
    )
    num_users = F.count(seconds)
    return F.struct(
        num_users.alias("users"),
        F.avg(seconds).alias("mean"),
        F.when(num_users > 1, variance / num_users).alias("variance_of_mean"),
    )


def session_mean_test(users: DataFrame) -> DataFrame:
    """Run Welch's t-test on mean session duration for `all` users, `converters` and `non_converters`."""
    converted = F.col("converted")
    segments = {
        "all": F.lit(True),
        "converters": converted == 1,
        "non_converters": converted == 0,
    }
    moments = users.agg(
        *(
            _moments(F.when(in_segment & in_arm(arm), F.col("session_seconds"))).alias(
                f"{segment}_{arm}"
            )
            for segment, in_segment in segments.items()
            for arm in ARMS
        )
    )
    rows = {
        segment: {arm: F.col(f"{segment}_{arm}") for arm in ARMS}
        for segment in segments
    }

    variance = F.col("control.variance_of_mean") + F.col("treatment.variance_of_mean")
    dof_denominator = sum(
        F.try_divide(F.pow(f"{arm}.variance_of_mean", 2), F.col(f"{arm}.users") - 1)
        for arm in ARMS
    )
    test_stats = moments.select(explode_labelled_rows("segment", rows)).select(
        "segment",
        *(
            F.col(f"{arm}.{stat}").alias(f"{arm}_{stat}")
            for stat in ("users", "mean")
            for arm in ARMS
        ),
        z_score(F.col("treatment.mean") - F.col("control.mean"), variance).alias("t"),
        F.try_divide(variance * variance, dof_denominator).alias("degrees_of_freedom"),
    )
    return test_stats.withColumn(
        "p_value", student_p_value(F.col("t"), F.col("degrees_of_freedom"))
    )


def _pooled_ranking(users: DataFrame) -> DataFrame:
    """Return one row per distinct duration, ranked across both arms, with each arm's totals at that duration."""
    return with_cumulative_counts(
        session_histogram(users, [], *arm_totals()).filter(F.isnotnull("seconds")), []
    )


def session_rank_test(users: DataFrame) -> DataFrame:
    """Run the Mann-Whitney U test on session duration, with tie correction but no continuity correction."""
    num_tied = F.col("timed").cast("double")
    num_users = F.col("timed_overall").cast("double")
    mid_rank = F.col("shorter") + (num_tied + 1) / 2
    sums = _pooled_ranking(users).agg(
        *(total(f"{arm}_users").alias(f"{arm}_users") for arm in ARMS),
        F.sum(size(TREATMENT) * mid_rank).alias("rank_sum"),
        F.sum(num_tied * (num_users - num_tied) * (num_users + num_tied)).alias(
            "untied_cubes"
        ),
    )

    control_size = size(CONTROL)
    treatment_size = size(TREATMENT)
    num_pairs = control_size * treatment_size
    pooled_size = control_size + treatment_size
    u = F.when(
        has_both_arms(), F.col("rank_sum") - treatment_size * (treatment_size + 1) / 2
    )
    variance = F.try_divide(
        num_pairs * F.col("untied_cubes"), 12 * pooled_size * (pooled_size - 1)
    )
    test_stats = sums.select(
        "control_users",
        "treatment_users",
        u.alias("u"),
        F.try_divide(u, num_pairs).alias("prob_treatment_longer"),
        z_score(u - num_pairs / 2, variance).alias("z"),
    )
    return test_stats.withColumn("p_value", normal_p_value(F.col("z")))


def conversion_by_duration_decile(users: DataFrame) -> DataFrame:
    """Compute conversion rate by arm and session duration decile. Equal durations always share a decile."""
    decile = (integer_divide(F.col("shorter") * 10, F.col("timed_overall")) + 1).cast(
        "int"
    )
    arms = {
        arm: {
            "users": F.col(f"{arm}_users"),
            "conversions": F.col(f"{arm}_conversions"),
        }
        for arm in ARMS
    }
    return (
        _pooled_ranking(users)
        .select(decile.alias("decile"), "seconds", explode_labelled_rows("group", arms))
        .filter(F.col("users") > 0)
        .groupBy("decile", "group")
        .agg(
            F.sum("users").alias("users"),
            F.sum("conversions").alias("conversions"),
            (F.sum("conversions") * 100.0 / F.sum("users")).alias(
                "conversion_rate_pct"
            ),
            F.min("seconds").cast("double").alias("min_seconds"),
            F.max("seconds").cast("double").alias("max_seconds"),
        )
    )
