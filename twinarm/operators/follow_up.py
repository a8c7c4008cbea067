"""Multi-experiment analysis over a feed of timestamped exposure events with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import z_score
from twinarm.functions.assignment import ARMS, TREATMENT, in_arm
from twinarm.functions.distributions import chi_square_p_value, normal_p_value
from twinarm.functions.durations import epoch_seconds, exact_seconds, seconds_between
from twinarm.functions.proportions import ARM_TOTALS, pooled_size, pooled_variance, size
from twinarm.operators.cleaning import clean_exposures
from twinarm.operators.joins import join_dimension
from twinarm.operators.populations import get_primary_countries
from twinarm.operators.significance import (
    SIGNIFICANCE_LEVEL,
    count_arms,
    with_decision,
    with_interval,
    with_z_test,
)

PARTICIPANT_KEY = ("experiment_id", "user_id")
VISIT_ORDER = ("exposed_at", "event_id")

DEFAULT_TREATMENT_SHARE = 0.5
SAMPLE_RATIO_LEVEL = 0.001
TYPICAL_LIFT = 0.01


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Drop events with a null experiment ID, user ID or exposure time."""
    return events.dropna(subset=[*PARTICIPANT_KEY, "exposed_at"])


def first_visits(
    events: DataFrame, carry: Sequence[str] = ("group", "converted")
) -> DataFrame:
    """Return the earliest attributable event per experiment and user, including its `carry` columns.

    Duplicate events do not affect the minimum, so the input does not need to be deduplicated.
    """
    return (
        filter_attributable_events(events)
        .groupBy(*PARTICIPANT_KEY)
        .agg(F.min(F.struct(*VISIT_ORDER, *carry)).alias("first"))
        .select(*PARTICIPANT_KEY, "first.*")
    )


def participants(events: DataFrame) -> DataFrame:
    """Return each user's first clean exposure per experiment. Conversions on later visits are ignored."""
    return first_visits(clean_exposures(events))


def with_primary_country(visits: DataFrame, countries: DataFrame) -> DataFrame:
    """Add each participant's primary country. The join is not skewed, as users have one row per experiment."""
    return visits.join(
        get_primary_countries(countries).hint("merge"), "user_id", "left"
    )


def _arm_totals_per_experiment(visits: DataFrame, experiments: DataFrame) -> DataFrame:
    totals = count_arms(visits, ["experiment_id"])
    return experiments.join(totals, "experiment_id", "left").fillna(
        0, subset=list(ARM_TOTALS)
    )


def experiment_scorecard(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return each registered experiment's z-test, interval and decision, using exposures within its schedule."""
    schedules = experiments.select("experiment_id", "starts_at", "ends_at")
    exposed_at = F.col("exposed_at")
    in_schedule = (exposed_at >= F.col("starts_at")) & (
        F.isnull("ends_at") | (exposed_at < F.col("ends_at"))
    )
    visits = participants(
        join_dimension(events, schedules, ["experiment_id"]).filter(in_schedule)
    )
    totals = _arm_totals_per_experiment(
        visits, experiments.select("experiment_id", "title")
    )
    return with_decision(with_interval(with_z_test(totals)))


def daily_cumulative_readout(events: DataFrame) -> DataFrame:
    """Run a z-test on cumulative arm totals for each experiment and each day with new participants."""
    visits = participants(events).withColumn("day", F.col("exposed_at").cast("date"))
    cumulative_window = Window.partitionBy("experiment_id").orderBy("day")
    totals = count_arms(visits, ["experiment_id", "day"]).select(
        "experiment_id",
        "day",
        pooled_size().alias("new_users"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in ARM_TOTALS),
    )
    return with_z_test(totals)


def sequential_readout(
    events: DataFrame,
    typical_lift: float = TYPICAL_LIFT,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Return the daily readout with an always-valid p-value that allows continuous monitoring.

    Stopping at the first fixed-horizon p-value below 5% inflates the false positive rate far beyond
    5%. `always_valid_p` comes from the mixture sequential probability ratio test (Johari,
    Koomen, Pekelis and Walsh, KDD 2017), and `can_stop` is true once it falls below `alpha`.
    `typical_lift` is the effect size, as a difference in rates, that the test detects fastest.
    """
    variance_ratio = F.try_divide(F.lit(typical_lift**2), pooled_variance())
    log_likelihood_ratio = (
        F.pow("z", 2) * variance_ratio / (1 + variance_ratio) - F.log1p(variance_ratio)
    ) / 2
    running_max = F.max(log_likelihood_ratio).over(
        Window.partitionBy("experiment_id").orderBy("day")
    )
    return (
        daily_cumulative_readout(events)
        .withColumn("always_valid_p", F.exp(-F.greatest(running_max, F.lit(0.0))))
        .withColumn("can_stop", F.col("always_valid_p") < alpha)
        .drop("new_users")
    )


def history_adjusted_lift(
    events: DataFrame, pre_period_exposures: DataFrame
) -> DataFrame:
    """Estimate each experiment's CUPED-adjusted lift, using pre-experiment purchases as the covariate.

    Pre-experiment purchases are independent of arm assignment. Regressing the outcome on them within
    arms keeps the lift unbiased and lowers its variance by the fraction `variance_reduction`
    (Deng, Xu, Kohavi and Walker, WSDM 2013). Only `converted = 1` counts as a purchase.
    """
    converted = F.col("converted").eqNullSafe(1)
    buyers = (
        pre_period_exposures.filter(converted)
        .select("user_id", F.lit(1).alias("bought"))
        .distinct()
    )
    visits = participants(events).join(buyers.hint("merge"), "user_id", "left")

    covariate = F.zeroifnull("bought")
    outcome = converted.cast("int")
    mean_x, mean_y = F.avg(covariate), F.avg(outcome)
    arm_stats = visits.groupBy("experiment_id", "group").agg(
        F.count("*").alias("n"),
        mean_x.alias("x"),
        mean_y.alias("y"),
        (mean_x * (1 - mean_x)).alias("xx"),
        (F.avg(covariate * outcome) - mean_x * mean_y).alias("xy"),
        (mean_y * (1 - mean_y)).alias("yy"),
    )

    def mean_diff(mean_col: str) -> Column:
        return F.sum(
            F.when(in_arm(TREATMENT), F.col(mean_col)).otherwise(-F.col(mean_col))
        )

    def diff_covariance(moment_col: str) -> Column:
        return F.sum(F.col(moment_col) / F.col("n"))

    slope = F.zeroifnull(
        F.try_divide(F.sum(F.col("n") * F.col("xy")), F.sum(F.col("n") * F.col("xx")))
    )
    adjusted_lift = mean_diff("y") - slope * mean_diff("x")
    explained_variance = slope * (
        2 * diff_covariance("xy") - slope * diff_covariance("xx")
    )
    variance = F.greatest(diff_covariance("yy") - explained_variance, F.lit(0.0))
    results = arm_stats.groupBy("experiment_id").agg(
        F.count("*").alias("arms"),
        F.sum("n").alias("users"),
        (mean_diff("y") * 100).alias("lift_pct_points"),
        (adjusted_lift * 100).alias("adjusted_lift_pct_points"),
        (F.sqrt(variance) * 100).alias("std_err_pct_points"),
        F.try_divide(explained_variance, diff_covariance("yy")).alias(
            "variance_reduction"
        ),
        z_score(adjusted_lift, variance).alias("z"),
    )
    return (
        results.filter(F.col("arms") == len(ARMS))
        .drop("arms")
        .withColumn("p_value", normal_p_value(F.col("z")))
    )


def sample_ratio_check(
    events: DataFrame, experiments: DataFrame, alpha: float = SAMPLE_RATIO_LEVEL
) -> DataFrame:
    """Check each registered experiment for sample ratio mismatch (SRM) against its planned split.

    Users are counted by first assignment regardless of the page they saw, since cleaning could mask a mismatch.
    """
    assignments = first_visits(events.filter(F.col("group").isin(*ARMS)))
    planned_share = F.coalesce("treatment_share", F.lit(DEFAULT_TREATMENT_SHARE))
    n = pooled_size()
    chi2 = F.try_divide(
        F.pow(size(TREATMENT) - n * planned_share, 2),
        n * planned_share * (1 - planned_share),
    )
    return (
        _arm_totals_per_experiment(assignments, experiments)
        .select(
            "experiment_id",
            "control_users",
            "treatment_users",
            planned_share.alias("planned_share"),
            F.try_divide("treatment_users", n).alias("observed_share"),
            F.when((planned_share > 0) & (planned_share < 1), chi2).alias("chi2"),
        )
        .withColumn("p_value", chi_square_p_value(F.col("chi2"), F.lit(1)))
        .withColumn("mismatch", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
    )


def duration_meaning_check(events: DataFrame) -> DataFrame:
    """Check per experiment whether `timestamp` matches the visit duration or the wall-clock minutes and seconds."""
    seconds = F.col("seconds")
    exposed_at = F.col("exposed_at")
    is_comparable = (
        seconds.isNotNull() & exposed_at.isNotNull() & F.isnotnull("left_at")
    )
    flags = {
        "judged": is_comparable,
        "duration_matches": is_comparable
        & (F.abs(seconds - seconds_between(exposed_at, F.col("left_at"))) < 1),
        "clock_matches": is_comparable
        & (F.abs(seconds - F.pmod(epoch_seconds(exposed_at), F.lit(3600))) < 1),
    }
    flagged_events = events.withColumn("seconds", exact_seconds()).withColumns(flags)
    margin = F.col("duration_matches") - F.col("clock_matches")
    return (
        flagged_events.select("event_id", "experiment_id", *flags)
        .distinct()
        .groupBy("experiment_id")
        .agg(
            F.count("*").alias("events"),
            *(F.count_if(name).alias(name) for name in flags),
        )
        .withColumn(
            "verdict",
            F.when(margin > 0, "duration")
            .when(margin < 0, "clock")
            .otherwise("unclear"),
        )
    )
