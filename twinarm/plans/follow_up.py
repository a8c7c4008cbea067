"""Readouts and validation checks across all follow-up experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinarm.jobs.analysis import attribute_revenue
from twinarm.operators import follow_up, interference
from twinarm.plans.common_sql import (
    ARM_TOTALS,
    DECISION,
    PAGE_MATCHES_ARM,
    PARTICIPANTS,
    SECONDS,
    chi_square_tail,
    first_visits_sql,
    normal_tails,
    with_interval,
    with_z_test,
    zero_if_negligible,
)
from twinarm.sources.catalog import scratch_schema
from twinarm.sources.inputs import read_input


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion z-test and rollout decision for each registered experiment."""
    feed, experiments = (
        read_input(spark, data_dir, name) for name in ("ab_feed", "experiments")
    )
    return follow_up.experiment_scorecard(feed, experiments)


_EVENTS_IN_RUN = f"""
    SELECT ab_feed.* FROM ab_feed JOIN experiments USING (experiment_id)
    WHERE {PAGE_MATCHES_ARM} AND exposed_at >= starts_at AND (ends_at IS NULL OR exposed_at < ends_at)
"""
_SCORECARD_TOTALS = f"""
    SELECT experiment_id, title, {ARM_TOTALS}
    FROM experiments LEFT JOIN ({first_visits_sql(_EVENTS_IN_RUN)}) USING (experiment_id) GROUP BY ALL
"""
EXPERIMENT_SCORECARD_SQL = f"SELECT *, {DECISION} AS decision FROM ({with_interval(with_z_test(_SCORECARD_TOTALS))})"


def daily_cumulative_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative lift and significance by experiment and day."""
    return follow_up.daily_cumulative_readout(read_input(spark, data_dir, "ab_feed"))


_CUMULATIVE_TOTALS = f"""
    SELECT experiment_id, day, count(*) FILTER (exposed_at::DATE = day) AS new_users, {ARM_TOTALS}
    FROM (SELECT DISTINCT experiment_id, exposed_at::DATE AS day FROM participants)
    JOIN participants USING (experiment_id) WHERE exposed_at::DATE <= day GROUP BY experiment_id, day
"""
DAILY_CUMULATIVE_READOUT_SQL = (
    f"WITH participants AS ({PARTICIPANTS}) {with_z_test(_CUMULATIVE_TOTALS)}"
)


def sequential_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use daily always-valid p-values to flag when each experiment can stop without inflating false positives."""
    return follow_up.sequential_readout(read_input(spark, data_dir, "ab_feed"))


SEQUENTIAL_READOUT_SQL = f"""
    SELECT * EXCLUDE (new_users, pool, v, inverse_ratio),
           least(1, min(inverse_ratio) OVER (PARTITION BY experiment_id ORDER BY day)) AS always_valid_p,
           always_valid_p < 0.05 AS can_stop
    FROM (
        SELECT *, (control_conversions + treatment_conversions) / (control_users + treatment_users) AS pool,
               if(z IS NULL, NULL, pool * (1 - pool) * (1 / control_users + 1 / treatment_users)) AS v,
               sqrt((v + 1e-4) / v) * exp(-1e-4 * pow(lift_pct_points / 100, 2) / (2 * v * (v + 1e-4))) AS inverse_ratio
        FROM ({DAILY_CUMULATIVE_READOUT_SQL})
    )
"""


def history_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CUPED-adjusted lift per follow-up experiment, with main-experiment conversion as the covariate."""
    feed, main_exposures = (
        read_input(spark, data_dir, name) for name in ("ab_feed", "ab_data")
    )
    return follow_up.history_adjusted_lift(feed, main_exposures)


HISTORY_ADJUSTED_LIFT_SQL = f"""
    WITH outcomes AS (
        SELECT experiment_id, "group", coalesce(converted = 1, false)::INTEGER AS y,
               EXISTS (SELECT 1 FROM ab_data WHERE ab_data.user_id = visits.user_id AND converted = 1)::INTEGER AS x
        FROM ({PARTICIPANTS}) AS visits
    ),
    centred AS (SELECT *, x - avg(x) OVER (PARTITION BY experiment_id, "group") AS dx FROM outcomes),
    adjusted AS (
        SELECT *, y - x * coalesce(sum(dx * y) OVER test / nullif(sum(dx * dx) OVER test, 0), 0) AS rest
        FROM centred WINDOW test AS (PARTITION BY experiment_id)
    ),
    arms AS (
        SELECT experiment_id, count(*) AS n, if("group" = 'treatment', 100, -100) AS sign, avg(y) AS raw_mean,
               avg(rest) AS mean, var_pop(y) / n AS raw_variance, var_pop(rest) / n AS variance
        FROM adjusted GROUP BY experiment_id, "group"
    )
    SELECT *, {normal_tails("z")} AS p_value FROM (
        SELECT experiment_id, sum(n)::BIGINT AS users, sum(sign * raw_mean) AS lift_pct_points,
               sum(sign * mean) AS adjusted_lift_pct_points, 100 * sqrt(sum(variance)) AS std_err_pct_points,
               1 - sum(variance) / nullif(sum(raw_variance), 0) AS variance_reduction,
               adjusted_lift_pct_points / nullif(std_err_pct_points, 0) AS z
        FROM arms GROUP BY experiment_id HAVING count(*) = 2
    )
"""


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch (SRM) against its planned allocation."""
    feed, experiments = (
        read_input(spark, data_dir, name) for name in ("ab_feed", "experiments")
    )
    return follow_up.sample_ratio_check(feed, experiments)


_ASSIGNED_USERS = first_visits_sql(
    """SELECT * FROM ab_feed WHERE "group" IN ('control', 'treatment')"""
)
SAMPLE_RATIO_CHECK_SQL = f"""
    WITH fits AS (
        SELECT experiment_id, count(*) FILTER ("group" = 'control') AS control_users,
               count(*) FILTER ("group" = 'treatment') AS treatment_users,
               coalesce(treatment_share, 0.5) AS planned_share,
               treatment_users / nullif(count(user_id), 0) AS observed_share,
               CASE WHEN count(user_id) > 0 AND planned_share > 0 AND planned_share < 1
                    THEN pow(treatment_users - count(user_id) * planned_share, 2) / (count(user_id) * planned_share)
                       + pow(control_users - count(user_id) * (1 - planned_share), 2)
                           / (count(user_id) * (1 - planned_share)) END AS chi2
        FROM experiments LEFT JOIN ({_ASSIGNED_USERS}) USING (experiment_id) GROUP BY experiment_id, treatment_share
    )
    SELECT *, coalesce(p_value < 0.001, false) AS mismatch
    FROM (SELECT *, {chi_square_tail("chi2", "1")} AS p_value FROM fits)
"""


def duration_meaning_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per experiment whether `timestamp` is a session duration or the exposure time's minutes and seconds."""
    return follow_up.duration_meaning_check(read_input(spark, data_dir, "ab_feed"))


DURATION_MEANING_CHECK_SQL = f"""
    SELECT experiment_id, count(*) AS events, count(off_duration) AS judged,
           count(*) FILTER (off_duration < 1000000) AS duration_matches,
           count(off_duration) FILTER (off_clock < 1000000) AS clock_matches,
           CASE WHEN duration_matches > clock_matches THEN 'duration'
                WHEN duration_matches < clock_matches THEN 'clock' ELSE 'unclear' END AS verdict
    FROM (
        SELECT experiment_id, ({SECONDS})::DECIMAL(30, 6) * 1000000 AS micros,
               abs(micros - (epoch_us(left_at) - epoch_us(exposed_at))) AS off_duration,
               abs(micros - (epoch_us(exposed_at) - epoch_us(date_trunc('hour', exposed_at)))) AS off_clock
        FROM (SELECT DISTINCT * FROM ab_feed)
    )
    GROUP BY experiment_id
"""


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue within 7 days of exposure to each experiment and test the lift in revenue per user."""
    feed, purchases = (
        read_input(spark, data_dir, name) for name in ("ab_feed", "purchases")
    )
    return attribute_revenue(feed, purchases, scratch_schema(spark, "revenue"))


REVENUE_ATTRIBUTION_SQL = f"""
    WITH single_arm AS (
        SELECT experiment_id, user_id FROM ab_feed WHERE {PAGE_MATCHES_ARM} AND exposed_at IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT "group") = 1
    ),
    users AS (
        SELECT experiment_id, visits.user_id, "group" = 'treatment' AS treated,
               count(purchase_id) > 0 AS bought, coalesce(sum(amount_cents), 0) AS revenue
        FROM (SELECT * FROM ({PARTICIPANTS}) JOIN single_arm USING (experiment_id, user_id)) AS visits
        LEFT JOIN (SELECT DISTINCT * FROM purchases) AS sales ON visits.user_id = sales.user_id
            AND purchased_at >= exposed_at AND purchased_at < exposed_at + INTERVAL 168 HOUR
        GROUP BY ALL
    ),
    tests AS (
        SELECT experiment_id,
               count(*) FILTER (NOT treated) AS control_users, count(*) FILTER (treated) AS treatment_users,
               count(*) FILTER (bought AND NOT treated) AS control_buyers,
               count(*) FILTER (bought AND treated) AS treatment_buyers,
               sum(if(treated, 0, revenue))::BIGINT AS control_revenue_cents,
               sum(if(treated, revenue, 0))::BIGINT AS treatment_revenue_cents,
               avg(revenue) FILTER (treated) - avg(revenue) FILTER (NOT treated) AS lift_cents,
               sqrt(var_samp(revenue) FILTER (treated) / treatment_users
                    + var_samp(revenue) FILTER (NOT treated) / control_users) AS std_err_cents
        FROM users GROUP BY experiment_id
    )
    SELECT *, {zero_if_negligible(normal_tails("lift_cents / nullif(std_err_cents, 0)"))} AS p_value FROM tests
"""


def experiment_interference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pairs of experiments that share users for assignment independence and interaction effects."""
    return interference.experiment_interference(
        follow_up.participants(read_input(spark, data_dir, "ab_feed"))
    )


_CELLS = ("cc", "ct", "tc", "tt")
_EXPECTED = {
    a + b: f"({a}c_users + {a}t_users) * (c{b}_users + t{b}_users) / users"
    for a, b in _CELLS
}
_YATES = " + ".join(
    f"pow(greatest(abs({cell}_users - {expected}) - 0.5, 0), 2) / nullif({expected}, 0)"
    for cell, expected in _EXPECTED.items()
)
EXPERIMENT_INTERFERENCE_SQL = f"""
    WITH visits AS ({PARTICIPANTS}),
    shared AS (
        SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b,
               a."group"[1] || b."group"[1] AS cell, if(a.converted = 1, 1, 0) AS won
        FROM visits AS a JOIN visits AS b ON a.user_id = b.user_id AND a.experiment_id <> b.experiment_id
    ),
    cells AS (
        SELECT experiment_a, experiment_b, count(*) AS users,
               {", ".join(f"count(*) FILTER (cell = '{cell}') AS {cell}_users" for cell in _CELLS)},
               {", ".join(f"avg(won) FILTER (cell = '{cell}') AS {cell}" for cell in _CELLS)}
        FROM shared GROUP BY experiment_a, experiment_b
    ),
    tested AS (
        SELECT *, {_YATES} AS chi2, 100 * (tt - tc - ct + cc) AS interaction_pct_points,
               100 * sqrt({" + ".join(f"{cell} * (1 - {cell}) / {cell}_users" for cell in _CELLS)})
                   AS std_err_pct_points
        FROM cells
    )
    SELECT experiment_a, experiment_b, cc_users, ct_users, tc_users, tt_users,
           {zero_if_negligible(chi_square_tail("chi2", "1"))} AS assignment_p_value,
           interaction_pct_points, std_err_pct_points,
           {zero_if_negligible(normal_tails("interaction_pct_points / nullif(std_err_pct_points, 0)"))}
               AS interaction_p_value
    FROM tested
"""
