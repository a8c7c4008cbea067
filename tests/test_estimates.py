"""Tests for the accuracy and determinism guarantees of sketches, bootstrap resampling and sampling."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import (
    assert_rows,
    run_duckdb_sql,
    require_generated_data,
    to_tuples,
    users_from_session_lengths,
    write_inputs,
)
from twinarm.operators.bootstrap import (
    bootstrap_intervals,
    count_draws_below_rank,
    resample_chunk,
)
from twinarm.operators.sampling import stratified_user_sample
from twinarm.operators.sketches import find_heavy_hitters
from twinarm.plans import estimates
from twinarm.plans.common import read_users
from twinarm.plans.common_sql import POPULATIONS


@pytest.fixture(scope="module", params=["generated", "rough", "empty"])
def folder(request, rough_dir, tmp_path_factory):
    if request.param == "empty":
        return write_inputs(tmp_path_factory.mktemp("empty"), {})
    return rough_dir if request.param == "rough" else require_generated_data("sf0.01")


def query_exact_values(query, folder):
    return to_tuples(run_duckdb_sql(f"{POPULATIONS} {query}", folder))


def test_distinct_user_counts_are_within_five_percent_and_row_counts_are_exact(
    spark, folder
):
    exact_counts = query_exact_values(
        """SELECT ['country_group', 'country', 'group', 'all'][1 + grouping(country, "group")], country, "group",
                  count(*), count(DISTINCT user_id)
           FROM joined GROUP BY CUBE (country, "group") HAVING count(*) > 0""",
        folder,
    )
    estimated = {
        row[:3]: row[3:]
        for row in to_tuples(estimates.approx_distinct_users(spark, folder))
    }
    assert estimated == {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.05, abs=2))
        for row in exact_counts
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    query = 'SELECT country, "group", list(session_seconds) FROM users WHERE session_seconds NOTNULL GROUP BY ALL'
    durations = {
        (country, group): np.array(values)
        for country, group, values in query_exact_values(query, folder)
    }
    rows = to_tuples(estimates.approx_session_quantiles(spark, folder))
    assert len(rows) == 5 * len(durations)
    for country, group, percentile, user_count, seconds in rows:
        values = durations[country, group]
        assert user_count == len(values) and seconds in values
        assert (values < seconds).sum() <= (percentile / 100 + 0.001) * user_count + 1
        assert (values <= seconds).sum() >= (percentile / 100 - 0.001) * user_count - 1


def test_heavy_hitters_include_id_at_threshold_and_exclude_id_below_it(spark):
    user_id_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 1000 = 1 AND id > 1 THEN -2 ELSE id END AS user_id"
    assert_rows(
        find_heavy_hitters(spark.range(0, 200_000, 1, 9).selectExpr(user_id_expr)),
        [(-1, 200, 200_000)],
    )


def test_sample_is_uniform_within_every_stratum(spark, folder):
    strata = defaultdict(list)
    for row in query_exact_values(
        'SELECT country, "group", user_id, "timestamp", converted FROM users ORDER BY user_id',
        folder,
    ):
        strata[row[:2]].append(row[2:])
    samples = defaultdict(list)
    for row in to_tuples(estimates.stratified_user_sample(spark, folder)):
        samples[row[:2]].append(row[2:])

    assert samples.keys() == strata.keys()
    for stratum, members in strata.items():
        size, rank_by_member = min(len(members), 500), {
            member: rank for rank, member in enumerate(members)
        }
        sampled_ranks = {rank_by_member[row[1:4]] for row in samples[stratum]}
        assert sorted(row[0] for row in samples[stratum]) == list(range(1, size + 1))
        assert {row[4:] for row in samples[stratum]} == {
            (len(members), len(members) / size)
        }
        assert len(sampled_ranks) == size
        standard_error = math.sqrt(
            (len(members) + 1) * (len(members) - size) / (12 * size)
        )
        assert (
            abs(sum(sampled_ranks) / size - (len(members) - 1) / 2)
            <= 4 * standard_error
        )


def test_sample_depends_on_seed_but_not_row_order(spark, rough_dir):
    users = read_users(spark, rough_dir)
    sample = to_tuples(stratified_user_sample(users, 10, seed=1))
    assert_rows(stratified_user_sample(users.repartition(300), 10, seed=1), sample)
    assert set(to_tuples(stratified_user_sample(users, 10, seed=2))) != set(sample)


@given(
    user_count=st.integers(1, 10**12),
    split_fractions=st.lists(st.floats(0, 1), max_size=4),
)
def test_cumulative_draw_counts_are_consistent_across_chunks(
    user_count, split_fractions
):
    ranks = sorted(
        [0, user_count, *(int(fraction * user_count) for fraction in split_fractions)]
    )
    counts = np.array(
        [count_draws_below_rank(rank, user_count, 5, [0]) for rank in ranks]
    )
    assert (
        (counts[0] == 0).all()
        and (counts[-1] == user_count).all()
        and (np.diff(counts, axis=0) >= 0).all()
    )


def test_chunked_resamples_match_exact_bootstrap_distribution():
    values = [1.0, 2.0, 2.0, 10.0, 30.0, 70.0]
    histogram = pd.DataFrame(
        sorted(Counter(values).items()), columns=["value", "users"]
    )
    histogram = histogram.assign(
        measure="m", group="g", users_so_far=histogram.users.cumsum(), users_overall=6
    )
    partials = pd.concat(
        resample_chunk(histogram[start : start + 2], 40_000, seed=0)
        for start in (0, 2, 4)
    )
    resamples = partials.groupby("resample")[["mean", "median"]].sum()
    all_resamples = np.array(list(itertools.product(values, repeat=len(values))))

    assert tuple(resamples.loc[0]) == pytest.approx(
        (np.mean(values), np.median(values))
    )
    for name, statistic in (
        ("mean", all_resamples.mean(axis=1)),
        ("median", np.median(all_resamples, axis=1)),
    ):
        for threshold in np.quantile(statistic, [0.025, 0.2, 0.5, 0.8, 0.975]) + 1e-9:
            assert (resamples[name] <= threshold).mean() == pytest.approx(
                (statistic <= threshold).mean(), abs=0.01
            )


def test_large_sample_intervals_match_normal_approximation_and_naive_bootstrap(spark):
    folder = require_generated_data("sf0.01")
    arms = read_users(spark, folder).toPandas().groupby("group")
    intervals = {
        row.metric: row
        for row in estimates.bootstrap_intervals(spark, folder).collect()
    }
    for metric, column in (
        ("conversion_rate", "converted"),
        ("mean_seconds", "session_seconds"),
    ):
        row, standard_error = intervals[metric], math.hypot(*arms[column].sem())
        assert row.estimate == pytest.approx(arms[column].mean().diff().iloc[-1])
        assert 1.64 < (row.estimate - row.ci_low) / standard_error < 2.33
        assert 1.64 < (row.ci_high - row.estimate) / standard_error < 2.33

    rng = np.random.default_rng(0)
    control, treatment = (
        durations.dropna().to_numpy() for _, durations in arms.session_seconds
    )
    diffs = [
        np.median(rng.choice(treatment, len(treatment)))
        - np.median(rng.choice(control, len(control)))
        for _ in range(3000)
    ]
    bounds = np.quantile(diffs, [0.01, 0.05, 0.95, 0.99])
    median_row = intervals["median_seconds"]
    assert median_row.estimate == pytest.approx(
        np.median(treatment) - np.median(control)
    )
    assert (
        bounds[0] <= median_row.ci_low <= bounds[1]
        and bounds[2] <= median_row.ci_high <= bounds[3]
    )


def test_intervals_depend_on_seed_but_not_partitioning(spark, rough_dir):
    users = read_users(spark, rough_dir)
    intervals = to_tuples(bootstrap_intervals(users, seed=5, values_per_chunk=16))
    assert_rows(
        bootstrap_intervals(users.repartition(5), seed=5, values_per_chunk=16),
        intervals,
    )
    assert to_tuples(bootstrap_intervals(users, seed=6, values_per_chunk=16))[
        1
    ] != pytest.approx(intervals[1])


def test_metric_is_null_when_an_arm_has_only_nulls(spark):
    intervals = bootstrap_intervals(
        users_from_session_lengths(spark, control=[1, 2], treatment=[None])
    )
    nulls = (None, None, None)
    assert_rows(
        intervals,
        [
            ("conversion_rate", 0, 0, 0),
            ("mean_seconds", *nulls),
            ("median_seconds", *nulls),
        ],
    )
