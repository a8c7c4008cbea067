"""Percentile bootstrap confidence intervals for the differences between arms.

A resample is fully described by its draw count for each distinct value, so it is sampled from the
histogram and its cost does not grow with the number of users. The sorted histogram is split into
fixed-size chunks, and each chunk computes its own contribution to every resample. The draws sum to
exactly the number of users, so this is the standard multinomial bootstrap, not an approximation.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.functions.assignment import CONTROL, TREATMENT, in_arm
from twinarm.functions.rows import explode_labelled_rows
from twinarm.operators.running import with_running_sums
from twinarm.scratch import checkpoint_dataframe

RESAMPLES = 1_000
VALUES_PER_CHUNK = 1_024

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_draws_below_rank(
    rank: int, num_users: int, num_resamples: int, entropy: list[int]
) -> np.ndarray:
    """Count, for each resample, how many of its `num_users` draws select one of the first `rank` users.

    The rank range is bisected until `rank` is a boundary, and each bisection splits the draws
    binomially. Each split is seeded by the range it bisects, so all chunks that evaluate it
    get the same result without coordination.
    """
    low, high = 0, num_users
    draws_below = np.zeros(num_resamples, dtype=np.int64)
    draws_in_range = np.full(num_resamples, num_users, dtype=np.int64)
    while low < rank < high:
        mid = (low + high) // 2
        left_draws = np.random.default_rng([*entropy, 0, low, high]).binomial(
            draws_in_range, (mid - low) / (high - low)
        )
        if rank < mid:
            high, draws_in_range = mid, left_draws
        else:
            low = mid
            draws_below = draws_below + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_below + draws_in_range if rank == high else draws_below


def resample_chunk(chunk: pd.DataFrame, num_resamples: int, seed: int) -> pd.DataFrame:
    """Return one row per resample with the chunk's contributions to the mean and median.

    A chunk contributes to the median only if it contains a middle value. Resample 0 is the original sample.
    """
    chunk = chunk.sort_values("value")
    measure = chunk["measure"].iloc[0]
    group = chunk["group"].iloc[0]
    values = chunk["value"].to_numpy()
    counts = chunk["users"].to_numpy()
    num_users = int(chunk["users_overall"].iloc[0])
    end = int(chunk["users_so_far"].iloc[-1])
    start = end - int(counts.sum())

    entropy = [seed, zlib.crc32(f"{measure}/{group}".encode())]
    draw_start, draw_end = (
        count_draws_below_rank(rank, num_users, num_resamples, entropy)
        for rank in (start, end)
    )
    draws = np.random.default_rng([*entropy, 1, start, end]).multinomial(
        draw_end - draw_start, counts / counts.sum()
    )
    draws, draw_start = np.vstack([counts, draws]), np.concatenate(
        [[start], draw_start]
    )
    cumulative_draws = draw_start[:, None] + draws.cumsum(axis=1)

    def get_value_at_rank(rank: int) -> np.ndarray:
        is_in_chunk = (draw_start <= rank) & (rank < cumulative_draws[:, -1])
        return np.where(
            is_in_chunk, values[(cumulative_draws > rank).argmax(axis=1)], 0.0
        )

    return pd.DataFrame(
        {
            "measure": measure,
            "group": group,
            "resample": np.arange(num_resamples + 1),
            "mean": (draws * values).sum(axis=1) / num_users,
            "median": (
                get_value_at_rank((num_users - 1) // 2)
                + get_value_at_rank(num_users // 2)
            )
            / 2,
        }
    )


def _chunked_histogram(users: DataFrame, values_per_chunk: int) -> DataFrame:
    keys = ["measure", "group"]
    measures = {
        name: {"value": F.col(name).cast("double")}
        for name in ("converted", "session_seconds")
    }
    histogram = (
        users.select("group", explode_labelled_rows("measure", measures))
        .dropna(subset=["value"])
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("users"), F.lit(1).alias("values"))
    )
    cumulative_histogram = with_running_sums(
        checkpoint_dataframe(histogram), keys, "value", ["users", "values"]
    )
    return cumulative_histogram.withColumn(
        "chunk", F.floor((F.col("values_so_far") - 1) / values_per_chunk)
    )


def bootstrap_intervals(
    users: DataFrame,
    num_resamples: int = RESAMPLES,
    seed: int = 0,
    values_per_chunk: int = VALUES_PER_CHUNK,
) -> DataFrame:
    """Estimate treatment minus control for conversion rate and mean and median session duration, with 95% CIs.

    Users with a non-null value are resampled within their arm. A metric's estimate and both
    bounds are null if either arm has no values for it.
    """

    def compute_difference(measure: str, statistic: str) -> Column:
        contribution = F.when(F.col("measure") == measure, F.col(statistic))
        return F.sum(F.when(in_arm(TREATMENT), contribution)) - F.sum(
            F.when(in_arm(CONTROL), contribution)
        )

    def summarize_metric(metric: str) -> Column:
        is_original = F.col("resample") == 0
        bounds = F.percentile(F.when(~is_original, F.col(metric)), [0.025, 0.975])
        return F.array(
            F.max(F.when(is_original, F.col(metric))), bounds[0], bounds[1]
        ).alias(metric)

    chunk_key = ["measure", "group", "chunk"]
    # Chunks are small but compute-heavy, so fix the partition count to stop AQE from coalescing them by size.
    num_partitions = users.sparkSession.sparkContext.defaultParallelism
    partial_stats = (
        _chunked_histogram(users, values_per_chunk)
        .repartition(num_partitions, *chunk_key)
        .groupBy(*chunk_key)
        .applyInPandas(
            lambda chunk: resample_chunk(chunk, num_resamples, seed),
            "measure string, group string, resample long, mean double, median double",
        )
    )
    metrics = {
        "conversion_rate": compute_difference("converted", "mean"),
        "mean_seconds": compute_difference("session_seconds", "mean"),
        "median_seconds": compute_difference("session_seconds", "median"),
    }
    stat_cols = ("estimate", "ci_low", "ci_high")
    rows = {
        metric: {name: F.col(metric)[index] for index, name in enumerate(stat_cols)}
        for metric in metrics
    }
    return (
        partial_stats.groupBy("resample")
        .agg(*(value.alias(metric) for metric, value in metrics.items()))
        .agg(*map(summarize_metric, metrics))
        .select(explode_labelled_rows("metric", rows))
    )
