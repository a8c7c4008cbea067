"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinarm.scratch import checkpoint_dataframe

PERCENTILES = (25, 50, 75, 90, 99)
HEAVY_SHARE = Decimal("0.001")

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_LOG2_BUCKETS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Frequent-item sketches are merged in a single task, so their number must not grow with the input.
_MAX_SUMMARIES = 4_096


def approx_distinct_users(outcomes_df: DataFrame) -> DataFrame:
    """Cube weighted outcomes by country and arm, returning exact row counts and approximate distinct users."""
    sketches_df = outcomes_df.groupBy("country", "group").agg(
        F.sum("weight").alias("weight"),
        F.hll_sketch_agg("user_id", _LOG2_BUCKETS).alias("sketch"),
    )
    grouping_levels = F.lit(["country_group", "country", "group", "all"])
    return (
        sketches_df.cube("country", "group")
        .agg(
            grouping_levels[F.grouping_id()].alias("level"),
            F.sum("weight").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"),
        )
        .select("level", "country", "group", "row_count", "approx_users")
    )


def approx_session_quantiles(
    users: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate session length percentiles per country and arm. Each is a value observed in its group."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = users.groupBy("country", "group").agg(
        F.count("session_seconds").alias("users"),
        F.percentile_approx("session_seconds", fractions, _QUANTILE_ACCURACY).alias(
            "lengths"
        ),
    )
    percentile_rows = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "lengths"))
    return quantiles_df.select(
        "*", percentile_rows.alias("percentile", "approx_seconds")
    ).select("country", "group", "percentile", "users", "approx_seconds")


def find_heavy_hitters(
    exposures_df: DataFrame, min_share: Decimal = HEAVY_SHARE
) -> DataFrame:
    """Return the user ids that account for at least `min_share` of the exposures with a non-null id.

    A Misra-Gries sketch yields at most `2 / min_share` candidates, with no false negatives.
    A second pass counts only the candidates, so other user ids are never shuffled.
    """
    ids_df = exposures_df.select("user_id").dropna()
    freq_items_df = ids_df.coalesce(_MAX_SUMMARIES).stat.freqItems(
        ["user_id"], float(min_share) / 2
    )
    candidates_df = freq_items_df.select(
        F.explode("user_id_freqItems").alias("candidate")
    )
    joined_df = ids_df.join(
        F.broadcast(candidates_df), F.col("user_id") == F.col("candidate"), "left"
    )
    counts_df = checkpoint_dataframe(joined_df.groupBy("candidate").count())
    return counts_df.select(
        F.col("candidate").alias("user_id"),
        F.col("count").alias("approx_rows"),
        counts_df.agg(F.sum("count")).scalar().alias("total_rows"),
    ).filter(
        F.isnotnull("user_id")
        & (F.col("approx_rows") >= F.col("total_rows") * F.lit(min_share))
    )
