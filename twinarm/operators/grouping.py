"""Skew-aware per-user transformations with bounded partition sizes.

Most users have one or two rows, so map-side aggregation saves almost nothing and forces each task to hold
every user in its input split. Their rows are therefore repartitioned first, with a partition count that scales
with the row count. Only the few hot users, who would overload a partition, are aggregated before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
BUSY_ROWS = 10_000

# At this sampling rate, a user with BUSY_ROWS rows appears about 50 times in the sample.
_PROBE_RATE = 0.005

# Any user outside the top 1,000 accounts for at most 0.1% of the rows.
_MAX_BUSY_USERS = 1_000


def _estimate_size_and_skew(
    tables: Sequence[DataFrame],
) -> tuple[float, list[int | None]]:
    """Sample the tables and return an upper estimate of their total row count, along with the hot user IDs."""
    sampled_ids = reduce(
        DataFrame.union, (table.select("user_id") for table in tables)
    ).sample(_PROBE_RATE, 0)
    top_counts = (
        sampled_ids.rollup("user_id")
        .agg(
            (F.count("*") / _PROBE_RATE).alias("rows"),
            F.grouping("user_id").alias("is_total"),
        )
        .filter(F.col("rows") >= BUSY_ROWS)
        .orderBy(F.desc("rows"))
        .take(_MAX_BUSY_USERS + 1)
    )
    estimated_rows = sum(row.rows for row in top_counts if row.is_total)
    standard_error = math.sqrt(estimated_rows / _PROBE_RATE)
    return estimated_rows + 3 * standard_error, [
        row.user_id for row in top_counts if not row.is_total
    ]


def apply_by_user(
    transform: Callable[..., DataFrame],
    *tables: DataFrame,
    for_busy: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Compute `transform(*tables)`, where `transform` groups or joins by `user_id` and treats users independently.

    A sampling pass over the IDs picks the partition count and detects hot users. The estimate affects only
    partitioning, never the result. Hot users, if any, require a separate scan.

    Args:
        for_busy: Alternative transform for hot users, for when `transform` does not aggregate before joining.
    """
    row_count, hot_keys = _estimate_size_and_skew(tables)
    num_partitions = max(
        tables[0].sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_TASK),
    )
    if not hot_keys:
        return transform(
            *(table.repartition(num_partitions, "user_id") for table in tables)
        )

    user_id = F.col("user_id")
    is_hot = F.when(user_id.isNull(), None in hot_keys).otherwise(
        user_id.isin([k for k in hot_keys if k is not None])
    )
    non_skewed_df = transform(
        *(
            table.filter(~is_hot).repartition(num_partitions, "user_id")
            for table in tables
        )
    )
    return non_skewed_df.unionByName(
        (for_busy or transform)(*(table.filter(is_hot) for table in tables))
    )
