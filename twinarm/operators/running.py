"""Running aggregates ordered by a numeric column, without sorting a whole group in one task.

Values are split into range buckets on a logarithmic scale. One window runs within each bucket, and a
second runs over the bucket subtotals, of which a group has at most about ten thousand regardless of
its row count. The input is read twice and should have one row per group and ordering value, as a
checkpointed histogram does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket spans about 0.4% of its values' magnitude; below the resolution, buckets have equal width.
_BUCKETS_PER_LOG_UNIT = 256
_RESOLUTION = 1e-3


def _range_bucket(order_col: str) -> Column:
    value = F.col(order_col).cast("double")
    return F.floor(
        F.signum(value) * F.log1p(F.abs(value) / _RESOLUTION) * _BUCKETS_PER_LOG_UNIT
    )


def _with_running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `<name>_so_far`, aggregated up to and including the current row, and the group-wide `<name>_overall`."""
    df = df.withColumn(
        "_place", F.struct(*by, _range_bucket(order_col).alias("_block"))
    )

    group_window = Window.partitionBy(*(f"_place.{key}" for key in by)).orderBy(
        "_place._block"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = (
        df.groupBy("_place")
        .agg(*(aggregate(name).alias(name) for name in value_cols))
        .select(
            "_place",
            *(
                aggregate(name).over(preceding_window).alias(f"{name}_so_far")
                for name in value_cols
            ),
            *(
                aggregate(name).over(full_window).alias(f"{name}_overall")
                for name in value_cols
            ),
        )
    )

    bucket_window = (
        Window.partitionBy("_place")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"{name}_so_far": combine(
            F.col(f"{name}_so_far"), aggregate(name).over(bucket_window)
        )
        for name in value_cols
    }
    return df.join(bucket_totals, "_place").withColumns(running_cols).drop("_place")


def with_running_sums(
    df: DataFrame, by: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add each column's running sum including the current row (`_so_far`) and its group total (`_overall`)."""
    return _with_running_aggregate(
        df, by, order_col, value_cols, F.sum, lambda acc, x: F.zeroifnull(acc) + x
    )


def with_running_max(
    df: DataFrame, by: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add the column's running maximum including the current row (`_so_far`) and its group maximum (`_overall`)."""
    return _with_running_aggregate(df, by, order_col, [value_col], F.max, F.greatest)
