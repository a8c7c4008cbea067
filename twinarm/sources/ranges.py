"""Summarize numeric values as a few literal range predicates for Parquet data skipping."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64

_BINS = 4_096

# Inclusive lower and upper bounds.
Range = Sequence[int]


def compute_covering_ranges(
    df: DataFrame, column: Column, margin: int = 0
) -> list[Range]:
    """Return at most `MAX_RANGES` ranges covering the values of `column`, padded by `margin` on each side.

    Ranges are split at the widest gaps, so a few outliers do not produce one overly broad range.
    If there are too many values to collect, they are first reduced to the min and max of equal-width bins.
    """
    values_df = df.select(column.alias("number")).dropna().distinct()
    intervals = [(value, value) for value, in values_df.take(_BINS + 1)]
    if len(intervals) > _BINS:
        low, high = values_df.agg(F.min("number"), F.max("number")).first()
        bins = values_df.groupBy(F.floor(F.col("number") / ((high - low) / _BINS)))
        intervals = [
            row[1:] for row in bins.agg(F.min("number"), F.max("number")).collect()
        ]
    intervals.sort()
    indices_by_gap = sorted(
        range(1, len(intervals)),
        key=lambda i: intervals[i][0] - intervals[i - 1][1],
        reverse=True,
    )
    split_indices = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(intervals)})
    return [
        (intervals[start][0] - margin, intervals[end - 1][1] + margin)
        for start, end in pairwise(split_indices)
    ]


def overlaps_any(interval: Range, ranges: Sequence[Range]) -> bool:
    """Return whether `interval` overlaps any of the ranges."""
    return any(low <= interval[1] and interval[0] <= high for low, high in ranges)


def in_ranges(column: Column, ranges: Sequence[Range]) -> Column:
    """Build a predicate that is true when `column` falls within any of the ranges."""
    if len(ranges) > 1:
        mid = len(ranges) // 2
        return in_ranges(column, ranges[:mid]) | in_ranges(column, ranges[mid:])
    return column.between(*ranges[0]) if ranges else F.lit(False)
