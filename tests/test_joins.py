"""Check that salted joins, running aggregates and ordered writes match their plain equivalents while avoiding skew."""

from __future__ import annotations

import random
import statistics
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, executed_plan, settings, to_tuples
from twinarm.operators.joins import (
    fits_broadcast,
    join_dimension,
    prefilter_by_keys,
    salted_join,
)
from twinarm.operators.running import with_running_max, with_running_sums
from twinarm.sources.ordered import write_with_row_numbers

# (left, right) row counts for each join key.
ROW_COUNTS_BY_KEY = {
    1: (90, 2),
    2: (2, 90),
    3: (40, 30),
    4: (60, 0),
    5: (0, 60),
    None: (50, 70),
    6: (1, 1),
    7: (1, 0),
}


def side(frame, side_index, value_column):
    rows = [
        (key, i // 2)
        for key, counts in ROW_COUNTS_BY_KEY.items()
        for i in range(counts[side_index])
    ]
    return frame(
        random.Random(side_index).sample(rows, len(rows)),
        f"key bigint, {value_column} bigint",
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("rows_per_salt", [1, 10, 10_000])
def test_salted_join_matches_unsalted_join(frame, how, rows_per_salt):
    left = side(frame, 0, "a")
    right = side(frame, 1, "b")
    salted = salted_join(left, right, ["key"], how, rows_per_salt=rows_per_salt)
    assert salted.columns == ["key", "a", "b"]
    assert_rows(salted, to_tuples(left.join(right, "key", how)))


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_side, hot_key):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(hot_key)
    skewed = spark.range(0, 90_000, 1, 32).select(key.alias("id"))
    left, right = (skewed, spark.range(90_000))[:: 1 if hot_side == "left" else -1]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            largest_partition_share(
                salted_join(left, right, ["id"], "left", rows_per_salt=1_000)
            )
            < 0.2
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_balances_many_to_many_key_with_identical_rows(spark, how):
    df = spark.range(0, 204_000, 1, 1).selectExpr("greatest(id - 3999, 0) AS id")
    sizes = [
        size
        for _, size in salted_join(df, df, ["id"], how)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 4_000**2 + 200_000
    assert len(sizes) == 8 and max(sizes) < 3 * statistics.median(sizes)


def test_salted_join_balances_thousands_of_hot_keys(spark):
    df = spark.range(60_000).selectExpr("if(id < 2000, -1, id % 2000) AS id")
    joined = salted_join(df, df, ["id"], rows_per_salt=100)
    sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 2_000**2 + 2_000 * 29**2
    assert len(sizes) == 8 and max(sizes) < 2 * statistics.median(sizes)


def test_salted_join_rejects_unsupported_join_types(spark):
    with pytest.raises(ValueError, match="inner or left"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_dimension_is_broadcast_only_within_size_limit(frame):
    facts = side(frame, 0, "a")
    dimension = frame([(1, "x" * 100), (6, "y")], "key bigint, name string")
    assert fits_broadcast(dimension)
    assert not fits_broadcast(dimension, max_bytes=100)
    shuffled = join_dimension(facts, dimension, ["key"], "left", broadcast=False)
    assert "Broadcast" not in executed_plan(shuffled)
    assert_rows(shuffled, to_tuples(join_dimension(facts, dimension, ["key"], "left")))


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark):
    df = spark.range(-2, 2)
    assert_rows(prefilter_by_keys(df, spark.range(1)), [(0,)])
    assert prefilter_by_keys(df, spark.range(1_000_000)) is df


def test_running_aggregates_handle_block_boundaries_mixed_signs_and_null_groups(frame):
    rng = random.Random(0)
    rows, expected_sums, expected_maxima = [], [], []
    for group in ("a", None):
        sort_keys = sorted(
            {
                0.0,
                *(rng.choice([-1, 1]) * 10 ** rng.uniform(-7, 11) for _ in range(300)),
            }
        )
        sort_keys += [1e12 + offset for offset in range(50)]
        values = [rng.randrange(-5, 1000) for _ in sort_keys]
        group_rows = [
            (group, sort_key, value) for sort_key, value in zip(sort_keys, values)
        ]
        rows += group_rows
        expected_sums += [
            (*row, cumsum, sum(values))
            for row, cumsum in zip(group_rows, accumulate(values))
        ]
        expected_maxima += [
            (*row, cummax, max(values))
            for row, cummax in zip(group_rows, accumulate(values, max))
        ]
    df = frame(rng.sample(rows, len(rows)), "group string, place double, value bigint")
    assert_rows(with_running_sums(df, ["group"], "place", ["value"]), expected_sums)
    assert_rows(with_running_max(df, ["group"], "place", "value"), expected_maxima)


def test_ordered_write_is_globally_sorted_and_balanced_with_duplicate_keys(
    spark, tmp_path
):
    value = F.when(F.col("id") % 3 > 0, F.hash("id")).otherwise(0).alias("value")
    df = spark.range(0, 30_000, 1, 16).select(value)
    numbered = write_with_row_numbers(df, [F.desc("value")], str(tmp_path / "out"))

    rows_by_file = [
        to_tuples(pq.read_table(path))
        for path in sorted(Path(tmp_path / "out").glob("part-*"))
    ]
    expected = sorted(to_tuples(df), reverse=True)
    assert sum(rows_by_file, []) == expected
    assert max(map(len, rows_by_file)) < 0.2 * len(expected)
    assert_rows(numbered, [(row_no, *row) for row_no, row in enumerate(expected, 1)])
