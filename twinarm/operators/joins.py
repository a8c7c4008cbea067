"""Skew-aware equi-joins using salting and broadcasting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampNTZType

from twinarm.functions.arithmetic import total
from twinarm.sources.catalog import quoted

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 20_000

# The sampling rate is chosen to yield this many rows per salt bucket. A key whose join output would fill
# many buckets then appears in the sample of at least one side.
_SAMPLED_ROWS_PER_SALT = 400

# With keys ranked by output size, the n-th produces at most 1/n of the output. Both the number of hot keys and
# the salts per key are therefore capped at this many per shuffle partition, as more would not help.
_SHARES_PER_TASK = 16

# Per-row overhead in a broadcast hash table, excluding the contents of strings and arrays.
_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 8
_FIXED_WIDTH = (BooleanType, NumericType, TimestampNTZType)

# Maps each hot key's hash to its number of salt buckets.
SaltCounts = dict[int, int]


def _find_hot_keys(
    sides: Sequence[DataFrame], on: Sequence[str], rows_per_salt: int
) -> tuple[SaltCounts, SaltCounts, bool]:
    """Return salt counts for the highest-output keys, each under its larger side, and whether any is many-to-many."""
    sample_rate = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    max_splits = _SHARES_PER_TASK * int(
        sides[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    samples = (
        side.select(*on)
        .sample(sample_rate, i)
        .select(F.xxhash64(*on).alias("digest"), F.lit(i).alias("side"))
        for i, side in enumerate(sides)
    )
    left_rows, right_rows = (
        F.count_if(F.col("side") == i) / sample_rate for i in (0, 1)
    )
    max_rows = F.greatest(left_rows, right_rows)
    min_rows = F.least(left_rows, right_rows)
    # Pad the smaller side's estimate: sampling may have missed rows, and extra salts are cheap.
    padding = 1 / sample_rate if len(sides) > 1 else 1
    num_salts = F.least(
        F.ceil(max_rows * (min_rows + padding) / rows_per_salt),
        F.ceil(max_rows),
        F.lit(max_splits),
    )
    hot_keys = (
        reduce(DataFrame.union, samples)
        .groupBy("digest")
        .agg(
            num_salts.alias("salts"),
            (right_rows > left_rows).cast("int").alias("side"),
            (min_rows * sample_rate > 1).alias("multiplies"),
            (max_rows * F.greatest(min_rows, F.lit(1))).alias("output"),
        )
        .filter(F.col("salts") > 1)
        .orderBy(F.desc("output"))
        .take(max_splits)
    )
    salt_counts_by_side = ({}, {})
    for key in hot_keys:
        salt_counts_by_side[key.side][key.digest] = key.salts
    return *salt_counts_by_side, any(key.multiplies for key in hot_keys)


def _salt_count(on: Sequence[str], hot_keys: SaltCounts) -> Column:
    """Return the number of salt buckets for the row's join key, or 1 if the key is not hot."""
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    map_entries = ", ".join(
        f"{key}L, {num_salts}" for key, num_salts in hot_keys.items()
    )
    return F.expr(
        f"if({key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)}), map({map_entries})[{key_hash}], 1)"
    )


def _with_salt(
    df: DataFrame,
    on: Sequence[str],
    hot_keys: SaltCounts,
    other_hot_keys: SaltCounts,
    many_to_many: bool,
) -> DataFrame:
    """Salt the rows with this side's hot keys, and replicate those with the other side's hot keys once per salt.

    A retried task must assign the same salts regardless of row order, so salts are derived from the row values
    and partition ID. Identical rows within a partition then share a salt, which only matters for many-to-many
    joins. In that case, rows are sorted so that salts can be assigned round-robin.
    """
    salt = F.lit(0)
    if hot_keys:
        num_salts = _salt_count(on, hot_keys)
        salt_source = F.xxhash64(F.spark_partition_id(), *map(quoted, df.columns))
        if many_to_many:
            df = df.sortWithinPartitions(
                F.when(num_salts > 1, F.xxhash64(*map(quoted, df.columns)))
            )
            salt_source = F.monotonically_increasing_id() + F.hash(
                F.spark_partition_id()
            )
        salt = F.pmod(salt_source, num_salts).cast("int")
    df = df.withColumn("_salt", salt)
    if not other_hot_keys:
        return df
    return df.withColumn(
        "_salt",
        F.explode(
            F.sequence("_salt", F.col("_salt") + _salt_count(on, other_hot_keys) - 1)
        ),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    right_is_aggregated: bool = False,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return the same rows as `left.join(right, on, how)`, salting hot keys to spread them across tasks.

    A sampling pass over the join keys detects hot keys. The estimate affects only partitioning,
    never the result. Neither side is broadcast, as both may grow with the data.

    Args:
        how: `inner` or `left`.
        right_is_aggregated: Whether the right side has few rows per key, so the sampling pass can skip it.
        rows_per_salt: Target number of output rows per salt bucket of a key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, not {how!r}")
    on = list(on)
    right = right.dropna(subset=on)
    if how == "inner":
        left = left.dropna(subset=on)

    sides = [left] if right_is_aggregated else [left, right]
    left_hot_keys, right_hot_keys, many_to_many = _find_hot_keys(
        sides, on, rows_per_salt
    )
    if not (left_hot_keys or right_hot_keys):
        return left.join(right.hint("merge"), on, how)

    left = _with_salt(left, on, left_hot_keys, right_hot_keys, many_to_many)
    right = _with_salt(
        right, on, right_hot_keys, left_hot_keys, many_to_many
    ).withColumn("_matched", F.lit(True))
    if many_to_many:
        # Pin the partition count: AQE only sees input sizes and would otherwise coalesce the salted partitions.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left, right = (
            side.repartition(num_partitions, *on, "_salt") for side in (left, right)
        )
    joined = left.join(right.hint("merge"), [*on, "_salt"], how)
    if how == "left" and right_hot_keys:
        # Drop unmatched replicas: their key exists on the right, so the left row matches under another salt.
        joined = joined.filter(
            F.isnotnull("_matched") | (_salt_count(on, right_hot_keys) == 1)
        )
    return joined.drop("_salt", "_matched")


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan the DataFrame to estimate its size and return whether it is small enough to broadcast."""
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    byte_lengths = (
        F.zeroifnull(F.octet_length(df[name].cast("string")))
        for name in variable_width_cols
    )
    row_bytes = sum(
        byte_lengths, F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))
    )
    return df.agg(total(row_bytes)).first()[0] <= max_bytes


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` to `keys` with a broadcast semi-join to reduce the shuffle in a downstream join.

    If `keys` is too large to broadcast, filtering would need its own shuffle, so `df` is returned unchanged.
    """
    return (
        df.join(F.broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else df
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    broadcast: bool | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per key, using a broadcast join if it fits and a salted join otherwise.

    Pass an earlier `fits_broadcast` result as `broadcast` to skip estimating the dimension's size.
    """
    if fits_broadcast(dimension) if broadcast is None else broadcast:
        return facts.join(F.broadcast(dimension), list(on), how)
    return salted_join(facts, dimension, on, how, right_is_aggregated=True)
