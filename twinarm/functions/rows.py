"""Column expressions for selecting the first row of a group and exploding one row into several."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_row(order: Sequence[str], *, where: Column | None = None) -> Column:
    """Return an aggregate expression for the first row by `order`, ascending with nulls last.

    The result is a struct with the `order` columns under their original names, or null if no row satisfies
    `where`. Using `min` allows partial aggregation before the shuffle, so even a heavily skewed key
    shuffles only one row per input partition.
    """
    sort_keys = [
        key for name in order for key in (F.isnull(name).alias(f"{name}_is_null"), name)
    ]
    row = F.struct(*sort_keys)
    return F.min(row if where is None else F.when(where, row))


def explode_labelled_rows(
    label_column: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that emits one row per entry of `rows`, with its key in `label_column`."""
    structs = [
        F.struct(
            F.lit(key).alias(label_column),
            *(value.alias(name) for name, value in values.items()),
        )
        for key, values in rows.items()
    ]
    return F.inline(F.array(*structs))
