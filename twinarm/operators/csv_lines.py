"""Parse and validate CSV exports whose lines are stored as table rows rather than files.

`lines` has `line_id`, `file_path` and `line_text`; `files` has `file_path` and `header_line`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinarm.functions.arithmetic import total
from twinarm.functions.csv_fields import (
    column_names,
    is_blank,
    is_type_mismatch,
    split_fields,
    parse_field,
    unquoted,
)
from twinarm.operators.joins import join_dimension

INTEGER_COLUMNS = ("user_id", "converted")


def with_header(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add `header`, the column names of each line's file; null if the file is unknown or has no header."""
    headers = files.select(
        "file_path", column_names(F.col("header_line")).alias("header")
    )
    return join_dimension(lines, headers, ["file_path"], "left")


def _with_raw_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a column per name with the unquoted field at its first header position, or null if missing."""
    fields = {
        name: F.get("fields", (F.array_position("header", name) - 1).cast("int"))
        for name in names
    }
    return lines.withColumns(fields).withColumns(
        {name: unquoted(F.col(name)) for name in names}
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add `fields` and, for lines that would fail to load, a rejection `reason`. Requires the `header` column."""
    text = F.col("line_text")
    reason = (
        F.when(is_blank(text), None)
        .when(F.isnull("header"), "no_header")
        .when(F.size("fields") > F.size("header"), "surplus_fields")
    )
    for name in INTEGER_COLUMNS:
        reason = reason.when(is_type_mismatch(F.col(name), "bigint"), f"bad_{name}")
    lines_with_fields = _with_raw_fields(
        lines.withColumn("fields", split_fields(text)), INTEGER_COLUMNS
    )
    # The explode blocks predicate pushdown, which would re-split the line for every field the filter reads.
    return lines_with_fields.withColumn("reason", F.explode(F.array(reason))).drop(
        *INTEGER_COLUMNS
    )


def parse_valid_records(validated_lines: DataFrame, schema: str) -> DataFrame:
    """Parse the valid, non-blank lines from `validate_lines` using `schema`, keeping `line_id` and `file_path`."""
    columns = StructType.fromDDL(schema)
    valid_lines = validated_lines.filter(
        F.isnull("reason") & ~is_blank(F.col("line_text"))
    )
    values = [
        parse_field(F.col(column.name), column.dataType.simpleString()).alias(
            column.name
        )
        for column in columns
    ]
    return _with_raw_fields(valid_lines, columns.names).select(
        "line_id", "file_path", *values
    )


def _filter_loadable_files(files: DataFrame, data_dir: str) -> DataFrame:
    """Return the files that are eligible for loading and have a header, each with its target table name."""
    path = F.col("file_path")
    filename = F.substring_index(path, "/", -1)
    is_extra = ~path.startswith(f"{data_dir}/")
    is_direct_child = path == F.concat(F.lit(f"{data_dir}/"), filename)
    return (
        files.filter(path.endswith(".csv") & (is_extra | is_direct_child))
        .select(
            "file_path",
            F.translate(
                F.lower(F.regexp_replace(filename, r"[.]csv\z", "")), " -", "__"
            ).alias("table_name"),
            column_names(F.col("header_line")).alias("header"),
            is_extra.alias("is_extra"),
        )
        .filter(F.isnotnull("header"))
    )


def header_drift(
    lines: DataFrame, files: DataFrame, data_dir: str = "data"
) -> DataFrame:
    """Report each file's schema drift from its table's first file, and count records with too few or many fields."""
    headers = _filter_loadable_files(files, data_dir)
    baselines = headers.groupBy("table_name").agg(
        F.min(F.struct("is_extra", "file_path", "header")).alias("base")
    )

    text = F.col("line_text")
    num_fields = F.col("width")
    field_counts = (
        lines.filter(~is_blank(text))
        .groupBy("file_path", F.size(split_fields(text)).alias("width"))
        .count()
    )
    record_counts = {
        "records": total("count"),
        "short_records": total(F.when(num_fields < F.size("header"), F.col("count"))),
        "long_records": total(F.when(num_fields > F.size("header"), F.col("count"))),
    }
    header = F.col("header")
    base_header = F.col("base.header")
    return (
        headers.join(field_counts, "file_path", "left")
        .groupBy("file_path", "table_name", "header")
        .agg(*(count.alias(name) for name, count in record_counts.items()))
        .join(baselines, "table_name")
        .select(
            "file_path",
            "table_name",
            F.col("base.file_path").alias("base_path"),
            F.sort_array(F.array_except(base_header, header)).alias("missing_columns"),
            F.sort_array(F.array_except(header, base_header)).alias("unknown_columns"),
            (
                F.array_intersect(header, base_header)
                != F.array_intersect(base_header, header)
            ).alias("reordered"),
            *record_counts,
        )
    )
