"""Jobs that save cleaned data and quarantine rejected records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinarm.operators import audits
from twinarm.operators.cleaning import clean_exposures, rejected_exposures
from twinarm.operators.csv_lines import with_header, validate_lines
from twinarm.operators.joins import join_dimension
from twinarm.operators.populations import weighted_outcomes
from twinarm.scratch import checkpoint_dataframe, temporary_path
from twinarm.sources.catalog import (
    check_table_absent,
    new_contents,
    read_table,
    save_table,
    save_tables,
)
from twinarm.sources.ordered import write_with_row_numbers

CLEAN_TABLE = "ab_data_clean"


def audit_and_clean(
    exposures: DataFrame, countries: DataFrame, schema: str, *, replace: bool = False
) -> DataFrame:
    """Save the exposures whose page matches their arm, along with audits of the raw and cleaned rows.

    Returns the saved table. If it already exists and `replace` is false, raises `TableExistsError` before
    writing anything. The table is published after its audits, so an interrupted run is safe to retry.
    """
    spark = exposures.sparkSession
    group_cols = ["country"]
    if not replace:
        check_table_absent(spark, schema, CLEAN_TABLE)
    with new_contents(clean_exposures(exposures), schema, CLEAN_TABLE) as clean_df:
        joined_df = weighted_outcomes(clean_df, countries, group_cols)
        audit_builders = {
            "arm_split_by_country": partial(
                audits.arm_split, joined_df, group_cols, weight="weight"
            ),
            "assignment_audit": partial(audits.assignment_audit, exposures),
            "arm_split": partial(audits.arm_split, clean_df),
            "country_counts": partial(audits.country_counts, countries),
        }
        save_tables(spark, schema, audit_builders)
    return read_table(spark, CLEAN_TABLE, schema=schema)


def quarantine_exposures(exposures: DataFrame, schema: str) -> DataFrame:
    """Save rejected exposures and their rejection reasons to `ab_data_rejected`, and return the table."""
    return save_table(rejected_exposures(exposures), schema, "ab_data_rejected")


def _with_line_numbers(
    selected_lines: DataFrame, all_lines: DataFrame, path: str
) -> DataFrame:
    """Add per-file line numbers, counting the header as line 1. Only IDs are sorted and staged at `path`."""
    sort_cols = ["file_path", "line_id"]
    numbered_lines = write_with_row_numbers(
        all_lines.select(*sort_cols), sort_cols, path
    )
    file_offsets = checkpoint_dataframe(
        numbered_lines.groupBy("file_path").agg(F.min("row_no").alias("first_row_no"))
    )
    joined_df = selected_lines.join(
        numbered_lines.select("line_id", "row_no"), "line_id"
    )
    return join_dimension(joined_df, file_offsets, ["file_path"]).withColumn(
        "line_number", F.col("row_no") - F.col("first_row_no") + 2
    )


def quarantine_lines(lines: DataFrame, files: DataFrame, schema: str) -> DataFrame:
    """Validate export lines and split them into the `csv_lines_accepted` and `csv_lines_rejected` tables.

    Returns the rejected lines, each with its file path, line number and the reason it would fail to load.
    """
    spark = lines.sparkSession
    validated_lines = validate_lines(with_header(lines, files))

    def build_rejected(path: str) -> DataFrame:
        invalid_lines = _with_line_numbers(
            validated_lines.filter(F.isnotnull("reason")), lines, path
        )
        return invalid_lines.select(
            "line_id", "file_path", "line_number", "reason", "line_text"
        )

    def build_accepted() -> DataFrame:
        return validated_lines.filter(F.isnull("reason")).select(*lines.columns)

    with temporary_path(spark, "line-numbers") as path:
        builders = {
            "csv_lines_rejected": partial(build_rejected, path),
            "csv_lines_accepted": build_accepted,
        }
        return save_tables(spark, schema, builders)["csv_lines_rejected"]
