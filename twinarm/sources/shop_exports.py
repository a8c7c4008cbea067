"""Readers for the shop's CSV exports that schema inference cannot parse correctly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinarm.functions.csv_fields import CsvFormat, null_tokens_except
from twinarm.sources.csv_exports import read_csv, list_export_candidates
from twinarm.sources.files import Files
from twinarm.sources.inputs import LOOKUP_SCHEMA

VISIT_DETAILS_SCHEMA = "user_id bigint, load_seconds double, is_mobile boolean, seen_at timestamp_ntz, exit_note string"
LOOKUP_FILE_NAME = "countries.csv"

# `NA` is Namibia's country code, so it must not be parsed as null.
LOOKUP_NULL_TOKENS = null_tokens_except("NA")


def read_visit_details(spark: SparkSession, path: str) -> DataFrame:
    """Read the visit details export, preserving 64-bit IDs and free text. Invalid values become null."""
    return read_csv(spark, [path], VISIT_DETAILS_SCHEMA, CsvFormat(infinity=False))


def read_lookup_exports(
    spark: SparkSession,
    directory: str,
    null_tokens: tuple[str, ...] = LOOKUP_NULL_TOKENS,
) -> DataFrame:
    """Read all lookup exports under a directory using each file's own header, and add a `file_path` column."""
    paths = [
        entry.path
        for entry in list_export_candidates(Files(spark), directory)
        if entry.name == LOOKUP_FILE_NAME
    ]
    return read_csv(
        spark, paths, LOOKUP_SCHEMA, CsvFormat(null_tokens), path_column="file_path"
    )
