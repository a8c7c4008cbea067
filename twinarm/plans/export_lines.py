"""Pre-load validation of CSV exports stored as a table of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinarm.jobs.cleaning import quarantine_lines
from twinarm.operators.csv_lines import header_drift
from twinarm.plans.common_sql import CSV_REASON, CSV_RECORDS
from twinarm.sources.catalog import scratch_schema
from twinarm.sources.inputs import read_input


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that would fail to load, recording their file, line number and rejection reason."""
    lines_df, files_df = (
        read_input(spark, data_dir, name) for name in ("csv_lines", "csv_files")
    )
    return quarantine_lines(lines_df, files_df, scratch_schema(spark, "quarantine"))


CSV_QUARANTINE_SQL = f"""
    {CSV_RECORDS}
    SELECT line_id, file_path, line_number, {CSV_REASON} AS reason, line_text
    FROM records
    JOIN (SELECT line_id, 1 + row_number() OVER (PARTITION BY file_path ORDER BY line_id) AS line_number FROM csv_lines)
        USING (line_id)
    WHERE reason IS NOT NULL
"""


def append_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each file and its table, and count records with too few or too many fields."""
    lines_df, files_df = (
        read_input(spark, data_dir, name) for name in ("csv_lines", "csv_files")
    )
    return header_drift(lines_df, files_df)


APPEND_HEADER_DRIFT_SQL = f"""
    {CSV_RECORDS},
    files AS (
        SELECT file_path, table_name, list_filter(names, lambda name, place: list_position(names, name) = place) AS own
        FROM headers WHERE names IS NOT NULL AND file_path LIKE '%.csv' AND file_path NOT LIKE 'data/%/%'
    ),
    based AS (
        SELECT *, first(file_path) OVER same_table AS base_path, first(own) OVER same_table AS base
        FROM files WINDOW same_table AS (PARTITION BY table_name ORDER BY file_path NOT LIKE 'data/%', file_path)
    )
    SELECT file_path, table_name, base_path,
           list_sort(list_filter(base, lambda name: NOT list_contains(own, name))) AS missing_columns,
           list_sort(list_filter(own, lambda name: NOT list_contains(base, name))) AS unknown_columns,
           list_filter(own, lambda name: list_contains(base, name))
               <> list_filter(base, lambda name: list_contains(own, name)) AS reordered,
           count(line_id) AS records, count(*) FILTER (len(fields) < len(names)) AS short_records,
           count(*) FILTER (has_surplus) AS long_records
    FROM based LEFT JOIN records USING (file_path) GROUP BY ALL
"""
