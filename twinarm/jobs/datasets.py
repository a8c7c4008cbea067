"""Load and export the base datasets used for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinarm.jobs.cleaning import CLEAN_TABLE
from twinarm.operators.populations import with_countries
from twinarm.sources.catalog import DEFAULT_SCHEMA, read_table
from twinarm.sources.ordered import write_with_row_numbers

LOOKUP_TABLE = "countries"


def load_project_datasets(
    spark: SparkSession,
    *,
    schema: str = DEFAULT_SCHEMA,
    ab_table: str = CLEAN_TABLE,
    countries_table: str = LOOKUP_TABLE,
) -> dict[str, DataFrame]:
    """Return the `ab_data_clean` and `countries` tables, plus `joined`: exposures left-joined to countries."""
    clean_df, countries = (
        read_table(spark, table, schema=schema) for table in (ab_table, countries_table)
    )
    return {
        CLEAN_TABLE: clean_df,
        LOOKUP_TABLE: countries,
        "joined": with_countries(clean_df, countries, "left"),
    }


def export_sorted(joined_df: DataFrame, path: str) -> DataFrame:
    """Write globally sorted joined exposures to a new folder, and return them with `row_no`.

    Rows are sorted by country descending with nulls first, then by user, duration string, arm and outcome
    ascending with nulls last.
    """
    order = [
        F.desc_nulls_first("country"),
        *map(F.asc_nulls_last, ("user_id", "timestamp", "group", "converted")),
    ]
    return write_with_row_numbers(joined_df, order, path)
