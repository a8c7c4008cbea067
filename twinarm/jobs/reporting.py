"""Build the six row-level reports in a single run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinarm.operators import reports
from twinarm.scratch import checkpoint_dataframe
from twinarm.sources.catalog import save_tables

# Maps each report's table name to its operator and segment columns.
REPORTS = {
    "conversion_by_arm": (reports.conversion, ()),
    "conversion_by_country": (reports.conversion, ("country",)),
    "time_on_page": (reports.time_on_page, ()),
    "time_on_page_by_country": (reports.time_on_page, ("country",)),
    "session_stats": (reports.session_stats, ()),
    "session_stats_by_country": (reports.session_stats, ("country",)),
}
REPORT_KEYS = ("country", "group", "converted")


def run_row_level_reports(
    clean_df: DataFrame, countries: DataFrame, schema: str
) -> dict[str, DataFrame]:
    """Overwrite the report tables and return them by name. All six reports share a single join."""
    moments = checkpoint_dataframe(
        reports.joined_moments(clean_df, countries, ["country"])
    )
    builders = {
        name: partial(build, moments, segments)
        for name, (build, segments) in REPORTS.items()
    }
    return save_tables(clean_df.sparkSession, schema, builders)


def to_long_format(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union the reports into one row per report row and metric. Missing key columns are null."""

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        keys = [column for column in report.columns if column in REPORT_KEYS]
        values = [
            F.col(column).cast("double").alias(column)
            for column in report.columns
            if column not in keys
        ]
        return report.unpivot(keys, values, "metric", "value").withColumn(
            "report", F.lit(name)
        )

    long_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(unpivot_report, tables, tables.values()),
    )
    return long_df.select("report", *REPORT_KEYS, "metric", "value")
