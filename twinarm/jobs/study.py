"""Restartable end-to-end job that loads the two CSV exports and saves audits, reports, models and findings."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinarm.concurrency import map_concurrently
from twinarm.functions.csv_fields import DEFAULT_FORMAT, CsvFormat
from twinarm.jobs.analysis import run_user_level_analysis
from twinarm.jobs.cleaning import CLEAN_TABLE, audit_and_clean
from twinarm.jobs.decision import EXPORT_SCHEMAS
from twinarm.jobs.reporting import run_row_level_reports
from twinarm.operators.populations import deduplicate_users
from twinarm.operators.sensitivity import dedup_sensitivity
from twinarm.operators.significance import summarize_findings, with_decision
from twinarm.scratch import stage_to_parquet, temporary_path
from twinarm.sources import catalog
from twinarm.sources.csv_exports import (
    CsvExport,
    column_types,
    open_export,
    profile_exports,
    read_exports,
)
from twinarm.sources.files import Files

logger = logging.getLogger(__name__)

FINDINGS_TABLE = "findings"
RECOMMENDATION_TABLE = "recommendation"


class InvalidExportsError(Exception):
    """Raised when the exports cannot be loaded. The message gives the reason for each invalid file."""


class _RunCheckpoint:
    """Tracks the completed steps of the schema's latest run. A new input fingerprint starts a fresh run."""

    def __init__(
        self, spark: SparkSession, schema: str, input_fingerprint: str
    ) -> None:
        self._files = Files(spark)
        runs_folder = f"{spark.catalog.getDatabase(schema).locationUri}/_study_runs"
        runs = self._files.children(runs_folder)
        if runs and runs[-1].name.endswith(input_fingerprint):
            self._folder = runs[-1].path
        else:
            self._folder = f"{runs_folder}/{len(runs):09d}-{input_fingerprint}"
            self._files.publish(f"{self._folder}/started", input_fingerprint)

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run a step unless already completed. `action` must be idempotent, as it is checkpointed only on success."""
        if not self._files.find(f"{self._folder}/{step}"):
            action()
            self._files.publish(f"{self._folder}/{step}", step)
            logger.info("finished %s", step)


def _load_exports(
    spark: SparkSession,
    exports: dict[str, CsvExport],
    schema: str,
    csv_format: CsvFormat,
) -> None:
    """Validate both exports before saving either. All columns are saved; required ones use their declared types."""
    types, errors = {}, []
    for name, profile in zip(
        exports, profile_exports(spark, list(exports.values()), csv_format)
    ):
        required_types = column_types(EXPORT_SCHEMAS[name])
        types[name] = profile.storage_types(required_types)
        if error := profile.missing_problem(required_types) or profile.load_problem(
            types[name]
        ):
            errors.append(f"{name}.csv: {error}")
    if errors:
        raise InvalidExportsError("; ".join(errors))

    def save_export(name: str) -> None:
        catalog.save_table(
            read_exports(spark, [exports[name]], types[name], csv_format), schema, name
        )

    map_concurrently(spark, save_export, exports)


def _save_comparisons(
    clean_df: DataFrame, countries: DataFrame, users: DataFrame, schema: str
) -> None:
    catalog.save_table(
        dedup_sensitivity(clean_df, countries, users=users), schema, "dedup_sensitivity"
    )


def _save_conclusions(users: DataFrame, schema: str) -> None:
    findings_df = catalog.save_table(summarize_findings(users), schema, FINDINGS_TABLE)
    overall_df = findings_df.filter(F.isnull("country")).select(
        "finding", "lift_pct_points", "p_value"
    )
    catalog.save_table(with_decision(overall_df), schema, RECOMMENDATION_TABLE)


def run_study(
    spark: SparkSession,
    data_folder: str,
    schema: str,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Load `ab_data.csv` and `countries.csv`, save every result about them in `schema`, and return the findings.

    The results are those of cleaning, the row-level reports and the user-level analysis, `dedup_sensitivity`,
    `findings`, and a `recommendation` that is to roll out only if the new page is better overall. A second
    run skips the finished steps, unless the files or their format have changed.

    Raises:
        FaultyExportsError: A file is missing or would lose a value. No table has been touched.
    """
    entries = {
        name: Files(spark).find(f"{data_folder}/{name}.csv") for name in EXPORT_SCHEMAS
    }
    if missing := [
        f"{name}.csv: no such file" for name, entry in entries.items() if entry is None
    ]:
        raise InvalidExportsError("; ".join(missing))
    exports = {name: open_export(spark, entry) for name, entry in entries.items()}

    catalog.create_schema(spark, schema)
    checkpoint = _RunCheckpoint(
        spark,
        schema,
        "-".join(export.version(csv_format) for export in exports.values()),
    )
    checkpoint.once("load", lambda: _load_exports(spark, exports, schema, csv_format))

    exposures, countries = (
        catalog.read_table(spark, name, schema=schema) for name in EXPORT_SCHEMAS
    )
    checkpoint.once(
        "clean", lambda: audit_and_clean(exposures, countries, schema, replace=True)
    )

    clean_df = catalog.read_table(spark, CLEAN_TABLE, schema=schema)
    with temporary_path(spark, "users") as path:
        # Three sequential steps share the deduplicated users. The first one to run stages them for the others.
        get_users = cache(
            lambda: stage_to_parquet(
                deduplicate_users(clean_df, countries, counted=True), path
            )
        )
        analyses = {
            "analyse": lambda: run_user_level_analysis(
                clean_df, countries, schema, users=get_users()
            ),
            "report": lambda: run_row_level_reports(clean_df, countries, schema),
        }
        map_concurrently(
            spark, lambda step: checkpoint.once(step, analyses[step]), analyses
        )
        checkpoint.once(
            "compare",
            lambda: _save_comparisons(clean_df, countries, get_users(), schema),
        )
        checkpoint.once("conclude", lambda: _save_conclusions(get_users(), schema))
    return catalog.read_table(spark, FINDINGS_TABLE, schema=schema)
