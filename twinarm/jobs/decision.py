"""Restartable job that produces a rollout recommendation from the two raw exports."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinarm.concurrency import map_concurrently
from twinarm.functions.csv_fields import DEFAULT_FORMAT, CsvFormat
from twinarm.operators.cleaning import clean_exposures
from twinarm.operators.populations import deduplicate_users
from twinarm.operators.significance import count_arms, with_decision, with_z_test
from twinarm.session import create_local_dataframe
from twinarm.sources.batch_table import BatchTable
from twinarm.sources.csv_exports import (
    CsvExport,
    column_types,
    open_export,
    profile_exports,
    read_exports,
)
from twinarm.sources.files import Files
from twinarm.sources.inputs import EXPOSURE_SCHEMA, LOOKUP_SCHEMA

logger = logging.getLogger(__name__)

EXPORT_SCHEMAS = {"ab_data": EXPOSURE_SCHEMA, "countries": LOOKUP_SCHEMA}
DECISION_SCHEMA = """
    exposure_rows bigint, lookup_rows bigint, clean_rows bigint,
    control_users bigint, treatment_users bigint, control_conversions bigint, treatment_conversions bigint,
    lift_pct_points double, z double, p_value double, decision string
"""


@dataclass(frozen=True)
class Decision:
    """Job outcome: a one-row `result`, or an empty `result` with validation errors in `problems`."""

    result: DataFrame
    problems: list[str]


def _validate_exports(
    spark: SparkSession, exports: dict[str, CsvExport], csv_format: CsvFormat
) -> list[str]:
    problems = []
    for name, profile in zip(
        exports, profile_exports(spark, list(exports.values()), csv_format)
    ):
        expected_types = column_types(EXPORT_SCHEMAS[name])
        if problem := profile.missing_problem(expected_types) or profile.record_problem(
            expected_types
        ):
            problems.append(f"{name}.csv: {problem}")
    return problems


def _row_count(table: BatchTable) -> Column:
    return table.read().agg(F.count("*")).scalar()


def decide_from_exports(
    spark: SparkSession,
    data_folder: str,
    work_folder: str,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> Decision:
    """Load `ab_data.csv` and `countries.csv`, clean and deduplicate them, and test the lift.

    The tables `ab_data`, `countries`, `ab_data_clean` and `decision` are kept in `work_folder`, each
    under the fingerprint of the files that it came from. A second run skips the finished steps and
    redoes those whose files or format have changed. If either export is faulty, nothing is stored.
    """
    files = Files(spark)
    entries = {name: files.find(f"{data_folder}/{name}.csv") for name in EXPORT_SCHEMAS}
    exports = {
        name: open_export(spark, entry) for name, entry in entries.items() if entry
    }
    versions = {name: export.version(csv_format) for name, export in exports.items()}
    raw_tables = {
        name: BatchTable(spark, f"{work_folder}/{name}", schema)
        for name, schema in EXPORT_SCHEMAS.items()
    }
    pending_exports = {
        name: export
        for name, export in exports.items()
        if versions[name] not in raw_tables[name]
    }

    problems = [f"{name}.csv: no such file" for name in entries if name not in exports]
    problems += _validate_exports(spark, pending_exports, csv_format)
    if problems:
        logger.error("no decision from %s: %s", data_folder, "; ".join(problems))
        return Decision(create_local_dataframe(spark, [], DECISION_SCHEMA), problems)

    def load_export(name: str) -> None:
        df = read_exports(
            spark, [exports[name]], column_types(EXPORT_SCHEMAS[name]), csv_format
        )
        raw_tables[name].replace(versions[name], df)

    map_concurrently(spark, load_export, pending_exports)

    clean_table = BatchTable(spark, f"{work_folder}/ab_data_clean", EXPOSURE_SCHEMA)
    clean_table.replace(
        versions["ab_data"], clean_exposures(raw_tables["ab_data"].read())
    )

    users = deduplicate_users(clean_table.read(), raw_tables["countries"].read())
    result = with_decision(with_z_test(count_arms(users))).withColumns(
        {
            "exposure_rows": _row_count(raw_tables["ab_data"]),
            "lookup_rows": _row_count(raw_tables["countries"]),
            "clean_rows": _row_count(clean_table),
        }
    )
    decision_table = BatchTable(spark, f"{work_folder}/decision", DECISION_SCHEMA)
    decision_table.replace("+".join(versions.values()), result)
    return Decision(decision_table.read(), [])
