"""Command-line interface. Commands exit with 0 on success, 1 on failure and 2 on a usage error."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinarm.functions.csv_fields import NULL_TOKENS, CsvFormat
from twinarm.jobs.analysis import run_user_level_analysis
from twinarm.jobs.cleaning import CLEAN_TABLE, audit_and_clean, quarantine_exposures
from twinarm.jobs.datasets import LOOKUP_TABLE
from twinarm.jobs.decision import decide_from_exports
from twinarm.jobs.loading import load_folder
from twinarm.jobs.reporting import run_row_level_reports
from twinarm.jobs.study import RECOMMENDATION_TABLE, InvalidExportsError, run_study
from twinarm.operators.sampling import PREVIEW_ROWS, preview_datasets
from twinarm.plans.registry import PLANS
from twinarm.session import get_session
from twinarm.sources import catalog
from twinarm.sources.csv_exports import write_export
from twinarm.sources.database import (
    SETTING_PREFIX,
    Database,
    read_database_table,
    write_database_table,
)

Arguments = argparse.Namespace

_CELL_WIDTH = 60


class CommandError(Exception):
    """Raised when a CLI command cannot be completed."""


def _show(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> None:
    df.show(num_rows, truncate=_CELL_WIDTH)


def _tables(spark: SparkSession, schema: str, *table_names: str) -> list[DataFrame]:
    return [catalog.read_table(spark, name, schema=schema) for name in table_names]


def _external_database(spark: SparkSession) -> Database:
    if not spark.conf.get(f"{SETTING_PREFIX}url", None):
        raise CommandError(f"name the database with --conf {SETTING_PREFIX}url=...")
    return Database.from_settings(spark)


def _csv_format(arguments: Arguments) -> CsvFormat:
    null_tokens = tuple(
        token for token in arguments.null or NULL_TOKENS if token not in arguments.keep
    )
    return CsvFormat(null_tokens, multi_line=arguments.multi_line)


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load the CSV files in a folder, plus any extra files, into catalog tables."""
    report = load_folder(
        spark,
        arguments.folder,
        arguments.extra,
        mode=arguments.mode,
        schema=arguments.schema,
        csv_format=_csv_format(arguments),
        types=dict(arguments.types),
    )
    if report.failures:
        raise CommandError(
            f"{len(report.failures)} of {len(report.files)} files were not loaded"
        )
    print(report.summary())


def _clean(spark: SparkSession, arguments: Arguments) -> None:
    """Audit ab_data, save valid exposures and quarantine invalid ones."""
    exposures, countries = _tables(spark, arguments.schema, "ab_data", LOOKUP_TABLE)
    audit_and_clean(exposures, countries, arguments.schema)
    quarantine_exposures(exposures, arguments.schema)
    for audit in _tables(spark, arguments.schema, "assignment_audit", "arm_split"):
        _show(audit)


def _report(spark: SparkSession, arguments: Arguments) -> None:
    """Save the six row-level reports."""
    inputs = _tables(spark, arguments.schema, CLEAN_TABLE, LOOKUP_TABLE)
    for name, report in run_row_level_reports(*inputs, arguments.schema).items():
        print(f"{arguments.schema}.{name}")
        _show(report)


def _analyse(spark: SparkSession, arguments: Arguments) -> None:
    """Save the user-level summaries, statistical tests, models and chart data."""
    inputs = _tables(spark, arguments.schema, CLEAN_TABLE, LOOKUP_TABLE)
    run_user_level_analysis(*inputs, arguments.schema).show(
        vertical=True, truncate=False
    )


def _decide(spark: SparkSession, arguments: Arguments) -> None:
    """Go from ab_data.csv and countries.csv to a roll-out recommendation."""
    decision = decide_from_exports(
        spark, arguments.folder, arguments.work_folder, _csv_format(arguments)
    )
    if decision.problems:
        raise CommandError("the exports are not fit for a decision")
    decision.result.show(vertical=True, truncate=False)


def _study(spark: SparkSession, arguments: Arguments) -> None:
    """Go from ab_data.csv and countries.csv to saved audits, reports, models and findings."""
    _show(
        run_study(
            spark, arguments.folder, arguments.schema, _csv_format(arguments)
        ).orderBy(F.desc("clean_rows"))
    )
    _show(*_tables(spark, arguments.schema, RECOMMENDATION_TABLE))


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Export a table to a new folder of CSV part files."""
    write_export(*_tables(spark, arguments.schema, arguments.table), arguments.path)


def _list_unused_folders(spark: SparkSession, arguments: Arguments) -> None:
    """List folders orphaned by replaced tables or incomplete writes. Safe to delete while no job is running."""
    for folder in catalog.unused_folders(spark, arguments.schema):
        print(folder)


def _table(spark: SparkSession, arguments: Arguments) -> None:
    """Show rows of a table."""
    df = catalog.read_table(
        spark, arguments.table, schema=arguments.schema, columns=arguments.columns
    )
    _show(df, arguments.limit)


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a SQL query with named parameters (:name)."""
    _show(
        catalog.read_sql(
            spark, arguments.query, dict(arguments.param), schema=arguments.schema
        ),
        arguments.limit,
    )


def _preview(spark: SparkSession, arguments: Arguments) -> None:
    """Show the size and sample rows of the clean exposures, the country lookup and their join."""
    preview = preview_datasets(
        *_tables(spark, arguments.schema, CLEAN_TABLE, LOOKUP_TABLE), arguments.limit
    )
    _show(preview.orderBy("dataset", "row_no"), 3 * arguments.limit)


def _push(spark: SparkSession, arguments: Arguments) -> None:
    """Copy a catalog table to the external database over JDBC."""
    df = catalog.read_table(spark, arguments.table, schema=arguments.schema)
    write_database_table(df, _external_database(spark), arguments.table)


def _import_table(spark: SparkSession, arguments: Arguments) -> None:
    """Copy a table from the external database into the catalog over JDBC."""
    df = read_database_table(
        spark, _external_database(spark), arguments.table, arguments.split_on
    )
    catalog.create_schema(spark, arguments.schema)
    catalog.save_table(df, arguments.schema, arguments.table, arguments.mode)


def _run_plan(spark: SparkSession, arguments: Arguments) -> None:
    """Run a registered plan on a folder of Parquet inputs."""
    plan = PLANS[arguments.plan]
    plan_params = inspect.signature(plan).parameters
    if arguments.state and "folder" not in plan_params:
        raise CommandError(f"{arguments.plan} keeps no state")
    if arguments.files_per_batch and "files_per_batch" not in plan_params:
        raise CommandError(f"{arguments.plan} is not a stream")
    options = {"folder": arguments.state, "files_per_batch": arguments.files_per_batch}
    result = plan(
        spark,
        arguments.data_dir,
        **{name: value for name, value in options.items() if value},
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        _show(result, arguments.limit)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    token_kwargs = {"action": "append", "default": [], "metavar": "TOKEN"}
    shared_options = {
        "--conf": {**key_value_kwargs, "help": "a Spark setting"},
        "--schema": {
            "default": catalog.DEFAULT_SCHEMA,
            "help": "the catalog schema (default: %(default)s)",
        },
        "--limit": {
            "type": int,
            "default": PREVIEW_ROWS,
            "help": "rows to show (default: %(default)s)",
        },
        "--mode": {
            "choices": catalog.MODES,
            "required": True,
            "help": "what to do if a table exists",
        },
        "--null": {**token_kwargs, "help": "a null token, instead of the usual ones"},
        "--keep": {**token_kwargs, "help": "read this usual null token as a value"},
        "--multi-line": {
            "action": "store_true",
            "help": "allow line breaks inside quoted fields",
        },
    }
    csv_options = ("--null", "--keep", "--multi-line")
    parser = argparse.ArgumentParser(
        prog="twinarm", description="Load, audit and analyse two-arm web experiments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in (*options, "--conf"):
            subparser.add_argument(option, **shared_options[option])
        return subparser

    load = add_command("load", _load, "--mode", "--schema", *csv_options)
    load.add_argument("folder")
    load.add_argument("extra", nargs="*")
    load.add_argument(
        "--types",
        **key_value_kwargs,
        help="declare a table's columns, as in visits='id bigint, zip string'",
    )
    add_command("clean", _clean, "--schema")
    add_command("report", _report, "--schema")
    add_command("analyse", _analyse, "--schema")
    decide = add_command("decide", _decide, *csv_options)
    decide.add_argument("folder")
    decide.add_argument(
        "work_folder", help="where the job keeps its tables; reuse it to resume"
    )
    add_command("study", _study, "--schema", *csv_options).add_argument("folder")
    export = add_command("export", _export, "--schema")
    export.add_argument("table")
    export.add_argument("path")
    add_command("unused", _list_unused_folders, "--schema")
    table = add_command("table", _table, "--schema", "--limit")
    table.add_argument("table")
    table.add_argument("--columns", nargs="*")
    sql = add_command("sql", _sql, "--schema", "--limit")
    sql.add_argument("query")
    sql.add_argument("--param", **key_value_kwargs)
    add_command("preview", _preview, "--schema", "--limit")
    add_command("push", _push, "--schema").add_argument("table")
    pull = add_command("pull", _import_table, "--mode", "--schema")
    pull.add_argument("table")
    pull.add_argument(
        "--split-on", metavar="COLUMN", help="an integer column to read in parallel by"
    )
    run = add_command("run", _run_plan, "--limit")
    run.add_argument("plan", choices=PLANS, metavar="plan", help="one of: %(choices)s")
    run.add_argument("data_dir")
    run.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run.add_argument(
        "--state", help="where a stream or merge keeps its tables; reuse it to resume"
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="the most files in one micro-batch of a stream",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    # Default to the Hive metastore so that tables persist after the command exits.
    spark = SparkSession.getActiveSession() or get_session(
        {"spark.sql.catalogImplementation": "hive", **dict(arguments.conf)}
    )
    try:
        arguments.action(spark, arguments)
    except (
        CommandError,
        InvalidExportsError,
        FileNotFoundError,
        catalog.TableExistsError,
        AnalysisException,
    ) as error:
        print(f"twinarm: {error}", file=sys.stderr)
        return 1
    return 0
