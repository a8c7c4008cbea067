"""Load CSV exports into tables. Each file loads atomically, and a failed file does not block the others."""

from __future__ import annotations

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinarm.concurrency import map_concurrently
from twinarm.functions.csv_fields import DEFAULT_FORMAT, CsvFormat
from twinarm.session import create_local_dataframe
from twinarm.sources import catalog
from twinarm.sources.batch_table import BatchTable
from twinarm.sources.csv_exports import (
    ExportProfile,
    column_types,
    open_export,
    profile_exports,
    read_exports,
    table_name,
    list_export_candidates,
)
from twinarm.sources.files import Entry, Files

logger = logging.getLogger(__name__)

_TABLE_NAME = re.compile(r"[a-z0-9_]+")
_FILE_ERRORS = (Py4JError, PySparkException, csv.Error, ValueError)


@dataclass
class FileLoad:
    """Load status of one file: the number of `rows` loaded, or the `error` that prevented loading."""

    entry: Entry
    profile: ExportProfile | None = None
    error: str | None = None

    @property
    def table(self) -> str:
        return table_name(self.entry.path)

    @property
    def rows(self) -> int:
        return 0 if self.error else self.profile.records


@dataclass(frozen=True)
class LoadReport:
    """Results for all attempted files, in load order."""

    files: Sequence[FileLoad]

    @property
    def failures(self) -> list[FileLoad]:
        return [load for load in self.files if load.error]

    def summary(self) -> str:
        """Return one line with the loaded file and row counts, followed by one line per failure."""
        loaded_count = len(self.files) - len(self.failures)
        row_count = sum(load.rows for load in self.files)
        failure_lines = (
            f"failed: {load.entry.path}: {load.error}" for load in self.failures
        )
        return "\n".join(
            [
                f"loaded {loaded_count} of {len(self.files)} files, {row_count} rows",
                *failure_lines,
            ]
        )

    def to_frame(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return one row per file, with the current row count of its table in `schema` as `table_rows`."""
        rows = [
            (load.entry.path, order, load.table, not load.error, load.rows)
            for order, load in enumerate(self.files, 1)
        ]
        report = create_local_dataframe(
            spark,
            rows,
            "file_path string, load_order int, table_name string, loaded boolean, rows_loaded bigint",
        )
        counts = [
            catalog.read_table(spark, table, schema=schema).agg(
                F.lit(table), F.count("*")
            )
            for table in sorted({load.table for load in self.files})
            if _TABLE_NAME.fullmatch(table)
            and catalog.table_exists(spark, schema, table)
        ]
        sizes = reduce(
            DataFrame.union,
            counts,
            create_local_dataframe(spark, [], "table_name string, table_rows bigint"),
        )
        return report.join(sizes, "table_name", "left").select(
            *report.columns, "table_rows"
        )


def _build_report(loads: Sequence[FileLoad]) -> LoadReport:
    report = LoadReport(loads)
    logger.log(
        logging.WARNING if report.failures else logging.INFO, "%s", report.summary()
    )
    return report


def _mark_failed(loads: Sequence[FileLoad], error: Exception) -> None:
    logger.debug(
        "could not load %s", [load.entry.path for load in loads], exc_info=error
    )
    message = str(getattr(error, "java_exception", error)).partition("\n")[0]
    causes = re.findall(r"^Caused by: (.*)", str(error), re.MULTILINE)
    for load in loads:
        load.error = "; ".join([message, *causes[-1:]])


def _profile_files(
    spark: SparkSession, loads: Sequence[FileLoad], csv_format: CsvFormat
) -> None:
    """Profile the files in one job. On failure, bisect the list to isolate the unreadable files."""
    try:
        profiles = profile_exports(
            spark, [open_export(spark, load.entry) for load in loads], csv_format
        )
    except _FILE_ERRORS as error:
        if len(loads) == 1:
            _mark_failed(loads, error)
        else:
            _profile_files(spark, loads[: len(loads) // 2], csv_format)
            _profile_files(spark, loads[len(loads) // 2 :], csv_format)
        return
    for load, profile in zip(loads, profiles):
        load.profile = profile


def _load_table(
    spark: SparkSession,
    loads: Sequence[FileLoad],
    schema: str,
    mode: str,
    csv_format: CsvFormat,
    ddl: str | None,
) -> None:
    """Validate one table's files in order using their profiles, then write the accepted data in one job."""
    table = loads[0].table
    exists = catalog.table_exists(spark, schema, table)
    types = catalog.read_table(spark, table, schema=schema).dtypes if exists else None
    accepted_loads = []
    for load in loads:
        source_types = load.profile.storage_types(column_types(ddl) if ddl else ())
        target_types = types if types and mode == catalog.APPEND else source_types
        if types and mode == catalog.FAIL:
            load.error = f"table {table} already exists"
        else:
            load.error = load.profile.load_problem(target_types)
        if not load.error:
            accepted_loads.append(load)
            types = target_types
    if not accepted_loads:
        return

    loads_to_write = accepted_loads if mode == catalog.APPEND else accepted_loads[-1:]
    try:
        df = read_exports(
            spark, [load.profile.export for load in loads_to_write], types, csv_format
        )
        catalog.save_table(df, schema, table, mode)
    except _FILE_ERRORS as error:
        _mark_failed(accepted_loads, error)


def load_files(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    mode: str,
    schema: str = catalog.DEFAULT_SCHEMA,
    csv_format: CsvFormat = DEFAULT_FORMAT,
    types: Mapping[str, str] | None = None,
) -> LoadReport:
    """Load each file, in order, into the table named after it.

    Column types are inferred from all values in a file, and each file is validated before its table is modified.

    Args:
        mode: Behaviour when the table exists. `replace` overwrites its schema and data, `append` adds
            rows by column name without changing its schema, and `fail` rejects the file.
        types: Mapping from table name to DDL column definitions that override type inference.

    Raises:
        ValueError: The mode is unknown. Nothing has been loaded.
        FileNotFoundError: A path is missing. Nothing has been loaded.
    """
    catalog.validate_save_mode(mode)
    entries = list(map(Files(spark).find, paths))
    if missing_paths := [path for path, entry in zip(paths, entries) if entry is None]:
        raise FileNotFoundError(f"no such file: {', '.join(missing_paths)}")

    loads = list(map(FileLoad, entries))
    catalog.create_schema(spark, schema)
    for load in loads:
        if not _TABLE_NAME.fullmatch(load.table):
            load.error = f"{load.table!r} is not a valid table name"
    _profile_files(spark, [load for load in loads if not load.error], csv_format)

    loads_by_table = defaultdict(list)
    for load in loads:
        if not load.error:
            loads_by_table[load.table].append(load)

    def load_table(table: str) -> None:
        _load_table(
            spark,
            loads_by_table[table],
            schema,
            mode,
            csv_format,
            (types or {}).get(table),
        )

    map_concurrently(spark, load_table, loads_by_table)
    return _build_report(loads)


def load_folder(
    spark: SparkSession,
    data_folder: str,
    extra_paths: Sequence[str] = (),
    *,
    mode: str,
    schema: str = catalog.DEFAULT_SCHEMA,
    csv_format: CsvFormat = DEFAULT_FORMAT,
    types: Mapping[str, str] | None = None,
) -> LoadReport:
    """Run `load_files` on a folder's top-level `.csv` files, sorted by lowercased name, followed by `extra_paths`.

    Raises `FileNotFoundError` if the folder is missing or contains no `.csv` files.
    """
    csv_entries = [
        entry
        for entry in Files(spark).children(data_folder)
        if entry.name.endswith(".csv")
    ]
    if not csv_entries:
        raise FileNotFoundError(f"no .csv files in {data_folder}")
    paths = [
        entry.path
        for entry in sorted(
            csv_entries, key=lambda entry: (entry.name.lower(), entry.path)
        )
    ]
    return load_files(
        spark,
        [*paths, *extra_paths],
        mode=mode,
        schema=schema,
        csv_format=csv_format,
        types=types,
    )


def append_new_exports(
    spark: SparkSession,
    folder: str,
    name: str,
    table: BatchTable,
    *,
    max_files: int | None = None,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> LoadReport:
    """Recursively find the `.csv` exports for table `name` under `folder` and append those not yet loaded.

    A file's rows and its completion record are committed atomically, so the job is safe to interrupt
    and rerun. Rejected files are revalidated on each run in case they have been fixed.

    Args:
        max_files: Maximum number of files to append in this run.
    """
    loads = [
        FileLoad(entry)
        for entry in list_export_candidates(Files(spark), folder)
        if entry.name.lower().endswith(".csv")
        and table_name(entry.path) == name
        and entry.path not in table
    ]
    _profile_files(spark, loads, csv_format)
    types = table.read().dtypes
    attempted_loads, appended_count = [], 0
    for load in loads:
        if appended_count == max_files:
            break
        attempted_loads.append(load)
        load.error = load.error or load.profile.load_problem(types)
        if not load.error:
            table.append(
                load.entry.path,
                read_exports(spark, [load.profile.export], types, csv_format),
            )
            appended_count += 1
    return _build_report(attempted_loads)
