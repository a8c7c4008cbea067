"""Read, write and manage tables and schemas in the Spark catalog."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from twinarm.concurrency import map_concurrently
from twinarm.scratch import scratch_path
from twinarm.sources.files import Files, escape_glob

logger = logging.getLogger(__name__)

DEFAULT_SCHEMA = "default"

REPLACE = "replace"
APPEND = "append"
FAIL = "fail"
MODES = (REPLACE, APPEND, FAIL)

# Name of the staging table that holds the new data while the target table is dropped.
_STAGING_TABLE_TEMPLATE = "{}__incoming"
_DATA_DIR_PATTERN = re.compile(r".+-[0-9a-f]{32}")

# Ad-hoc joins are not salted, so configure AQE to split skewed partitions aggressively.
_AD_HOC_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


class TableExistsError(Exception):
    """Raised when creating a table that already exists."""


def validate_save_mode(mode: str) -> None:
    """Raise `ValueError` if `mode` is not a supported save mode."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")


def quoted(*parts: str) -> str:
    """Quote and escape a single- or multi-part identifier for use in Spark SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a schema if it does not exist, at `location` or by default in the warehouse directory."""
    statement = f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}"
    if location:
        spark.sql(f"{statement} LOCATION :location", args={"location": location})
    else:
        spark.sql(statement)


def scratch_schema(spark: SparkSession, purpose: str) -> str:
    """Create an empty schema in the shared scratch directory and return its name."""
    schema = f"{purpose}_{uuid.uuid4().hex[:12]}"
    create_schema(spark, schema, scratch_path(spark, purpose))
    return schema


def _finish_replacement(spark: SparkSession, schema: str, table: str) -> bool:
    """Rename the staging table to the dropped target table, and return whether a staging table existed."""
    staging_table = quoted(schema, _STAGING_TABLE_TEMPLATE.format(table))
    if staging_exists := spark.catalog.tableExists(staging_table):
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {quoted(schema, table)}")
    return staging_exists


def table_exists(spark: SparkSession, schema: str, table: str) -> bool:
    """Return whether the table exists, completing an interrupted replacement if necessary."""
    return spark.catalog.tableExists(quoted(schema, table)) or _finish_replacement(
        spark, schema, table
    )


def check_table_absent(spark: SparkSession, schema: str, table: str) -> None:
    """Raise `TableExistsError` if the table exists in the schema."""
    if table_exists(spark, schema, table):
        raise TableExistsError(f"table {schema}.{table} already exists")


def register_external_table(
    spark: SparkSession, schema: str, table: str, path: str, columns: str
) -> None:
    """Register Parquet data in place as an external table. Dropping the table does not delete the files."""
    statement = (
        f"CREATE TABLE {quoted(schema, table)} ({columns}) USING parquet LOCATION :path"
    )
    spark.sql(statement, args={"path": Files(spark).qualify(path)})


@contextmanager
def new_contents(frame: DataFrame, schema: str, table: str) -> Iterator[DataFrame]:
    """Stage a table's new data in a new directory, yield it, and publish it if the `with` block succeeds.

    If the columns are unchanged, the swap is a single catalog update. Otherwise a staging table is registered
    before the old table is dropped, so the next table lookup can complete an interrupted swap.
    The old data directory is not deleted.
    """
    spark = frame.sparkSession
    qualified_name = quoted(schema, table)
    data_dir = (
        f"{spark.catalog.getDatabase(schema).locationUri}/{table}-{uuid.uuid4().hex}"
    )
    frame.write.parquet(data_dir)
    yield spark.read.schema(frame.schema).parquet(escape_glob(data_dir))

    columns = frame.schema.toNullable().toDDL()
    staging_table = _STAGING_TABLE_TEMPLATE.format(table)
    if not table_exists(spark, schema, table):
        register_external_table(spark, schema, table, data_dir, columns)
    elif spark.table(qualified_name).dtypes == frame.dtypes:
        spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION :folder",
            args={"folder": data_dir},
        )
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quoted(schema, staging_table)}")
        register_external_table(spark, schema, staging_table, data_dir, columns)
        spark.sql(f"DROP TABLE {qualified_name}")
        _finish_replacement(spark, schema, table)


def save_table(
    frame: DataFrame, schema: str, table: str, mode: str = REPLACE
) -> DataFrame:
    """Save a DataFrame as a table and return the saved table. A failed write leaves the table unchanged."""
    validate_save_mode(mode)
    spark = frame.sparkSession
    qualified_name = quoted(schema, table)
    if mode == FAIL:
        check_table_absent(spark, schema, table)
    if mode == APPEND and table_exists(spark, schema, table):
        frame.select(
            *map(quoted, spark.table(qualified_name).columns)
        ).write.insertInto(qualified_name)
    else:
        with new_contents(frame, schema, table):
            logger.debug("wrote the new contents of %s.%s", schema, table)
    logger.info("saved %s.%s", schema, table)
    return spark.table(qualified_name)


def unused_folders(spark: SparkSession, schema: str) -> list[str]:
    """List a schema's superseded or unpublished data directories for cleanup."""
    live_dirs = {
        row.data_type.rpartition("/")[2]
        for table in spark.catalog.listTables(schema)
        if not table.isTemporary
        for row in spark.sql(
            f"DESCRIBE EXTENDED {quoted(schema, table.name)}"
        ).collect()
        if row.col_name == "Location"
    }
    entries = Files(spark).children(spark.catalog.getDatabase(schema).locationUri)
    return [
        entry.path
        for entry in entries
        if _DATA_DIR_PATTERN.fullmatch(entry.name) and entry.name not in live_dirs
    ]


def save_tables(
    spark: SparkSession, schema: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build independent DataFrames concurrently, overwrite their tables, and return the saved tables by name."""
    saved_dfs = map_concurrently(
        spark, lambda table: save_table(builders[table](), schema, table), builders
    )
    return dict(zip(builders, saved_dfs))


def read_table(
    spark: SparkSession,
    table: str,
    *,
    schema: str = DEFAULT_SCHEMA,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read a table, selecting all columns if `columns` is None or empty. A `limit` of 0 returns no rows."""
    if not spark.catalog.tableExists(quoted(schema, table)):
        _finish_replacement(spark, schema, table)
    frame = spark.table(quoted(schema, table))
    if columns:
        frame = frame.select(*map(quoted, columns))
    return frame if limit is None else frame.limit(limit)


def read_sql(
    spark: SparkSession,
    query: str,
    parameters: Mapping[str, object] | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Run Spark SQL with `:name` parameters, which are bound as values and never interpolated.

    As in ANSI SQL, `"group"` is a column identifier; by default Spark would parse it as a string literal and
    silently match nothing. Unqualified tables are resolved in `schema`, and skewed join partitions are
    split at runtime. These settings are session-scoped, so the query runs in a clone of the caller's session.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in _AD_HOC_SETTINGS.items():
        session.conf.set(key, value)
    if schema:
        session.catalog.setCurrentDatabase(schema)
    return session.sql(query, args=dict(parameters or {}))
