"""Parallel JDBC reads and writes for tables in an external SQL database."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from twinarm.scratch import scratch_path
from twinarm.session import is_local_mode
from twinarm.sources.catalog import (
    APPEND,
    FAIL,
    REPLACE,
    TableExistsError,
    validate_save_mode,
)

logger = logging.getLogger(__name__)

SETTING_PREFIX = "spark.twinarm.jdbc."

_WRITE_ATTEMPTS = 3
_ROWS_PER_INSERT = 10_000
# Take IDs modulo a prime first, so that evenly spaced IDs still spread across all partitions.
_PARTITION_PRIME = 1_000_003


def _quote_identifier(*parts: str | None) -> str:
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts if part)


def _embedded_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded Derby database, which is only reachable in local mode."""
    db_path = scratch_path(spark, "database")
    if not is_local_mode(spark) or not db_path.startswith("file:"):
        raise RuntimeError(
            f"set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    db_path = db_path.removeprefix("file:")
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_path}.log"
    )
    return f"jdbc:derby:{db_path};create=true"


@dataclass(frozen=True)
class Database:
    """JDBC connection and write settings.

    Attributes:
        mode: Save mode for an existing table: `replace`, `append` or `fail`.
        connections: Maximum number of concurrent tasks reading or writing one table.
        properties: JDBC connection properties, such as `user` and `password`.
    """

    url: str = field(repr=False)
    schema: str | None = None
    mode: str = REPLACE
    connections: int = 4
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        validate_save_mode(self.mode)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Load `url`, `user`, `password`, `schema`, `mode` and `connections` from `spark.twinarm.jdbc.*`.

        If `url` is unset, a local session falls back to its own embedded database.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(SETTING_PREFIX + name, None)

        return cls(
            url=get_setting("url") or _embedded_url(spark),
            schema=get_setting("schema"),
            mode=get_setting("mode") or cls.mode,
            connections=int(get_setting("connections") or cls.connections),
            properties={
                name: value
                for name in ("user", "password")
                if (value := get_setting(name)) is not None
            },
        )


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator[JavaObject]:
    """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        connection.setAutoCommit(False)
        try:
            with closing(connection.createStatement()) as statement:
                yield statement
            connection.commit()
        except BaseException:
            connection.rollback()
            raise


def _execute(spark: SparkSession, database: Database, *commands: str) -> None:
    with _transaction(spark, database) as statement:
        for command in commands:
            statement.execute(command)


def _row_count(spark: SparkSession, database: Database, qualified_name: str) -> int:
    with _transaction(spark, database) as statement:
        result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {qualified_name}")
        result_set.next()
        return result_set.getLong(1)


def _table_exists(spark: SparkSession, database: Database, qualified_name: str) -> bool:
    try:
        spark.read.jdbc(
            database.url, qualified_name, properties=dict(database.properties)
        )
    except (Py4JJavaError, PySparkException):
        return False
    return True


def _write_exactly_once(df: DataFrame, database: Database, qualified_name: str) -> None:
    """Write a new table and verify its row count, since a task retried after committing inserts duplicates."""
    expected_count = df.count()
    writer = df.repartition(database.connections).write.option(
        "batchsize", _ROWS_PER_INSERT
    )
    for _ in range(_WRITE_ATTEMPTS):
        writer.jdbc(
            database.url, qualified_name, "overwrite", dict(database.properties)
        )
        actual_count = _row_count(df.sparkSession, database, qualified_name)
        if actual_count == expected_count:
            return
        logger.warning(
            "%s received %d rows instead of %d",
            qualified_name,
            actual_count,
            expected_count,
        )
    raise RuntimeError(f"could not write each row of {qualified_name} exactly once")


def write_database_table(df: DataFrame, database: Database, table: str) -> None:
    """Write a DataFrame to a database table atomically.

    Tasks write to a staging table, which a single transaction then renames or appends to the target.
    """
    spark = df.sparkSession
    target_table = _quote_identifier(database.schema, table)
    target_exists = _table_exists(spark, database, target_table)
    if target_exists and database.mode == FAIL:
        raise TableExistsError(f"table {target_table} already exists")

    staging_table = _quote_identifier(database.schema, f"incoming_{uuid.uuid4().hex}")
    if target_exists and database.mode == APPEND:
        columns = ", ".join(map(_quote_identifier, df.columns))
        commands = [
            f"INSERT INTO {target_table} ({columns}) SELECT {columns} FROM {staging_table}"
        ]
    else:
        is_derby = database.url.startswith("jdbc:derby:")
        rename_sql = (
            f"RENAME TABLE {staging_table}"
            if is_derby
            else f"ALTER TABLE {staging_table} RENAME"
        )
        commands = [
            *([f"DROP TABLE {target_table}"] if target_exists else []),
            f"{rename_sql} TO {_quote_identifier(table)}",
        ]
    try:
        _write_exactly_once(df, database, staging_table)
        _execute(spark, database, *commands)
    finally:
        if _table_exists(spark, database, staging_table):
            _execute(spark, database, f"DROP TABLE {staging_table}")


def read_database_table(
    spark: SparkSession, database: Database, table: str, split_on: str | None = None
) -> DataFrame:
    """Read a database table, in parallel if `split_on` names an integer column to partition by.

    Spark pushes subsequent projections, filters and limits down to the database.
    """
    predicates = None
    if split_on:
        partition_expr = f"COALESCE(MOD(ABS(MOD({_quote_identifier(split_on)}, {_PARTITION_PRIME})), {database.connections}), 0)"
        predicates = [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(database.connections)
        ]
    properties = {"fetchsize": str(_ROWS_PER_INSERT), **database.properties}
    return spark.read.jdbc(
        database.url,
        _quote_identifier(database.schema, table),
        predicates=predicates,
        properties=properties,
    )
