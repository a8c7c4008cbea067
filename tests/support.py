"""Shared test helpers."""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from twinarm.operators.populations import deduplicate_users
from twinarm.plans.registry import PLANS
from twinarm.session import get_session, create_local_dataframe
from twinarm.sources.files import Files
from twinarm.sources.inputs import EXPOSURE_SCHEMA, LOOKUP_SCHEMA, SCHEMAS, input_path

REFERENCE_SQL = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}

# A realistically sized experiment.
# Country -> (control users, control conversions, treatment users, treatment conversions).
LARGE_EXPERIMENT_COUNTS = {
    "CA": (7_198, 855, 7_299, 817),
    "UK": (36_360, 4_364, 36_106, 4_375),
    "US": (101_716, 12_270, 101_906, 12_072),
}

# CSV exports of an experiment that the treatment wins, with one returning user and one group/page mismatch.
EXPORTS = {
    "ab_data.csv": "user_id,timestamp,group,landing_page,converted\n"
    + "".join(
        f"{user_id},01:00.0,control,old_page,{int(user_id < 5)}\n"
        for user_id in range(50)
    )
    + "".join(
        f"{user_id},01:00.0,treatment,new_page,{int(user_id < 70)}\n"
        for user_id in range(50, 100)
    )
    + "0,02:00.0,treatment,new_page,1\n100,01:00.0,control,new_page,1\n",
    "countries.csv": "Country,User ID\nUS,1\nUK,1\n",
}

# The same exposures with a two-line note column, and a lookup that maps the returning user to "NA" (Namibia).
MULTILINE_EXPORTS = {
    "ab_data.csv": "".join(
        f'{line},"a ""b""\nc,d"\n' if i else f"{line},note\n"
        for i, line in enumerate(EXPORTS["ab_data.csv"].splitlines())
    ),
    "countries.csv": "user_id,country\n0,NA\n",
}


def start_spark(base_dir: Path) -> SparkSession:
    """Start a small local session. Its time zone observes DST, which must not affect any result."""
    return get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at_commit(number: int, *, after: bool = False) -> Iterator[None]:
    """Raise `SimulatedCrash` just before table commit `number` (1-based), or just after it if `after` is set."""
    original_publish = Files.publish
    commit_counter = count(1)

    def publish_or_crash(files: Files, path: str, line: str) -> None:
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_publish(files, path, line)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(Files, "publish", publish_or_crash):
        yield


def executed_plan(frame: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def executed_plan_nodes(frame: DataFrame, name: str) -> Iterator[JavaObject]:
    """Execute a DataFrame and yield the nodes of its final plan whose names contain `name`."""
    frame.collect()
    stack = [frame._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if name in node.nodeName():
            yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]


def groups_per_task(frame: DataFrame) -> float:
    """Execute a DataFrame and return the highest average group count per task among its aggregations."""
    return max(
        node.metrics().apply("numOutputRows").value()
        / max(1, node.execute().getNumPartitions())
        for node in executed_plan_nodes(frame, "Aggregate")
    )


def bytes_shuffled(frame: DataFrame) -> int:
    """Execute a DataFrame and return its total uncompressed shuffle size in bytes."""
    shuffles = (
        node
        for node in executed_plan_nodes(frame, "Exchange")
        if node.nodeName() == "Exchange"
    )
    return sum(node.metrics().apply("dataSize").value() for node in shuffles)


def rows_scanned(frame: DataFrame) -> int:
    """Execute a shuffle-free DataFrame and return the number of rows its scans output before filtering."""
    frame.collect()
    leaves = frame._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


def users_from_counts(
    spark: SparkSession, counts_by_country: Mapping[str, tuple[int, int, int, int]]
) -> DataFrame:
    """Expand counts in the format of `LARGE_EXPERIMENT_COUNTS` into one row per user."""
    arms = [
        (country, "control", *counts[:2])
        for country, counts in counts_by_country.items()
    ]
    arms += [
        (country, "treatment", *counts[2:])
        for country, counts in counts_by_country.items()
    ]
    return (
        create_local_dataframe(
            spark,
            arms,
            "country string, group string, users bigint, conversions bigint",
        )
        .where("users > 0")
        .selectExpr("*", "explode(sequence(1, users)) AS user_id")
        .selectExpr(
            "user_id", "country", "group", "bigint(user_id <= conversions) AS converted"
        )
    )


def users_from_session_lengths(
    spark: SparkSession, **seconds_by_arm: Sequence[float | None]
) -> DataFrame:
    """Build a DataFrame of non-converting users from each arm's session lengths in seconds."""
    visits = [
        (arm, length) for arm, lengths in seconds_by_arm.items() for length in lengths
    ]
    rows = [
        (user_id, None if length is None else f"0:{length:f}", arm, None, 0)
        for user_id, (arm, length) in enumerate(visits)
    ]
    return deduplicate_users(
        create_local_dataframe(spark, rows, EXPOSURE_SCHEMA),
        create_local_dataframe(spark, [], LOOKUP_SCHEMA),
    )


def write_files(base_dir: Path, contents_by_path: Mapping[str, str]) -> None:
    """Write text files at paths relative to `base_dir`."""
    for path, text in contents_by_path.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(text.encode())


def require_generated_data(scale: str) -> str:
    """The folder of generated tables at one scale. Without one, the test that asks is skipped."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of generated tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path: Path | str, rows: Iterable[Sequence], schema: str) -> None:
    """Write rows to a single Parquet file atomically, so a running stream never reads a partial file."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    temp_path = Path(path).with_name("_draft")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(struct)), temp_path)
    temp_path.rename(path)


def write_inputs(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(input_path(str(data_dir), name), tables.get(name, []), schema)
    return str(data_dir)


def run_duckdb_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple], float_mask: Sequence[bool]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        exact = [value for value, is_float in zip(row, float_mask) if not is_float]
        rounded = [
            value and float(f"{value:.7g}")
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return [(value is None, value) for value in exact + rounded]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=tolerance)
    return actual == expected


def assert_rows(
    frame: DataFrame,
    expected: Iterable[Sequence],
    *,
    ordered: bool = False,
    tolerance: float = 1e-9,
) -> None:
    """Assert that a DataFrame has the expected rows, including duplicates. Only floats are compared approximately."""
    actual = to_tuples(frame)
    expected = list(map(tuple, expected))
    if not ordered:
        float_mask = [data_type == "double" for _, data_type in frame.dtypes]
        actual = _sort_rows(actual, float_mask)
        expected = _sort_rows(expected, float_mask)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    frame: DataFrame, query: str, data_dir: str, *, ordered: bool = False
) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    expected = run_duckdb_sql(query, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert frame.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_rows(frame, to_tuples(expected), ordered=ordered)
