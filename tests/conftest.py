"""Shared pytest fixtures."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.rough_data import generate_dirty_tables
from tests.support import start_spark, write_inputs
from twinarm.session import create_local_dataframe
from twinarm.sources.catalog import scratch_schema


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_spark(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[Iterable[Sequence], str], DataFrame]:
    """Return a factory that creates a DataFrame from rows and a DDL schema."""
    return lambda rows, schema: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the directory of a small dataset covering every kind of data quality issue."""
    return write_inputs(tmp_path_factory.mktemp("rough"), generate_dirty_tables())


@pytest.fixture
def schema(spark: SparkSession) -> str:
    """Return the name of an empty catalog schema."""
    return scratch_schema(spark, "test")
