"""Tests for catalog tables, batch tables, JDBC reads and writes, and the scratch directory."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    assert_rows,
    rows_scanned,
    settings,
    stop_at_commit,
    to_tuples,
)
from twinarm.scratch import scratch_path, stage_to_parquet, temporary_path
from twinarm.sources.batch_table import BatchTable
from twinarm.sources.catalog import (
    TableExistsError,
    read_sql,
    read_table,
    save_table,
    unused_folders,
)
from twinarm.sources.database import Database, read_database_table, write_database_table

VISIT_SCHEMA = "user_id bigint, group string"
EDGE_CASE_ROWS = [
    (2**63 - 1, " México 🙂 "),
    (-(2**63), "x" * 40_000),
    (None, ""),
    (8, None),
    (8, None),
]


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_read_table_applies_columns_and_limit(spark, frame, schema):
    save_table(frame([(1, "control"), (2, "control")], VISIT_SCHEMA), schema, "visits")

    def read(**options):
        return sorted(to_tuples(read_table(spark, "visits", schema=schema, **options)))

    assert read() == read(columns=[]) == [(1, "control"), (2, "control")]
    assert read(columns=["group"], limit=1) == [("control",)]
    assert read(limit=0) == []


def test_failed_write_leaves_table_unchanged(spark, schema):
    save_table(spark.range(1), schema, "numbers")
    with pytest.raises(TableExistsError):
        save_table(spark.range(5), schema, "numbers", "fail")
    for mode in ("replace", "append"):
        with pytest.raises((PySparkException, Py4JJavaError)):
            save_table(
                spark.range(9).filter("assert_true(id < 8) IS NULL"),
                schema,
                "numbers",
                mode,
            )
    assert to_tuples(read_table(spark, "numbers", schema=schema)) == [(0,)]


@pytest.mark.parametrize("column", ["id", "renamed"])
@pytest.mark.parametrize("statements", range(4))
def test_replace_interrupted_at_any_statement_leaves_readable_table(
    spark, schema, monkeypatch, column, statements
):
    save_table(spark.range(1), schema, "numbers")
    remaining_calls = [spark.sql] * statements
    replacement = spark.range(1, 2).toDF(column)

    def run_sql_or_crash(*args, **kwargs):
        if not remaining_calls:
            raise SimulatedCrash
        return remaining_calls.pop()(*args, **kwargs)

    with monkeypatch.context() as patch, suppress(SimulatedCrash):
        patch.setattr(spark, "sql", run_sql_or_crash)
        save_table(replacement, schema, "numbers")
    assert to_tuples(read_table(spark, "numbers", schema=schema)) in ([(0,)], [(1,)])

    saved_df = save_table(replacement, schema, "numbers")
    assert to_tuples(saved_df) == [(1,)]
    unused_dirs = unused_folders(spark, schema)
    assert len(unused_dirs) == 2 and Path(
        saved_df.inputFiles()[0]
    ).parent.name not in str(unused_dirs)


def test_read_sql_binds_parameters_and_supports_double_quoted_identifiers(
    spark, frame, schema
):
    # Synthetic SQL injection payload.
    payload = "x' OR '1' = '1"
    save_table(frame([(1, "control"), (2, payload)], VISIT_SCHEMA), schema, "visits")
    query = 'SELECT user_id FROM visits WHERE "group" = :arm'
    assert to_tuples(read_sql(spark, query, {"arm": "control"}, schema=schema)) == [
        (1,)
    ]
    assert to_tuples(read_sql(spark, query, {"arm": payload}, schema=schema)) == [(2,)]
    assert to_tuples(spark.sql('SELECT current_schema(), "group"')) == [
        ("default", "group")
    ]


def test_upsert_is_idempotent_per_batch_and_compacts_segments(spark, frame, tmp_path):
    def open_table():
        return BatchTable(spark, str(tmp_path), "key bigint, amount bigint", add_up)

    for batch_id in (0, 1, 0, 2, 3, 4, 2, 5):
        open_table().upsert(
            str(batch_id),
            frame([(batch_id % 2, 10**batch_id)], "key bigint, amount bigint"),
        )
    assert_rows(open_table().read(), [(0, 10101), (1, 101010)])
    assert_rows(open_table().read(frame([(1,), (2,)], "key bigint")), [(1, 101010)])
    assert len({Path(file).parent for file in open_table().read().inputFiles()}) == 2
    assert len(open_table().unused_folders()) == 4


def test_batch_is_visible_only_after_commit(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append("first", spark.range(1))
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        table.append("second", spark.range(1, 3))

    reopened = BatchTable(spark, str(tmp_path), "id bigint")
    assert "second" not in reopened and to_tuples(reopened.read()) == [(0,)]
    reopened.append("second", spark.range(1, 3))
    assert_rows(reopened.read_batch("second"), [(1,), (2,)])
    assert_rows(reopened.read(), [(0,), (1,), (2,)])


def test_keyed_read_skips_non_matching_parquet_pages(spark, frame, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "key bigint, amount bigint", add_up, place=F.col("key")
    )
    table.upsert(
        "all",
        spark.range(0, 500_000, 1, 1)
        .selectExpr("id AS key", "1 AS amount")
        .coalesce(1),
    )
    keys = frame([(-5,), (7,), (250_000,), (499_999,)], "key bigint")
    assert rows_scanned(table.read_near(keys)) < 50_000
    assert_rows(table.read(keys), [(7, 1), (250_000, 1), (499_999, 1)])
    assert table.read(spark.range(0, 10**6, 20).toDF("key")).count() == 25_000
    assert_rows(table.read(keys.limit(0)), [])


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer, second_writer = (
        BatchTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    first_writer.append("a", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append("b", spark.range(1))


@pytest.fixture(scope="module")
def database(spark):
    """Return a database embedded in the test JVM."""
    with settings(
        spark,
        {"spark.twinarm.jdbc.schema": "shop", "spark.twinarm.jdbc.connections": "2"},
    ):
        return Database.from_settings(spark)


def test_jdbc_round_trip_preserves_values_in_every_write_mode(spark, frame, database):
    def round_trip(mode):
        write_database_table(
            frame(EDGE_CASE_ROWS, VISIT_SCHEMA), replace(database, mode=mode), "visits"
        )
        return read_database_table(spark, database, "visits", split_on="user_id")

    assert_rows(round_trip("fail"), EDGE_CASE_ROWS)
    assert_rows(round_trip("append"), EDGE_CASE_ROWS * 2)
    assert_rows(round_trip("replace"), EDGE_CASE_ROWS)
    with pytest.raises(TableExistsError):
        round_trip("fail")


def test_duplicate_rows_from_task_retry_are_not_published(
    spark, frame, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    write_database_table(frame([(1, "control")], VISIT_SCHEMA), database, "retried")
    assert to_tuples(read_database_table(spark, database, "retried")) == [
        (1, "control")
    ]


def test_temporary_path_is_removed_after_use(spark):
    with temporary_path(spark, "test") as path:
        assert stage_to_parquet(spark.range(3), path).count() == 3
        assert path.startswith(spark.sparkContext.getCheckpointDir())
    assert not Path(path.removeprefix("file:")).exists()


def test_scratch_path_uses_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", folder="file:/elsewhere/1")
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", f"{folder}/2")
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://store/shared"}
    )
    assert scratch_path(cluster_session, "test").startswith(
        "hdfs://store/shared/2/test-"
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "test")
