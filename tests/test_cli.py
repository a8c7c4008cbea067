"""End-to-end CLI tests, from CSV exports to results."""

from __future__ import annotations

import pytest

from tests.support import EXPORTS, MULTILINE_EXPORTS, assert_rows, settings, write_files
from twinarm.cli import main
from twinarm.plans.common import read_clean_and_countries
from twinarm.sources.catalog import read_table, save_table
from twinarm.sources.database import Database


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test session and returns its exit code and combined output."""

    def run_command(*args):
        exit_code = main(list(map(str, args)))
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_load_clean_and_query(run, schema, tmp_path):
    write_files(tmp_path, EXPORTS)
    schema_args = ("--schema", schema)
    assert run("load", tmp_path, "--mode", "fail", *schema_args) == (
        0,
        "loaded 2 of 2 files, 104 rows\n",
    )
    assert run("load", tmp_path, "--mode", "fail", *schema_args) == (
        1,
        "twinarm: 2 of 2 files were not loaded\n",
    )
    assert run("clean", *schema_args)[0] == 0
    assert run("clean", *schema_args) == (
        1,
        f"twinarm: table {schema}.ab_data_clean already exists\n",
    )

    query = 'SELECT count(*) AS n FROM ab_data_clean WHERE "group" = :arm'
    assert "| 51|" in run("sql", query, "--param", "arm=treatment", *schema_args)[1]
    assert (
        "|country|"
        in run("table", "countries", "--columns", "country", *schema_args)[1]
    )
    assert run("preview", "--limit", 2, *schema_args)[1].count("joined") == 2
    assert run("table", "missing", *schema_args)[0] == 1


def test_report_and_analyse_read_saved_tables(run, spark, schema, rough_dir):
    for name, df in zip(
        ("ab_data_clean", "countries"), read_clean_and_countries(spark, rough_dir)
    ):
        save_table(df, schema, name)
    assert f"{schema}.session_stats_by_country" in run("report", "--schema", schema)[1]
    assert "ci_high_pct_points" in run("analyse", "--schema", schema)[1]


def test_decide_requires_exports(run, tmp_path):
    assert run("decide", tmp_path, tmp_path / "work")[0] == 1
    write_files(tmp_path, EXPORTS)
    assert "roll_out" in run("decide", tmp_path, tmp_path / "work")[1]


def test_push_and_pull_require_jdbc_url(run, spark, schema):
    save_table(spark.range(3), schema, "ids")
    assert run("push", "ids", "--schema", schema)[0] == 1
    with settings(spark, {"spark.twinarm.jdbc.url": Database.from_settings(spark).url}):
        assert run("push", "ids", "--schema", schema) == (0, "")
        assert run(
            "pull", "ids", "--mode", "append", "--split-on", "id", "--schema", schema
        ) == (0, "")
    assert_rows(read_table(spark, "ids", schema=schema), [(0,), (1,), (2,)] * 2)


def test_run_writes_plan_output_and_never_overwrites(run, spark, rough_dir, tmp_path):
    output_dir = tmp_path / "out"
    assert run("run", "population_counts", rough_dir, "--output", output_dir) == (0, "")
    assert_rows(
        spark.read.parquet(str(output_dir)).select("column_count"),
        [(5,), (2,), (6,), (7,)],
    )
    assert run("run", "arm_split", rough_dir, "--output", output_dir)[0] == 1
    assert run("run", "arm_split", rough_dir, "--state", tmp_path) == (
        1,
        "twinarm: arm_split keeps no state\n",
    )


def test_unknown_mode_is_usage_error(run, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("load", tmp_path, "--mode", "merge")


def test_decide_reads_quoted_newlines_with_multi_line_flag(run, tmp_path):
    write_files(tmp_path, MULTILINE_EXPORTS)
    assert run("decide", tmp_path, tmp_path / "work")[0] == 1
    assert (
        "roll_out"
        in run("decide", tmp_path, tmp_path / "work", "--multi-line", "--keep", "NA")[1]
    )


def test_underscore_prefixed_file_is_loaded_exported_and_replaced(
    run, spark, schema, tmp_path
):
    write_files(tmp_path, {"in/_zips.csv": "zip,n\n007,1\n"})
    options = ("--mode", "replace", "--types", "_zips=zip string", "--schema", schema)
    assert run("load", tmp_path / "in", *options) == (
        0,
        "loaded 1 of 1 files, 1 rows\n",
    )
    assert run("export", "_zips", tmp_path / "out/_zips.csv", "--schema", schema) == (
        0,
        "",
    )
    assert run("load", tmp_path / "out", *options)[0] == 0
    assert_rows(read_table(spark, "_zips", schema=schema), [("007", 1)])
    assert run("unused", "--schema", schema)[1].count("/_zips-") == 1
