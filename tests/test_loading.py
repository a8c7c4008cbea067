"""Tests for loading folders of CSV exports. The malformed files are synthetic test data."""

from __future__ import annotations

import pytest

from tests.support import (
    EXPORTS,
    SimulatedCrash,
    assert_rows,
    stop_at_commit,
    to_tuples,
    write_files,
)
from twinarm.functions.csv_fields import CsvFormat
from twinarm.jobs.decision import decide_from_exports
from twinarm.jobs.loading import append_new_exports, load_files, load_folder
from twinarm.sources.batch_table import BatchTable
from twinarm.sources.catalog import read_table, table_exists


@pytest.fixture
def load(spark, schema, tmp_path):
    """Return a helper that writes files, loads `data/` then the rest, and returns each file's error or row count."""

    def write_and_load(mode, files):
        write_files(tmp_path, files)
        extra_paths = [
            f"{tmp_path}/{path}" for path in files if not path.startswith("data/")
        ]
        report = load_folder(
            spark, f"{tmp_path}/data", extra_paths, mode=mode, schema=schema
        )
        return [attempt.error or attempt.rows for attempt in report.files]

    return write_and_load


@pytest.mark.parametrize(
    ("mode", "second_run", "rows"),
    [("replace", 2, 2), ("append", 2, 4), ("fail", "table t already exists", 2)],
)
def test_second_load_respects_write_mode(spark, schema, load, mode, second_run, rows):
    files = {"data/T.csv": "a,A-b c\n1,x\n1,x\n"}
    assert (load(mode, files), load(mode, files)) == ([2], [second_run])
    table = read_table(spark, "t", schema=schema)
    assert table.dtypes == [("a", "bigint"), ("a-b_c", "string")]
    assert to_tuples(table) == [(1, "x")] * rows


def test_replace_keeps_schema_and_rows_of_last_valid_file(spark, schema, load):
    load("replace", {"data/t.csv": "a\n1\n"})
    results = load("replace", {"x/t.csv": "b\ntrue\nb\n", "y/t.csv": "c\n1,2\n"})
    assert results == [1, 2, "1 records have surplus fields"]
    assert_rows(
        read_table(spark, "t", schema=schema, columns=["b"]), [("true",), ("b",)]
    )


def test_append_matches_columns_by_name_and_enforces_schema(spark, schema, load):
    files = {
        "data/t.csv": "id,score,note\n1,0.5,a\n",
        "reordered/t.csv": "Note,Score,ID\n007,2,2\n",
        "short/t.csv": "id\n3\n",
        "unknown/t.csv": "id,device\n4,phone\n",
        "unfit/t.csv": "id\n5\n5.0\n",
    }
    assert load("append", files) == [
        1,
        1,
        1,
        "unknown columns: device",
        "1 values of id do not fit bigint",
    ]
    assert_rows(
        read_table(spark, "t", schema=schema),
        [(1, 0.5, "a"), (2, 2.0, "007"), (3, None, None)],
    )


def test_file_listed_twice_is_appended_twice(spark, schema, tmp_path):
    write_files(tmp_path, {"t.csv": "a\n1\n"})
    report = load_folder(
        spark, str(tmp_path), [f"{tmp_path}/t.csv"], mode="append", schema=schema
    )
    assert_rows(
        report.to_frame(spark, schema).drop("file_path"),
        [(1, "t", True, 1, 2), (2, "t", True, 1, 2)],
    )


def test_invalid_files_write_nothing_and_do_not_block_other_files(
    spark, schema, load, caplog
):
    files = {
        "data/a.csv": "",
        "data/B.csv": "User ID,user_id\n1,2\n",
        "data/c!.csv": "a\n1\n",
        "data/d.csv": "a\n",
        "data/e.CSV": "a\n1\n",
        "data/sub/f.csv": "a\n1\n",
        "extra/g.gz": "a\nthis is not compressed\n",
        "extra/h.txt": "a\n1\n",
    }
    *csv_results, gzip_error, txt_row_count = load("replace", files)
    assert csv_results == [
        "no header",
        "clashing columns: user_id",
        "'c!' is not a valid table name",
        0,
    ]
    assert isinstance(gzip_error, str) and txt_row_count == 1
    assert [table for table in "abdefgh" if table_exists(spark, schema, table)] == [
        "d",
        "h",
    ]
    assert "loaded 2 of 6 files, 1 rows" in caplog.text


def test_part_files_load_as_one_export_only_when_headers_match(spark, schema, load):
    header = "a.b,`c`\n"
    parts = {
        "data/t.csv/1": f"{header}1,2\n",
        "data/t.csv/2": f"{header}3,4\n",
        "data/t.csv/_SUCCESS": "",
    }
    row_count, header_error = load(
        "fail", {**parts, "data/u.csv/1": "a,b\n1,2\n", "data/u.csv/2": "b,a\n3,4\n"}
    )
    assert (
        row_count == 2
        and "u.csv/2" in header_error
        and "header does not conform" in header_error
    )
    assert_rows(
        read_table(spark, "t", schema=schema, columns=["`c`", "a.b"]), [(2, 1), (4, 3)]
    )


def test_quoted_newline_requires_multi_line_option(spark, schema, load, tmp_path):
    files = {"data/t.csv": 'id,note\n1,"two\nlines, here"\n2,5" screen\n3,"a"",""b"\n'}
    assert load("fail", files) == [
        "1 lines end inside quotes; allow multi-line fields to read them"
    ]
    load_files(
        spark,
        [f"{tmp_path}/data/t.csv"],
        mode="fail",
        schema=schema,
        csv_format=CsvFormat(multi_line=True),
    )
    assert_rows(
        read_table(spark, "t", schema=schema),
        [(1, "two\nlines, here"), (2, '5" screen'), (3, 'a","b')],
    )


def test_loads_unnamed_column(spark, schema, load):
    assert load("append", {"data/t.csv": ",a\n0,x\n", "more/t.csv": "a,\ny,1\n"}) == [
        1,
        1,
    ]
    assert_rows(read_table(spark, "t", schema=schema), [(0, "x"), (1, "y")])


def test_invalid_arguments_raise_before_loading(spark, schema, tmp_path):
    write_files(tmp_path, {"data/t.csv": "a\n1\n", "other/t.txt": "a\n1\n"})
    with pytest.raises(ValueError, match="mode must be"):
        load_folder(spark, f"{tmp_path}/data", mode="merge", schema=schema)
    for folder in ("other", "missing"):
        with pytest.raises(FileNotFoundError, match="no .csv files"):
            load_folder(spark, f"{tmp_path}/{folder}", mode="replace", schema=schema)
    with pytest.raises(FileNotFoundError, match="no such file"):
        load_folder(
            spark,
            f"{tmp_path}/data",
            [f"{tmp_path}/gone.csv"],
            mode="replace",
            schema=schema,
        )
    assert not table_exists(spark, schema, "t")


def test_incremental_append_loads_each_file_exactly_once_across_restarts(
    spark, tmp_path
):
    files = {
        "a/Visit Log.csv": "id\n1\n1\n",
        "b/visit-log.csv": "id\nx\n",
        "c/visit_log.csv": "id\n2\n",
        "c/other.csv": "id\n9\n",
    }
    write_files(tmp_path / "in", files)

    def run_append(**options):
        table = BatchTable(spark, f"{tmp_path}/table", "id bigint")
        report = append_new_exports(
            spark, f"{tmp_path}/in", "visit_log", table, **options
        )
        return [attempt.error or attempt.rows for attempt in report.files], sorted(
            to_tuples(table.read())
        )

    cast_error = "1 values of id do not fit bigint"
    assert run_append(max_files=1) == ([2], [(1,), (1,)])
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        run_append()
    assert run_append() == ([cast_error, 1], [(1,), (1,), (2,)])
    assert run_append() == ([cast_error], [(1,), (1,), (2,)])
    write_files(tmp_path / "in", {"b/visit-log.csv": "id\n3\n"})
    assert run_append() == ([1], [(1,), (1,), (2,), (3,)])


def test_decision_recovers_from_crash_and_reprocesses_changed_files(spark, tmp_path):
    write_files(tmp_path / "in", EXPORTS)

    def run_decision():
        return decide_from_exports(spark, f"{tmp_path}/in", f"{tmp_path}/work").result

    expected = [(102, 2, 101, 50, 50, 5, 20, 30, 12**0.5, 0.000532005505, "roll_out")]
    with stop_at_commit(3), pytest.raises(SimulatedCrash):
        run_decision()
    assert_rows(run_decision(), expected)
    with stop_at_commit(1):
        assert_rows(run_decision(), expected)
    write_files(tmp_path / "in", {"countries.csv": "user_id,country\n"})
    assert run_decision().first().lookup_rows == 0


@pytest.mark.parametrize(
    ("lookup", "problem"),
    [
        (None, "no such file"),
        ("user_id\n1\n", "missing columns: country"),
        ("user_id,country\n1,US,\n", "1 records have surplus fields"),
        ("user_id,country\none,US\n", "1 values of user_id do not fit bigint"),
    ],
)
def test_missing_or_invalid_export_produces_no_decision(
    spark, tmp_path, lookup, problem
):
    exports = {**EXPORTS, "countries.csv": lookup}
    write_files(tmp_path / "in", {name: text for name, text in exports.items() if text})
    decision = decide_from_exports(spark, f"{tmp_path}/in", f"{tmp_path}/work")
    assert decision.problems == [f"countries.csv: {problem}"]
    assert decision.result.isEmpty() and not (tmp_path / "work").exists()
