"""End-to-end tests for the study job, using synthetic CSV exports."""

from __future__ import annotations

from unittest import mock

import pytest

from tests.support import (
    MULTILINE_EXPORTS,
    SimulatedCrash,
    assert_rows,
    stop_at_commit,
    write_files,
)
from twinarm.cli import main
from twinarm.functions.csv_fields import CsvFormat
from twinarm.jobs.analysis import USER_RESULTS
from twinarm.jobs.reporting import REPORTS
from twinarm.jobs.study import InvalidExportsError, run_study
from twinarm.operators import populations
from twinarm.sources.catalog import read_table

LOSSLESS_CSV_FORMAT = CsvFormat(null_tokens=("",), multi_line=True)


def test_study_resumes_after_crash_and_saves_all_tables(
    spark, schema, tmp_path, capsys
):
    write_files(tmp_path, MULTILINE_EXPORTS)
    commit_after_cleaning = 3
    with stop_at_commit(commit_after_cleaning), pytest.raises(SimulatedCrash):
        run_study(spark, str(tmp_path), schema, LOSSLESS_CSV_FORMAT)
    assert_rows(
        run_study(spark, str(tmp_path), schema, LOSSLESS_CSV_FORMAT),
        [
            (None, 101, 50, 50, 5, 20, 30, 0.000532005505, "better"),
            ("NA", 2, 1, 0, 1, 0, None, None, "inconclusive"),
        ],
    )

    saved_tables = {table.name for table in spark.catalog.listTables(schema)}
    assert saved_tables >= {
        *REPORTS,
        *USER_RESULTS,
        "countries",
        "ab_data_clean",
        "assignment_audit",
        "dedup_sensitivity",
    }
    assert_rows(
        read_table(spark, "ab_data", schema=schema).groupBy("note").count(),
        [('a "b"\nc,d', 102)],
    )

    with stop_at_commit(1):
        assert (
            main(
                [
                    "study",
                    str(tmp_path),
                    "--schema",
                    schema,
                    "--null",
                    "",
                    "--multi-line",
                ]
            )
            == 0
        )
    assert "roll_out" in capsys.readouterr().out


def test_study_reports_all_invalid_exports_and_saves_no_tables(spark, schema, tmp_path):
    with pytest.raises(
        InvalidExportsError,
        match="ab_data.csv: no such file; countries.csv: no such file",
    ):
        run_study(spark, str(tmp_path), schema)
    write_files(tmp_path, {**MULTILINE_EXPORTS, "countries.csv": "user_id\n1\n"})
    with pytest.raises(
        InvalidExportsError,
        match="102 lines end inside quotes.*missing columns: country",
    ):
        run_study(spark, str(tmp_path), schema)
    assert spark.catalog.listTables(schema) == []


def test_study_deduplicates_users_once_across_all_steps(spark, schema, tmp_path):
    write_files(tmp_path, MULTILINE_EXPORTS)
    with mock.patch.object(
        populations, "first_row", wraps=populations.first_row
    ) as first_row_spy:
        run_study(spark, str(tmp_path), schema, LOSSLESS_CSV_FORMAT)
    assert first_row_spy.call_count == 1

    saved_columns = read_table(spark, "users", schema=schema).columns
    assert saved_columns == [
        "user_id",
        "timestamp",
        "group",
        "landing_page",
        "converted",
        "country",
        "session_seconds",
    ]
    assert_rows(
        read_table(spark, "dedup_sensitivity", schema=schema).select(
            "population", "control_users", "treatment_users"
        ),
        [("clean", 50, 51), ("inner", 1, 1), ("joined", 50, 51), ("users", 50, 50)],
    )
