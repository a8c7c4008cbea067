"""Tests for the tables and state that batch jobs persist."""

from __future__ import annotations

from datetime import datetime
from unittest import mock

import pytest

from tests.support import (
    REFERENCE_SQL,
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    stop_at_commit,
    to_tuples,
    write_inputs,
)
from twinarm.cli import main
from twinarm.jobs.analysis import USER_RESULTS, run_user_level_analysis
from twinarm.jobs.cleaning import audit_and_clean, quarantine_lines
from twinarm.jobs.merges import (
    CountryLookup,
    UserTable,
    split_by_arrival_time,
    split_by_content,
)
from twinarm.jobs.reporting import REPORTS, run_row_level_reports
from twinarm.operators import audits
from twinarm.plans.common import read_clean_and_countries
from twinarm.sources.catalog import TableExistsError, read_table, save_table
from twinarm.sources.inputs import read_input


@pytest.fixture
def rough(spark, rough_dir):
    return lambda name: read_input(spark, rough_dir, name)


@pytest.fixture
def assert_saved(spark, schema, rough_dir):
    """Return a helper asserting that a saved table matches the reference SQL for `plan` (default: the table name)."""

    def assert_table_matches(table, plan=None):
        assert_matches_sql(
            read_table(spark, table, schema=schema),
            REFERENCE_SQL[plan or table],
            rough_dir,
        )

    return assert_table_matches


def test_report_rerun_overwrites_previous_output(
    spark, schema, assert_saved, rough_dir
):
    clean, countries = read_clean_and_countries(spark, rough_dir)
    run_row_level_reports(clean.union(clean), countries, schema)
    run_row_level_reports(clean, countries, schema)
    for report in REPORTS:
        assert_saved(report)


def test_analysis_saves_all_results(spark, schema, assert_saved, rough_dir):
    run_user_level_analysis(*read_clean_and_countries(spark, rough_dir), schema)
    assert_saved("users", "dedupe_users")
    for table in (*USER_RESULTS, "population_counts", "duplicate_audit"):
        assert_saved(table)


def test_every_line_is_either_accepted_or_rejected(spark, rough, schema):
    lines = rough("csv_lines")
    rejected = quarantine_lines(lines, rough("csv_files"), schema)
    assert {row.reason for row in rejected.collect()} == {
        "no_header",
        "surplus_fields",
        "bad_user_id",
        "bad_converted",
    }
    accepted = read_table(spark, "csv_lines_accepted", schema=schema)
    assert_rows(accepted.union(rejected.select(*lines.columns)), to_tuples(lines))


def test_country_merge_handles_out_of_order_batches_replays_and_crashes(
    spark, rough, rough_dir, tmp_path
):
    def open_lookup():
        return CountryLookup(spark, str(tmp_path))

    *earlier_batches, latest_batch = split_by_arrival_time(rough("country_feed"), 3)
    open_lookup().start_from(rough("countries"))
    open_lookup().merge_answers(*latest_batch)
    committed_rows = to_tuples(open_lookup().read())
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        open_lookup().merge_answers(*earlier_batches[0])
    assert_rows(open_lookup().read(), committed_rows)

    for batch in (
        *earlier_batches,
        latest_batch,
        ("redelivered under another name", earlier_batches[0][1]),
    ):
        open_lookup().merge_answers(*batch)
    assert_matches_sql(
        open_lookup().read(), REFERENCE_SQL["merge_country_updates"], rough_dir
    )


def test_user_merge_handles_out_of_order_batches_replays_and_crashes(
    spark, rough, rough_dir, tmp_path
):
    def open_user_table():
        return UserTable(spark, str(tmp_path))

    batches = list(split_by_content(rough("ab_data"), 4, f"{tmp_path}/arrivals"))
    files = [file for _, batch in batches for file in batch.inputFiles()]
    assert len(files) == len(set(files))
    open_user_table().merge_exposures(*batches[3])
    open_user_table().merge_countries("answers", rough("country_feed"))
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        open_user_table().merge_exposures(*batches[0])
    for batch in batches:
        open_user_table().merge_exposures(*batch)
    open_user_table().merge_countries("lookup", rough("countries"))
    assert_matches_sql(
        open_user_table().read(), REFERENCE_SQL["merge_users_increment"], rough_dir
    )
    assert not any(rough_dir in file for file in open_user_table().read().inputFiles())


def test_distinct_backlogs_are_merged_and_replay_is_idempotent(spark, tmp_path):
    def write_backlog(first_user_id):
        user_ids = range(first_user_id, first_user_id + 100)
        timestamp = datetime(2025, 3, 1, 12)
        exposures = [
            (user_id, "01:00.0", "control", "old_page", 0) for user_id in user_ids
        ]
        country_updates = [
            (user_id, user_id, "US", timestamp, timestamp) for user_id in user_ids
        ]
        return write_inputs(
            tmp_path / str(first_user_id),
            {"ab_data": exposures, "country_feed": country_updates},
        )

    for data_dir in map(write_backlog, (0, 100, 0)):
        for plan in ("merge_users_increment", "merge_country_updates"):
            assert main(["run", plan, data_dir, "--state", f"{tmp_path}/{plan}"]) == 0
    users = UserTable(spark, f"{tmp_path}/merge_users_increment").read()
    assert_rows(users.groupBy("country", "exposures").count(), [("US", 1, 200)])
    assert (
        CountryLookup(spark, f"{tmp_path}/merge_country_updates").read().count() == 200
    )


def test_cleaning_can_be_rerun_after_crash(rough, schema, assert_saved):
    with mock.patch.object(
        audits, "country_counts", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        audit_and_clean(rough("ab_data").limit(1), rough("countries"), schema)
    audit_and_clean(rough("ab_data"), rough("countries"), schema)
    assert_saved("ab_data_clean", "audit_and_clean")
    for audit in ("assignment_audit", "arm_split", "country_counts"):
        assert_saved(audit)
