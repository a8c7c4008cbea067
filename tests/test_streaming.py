"""Check that streams match the batch result after each input batch, regardless of arrival order or crashes."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.rough_data import generate_dirty_tables
from tests.support import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_rows,
    rows_scanned,
    stop_at_commit,
    write_rows,
)
from twinarm.plans.common_sql import PAGE_MATCHES_ARM
from twinarm.plans.registry import PLANS
from twinarm.sources.batch_table import BatchTable
from twinarm.sources.inputs import SCHEMAS, input_path, read_input, stream_input
from twinarm.streaming.country_join import CountryJoin
from twinarm.streaming.ingest import CleanExposures, CsvIngest
from twinarm.streaming.job import StreamingJob
from twinarm.streaming.participants import LiveReadout

FEEDS = ("ab_feed", "country_feed", "csv_lines")

# Number of table commits per micro-batch for each stream.
COMMITS = {
    "stream_assignment_monitor": 2,
    "stream_clean_exposures": 2,
    "stream_country_join": 3,
    "stream_csv_ingest": 2,
    "stream_duplicate_monitor": 3,
    "stream_live_readout": 2,
    "stream_user_upsert": 1,
}


def write_feed_batch(data_dir, name, batch_id, rows):
    write_rows(f"{input_path(data_dir, name)}/{batch_id}.parquet", rows, SCHEMAS[name])


@pytest.mark.parametrize("name", COMMITS)
def test_stream_matches_reference_sql_after_each_batch_and_restart(
    spark, tmp_path, name
):
    tables = generate_dirty_tables(seed=1)
    data_dir = str(tmp_path / "in")
    state_dir = str(tmp_path / "state")
    for static_table in tables.keys() - FEEDS:
        write_feed_batch(data_dir, static_table, 0, tables[static_table])

    for batch_id in range(3):
        for feed in FEEDS:
            write_feed_batch(data_dir, feed, batch_id, tables[feed][batch_id::3])
        # Crash right after a commit, so the replayed batch is already committed to some or all tables.
        with stop_at_commit(-batch_id % COMMITS[name] + 1, after=True), pytest.raises(
            StreamingQueryException
        ):
            PLANS[name](spark, data_dir, state_dir)
        assert_matches_sql(
            PLANS[name](spark, data_dir, state_dir), REFERENCE_SQL[name], data_dir
        )


def test_interrupted_compaction_preserves_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(StreamingJob, "batches_per_compaction", 2)
    tables = generate_dirty_tables()
    data_dir = str(tmp_path / "in")
    state_dir = str(tmp_path / "state")
    for name, rows in tables.items():
        for batch_id in range(4):
            write_feed_batch(data_dir, name, batch_id, rows[batch_id::4])
    feeds = [
        stream_input(spark, data_dir, name, files_per_batch=1)
        for name in ("ab_feed", "country_feed")
    ]

    first_compaction_commit = 3 * COMMITS["stream_country_join"] + 1
    with stop_at_commit(first_compaction_commit, after=True), pytest.raises(
        StreamingQueryException
    ):
        CountryJoin(spark, state_dir).catch_up(*feeds)
    job = CountryJoin(spark, state_dir)
    assert_matches_sql(
        job.catch_up(*feeds), REFERENCE_SQL["stream_country_join"], data_dir
    )
    assert len({Path(file).parent for file in job.events.read().inputFiles()}) == 3


def test_rejected_events_are_quarantined_exactly_once(spark, rough_dir, tmp_path):
    job = CleanExposures(spark, str(tmp_path))
    job.catch_up(stream_input(spark, rough_dir, "ab_feed"))
    rejected_sql = (
        f"SELECT DISTINCT * FROM ab_feed WHERE {PAGE_MATCHES_ARM} IS NOT TRUE"
    )
    assert_matches_sql(job.quarantine.read().drop("reason"), rejected_sql, rough_dir)


def test_running_ingest_discovers_new_files_and_quarantines_invalid_lines(
    spark, tmp_path
):
    data_dir = str(tmp_path / "in")
    write_feed_batch(data_dir, "csv_files", 0, [("lookup", "user_id,country")])
    write_feed_batch(
        data_dir, "csv_lines", 0, [(1, "lookup", "x,US"), (2, "unknown", "1")]
    )
    job = CsvIngest(
        spark, str(tmp_path / "state"), lambda: read_input(spark, data_dir, "csv_files")
    )
    query = job.start(
        stream_input(spark, data_dir, "csv_lines"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_feed_batch(
            data_dir, "csv_files", 1, [("visits", "Group,Landing Page,User ID")]
        )
        write_feed_batch(
            data_dir,
            "csv_lines",
            1,
            [(3, "visits", "a,b,1"), (4, "visits", "a,b,x"), (5, "visits", "a,b,1,")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result(), [(3, "visits", 1, None, "a", "b", None)])
    reasons = job.quarantine.read().select("line_id", "reason")
    assert_rows(reasons, [(2, "no_header"), (4, "bad_user_id"), (5, "surplus_fields")])


def test_late_arriving_first_exposure_reassigns_user_arm(spark, frame, tmp_path):
    data_dir = str(tmp_path / "in")
    noon = datetime(2025, 3, 1, 12)
    on_time_event = (1, 9, 5, None, "control", "old_page", 1, noon, None, noon)
    late_event = (
        2,
        9,
        5,
        None,
        "treatment",
        "new_page",
        0,
        noon - timedelta(days=1),
        None,
        noon + timedelta(days=30),
    )
    for batch_id, event in enumerate((on_time_event, late_event)):
        write_feed_batch(data_dir, "ab_feed", batch_id, [event])
    job = LiveReadout(
        spark, str(tmp_path / "state"), frame([(5, "US")], SCHEMAS["countries"])
    )
    readout = job.catch_up(stream_input(spark, data_dir, "ab_feed", files_per_batch=1))
    assert "1" in job.readout
    assert_rows(readout, [(9, "US", 0, 1, 0, 0, None, None, None)])


@pytest.mark.parametrize("batches_per_compaction", [64, 4])
def test_small_batch_prunes_history_scan_despite_redelivered_old_event(
    spark, tmp_path, monkeypatch, batches_per_compaction
):
    def make_events(*event_ids):
        timestamps = (
            datetime(2025, 1, 1) + timedelta(seconds=event_id) for event_id in event_ids
        )
        return [
            (n, 1, n, None, "control", "old_page", 0, ts, None, ts)
            for n, ts in zip(event_ids, timestamps)
        ]

    monkeypatch.setattr(StreamingJob, "batches_per_compaction", batches_per_compaction)
    data_dir = str(tmp_path / "in")
    state_dir = tmp_path / "state"
    for batch_id in range(5):
        write_feed_batch(
            data_dir,
            "ab_feed",
            batch_id,
            make_events(*range(40_000 * batch_id, 40_000 * (batch_id + 1))),
        )
    PLANS["stream_clean_exposures"](spark, data_dir, str(state_dir), files_per_batch=1)

    original_read_near = BatchTable.read_near
    scanned_dfs = []

    def read_near_spy(table, rows):
        scanned_dfs.append(original_read_near(table, rows))
        return scanned_dfs[-1]

    monkeypatch.setattr(BatchTable, "read_near", read_near_spy)
    write_feed_batch(
        data_dir, "ab_feed", 5, make_events(-9, 7, *range(200_000, 200_020))
    )
    assert (
        PLANS["stream_clean_exposures"](spark, data_dir, str(state_dir)).count()
        == 200_021
    )
    assert 0 < sum(map(rows_scanned, scanned_dfs)) < 20_000
    assert (
        len({Path(file).parent for df in scanned_dfs for file in df.inputFiles()}) == 1
    )
    assert (
        max((state_dir / "clean/commits").glob("*.json"))
        .read_text()
        .count('"batches": ["')
        == 1
    )
