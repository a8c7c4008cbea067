"""Incremental and streaming plans. Each processes all data currently available in the data directory.

Tables and checkpoints are stored in `folder`; reuse the same folder to resume or to process newly arrived data.
Streams read at most `files_per_batch` files per micro-batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from twinarm.jobs.merges import (
    CountryLookup,
    UserTable,
    split_by_arrival_time,
    split_by_content,
    content_based_batch_name,
)
from twinarm.plans.common_sql import (
    ARM_TOTALS,
    ASSIGNMENT_COUNTS,
    CSV_EXPOSURE,
    CSV_REASON,
    CSV_RECORDS,
    LOCATED_PARTICIPANTS,
    PAGE_MATCHES_ARM,
    PARTICIPANTS,
    SECONDS,
    with_z_test,
)
from twinarm.scratch import scratch_path, temporary_path
from twinarm.sources.inputs import read_input, stream_input
from twinarm.streaming.country_join import CountryJoin
from twinarm.streaming.ingest import CleanExposures, CsvIngest
from twinarm.streaming.monitors import AssignmentMonitor, DuplicateMonitor
from twinarm.streaming.participants import LiveReadout, UserUpsert

FILES_PER_BATCH = 1_000


def merge_country_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert late and corrected country updates, in arrival order, into a lookup table with one row per user."""
    lookup = CountryLookup(spark, folder or scratch_path(spark, "country-lookup"))
    lookup.start_from(read_input(spark, data_dir, "countries"))
    for batch_name, updates_df in split_by_arrival_time(
        read_input(spark, data_dir, "country_feed"), batches
    ):
        lookup.merge_answers(batch_name, updates_df)
    return lookup.read()


MERGE_COUNTRY_UPDATES_SQL = """
    SELECT user_id, coalesce(winner.country, start.country) AS country, update_id, resolved_at,
           CASE WHEN start.user_id IS NULL THEN 'inserted'
                WHEN coalesce(winner.country, start.country) IS DISTINCT FROM start.country THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM (SELECT user_id, min(country) AS country FROM countries WHERE user_id IS NOT NULL GROUP BY user_id) AS start
    FULL JOIN (
        SELECT * FROM country_feed WHERE user_id IS NOT NULL AND country IS NOT NULL AND resolved_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY resolved_at DESC, update_id DESC) = 1
    ) AS winner USING (user_id)
"""


def merge_users_increment(
    spark: SparkSession, data_dir: str, folder: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the country lookup, the batched exposures and then the country updates into the stored user table.

    The exposures are tracked as a single dataset: rerunning with identical rows is idempotent, but if
    the dataset changes, all of its rows are treated as new.
    """
    user_table = UserTable(spark, folder or scratch_path(spark, "users"))
    lookup_df, updates_df = (
        read_input(spark, data_dir, name) for name in ("countries", "country_feed")
    )
    user_table.merge_countries(content_based_batch_name(lookup_df), lookup_df)
    with temporary_path(spark, "arrivals") as staging_path:
        for batch_name, exposures_df in split_by_content(
            read_input(spark, data_dir, "ab_data"), batches, staging_path
        ):
            user_table.merge_exposures(batch_name, exposures_df)
    user_table.merge_countries(content_based_batch_name(updates_df), updates_df)
    return user_table.read()


MERGE_USERS_INCREMENT_SQL = f"""
    SELECT user_id, "timestamp", "group", landing_page, converted, country, exposures
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS exposures FROM ab_data WHERE {PAGE_MATCHES_ARM})
    LEFT JOIN (SELECT user_id, country FROM countries UNION ALL SELECT user_id, country FROM country_feed)
        USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", country, "group", converted) = 1
"""


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest exposure CSV lines into a typed table, quarantining malformed lines."""
    read_files = partial(read_input, spark, data_dir, "csv_files")
    job = CsvIngest(spark, folder or scratch_path(spark, "csv-ingest"), read_files)
    return job.catch_up(stream_input(spark, data_dir, "csv_lines", files_per_batch))


STREAM_CSV_INGEST_SQL = f"""
    {CSV_RECORDS}
    SELECT line_id, file_path, {CSV_EXPOSURE} FROM records
    WHERE list_has_all(names, ['user_id', 'group', 'landing_page']) AND {CSV_REASON} IS NULL
"""


def stream_clean_exposures(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Filter and deduplicate the exposure feed into a table that holds each valid event exactly once."""
    job = CleanExposures(spark, folder or scratch_path(spark, "clean-exposures"))
    return job.catch_up(stream_input(spark, data_dir, "ab_feed", files_per_batch))


STREAM_CLEAN_EXPOSURES_SQL = f"""
    SELECT DISTINCT * EXCLUDE (left_at, received_at), received_at > exposed_at + INTERVAL 24 HOUR AS late
    FROM ab_feed WHERE {PAGE_MATCHES_ARM}
"""


def stream_assignment_monitor(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count arm/page matches and mismatches per experiment in hourly windows."""
    job = AssignmentMonitor(spark, folder or scratch_path(spark, "assignment-monitor"))
    return job.catch_up(stream_input(spark, data_dir, "ab_feed", files_per_batch))


STREAM_ASSIGNMENT_MONITOR_SQL = f"""
    SELECT experiment_id, date_trunc('hour', exposed_at) AS window_start, {ASSIGNMENT_COUNTS},
           count(*) - correct_old - correct_new - wrong_old - wrong_new AS other_labels
    FROM (SELECT DISTINCT * FROM ab_feed) WHERE received_at <= exposed_at + INTERVAL 24 HOUR
    GROUP BY experiment_id, window_start
"""


def stream_duplicate_monitor(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Flag users with multiple exposures in an experiment, counting redelivered events separately."""
    job = DuplicateMonitor(spark, folder or scratch_path(spark, "duplicate-monitor"))
    return job.catch_up(stream_input(spark, data_dir, "ab_feed", files_per_batch))


STREAM_DUPLICATE_MONITOR_SQL = """
    SELECT experiment_id, user_id, count(DISTINCT event_id) AS exposures, count(*) - exposures AS redeliveries,
           count(DISTINCT "group") FILTER ("group" IN ('control', 'treatment')) = 2 AS both_arms,
           min(exposed_at) AS first_exposed_at, max(exposed_at) AS last_exposed_at
    FROM ab_feed WHERE experiment_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY experiment_id, user_id HAVING exposures > 1
"""


def stream_user_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert one row per experiment and user; a late-arriving earlier exposure replaces the stored row."""
    job = UserUpsert(spark, folder or scratch_path(spark, "user-upsert"))
    return job.catch_up(stream_input(spark, data_dir, "ab_feed", files_per_batch))


STREAM_USER_UPSERT_SQL = f"""
    SELECT experiment_id, user_id, event_id, exposed_at, "group", converted,
           ({SECONDS})::VARCHAR::DOUBLE AS session_seconds
    FROM ({PARTICIPANTS})
"""


def stream_country_join(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Enrich exposures with country updates using a stream-stream join."""
    job = CountryJoin(spark, folder or scratch_path(spark, "country-join"))
    return job.catch_up(
        *(
            stream_input(spark, data_dir, name, files_per_batch)
            for name in ("ab_feed", "country_feed")
        )
    )


STREAM_COUNTRY_JOIN_SQL = f"""
    SELECT event_id, update_id, experiment_id, events.user_id, "group", converted, exposed_at, country, resolved_at
    FROM (SELECT DISTINCT * FROM ab_feed WHERE {PAGE_MATCHES_ARM}) AS events
    LEFT JOIN (SELECT DISTINCT * FROM country_feed WHERE country IS NOT NULL) AS answers
        ON events.user_id = answers.user_id
       AND resolved_at BETWEEN exposed_at - INTERVAL 1 HOUR AND exposed_at + INTERVAL 1 HOUR
"""


def stream_live_readout(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the conversion lift and z-test per experiment and country."""
    job = LiveReadout(
        spark,
        folder or scratch_path(spark, "live-readout"),
        read_input(spark, data_dir, "countries"),
    )
    return job.catch_up(stream_input(spark, data_dir, "ab_feed", files_per_batch))


STREAM_LIVE_READOUT_SQL = with_z_test(
    f"SELECT experiment_id, country, {ARM_TOTALS} FROM ({LOCATED_PARTICIPANTS}) GROUP BY experiment_id, country"
)
