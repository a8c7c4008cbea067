"""Streaming ingestion jobs that store valid rows and quarantine invalid ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinarm.operators.cleaning import clean_exposures, rejected_exposures
from twinarm.operators.csv_lines import parse_valid_records, with_header, validate_lines
from twinarm.sources.inputs import EXPOSURE_SCHEMA, SCHEMAS
from twinarm.streaming.job import (
    StreamingJob,
    append_deduplicated,
    is_late,
    to_epoch_seconds,
)

# A file is an exposure export if its header contains all of these columns.
EXPOSURE_MARKERS = ("user_id", "group", "landing_page")


class CleanExposures(StreamingJob):
    """Write each exposure event exactly once, either to `clean` or to `quarantine` with a rejection reason."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        arrival_time = to_epoch_seconds("received_at")
        self.clean = self._table(
            "clean", f"{SCHEMAS['ab_feed']}, late boolean", place=arrival_time
        )
        self.quarantine = self._table(
            "quarantine", f"{SCHEMAS['ab_feed']}, reason string", place=arrival_time
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.withColumn("late", is_late())

    def process(self, batch_id: str, rows: DataFrame) -> None:
        append_deduplicated(self.clean, batch_id, clean_exposures(rows), "event_id")
        append_deduplicated(
            self.quarantine, batch_id, rejected_exposures(rows), "event_id"
        )

    def result(self) -> DataFrame:
        return self.clean.read().drop("left_at", "received_at")


class CsvIngest(StreamingJob):
    """Parse exposure CSV lines into typed `records`, sending invalid lines to `quarantine` without failing the job.

    Lines from other export types are ignored. Lines from files with no known header are quarantined.

    Args:
        read_headers: Returns the file headers. Called for each micro-batch to pick up new files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, read_headers: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, folder)
        self._read_files = read_headers
        self.records = self._table(
            "records", f"line_id bigint, file_path string, {EXPOSURE_SCHEMA}"
        )
        self.quarantine = self._table(
            "quarantine", f"{SCHEMAS['csv_lines']}, reason string"
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines

    def process(self, batch_id: str, rows: DataFrame) -> None:
        is_exposure_file = (
            F.size(F.array_except(F.lit(list(EXPOSURE_MARKERS)), "header")) == 0
        )
        validated_df = validate_lines(
            with_header(rows, self._read_files()).filter(
                F.isnull("header") | is_exposure_file
            )
        )
        self.records.append(
            batch_id, parse_valid_records(validated_df, EXPOSURE_SCHEMA)
        )
        self.quarantine.append(batch_id, validated_df.filter(F.isnotnull("reason")))

    def result(self) -> DataFrame:
        return self.records.read()
