"""Streaming data quality monitors for running experiments."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinarm.functions.assignment import ARMS, ASSIGNMENTS, assignment_counts, in_arm
from twinarm.operators.follow_up import PARTICIPANT_KEY
from twinarm.streaming.job import (
    StreamingJob,
    append_deduplicated,
    is_late,
    to_epoch_seconds,
)


class AssignmentMonitor(StreamingJob):
    """Count events with correct and mismatched landing pages per experiment and hour. Late events are ignored."""

    _COUNTS = (*ASSIGNMENTS, "other_labels")
    _EVENTS = """
        event_id bigint, received_at timestamp_ntz, experiment_id bigint, window_start timestamp_ntz,
        group string, landing_page string
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        counts_schema = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self.events = self._table(
            "events", self._EVENTS, place=to_epoch_seconds("received_at")
        )
        self.hours = self._table(
            "hours",
            f"experiment_id bigint, window_start timestamp_ntz, {counts_schema}",
            self._add_up,
        )

    @classmethod
    def _add_up(cls, hourly_counts: DataFrame) -> DataFrame:
        return hourly_counts.groupBy("experiment_id", "window_start").agg(
            *(F.sum(name).alias(name) for name in cls._COUNTS)
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        window_start = F.window("exposed_at", "1 hour")["start"].alias("window_start")
        return feed.filter(~is_late()).select(
            "event_id",
            "received_at",
            "experiment_id",
            window_start,
            "group",
            "landing_page",
        )

    def process(self, batch_id: str, rows: DataFrame) -> None:
        new_events = append_deduplicated(self.events, batch_id, rows, "event_id")
        hourly_counts = new_events.groupBy("experiment_id", "window_start").agg(
            *assignment_counts(), F.count("*").alias("events")
        )
        other_labels = F.col("events") - sum(map(F.col, ASSIGNMENTS))
        self.hours.upsert(
            batch_id, hourly_counts.withColumn("other_labels", other_labels)
        )

    def result(self) -> DataFrame:
        return self.hours.read()


def _merge_participant_counts(
    tallies: DataFrame, combine_counts: Callable[[str], Column]
) -> DataFrame:
    return tallies.groupBy(*PARTICIPANT_KEY).agg(
        *(combine_counts(name).alias(name) for name in ("exposures", "deliveries")),
        *(F.bool_or(f"in_{arm}").alias(f"in_{arm}") for arm in ARMS),
        F.min("first_exposed_at").alias("first_exposed_at"),
        F.max("last_exposed_at").alias("last_exposed_at"),
    )


class DuplicateMonitor(StreamingJob):
    """Flag users with multiple events in one experiment, counting repeat exposures separately from redeliveries."""

    _EVENTS = "event_id bigint, received_at timestamp_ntz, experiment_id bigint, user_id bigint"
    _TALLIES = """
        experiment_id bigint, user_id bigint, exposures bigint, deliveries bigint,
        in_control boolean, in_treatment boolean, first_exposed_at timestamp_ntz, last_exposed_at timestamp_ntz
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = self._table(
            "events", self._EVENTS, place=to_epoch_seconds("received_at")
        )
        sum_counts = partial(_merge_participant_counts, combine_counts=F.sum)
        self.tallies = self._table(
            "tallies", self._TALLIES, sum_counts, place=F.col("user_id")
        )
        # Flagged rows hold cumulative counts, so merging with max keeps the latest values.
        self.flagged = self._table(
            "flagged",
            self._TALLIES,
            partial(_merge_participant_counts, combine_counts=F.max),
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        keyed_events = feed.dropna(subset=list(PARTICIPANT_KEY))
        return keyed_events.select(
            "event_id", "received_at", *PARTICIPANT_KEY, "group", "exposed_at"
        )

    def process(self, batch_id: str, rows: DataFrame) -> None:
        new_events = append_deduplicated(self.events, batch_id, rows, "event_id")
        deliveries = rows.select(
            *PARTICIPANT_KEY,
            F.lit(1).alias("deliveries"),
            *(in_arm(arm).alias(f"in_{arm}") for arm in ARMS),
            F.col("exposed_at").alias("first_exposed_at"),
            F.col("exposed_at").alias("last_exposed_at"),
        )
        exposures = new_events.select(*PARTICIPANT_KEY, F.lit(1).alias("exposures"))
        self.tallies.upsert(
            batch_id, deliveries.unionByName(exposures, allowMissingColumns=True)
        )

        updated_counts = self.tallies.read(rows.select(*PARTICIPANT_KEY).distinct())
        self.flagged.upsert(batch_id, updated_counts.filter(F.col("exposures") > 1))

    def result(self) -> DataFrame:
        return self.flagged.read().select(
            *PARTICIPANT_KEY,
            "exposures",
            (F.col("deliveries") - F.col("exposures")).alias("redeliveries"),
            F.coalesce(F.col("in_control") & F.col("in_treatment"), F.lit(False)).alias(
                "both_arms"
            ),
            "first_exposed_at",
            "last_exposed_at",
        )
