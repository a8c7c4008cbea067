"""Stream-stream join of exposures with country updates from the location service."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinarm.functions.durations import epoch_seconds
from twinarm.operators.cleaning import clean_exposures
from twinarm.operators.joins import fits_broadcast, salted_join
from twinarm.streaming.job import StreamingJob, append_deduplicated, to_epoch_seconds

MAX_GAP = timedelta(hours=1)

_EVENT_COLUMNS = (
    "event_id",
    "experiment_id",
    "user_id",
    "group",
    "converted",
    "exposed_at",
)
_COUNTRY_UPDATE_COLUMNS = ("update_id", "user_id", "country", "resolved_at")
_JOIN_KEY = ["user_id", "slot"]


def _time_bucket(timestamp: Column) -> Column:
    """Return the time bucket index. Buckets are `2 * MAX_GAP` wide, so an update's join window spans exactly two."""
    return F.floor(epoch_seconds(timestamp) / (2 * int(MAX_GAP.total_seconds())))


def _bucket_events(events: DataFrame) -> DataFrame:
    return events.select(
        *_EVENT_COLUMNS, _time_bucket(F.col("exposed_at")).alias("slot")
    )


def _bucket_country_updates(updates: DataFrame) -> DataFrame:
    first_bucket = _time_bucket(F.col("resolved_at") - F.lit(MAX_GAP))
    return updates.select(
        *_COUNTRY_UPDATE_COLUMNS,
        F.explode(F.array(first_bucket, first_bucket + 1)).alias("slot"),
    )


def _join_events_to_updates(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Join events to updates within `MAX_GAP`. Keying on user and time bucket reduces skew from hot users."""
    if fits_broadcast(new_df):
        joined_df = stored_df.join(F.broadcast(new_df), _JOIN_KEY)
    else:
        joined_df = salted_join(stored_df, new_df, _JOIN_KEY)
    return joined_df.filter(
        F.abs(F.col("resolved_at") - F.col("exposed_at")) <= F.lit(MAX_GAP)
    )


def _drop_matched_placeholders(rows: DataFrame) -> DataFrame:
    match_count = F.count("update_id").over(Window.partitionBy("event_id"))
    return rows.withColumn("answers", match_count).filter(
        F.isnotnull("update_id") | (F.col("answers") == 0)
    )


class CountryJoin(StreamingJob):
    """Left join each clean event to its user's country updates resolved within an hour of the exposure.

    An unmatched event is written immediately with a null country. Joined rows replace that placeholder
    whenever a matching update arrives. Pass the exposure feed first and the country update feed second.
    """

    _EVENTS = """
        event_id bigint, experiment_id bigint, user_id bigint, group string, converted bigint,
        exposed_at timestamp_ntz, received_at timestamp_ntz
    """
    _ANSWERS = "update_id bigint, user_id bigint, country string, resolved_at timestamp_ntz, received_at timestamp_ntz"
    _JOINED = """
        event_id bigint, update_id bigint, experiment_id bigint, user_id bigint, group string, converted bigint,
        exposed_at timestamp_ntz, country string, resolved_at timestamp_ntz
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        event_time = F.coalesce(
            to_epoch_seconds("exposed_at"), to_epoch_seconds("received_at")
        )
        self.events = self._table("events", self._EVENTS, place=event_time)
        self.answers = self._table(
            "answers", self._ANSWERS, place=to_epoch_seconds("resolved_at")
        )
        self.joined = self._table("joined", self._JOINED, _drop_matched_placeholders)

    def prepare(self, feed: DataFrame, updates: DataFrame) -> DataFrame:
        events = clean_exposures(feed).select(*_EVENT_COLUMNS, "received_at")
        return events.unionByName(
            updates.select(*_COUNTRY_UPDATE_COLUMNS, "received_at").dropna(),
            allowMissingColumns=True,
        )

    def process(self, batch_id: str, rows: DataFrame) -> None:
        new_events = append_deduplicated(
            self.events, batch_id, rows.filter(F.isnotnull("event_id")), "event_id"
        )
        new_updates = append_deduplicated(
            self.answers, batch_id, rows.filter(F.isnotnull("update_id")), "update_id"
        )

        gap_seconds = int(MAX_GAP.total_seconds())
        candidate_updates = self.answers.read_near(
            new_events, to_epoch_seconds("exposed_at"), margin=gap_seconds
        )
        prior_events = self.events.read_near(
            new_updates,
            to_epoch_seconds("resolved_at"),
            margin=gap_seconds,
            without=batch_id,
        )
        new_event_matches = _join_events_to_updates(
            _bucket_country_updates(candidate_updates), _bucket_events(new_events)
        )
        prior_event_matches = _join_events_to_updates(
            _bucket_events(prior_events), _bucket_country_updates(new_updates)
        )

        matches = new_event_matches.unionByName(prior_event_matches)
        self.joined.upsert(
            batch_id,
            matches.unionByName(
                new_events.select(*_EVENT_COLUMNS), allowMissingColumns=True
            ),
        )

    def result(self) -> DataFrame:
        return self.joined.read()
