"""Streaming jobs that track experiment participants. A late-arriving earlier exposure replaces the stored one."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinarm.functions.durations import session_seconds
from twinarm.functions.proportions import ARM_TOTALS, pooled_size, summed_arm_totals
from twinarm.operators.cleaning import clean_exposures
from twinarm.operators.follow_up import (
    PARTICIPANT_KEY,
    VISIT_ORDER,
    filter_attributable_events,
    first_visits,
    with_primary_country,
)
from twinarm.operators.joins import prefilter_by_keys
from twinarm.operators.populations import get_primary_countries
from twinarm.operators.significance import count_arms, with_z_test
from twinarm.scratch import stage_to_parquet, temporary_path
from twinarm.sources.inputs import LOOKUP_SCHEMA
from twinarm.streaming.job import StreamingJob

_VISIT_COLUMNS = (*PARTICIPANT_KEY, *VISIT_ORDER, "group", "converted")
_VISIT_SCHEMA = """
    experiment_id bigint, user_id bigint, event_id bigint, exposed_at timestamp_ntz, group string, converted bigint
"""


class UserUpsert(StreamingJob):
    """Maintain one row per experiment and user, keeping the earliest clean exposure."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        keep_first_visits = partial(
            first_visits, carry=("group", "converted", "session_seconds")
        )
        self.participants = self._table(
            "participants",
            f"{_VISIT_SCHEMA}, session_seconds double",
            keep_first_visits,
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return filter_attributable_events(clean_exposures(feed)).select(
            *_VISIT_COLUMNS, session_seconds().alias("session_seconds")
        )

    def process(self, batch_id: str, rows: DataFrame) -> None:
        self.participants.upsert(batch_id, rows)

    def result(self) -> DataFrame:
        return self.participants.read()


class LiveReadout(StreamingJob):
    """Maintain a conversion z-test per running experiment and country, updated with each micro-batch.

    Totals are updated incrementally: for users in the batch, the previous contribution is retracted and
    the current one is added, so a late exposure can move a user to the other arm. The country lookup is static
    for the job's lifetime: the first micro-batch snapshots it clustered by user, and later ones read only their users.
    """

    _KEY = ("experiment_id", "country")
    _READOUT = """
        experiment_id bigint, country string,
        control_users bigint, treatment_users bigint, control_conversions bigint, treatment_conversions bigint,
        lift_pct_points double, z double, p_value double
    """

    def __init__(self, spark: SparkSession, folder: str, countries: DataFrame) -> None:
        super().__init__(spark, folder)
        self._countries = countries
        user_id = F.col("user_id")
        self.lookup = self._table("lookup", LOOKUP_SCHEMA, place=user_id)
        self.participants = self._table(
            "participants",
            f"{_VISIT_SCHEMA}, country string",
            self._earliest,
            place=user_id,
        )
        self.readout = self._table("readout", self._READOUT)

    @staticmethod
    def _earliest(visits: DataFrame) -> DataFrame:
        return first_visits(visits, carry=("group", "converted", "country"))

    def prepare(self, feed: DataFrame) -> DataFrame:
        return filter_attributable_events(clean_exposures(feed)).select(*_VISIT_COLUMNS)

    def process(self, batch_id: str, rows: DataFrame) -> None:
        self.lookup.replace("fixed", get_primary_countries(self._countries))
        user_ids = rows.select("user_id").distinct()
        countries = prefilter_by_keys(self.lookup.read_near(user_ids), user_ids)
        with temporary_path(self.spark, "arrivals") as staging_path:
            new_visits = stage_to_parquet(
                with_primary_country(first_visits(rows), countries), staging_path
            )
            # Write the readout first: a replay can only compute it before this batch is upserted into `participants`.
            self.readout.replace(batch_id, self._readout_with(new_visits))
            self.participants.upsert(batch_id, new_visits)

    def _readout_with(self, new_visits: DataFrame) -> DataFrame:
        previous_visits = self.participants.read(new_visits.select(*PARTICIPANT_KEY))
        updated_visits = self._earliest(previous_visits.unionByName(new_visits))

        retractions = count_arms(previous_visits, self._KEY).withColumns(
            {name: -F.col(name) for name in ARM_TOTALS}
        )
        totals = (
            self.readout.read()
            .select(*self._KEY, *ARM_TOTALS)
            .unionByName(retractions)
            .unionByName(count_arms(updated_visits, self._KEY))
            .groupBy(*self._KEY)
            .agg(*summed_arm_totals())
        )
        return with_z_test(totals.filter(pooled_size() > 0))

    def result(self) -> DataFrame:
        return self.readout.read()
