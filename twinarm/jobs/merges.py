"""Tables with one row per user, maintained by incremental batch upserts.

Merges are idempotent by batch name, an interrupted merge leaves the last committed table readable,
and the result does not depend on how rows are split into batches. Batch names generated here include
a digest of their backlog, so a different backlog is never mistaken for a replay.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import total
from twinarm.functions.assignment import page_for_arm
from twinarm.functions.rows import first_row
from twinarm.operators.cleaning import clean_exposures
from twinarm.operators.populations import EXPOSURE_ORDER
from twinarm.sources.batch_table import BatchTable
from twinarm.sources.files import Files, escape_glob


def _digest(df: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent digest of all rows, including duplicates."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return F.concat_ws("x", F.count("*"), total(row_hash.cast("decimal(20,0)"))).alias(
        "digest"
    )


def content_based_batch_name(df: DataFrame) -> str:
    """Return a digest of the DataFrame's contents for use as a batch name."""
    return df.agg(_digest(df)).first().digest


def split_by_arrival_time(
    feed: DataFrame, num_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split a backlog into batches covering equal-length `received_at` intervals."""
    min_time, max_time, digest = feed.agg(
        F.min("received_at"), F.max("received_at"), _digest(feed)
    ).first()
    if min_time is None:
        return
    interval = (max_time - min_time) // num_batches + timedelta(microseconds=1)
    for batch_index in range(num_batches):
        bounds = [
            (min_time + interval * offset).isoformat()
            for offset in (batch_index, batch_index + 1)
        ]
        start, end = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
        yield "/".join([digest, *bounds]), feed.filter(
            (F.col("received_at") >= start) & (F.col("received_at") < end)
        )


def split_by_content(
    df: DataFrame, num_batches: int, folder: str
) -> Iterator[tuple[str, DataFrame]]:
    """Hash-partition a backlog without arrival times into balanced batches that are stable across restarts.

    The backlog is read once and written to a new `folder`, partitioned by batch. Resume with the same
    `num_batches`: a different value changes the batch names, so rows would be counted twice.
    """
    spark = df.sparkSession
    observation = Observation()
    batched_df = df.observe(observation, _digest(df)).withColumn(
        "batch", F.pmod(F.hash(*df.columns), F.lit(num_batches))
    )
    batched_df.write.partitionBy("batch").parquet(folder)
    for partition in Files(spark).children(folder):
        if partition.is_folder:
            batch_name = f"{observation.get['digest']}/{num_batches}/{partition.name}"
            yield batch_name, spark.read.schema(df.schema).parquet(
                escape_glob(partition.path)
            )


class CountryLookup:
    """One country per user: the latest location service update, falling back to the initial country."""

    _ANSWER = ("resolved_at", "update_id", "country")
    _SCHEMA = """
        user_id bigint, known_at_start boolean, starting_country string,
        resolved_at timestamp_ntz, update_id bigint, country string
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(spark, path, self._SCHEMA, self._merge)

    @classmethod
    def _merge(cls, df: DataFrame) -> DataFrame:
        users = df.groupBy("user_id").agg(
            F.bool_or("known_at_start").alias("known_at_start"),
            F.min("starting_country").alias("starting_country"),
            F.max(F.struct(*cls._ANSWER)).alias("latest"),
        )
        return users.select("user_id", "known_at_start", "starting_country", "latest.*")

    def start_from(self, countries: DataFrame) -> None:
        """Seed the table from a lookup, keeping each user's first country in byte order."""
        initial_df = countries.filter(F.isnotnull("user_id")).select(
            "user_id",
            F.lit(True).alias("known_at_start"),
            F.col("country").alias("starting_country"),
        )
        self._table.upsert("start", initial_df)

    def merge_answers(self, batch_name: str, updates: DataFrame) -> None:
        """Upsert location updates, dropping those with null fields. Older updates never overwrite newer ones."""
        self._table.upsert(
            f"answers/{batch_name}", updates.select("user_id", *self._ANSWER).dropna()
        )

    def read(self) -> DataFrame:
        """Return each user's country, the update that set it, and the `change` type since the initial load."""
        country = F.coalesce("country", "starting_country")
        change_type = (
            F.when(F.isnull("known_at_start"), "inserted")
            .when(country.eqNullSafe(F.col("starting_country")), "unchanged")
            .otherwise("updated")
        )
        return self._table.read().select(
            "user_id",
            country.alias("country"),
            "update_id",
            "resolved_at",
            change_type.alias("change"),
        )


class UserTable:
    """Incremental equivalent of `deduplicate_users` that never rereads earlier exposures or lookup rows.

    Lookup rows for users with no exposures are retained in case their exposures arrive later.
    """

    _SCHEMA = "user_id bigint, timestamp string, group string, converted bigint, country string, exposures bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(spark, path, self._SCHEMA, self._merge)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        users = df.groupBy("user_id").agg(
            first_row(EXPOSURE_ORDER, where=F.col("exposures") > 0).alias("first"),
            F.min("country").alias("country"),
            total("exposures").alias("exposures"),
        )
        return users.select(
            "user_id",
            *(f"first.{name}" for name in EXPOSURE_ORDER),
            "country",
            "exposures",
        )

    def merge_exposures(self, batch_name: str, exposures: DataFrame) -> None:
        """Clean and upsert a batch of raw exposures."""
        clean_df = clean_exposures(exposures).select(
            "user_id", *EXPOSURE_ORDER, F.lit(1).alias("exposures")
        )
        self._table.upsert(f"exposures/{batch_name}", clean_df)

    def merge_countries(self, batch_name: str, countries: DataFrame) -> None:
        """Upsert a batch of country lookup rows."""
        self._table.upsert(
            f"countries/{batch_name}", countries.select("user_id", "country").dropna()
        )

    def read(self) -> DataFrame:
        """Return each exposed user's first joined row, with their clean exposure count in `exposures`."""
        users = self._table.read().filter(F.col("exposures") > 0)
        return users.select(
            "user_id",
            "timestamp",
            "group",
            page_for_arm().alias("landing_page"),
            "converted",
            "country",
            "exposures",
        )
