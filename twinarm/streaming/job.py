"""Base class and shared helpers for streaming jobs.

These jobs accept arbitrarily late data, so a watermark could never evict state. State is therefore
kept in Parquet tables instead of the executors' state store. This also allows partial aggregation
of each micro-batch before the shuffle, which the built-in stateful deduplication and joins cannot do
for a hot key. Writes are idempotent per batch ID, so replaying a micro-batch after a restart is safe.
State used for lookups is clustered by time or user, so a micro-batch only scans the relevant ranges.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinarm.functions.durations import epoch_seconds
from twinarm.sources.batch_table import BatchTable

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


class StreamingJob(ABC):
    """A streaming job that maintains tables. `folder` holds the tables and checkpoint; reuse it to resume."""

    batches_per_compaction = 64

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._tables: list[BatchTable] = []

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Filter and project the input streams to what the job needs, so that scans are pruned."""

    @abstractmethod
    def process(self, batch_id: str, rows: DataFrame) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `"1 minute"`), or with `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _on_batch(self, rows: DataFrame, batch_id: int) -> None:
        # Most jobs run several actions on a micro-batch, so cache it to read its files only once.
        rows.persist()
        try:
            self.process(str(batch_id), rows)
        finally:
            rows.unpersist()
        if batch_id % self.batches_per_compaction == 0:
            for table in self._tables:
                table.compact(sparing=str(batch_id))

    def _table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        *,
        place: Column | None = None,
    ) -> BatchTable:
        path = f"{self.folder}/{name}"
        self._tables.append(
            BatchTable(self.spark, path, schema, merge, place=place, in_sequence=True)
        )
        return self._tables[-1]


def is_late() -> Column:
    """Return whether an event first arrived more than a day after the exposure, or null if a timestamp is missing."""
    return F.col("received_at") - F.col("exposed_at") > F.lit(LATE_ARRIVAL_THRESHOLD)


def to_epoch_seconds(column_name: str) -> Column:
    """Convert a timestamp column to whole epoch seconds, for use as a table's clustering key (`place`)."""
    return F.floor(epoch_seconds(F.col(column_name))).cast("bigint")


def append_deduplicated(
    table: BatchTable, batch_id: str, df: DataFrame, key: str
) -> DataFrame:
    """Deduplicate on `key`, append the rows not already in the table, and return the batch as stored.

    A redelivered row is identical and has the same clustering key, so only the batch's own ranges need scanning.
    """
    if batch_id not in table:
        table.append(
            batch_id,
            df.dropDuplicates([key]).join(
                table.read_near(df).select(key), key, "left_anti"
            ),
        )
    return table.read_batch(batch_id)
