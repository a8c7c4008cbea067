"""A Parquet table with atomic, idempotent batch writes.

Plain Parquet cannot atomically append rows and record the write, which a job needs in order to restart
safely from any point. Each batch is written to a new directory, called a segment, and only becomes
visible once a small commit file references it. The latest commit defines both the table's contents and
the committed batch IDs. A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinarm.session import create_local_dataframe
from twinarm.sources.files import Files, escape_glob
from twinarm.sources.ranges import compute_covering_ranges, in_ranges, overlaps_any

_POSITION_COLUMN = "_place"

# Small Parquet pages let the reader skip all but a few rows outside each requested range.
_ROWS_PER_PAGE = 2_000


@dataclass(frozen=True)
class _Segment:
    """A data directory holding `size` batches, with the batch IDs still tracked and its min/max sort key."""

    folder: str
    batches: list[str]
    size: int
    span: list[int] | None


class BatchTable:
    """The table at `path`, as of its latest commit. It is empty until the first batch is committed.

    Args:
        schema: The table schema as a DDL string.
        merge: Reduces rows to one per key, for `upsert`. Applying it incrementally must give the
            same result as applying it to all rows at once, as with min and sum.
        place: The sort key for `read_near`: a non-null integer that is the same for all rows of a key.
            It is stored as a `bigint`, since Spark cannot push TIMESTAMP_NTZ filters down to Parquet.
        in_sequence: Track only the latest batch ID. Use when only that batch can be replayed, as in streaming.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        *,
        place: Column | None = None,
        in_sequence: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._place = place
        self._in_sequence = in_sequence
        self._columns = StructType.fromDDL(schema).names
        self._files = Files(spark)
        self._version = self._newest_version()
        self._segments: list[_Segment] = []
        if self._version:
            latest_commit = json.loads(
                self._files.first_line(self._commit_path(self._version))
            )
            self._segments = [
                _Segment(**segment) for segment in latest_commit["segments"]
            ]

    def __contains__(self, batch: str) -> bool:
        return any(batch in segment.batches for segment in self._segments)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later batches.

        Given distinct keys in `keys_df`, only matching rows are merged and returned. If the table has a
        sort key (`place`), most other data is skipped.
        """
        if keys_df is None:
            df = self._scan(self._segments)
        else:
            candidates_df = (
                self._scan(self._segments)
                if self._place is None
                else self.read_near(keys_df)
            )
            df = candidates_df.join(keys_df, keys_df.columns, "left_semi")
        if self._merge and len(self._segments) > 1:
            df = self._merge(df)
        return df.select(*self._columns)

    def read_near(
        self,
        df: DataFrame,
        place: Column | None = None,
        *,
        margin: int = 0,
        without: str | None = None,
    ) -> DataFrame:
        """Return all stored rows, unmerged, whose sort key is within `margin` of a sort key in `df`.

        Segments and Parquet pages outside those ranges are pruned. The result may include a few extra rows.

        Args:
            place: The sort key expression for `df`, if it differs from the table's.
            without: The ID of an appended batch to exclude.
        """
        segments = [
            segment
            for segment in self._segments
            if segment.span and without not in segment.batches
        ]
        ranges = (
            compute_covering_ranges(df, self._place if place is None else place, margin)
            if segments
            else []
        )
        overlapping_segments = [
            segment for segment in segments if overlaps_any(segment.span, ranges)
        ]
        return self._scan(
            overlapping_segments, in_ranges(F.col(_POSITION_COLUMN), ranges)
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Return the rows of an appended batch. Only valid until that batch is compacted."""
        return self._scan(
            [segment for segment in self._segments if batch in segment.batches]
        )

    def append(self, batch: str, df: DataFrame) -> None:
        """Append `df`, unless the batch is already committed."""
        if batch not in self:
            self._commit(self._segments, df, batch=batch)

    def replace(self, batch: str, df: DataFrame) -> None:
        """Overwrite the table with `df`, unless it already contains this batch."""
        if batch not in self:
            self._commit([], df, batch=batch)

    def upsert(self, batch: str, df: DataFrame) -> None:
        """Insert new keys and update existing ones, unless the batch is already committed.

        Rewriting the whole table for every batch would have quadratic cost. Instead, a batch is merged
        with each trailing segment that holds no more batches than have been accumulated so far, like a
        carry in a binary counter, and `read` merges the few remaining segments. After `n` batches there
        are at most `log2(n) + 1` segments, and each row has been written at most that many times.
        """
        if self._merge is None:
            raise TypeError("a table needs a merge function to take upserts")
        if batch in self:
            return
        retained, absorbed = list(self._segments), []
        while retained and retained[-1].size <= 1 + sum(
            segment.size for segment in absorbed
        ):
            absorbed.append(retained.pop())
        merged_df = self._merge(
            self._scan(absorbed).unionByName(df, allowMissingColumns=True)
        )
        self._commit(retained, merged_df, batch=batch, absorbed=absorbed)

    def compact(self, *, sparing: str) -> None:
        """Compact all single-batch segments into one, excluding the batch given by `sparing`.

        Each row is compacted at most once. Upserts do not need separate compaction.
        """
        candidates = [
            segment
            for segment in self._segments
            if segment.size == 1 and sparing not in segment.batches
        ]
        if len(candidates) > 1:
            retained = [
                segment for segment in self._segments if segment not in candidates
            ]
            self._commit(retained, self._scan(candidates), absorbed=candidates)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted segment directories for cleanup."""
        live_dirs = {segment.folder for segment in self._segments}
        return [
            entry.path
            for entry in self._files.children(f"{self._path}/segments")
            if entry.name not in live_dirs
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self._path}/commits/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def has_no_successor(version: int) -> bool:
            return self._files.find(self._commit_path(version + 1)) is None

        upper_bound = 0
        while not has_no_successor(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, upper_bound // 2, key=has_no_successor
        )

    def _scan(
        self, segments: Sequence[_Segment], predicate: Column | None = None
    ) -> DataFrame:
        if not segments:
            return create_local_dataframe(self._spark, [], self._schema)
        paths = (
            escape_glob(f"{self._path}/segments/{segment.folder}")
            for segment in segments
        )
        df = self._spark.read.schema(
            f"{self._schema}, {_POSITION_COLUMN} bigint"
        ).parquet(*paths)
        return (df if predicate is None else df.filter(predicate)).drop(
            _POSITION_COLUMN
        )

    def _write(self, df: DataFrame, path: str) -> list[int] | None:
        """Write a segment and return its min/max sort key, or None if it is empty or has no sort key."""
        if self._place is None:
            df.select(*self._columns).write.parquet(path)
            return None
        keyed_df = df.select(
            *self._columns, self._place.cast("bigint").alias(_POSITION_COLUMN)
        )
        stats = Observation()
        bounds = F.min(_POSITION_COLUMN).alias("low"), F.max(_POSITION_COLUMN).alias(
            "high"
        )
        writer = (
            keyed_df.sortWithinPartitions(_POSITION_COLUMN)
            .observe(stats, *bounds)
            .write
        )
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(path)
        return (
            None if stats.get["low"] is None else [stats.get["low"], stats.get["high"]]
        )

    def _commit(
        self,
        retained: Sequence[_Segment],
        df: DataFrame,
        *,
        batch: str | None = None,
        absorbed: Sequence[_Segment] = (),
    ) -> None:
        """Commit `df` (a new batch, the `absorbed` segments, or both) as one segment after the `retained` ones."""
        new_ids = [] if batch is None else [batch]
        folder = uuid.uuid4().hex
        ids = [batch_id for segment in absorbed for batch_id in segment.batches]
        if new_ids and self._in_sequence:
            retained, ids = [replace(segment, batches=[]) for segment in retained], []
        size = len(new_ids) + sum(segment.size for segment in absorbed)
        segments = [
            *retained,
            _Segment(
                folder,
                ids + new_ids,
                size,
                self._write(df, f"{self._path}/segments/{folder}"),
            ),
        ]
        commit = {
            "version": self._version + 1,
            "segments": [asdict(segment) for segment in segments],
        }
        self._files.publish(self._commit_path(commit["version"]), json.dumps(commit))
        self._version, self._segments = commit["version"], segments
