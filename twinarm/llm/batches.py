"""Helpers for running NumPy code on size-limited Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import twinarm
from twinarm.scratch import scratch_path
from twinarm.sources.files import Files

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2 * 1024 * 1024

_ARCHIVE = "twinarm-sources"
_ship_lock = threading.Lock()


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was already shipped or was imported from an archive."""
    package_dir = Path(twinarm.__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if not package_dir.is_dir() or any(_ARCHIVE in name for name in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{scratch_path(spark, _ARCHIVE)}.zip"
        Files(spark).create(path, buffer.getvalue())
        sc.addPyFile(path)


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on executors, and limit the Arrow batch size unless already configured.

    The operators' intermediate arrays are tens of times larger than a text batch, so with Spark's default
    they would not fit in memory alongside the executor heap. A batch exceeds the limit by at most one row.
    """
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps Arrow arrays to an Arrow array of the same length."""
    prepare_workers(spark)

    def on_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return F.arrow_udf(on_batch, return_type)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def bytes_to_texts(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split bytes at `bounds` into a binary array without copying them. Inverse of `texts_to_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Split flat values at `bounds` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))
