"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from twinarm.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the cluster's checkpoint directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if (
        configured_dir
        and f"{urlparse(configured_dir).path.rstrip('/')}/" not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="twinarm-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_app_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new `scratch_path` and delete it recursively on exit."""
    path = scratch_path(spark, purpose)
    try:
        yield path
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate so that downstream steps do not rescan its input."""
    _app_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a large DataFrame as Parquet, which unlike a checkpoint supports column pruning.

    Pass a `temporary_path` unless a result returned to the caller still depends on the staged files.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "staged")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
