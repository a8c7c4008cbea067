"""Globally sorted Parquet output: reading the files in name order yields the rows in sort order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.session import create_local_dataframe
from twinarm.sources.files import escape_glob

# Spark zero-pads part file numbers to five digits, so more files would not sort correctly by name.
MAX_FILES = 100_000


def write_with_row_numbers(
    df: DataFrame, sort_columns: Sequence[Column | str], path: str
) -> DataFrame:
    """Write globally sorted rows to a new directory and read them back with a 1-based `row_no`.

    Each task sorts one range partition. The row number is the row's index within its file plus that
    file's starting offset, so only one count per file is collected to the driver.
    """
    spark = df.sparkSession
    # Salting with the source partition ID lets many identical rows be split across tasks. They compress so
    # well that AQE would coalesce those partitions again unless the partition count is explicit.
    num_partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_FILES)
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(num_partitions, *sort_columns, "_origin")
    partitioned_df.sortWithinPartitions(*sort_columns).drop("_origin").write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)

    written_df = spark.read.schema(df.schema).parquet(escape_glob(path))
    written_df = written_df.withColumns(
        {"_file": F.col("_metadata.file_name"), "_index": F.col("_metadata.row_index")}
    )
    row_counts = dict(sorted(written_df.groupBy("_file").count().collect()))
    offsets_df = create_local_dataframe(
        spark,
        zip(row_counts, accumulate(row_counts.values(), initial=1)),
        "_file string, _start bigint",
    )
    return written_df.join(F.broadcast(offsets_df), "_file").select(
        (F.col("_start") + F.col("_index")).alias("row_no"), *df.columns
    )
