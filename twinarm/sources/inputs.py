"""Input table schemas and readers. Each table is a `<name>.parquet` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinarm.sources.files import escape_glob

EXPOSURE_SCHEMA = "user_id bigint, timestamp string, group string, landing_page string, converted bigint"
LOOKUP_SCHEMA = "user_id bigint, country string"

SCHEMAS = {
    "ab_data": EXPOSURE_SCHEMA,
    "countries": LOOKUP_SCHEMA,
    "csv_files": "file_path string, header_line string",
    "csv_lines": "line_id bigint, file_path string, line_text string",
    "experiments": (
        "experiment_id bigint, title string, starts_at timestamp_ntz, ends_at timestamp_ntz, treatment_share double"
    ),
    "ab_feed": (
        f"event_id bigint, experiment_id bigint, {EXPOSURE_SCHEMA}, "
        "exposed_at timestamp_ntz, left_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "country_feed": f"update_id bigint, {LOOKUP_SCHEMA}, resolved_at timestamp_ntz, received_at timestamp_ntz",
    "purchases": "purchase_id bigint, user_id bigint, purchased_at timestamp_ntz, amount_cents int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(input_path(data_dir, name))
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a literal path to be a directory, but a glob may match a single file.
    return reader.parquet(input_path(escape_glob(str(data_dir)), f"{{{name}}}"))
