"""Input readers shared by most plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from twinarm.operators.cleaning import clean_exposures
from twinarm.operators.populations import deduplicate_users, weighted_outcomes
from twinarm.operators.reports import joined_moments
from twinarm.sources.inputs import read_input

BY_COUNTRY = ("country",)


def read_clean_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exposures whose page matches their assigned arm."""
    return clean_exposures(read_input(spark, data_dir, "ab_data"))


def read_clean_and_countries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the clean exposures and the country lookup table."""
    return read_clean_exposures(spark, data_dir), read_input(
        spark, data_dir, "countries"
    )


def read_outcomes(
    spark: SparkSession,
    data_dir: str,
    group_cols: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Read the weighted outcomes used by the row-level reports that only need counts."""
    return weighted_outcomes(
        *read_clean_and_countries(spark, data_dir), group_cols, how
    )


def read_durations(
    spark: SparkSession, data_dir: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the input for the row-level duration reports."""
    return joined_moments(*read_clean_and_countries(spark, data_dir), group_cols)


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated users on which all summaries, statistical tests and models are based."""
    return deduplicate_users(*read_clean_and_countries(spark, data_dir))
