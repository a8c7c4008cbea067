"""Row-level cleaning of raw exposures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinarm.functions.assignment import page_matches_arm, rejection_reason
from twinarm.functions.durations import exact_seconds


def standardize_labels(
    exposures: DataFrame, *, groups: Mapping[str, str], pages: Mapping[str, str]
) -> DataFrame:
    """Map experiment-specific arm and page labels to the standard ones.

    Experiments with more than two arms are analysed pairwise: map one arm to `control` and one to
    `treatment`, and cleaning drops the others.
    """
    return exposures.replace(dict(groups), subset=["group"]).replace(
        dict(pages), subset=["landing_page"]
    )


def clean_exposures(exposures: DataFrame) -> DataFrame:
    """Keep exposures whose landing page matches their arm. No other validation is applied."""
    return exposures.filter(page_matches_arm())


def rejected_exposures(exposures: DataFrame) -> DataFrame:
    """Return the exposures that `clean_exposures` drops, each with its rejection `reason`."""
    return exposures.withColumn("reason", rejection_reason()).filter(
        F.isnotnull("reason")
    )


def with_durations(exposures: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add exact `duration_seconds`, floating-point `session_seconds` and a parse `status`.

    The status is `ok`, `missing` or `malformed`. With `strict`, malformed text fails the job.
    """
    status = (
        F.when(F.isnull("timestamp"), "missing")
        .when(F.isnull("duration_seconds"), "malformed")
        .otherwise("ok")
    )
    return exposures.withColumn(
        "duration_seconds", exact_seconds(strict=strict)
    ).withColumns(
        {"session_seconds": F.col("duration_seconds").cast("double"), "status": status}
    )
