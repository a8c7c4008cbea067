"""Data quality checks for assignment, arm balance and duplicate ids. Review these before trusting any result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import rounded_ratio, total
from twinarm.functions.assignment import ARMS, assignment_counts, in_arm
from twinarm.functions.proportions import has_both_arms
from twinarm.functions.rows import explode_labelled_rows
from twinarm.operators.grouping import apply_by_user
from twinarm.operators.populations import arm_totals_per_user, count_rows_per_user


def assignment_audit(exposures: DataFrame) -> DataFrame:
    """Return one row counting the raw exposures whose page does and does not match their arm."""
    return exposures.agg(*assignment_counts())


def arm_split(
    clean: DataFrame, by: Sequence[str] = (), *, weight: str | None = None
) -> DataFrame:
    """Return each arm's row count and percentage of the two-arm total, largest groups first.

    `weight` names a frequency weight column: the number of rows each input row represents.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    counts = clean.groupBy(*by).agg(
        *(total(F.when(in_arm(arm), row_weight)).alias(f"{arm}_count") for arm in ARMS)
    )
    total_count = F.col("control_count") + F.col("treatment_count")
    percentages = {
        f"{arm}_pct": rounded_ratio(
            F.col(f"{arm}_count") * 100, total_count, precision=5, scale=2
        )
        for arm in ARMS
    }
    return counts.withColumns(percentages).orderBy(
        F.desc("control_count"), F.desc("treatment_count"), *map(F.asc_nulls_last, by)
    )


def country_counts(countries: DataFrame) -> DataFrame:
    """Count lookup rows per country, ordered by country descending with nulls first."""
    return countries.groupBy("country").count().orderBy(F.desc_nulls_first("country"))


def preparation_totals(clean: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute, in a single pass, the one row of counts used by `population_counts` and `duplicate_audit`."""

    def count_ids_above(count_col: str, threshold: int) -> Column:
        return F.count(F.when(F.col(count_col) > threshold, F.col("user_id")))

    return count_rows_per_user(clean, countries).agg(
        *(
            total(count_col).alias(count_col)
            for count_col in ("clean_rows", "lookup_rows", "joined_rows")
        ),
        F.count_if(F.col("clean_rows") > 0).alias("user_rows"),
        count_ids_above("clean_rows", threshold=0).alias("exposed_ids"),
        count_ids_above("lookup_rows", threshold=0).alias("located_ids"),
        count_ids_above("joined_rows", threshold=1).alias("duplicate_ids"),
        F.lit(len(clean.columns)).alias("clean_columns"),
        F.lit(len(countries.columns)).alias("lookup_columns"),
    )


def population_counts(totals: DataFrame) -> DataFrame:
    """Report the number of rows, columns and distinct non-null user ids at each preparation stage."""

    def build_stage_row(
        rows_col: str, column_count: Column, ids_col: str
    ) -> dict[str, Column]:
        return {
            "row_count": F.col(rows_col),
            "column_count": column_count,
            "distinct_users": F.col(ids_col),
        }

    clean_column_count = F.col("clean_columns")
    stages = {
        "ab_data_clean": build_stage_row(
            "clean_rows", clean_column_count, "exposed_ids"
        ),
        "countries": build_stage_row(
            "lookup_rows", F.col("lookup_columns"), "located_ids"
        ),
        "joined": build_stage_row("joined_rows", clean_column_count + 1, "exposed_ids"),
        "users": build_stage_row("user_rows", clean_column_count + 2, "exposed_ids"),
    }
    return totals.select(explode_labelled_rows("stage", stages))


def duplicate_audit(totals: DataFrame) -> DataFrame:
    """Report the number of duplicate joined rows (beyond one per user) and of duplicated non-null ids."""
    return totals.select(
        (F.col("joined_rows") - F.col("user_rows")).alias("duplicate_rows"),
        "duplicate_ids",
    )


def find_duplicate_user_ids(table: DataFrame) -> DataFrame:
    """Return the non-null user ids that have multiple rows, with their total and distinct row counts."""

    def count_rows(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        return counts.groupBy("user_id").agg(
            F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
        )

    return apply_by_user(count_rows, table.filter(F.isnotnull("user_id"))).filter(
        F.col("row_count") > 1
    )


def duplicate_ids(clean: DataFrame, countries: DataFrame) -> DataFrame:
    """Union the `find_duplicate_user_ids` results for the clean exposures and lookup, labelled by `source_table`."""
    exposure_duplicates, lookup_duplicates = (
        find_duplicate_user_ids(table).select(F.lit(name).alias("source_table"), "*")
        for name, table in (("ab_data_clean", clean), ("countries", countries))
    )
    return exposure_duplicates.unionByName(lookup_duplicates)


def lookup_coverage(clean: DataFrame, countries: DataFrame) -> DataFrame:
    """Count users and rows by lookup match status: unmatched on either side, single, repeated or conflicting."""
    status = (
        F.when(F.col("lookup_rows") == 0, "no_lookup")
        .when(F.col("clean_rows") == 0, "lookup_only")
        .when(F.col("lookup_rows") == 1, "single")
        .when(F.col("one_country"), "repeated")
        .otherwise("conflicting")
    )
    return (
        count_rows_per_user(clean, countries)
        .filter(F.isnotnull("user_id"))
        .groupBy(status.alias("status"))
        .agg(
            F.count("*").alias("users"),
            F.sum("clean_rows").alias("clean_rows"),
            F.sum("lookup_rows").alias("lookup_rows"),
            F.sum("inner_rows").alias("inner_join_rows"),
        )
    )


def cross_arm_users(clean: DataFrame) -> DataFrame:
    """Return users with clean exposures in both arms, with their row and conversion counts per arm."""
    return (
        arm_totals_per_user(clean.filter(F.isnotnull("user_id")))
        .filter(has_both_arms())
        .withColumnsRenamed({f"{arm}_users": f"{arm}_rows" for arm in ARMS})
    )
