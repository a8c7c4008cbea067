"""Analysis populations built from the exposures and the country lookup.

Neither table is unique by user, so it matters how they are joined. Row-level reports count every
matching pair of a clean exposure and a lookup row. Summaries, tests and models count each user
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.functions.assignment import CONTROL, TREATMENT, in_arm, page_for_arm
from twinarm.functions.durations import session_seconds
from twinarm.functions.proportions import ARM_TOTALS, arm_totals
from twinarm.functions.rows import first_row
from twinarm.operators.grouping import apply_by_user
from twinarm.operators.joins import salted_join

# Sort order that decides which of a user's exposures deduplication keeps. The duration compares as a string.
EXPOSURE_ORDER = ("timestamp", "group", "converted")

# Per-user counts before deduplication: their rows in each table, and the arm totals of their exposures.
USER_COUNTS = ("clean_rows", "lookup_rows", *ARM_TOTALS)


def with_countries(clean: DataFrame, countries: DataFrame, how: str) -> DataFrame:
    """Join exposures to the country lookup on user id, returning one row per matching pair.

    With `how="left"`, unmatched exposures are kept with a null country.
    """
    return salted_join(clean, countries.select("user_id", "country"), ["user_id"], how)


def lookup_weights(countries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count lookup rows per user and `by` as `weight`, the join fan-out of each of the user's exposures."""
    return countries.groupBy("user_id", *by).agg(F.count("*").alias("weight"))


def weighted_outcomes(
    clean: DataFrame, countries: DataFrame, by: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Return a weighted form of `with_countries`: user, arm, outcome, the `by` lookup columns and `weight`.

    The lookup is pre-aggregated per user before the join, and so are the exposures of skewed users, so a
    user with many rows on both sides costs the sum of the row counts rather than their product.
    """

    def join_weights(outcomes: DataFrame, lookup: DataFrame) -> DataFrame:
        return outcomes.join(
            lookup_weights(lookup, by).hint("merge"), "user_id", how
        ).fillna(1, "weight")

    def aggregate_then_join(outcomes: DataFrame, lookup: DataFrame) -> DataFrame:
        joined = join_weights(outcomes.groupBy(*outcomes.columns).count(), lookup)
        return joined.withColumn("weight", F.col("count") * F.col("weight")).drop(
            "count"
        )

    join_inputs = clean.select("user_id", "group", "converted"), countries.select(
        "user_id", *by
    )
    return apply_by_user(join_weights, *join_inputs, for_busy=aggregate_then_join)


def get_primary_countries(countries: DataFrame, *measures: Column) -> DataFrame:
    """Return one row per user in the lookup, with their first country in byte order and any `measures`."""
    valid_lookup = countries.filter(F.isnotnull("user_id"))
    return valid_lookup.groupBy("user_id").agg(
        F.min("country").alias("country"), *measures
    )


def deduplicate_users(
    clean: DataFrame, countries: DataFrame, *, counted: bool = False
) -> DataFrame:
    """Keep each user's first joined row, ordered by timestamp, country, group and converted, nulls last.

    A user's joined rows are the cross product of their exposures and their lookup rows, so the
    first one combines their first exposure with their first country. Each side is aggregated
    separately, before its shuffle, and the one-to-one join reuses that partitioning. When no
    downstream step reads the country, Spark prunes the lookup from the plan.

    Exposures with a null user id count as one user with no country. `counted` adds the `USER_COUNTS`
    columns, of which `lookup_rows` is null for users missing from the lookup.
    """
    # The flag sorts like the arm name and also determines the page, so neither string is shuffled.
    arm = F.when(F.col("first.is_treated"), TREATMENT).otherwise(CONTROL)
    first_exposure = first_row(("timestamp", "is_treated", "converted"))
    exposures = (
        clean.withColumn("is_treated", in_arm(TREATMENT))
        .groupBy("user_id")
        .agg(
            first_exposure.alias("first"),
            F.count("*").alias("clean_rows"),
            *arm_totals(),
        )
        .select(
            "user_id",
            "first.timestamp",
            arm.alias("group"),
            "first.converted",
            "clean_rows",
            *ARM_TOTALS,
        )
    )
    primary_countries = get_primary_countries(
        countries, F.count("*").alias("lookup_rows")
    )
    return exposures.join(primary_countries.hint("merge"), "user_id", "left").select(
        "user_id",
        "timestamp",
        "group",
        page_for_arm().alias("landing_page"),
        "converted",
        "country",
        session_seconds().alias("session_seconds"),
        *(USER_COUNTS if counted else ()),
    )


def count_rows_per_user(clean: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the join cardinality per user id without running the join.

    Columns are `clean_rows`, `lookup_rows`, `inner_rows` and `joined_rows` (after an inner and a
    left join), and `one_country`: whether all lookup rows agree, treating null as a value. Null ids
    are grouped into one row and match nothing.
    """
    unioned = clean.select("user_id", F.lit(True).alias("is_exposure")).unionByName(
        countries.select("user_id", "country", F.lit(False).alias("is_exposure")),
        allowMissingColumns=True,
    )
    lookup_rows = F.count_if(~F.col("is_exposure"))
    non_null_rows = F.count("country")
    has_one_country = (non_null_rows == 0) | (
        (non_null_rows == lookup_rows) & (F.min("country") == F.max("country"))
    )
    measures = (
        F.count_if("is_exposure").alias("clean_rows"),
        lookup_rows.alias("lookup_rows"),
        has_one_country.alias("one_country"),
    )
    counts = apply_by_user(lambda df: df.groupBy("user_id").agg(*measures), unioned)
    match_count = F.when(F.isnull("user_id"), 0).otherwise(F.col("lookup_rows"))
    return counts.withColumns(
        {
            "inner_rows": F.col("clean_rows") * match_count,
            "joined_rows": F.col("clean_rows") * F.greatest(match_count, F.lit(1)),
        }
    )


def arm_totals_per_user(clean: DataFrame) -> DataFrame:
    """Aggregate exposures into `arm_totals` per user id. Null ids are grouped into one row."""
    outcomes = clean.select("user_id", "group", "converted")
    return apply_by_user(lambda df: df.groupBy("user_id").agg(*arm_totals()), outcomes)


def arm_outcomes(users: DataFrame, arm: str) -> DataFrame:
    """Return the outcome of every user in the given arm."""
    return users.filter(in_arm(arm)).select("user_id", "converted")
