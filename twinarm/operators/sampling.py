"""Small samples and previews of the data for notebooks and quick inspection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinarm.operators.audits import population_counts, preparation_totals
from twinarm.scratch import checkpoint_dataframe

USERS_PER_STRATUM = 500
PREVIEW_ROWS = 10

# Number of partitions whose candidates are merged in one task before the final top-k per stratum.
_PARTITIONS_PER_MERGE_GROUP = 256


def stratified_user_sample(
    users: DataFrame, per_stratum: int = USERS_PER_STRATUM, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` users from each country and arm, uniformly and without replacement.

    Users with the lowest seeded hash of their id are selected, so input order does not matter.
    `weight` is the sampling weight: the number of users that each sampled user represents.
    """

    def top_k_by_hash(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("ticket", "user_id")
        )
        return df.withColumn("draw_no", row_number).filter(
            F.col("draw_no") <= per_stratum
        )

    users = users.withColumn("stratum", F.struct("country", "group"))
    stratum_sizes = users.groupBy("stratum").agg(F.count("*").alias("stratum_users"))
    candidates = users.withColumns(
        {
            "ticket": F.xxhash64(F.lit(seed), "user_id"),
            "heat": F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE_GROUP),
        }
    )
    sampled = top_k_by_hash(top_k_by_hash(candidates, "stratum", "heat"), "stratum")
    weight = F.col("stratum_users") / F.least("stratum_users", F.lit(per_stratum))
    return sampled.join(stratum_sizes, "stratum").select(
        "stratum.*",
        "draw_no",
        "user_id",
        "timestamp",
        "converted",
        "stratum_users",
        weight.alias("weight"),
    )


def preview_datasets(
    clean: DataFrame, countries: DataFrame, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return preview rows and total row counts for the clean exposures, the lookup and their left join.

    The full join is never materialised: its size comes from per-user counts, and its preview from
    joining only the previewed exposures.
    """
    clean_preview = checkpoint_dataframe(clean.limit(n_rows))
    filtered_lookup = countries.join(
        F.broadcast(clean_preview.select("user_id")), "user_id", "left_semi"
    )
    # An unordered limit is safe: any `n_rows` matches fill the preview, and with fewer, none are dropped.
    matches = filtered_lookup.select(
        "user_id", "country", F.lit(True).alias("found")
    ).limit(n_rows)
    joined = (
        clean_preview.join(matches, "user_id", "left")
        .orderBy(F.desc_nulls_last("found"))
        .limit(n_rows)
        .drop("found")
    )

    previews = {
        "ab_data_clean": clean_preview,
        "countries": countries.limit(n_rows),
        "joined": joined,
    }
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            preview.select(F.lit(name).alias("dataset"), "*")
            for name, preview in previews.items()
        ),
    )
    row_counts = population_counts(preparation_totals(clean, countries)).select(
        F.col("stage").alias("dataset"), F.col("row_count").alias("dataset_rows")
    )
    row_number = F.row_number().over(Window.partitionBy("dataset").orderBy("user_id"))
    return unioned.join(row_counts, "dataset").select(
        "dataset", row_number.alias("row_no"), "dataset_rows", *unioned.columns[1:]
    )
