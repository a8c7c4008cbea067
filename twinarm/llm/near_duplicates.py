"""Near-duplicate detection: MinHash LSH generates candidate pairs, which are verified on full shingle sets.

Only connected components are needed, so the job avoids comparing documents already known to be connected:

1. Documents with identical shingle sets are collapsed into one equivalence class.
2. Each class is compared with the most central class in each of its buckets. This connects a cluster of
   near-duplicates with a few comparisons per member instead of a quadratic all-pairs comparison.
3. Buckets that still span several components may contain more matches. An exact prefix filter selects the
   pairs among their members that could reach the threshold, and these are verified too.

Buckets are never capped or collected in a single task. To handle skew, hot buckets and shingles are counted
before the shuffle and joined as staged tables, so adaptive query execution (AQE) can split large partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinarm.llm.batches import make_arrow_udf
from twinarm.llm.columns import temp_column_name
from twinarm.llm.components import connected_components
from twinarm.llm.minhash import SKETCH_SCHEMA, CirculantMinHash, shingle_sets
from twinarm.operators.joins import fits_broadcast, join_dimension, prefilter_by_keys
from twinarm.scratch import stage_to_parquet, temporary_path


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `min_pct` percent.

    The default LSH banding suits thresholds of 80 and above. For lower ones, use more bands with fewer rows.
    """

    shingle_words: int = 5
    min_pct: int = 80
    minhash: CirculantMinHash = CirculantMinHash()

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with these sizes and this overlap meet the threshold, using integer arithmetic."""
        return (100 + self.min_pct) * overlap.cast("bigint") >= self.min_pct * (
            size.cast("bigint") + other_size
        )


def _explode_buckets(classes: DataFrame) -> DataFrame:
    return classes.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _prefix_columns(df: DataFrame, side: str, *names: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: side if name == "id" else f"{side}_{name}" for name in names}
    )


def _with_component(classes: DataFrame, components: DataFrame) -> DataFrame:
    return classes.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _find_candidates(classes: DataFrame, folder: str) -> DataFrame:
    """Return classes that share a bucket, with their shared buckets and the sum of the bucket sizes as `centrality`."""
    members = _explode_buckets(classes.select("id", "size", "buckets"))
    shared_buckets = stage_to_parquet(
        members.groupBy("bucket").count().filter(F.col("count") > 1), f"{folder}/crowds"
    )
    return (
        members.join(shared_buckets, "bucket")
        .groupBy("id")
        .agg(
            F.max("size").alias("size"),
            F.sum("count").alias("centrality"),
            F.collect_set("bucket").alias("buckets"),
        )
    )


def _pairs_with_centres(
    candidates: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Pair each class with the centre of each of its buckets, skipping pairs whose set sizes rule out a match."""
    members = _explode_buckets(candidates)
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "id", "size")).alias("centre")
    )
    sizes = F.col("size"), F.col("centre.size")
    return (
        members.join(stage_to_parquet(centres, f"{folder}/centres"), "bucket")
        .filter(
            (F.col("id") != F.col("centre.id"))
            & similarity.is_reached(F.least(*sizes), *sizes)
        )
        .select(F.col("id").alias("a"), F.col("centre.id").alias("b"))
        .distinct()
    )


def _unresolved_bucket_members(
    candidates: DataFrame, components: DataFrame, folder: str
) -> DataFrame:
    """Return members of buckets that span several components. Two-member buckets are skipped as already compared."""
    members = _explode_buckets(
        _with_component(candidates.select("id", "buckets"), components)
    )
    is_mixed = (F.min("component") != F.max("component")) & (F.count("*") > 2)
    mixed_buckets = (
        members.groupBy("bucket").agg(is_mixed.alias("is_mixed")).filter("is_mixed")
    )
    return (
        members.join(stage_to_parquet(mixed_buckets, f"{folder}/mixed"), "bucket")
        .select("id", "component")
        .distinct()
    )


def _prefixes(sets: DataFrame, similarity: SimilarityConfig, folder: str) -> DataFrame:
    """Return each set's prefix: the shingles, rarest first, that could be its first overlap with a match in another component.

    `rest` is the number of shingles from that position onwards, an upper bound on the overlap.
    Shingles found in only one component are excluded, so a mostly unique text has an empty prefix.
    """
    postings = sets.select(
        "id",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    is_shared = (F.min("component") != F.max("component")).alias("is_common")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), is_shared)
        .filter("is_common")
    )
    max_overlap = F.dense_rank().over(
        Window.partitionBy("id").orderBy(F.desc("holders"), "shingle")
    )
    return (
        postings.join(stage_to_parquet(shared_shingles, f"{folder}/common"), "shingle")
        .select(
            "id",
            "component",
            "size",
            "shingle",
            max_overlap.cast("bigint").alias("rest"),
        )
        .filter(similarity.is_reached(F.col("rest"), F.col("size"), F.col("rest")))
    )


def _pairs_across_components(
    prefixes: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Return cross-component pairs that pass the prefix and positional filters (Xiao et al., "PPJoin", 2008).

    The bound depends only on the (component, size, rest) profile, so it is evaluated per distinct profile.
    Only passing profile pairs are expanded into member pairs, and never within the same component.
    """
    profile_cols = ("component", "size", "rest")
    profiles = stage_to_parquet(
        prefixes.select("shingle", *profile_cols).distinct(), f"{folder}/profiles"
    )
    index_profiles = profiles.filter(
        similarity.is_reached(F.col("rest"), F.col("size"), F.col("size"))
    )
    pairs = (
        _prefix_columns(profiles, "a", *profile_cols)
        .join(_prefix_columns(index_profiles, "b", *profile_cols), "shingle")
        .filter(F.col("a_component") != F.col("b_component"))
        .filter(F.struct("a_size", "a_component") > F.struct("b_size", "b_component"))
        .filter(
            similarity.is_reached(
                F.least("a_rest", "b_rest"), F.col("a_size"), F.col("b_size")
            )
        )
    )
    for side in "ab":
        join_keys = ["shingle", *(f"{side}_{name}" for name in profile_cols)]
        pairs = pairs.join(
            _prefix_columns(prefixes, side, "id", *profile_cols), join_keys
        )
    return pairs.select("a", "b", "a_component", "b_component").distinct()


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold."""
    for side in "ab":
        pairs = pairs.join(
            _prefix_columns(sets, side, "id", "shingles").hint("merge"), side
        )
    overlap = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return pairs.filter(
        similarity.is_reached(overlap, F.size("a_shingles"), F.size("b_shingles"))
    )


def _class_components(
    docs: DataFrame, classes: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Assign a `component` to every equivalence class. Full shingle sets are materialised only for candidates."""
    candidates = stage_to_parquet(
        _find_candidates(classes, folder), f"{folder}/candidates"
    )
    shingle_fn = partial(shingle_sets, shingle_words=similarity.shingle_words)
    texts = join_dimension(
        docs.select(F.col("doc_id").alias("id"), "text"),
        candidates.select("id"),
        ["id"],
    ).distinct()
    sets = texts.select(
        "id",
        make_arrow_udf(docs.sparkSession, shingle_fn, "array<bigint>")("text").alias(
            "shingles"
        ),
    )
    sets = stage_to_parquet(sets, f"{folder}/sets")

    edges = _verify_pairs(
        _pairs_with_centres(candidates, similarity, folder), sets, similarity
    )
    initial_components = connected_components(edges, f"{folder}/clouds")

    unresolved = stage_to_parquet(
        _unresolved_bucket_members(candidates, initial_components, folder),
        f"{folder}/unsettled",
    )
    prefixes = stage_to_parquet(
        _prefixes(join_dimension(sets, unresolved, ["id"]), similarity, folder),
        f"{folder}/prefixes",
    )
    pairs = stage_to_parquet(
        _pairs_across_components(prefixes, similarity, folder), f"{folder}/pairs"
    )
    paired_ids = stage_to_parquet(
        pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(),
        f"{folder}/paired",
    )
    component_edges = _verify_pairs(
        pairs, prefilter_by_keys(sets, paired_ids), similarity
    )
    component_edges = component_edges.select("a_component", "b_component").toDF(
        "a", "b"
    )
    initial_labels = _with_component(classes, initial_components).select(
        "set_digest", F.col("component").alias("id")
    )
    return _with_component(
        initial_labels, connected_components(component_edges, f"{folder}/bridges")
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning only `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest `doc_id` in the connected component, and that document is marked `kept`.
    The threshold is inclusive. Null texts and texts with no words match nothing. Rows with a null id also
    match nothing and are kept with a null component. Duplicate rows get identical results, and different
    texts that share an id may cause their groups to merge. Empty input produces empty output.
    """
    spark = docs.sparkSession
    sketch_udf = make_arrow_udf(
        spark,
        partial(similarity.minhash.sketches, shingle_words=similarity.shingle_words),
        SKETCH_SCHEMA,
    )
    with temporary_path(spark, "near-duplicates") as folder:
        sketches = docs.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
        sketches = stage_to_parquet(sketches, f"{folder}/sketches")
        is_matchable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
        classes = (
            sketches.filter(is_matchable)
            .groupBy("set_digest")
            .agg(
                F.min("doc_id").alias("id"),
                F.first("n_shingles").alias("size"),
                F.first("buckets").alias("buckets"),
            )
        )
        components = _class_components(
            docs, stage_to_parquet(classes, f"{folder}/classes"), similarity, folder
        )

        component = F.when(is_matchable, F.col("component")).otherwise(F.col("doc_id"))
        result_cols = component.alias("component_id"), component.eqNullSafe(
            F.col("doc_id")
        ).alias("kept")
        return stage_to_parquet(
            sketches.join(components, "set_digest", "left").select(
                "doc_id", "n_shingles", *result_cols
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, returning the row with the smallest `doc_id` per group and all null-id rows, unchanged.

    If several rows share an id, at most one is kept: the first by text order. Only these rows are ranked.
    The rest avoid a shuffle if the set of ids with rows to drop is small enough to broadcast.
    """
    join_key = temp_column_name()
    groups = near_duplicate_groups(docs, similarity).filter(F.isnotnull("doc_id"))
    id_stats = groups.groupBy(F.col("doc_id").alias(join_key)).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    dup_ids = stage_to_parquet(
        id_stats.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows")
    )
    dup_ids = F.broadcast(dup_ids) if fits_broadcast(dup_ids) else dup_ids
    join_cond = F.col("doc_id") == F.col(join_key)

    same_id_rows = docs.join(dup_ids.filter("kept"), join_cond, "left_semi").select(
        F.struct("*").alias("row")
    )
    # Spark also applies the rank limit before the shuffle, so a heavily duplicated row does not cause skew.
    rank = F.row_number().over(Window.partitionBy("row.doc_id").orderBy("row.text"))
    first_rows = (
        same_id_rows.withColumn("rank", rank).filter(F.col("rank") == 1).select("row.*")
    )
    return docs.join(dup_ids, join_cond, "left_anti").union(first_rows)
