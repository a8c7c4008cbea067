"""Build a training sequence plan from raw documents: filter, deduplicate, redact and pack.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. It consumes the
previous stage's full output, and every stage except the last preserves its input columns. Handling of nulls,
ties and duplicate rows is documented on the operator each stage calls; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinarm.llm.columns import temp_column_name
from twinarm.llm.near_duplicates import drop_near_duplicates
from twinarm.llm.plans import train_quality_model_from_dir, plan_sequences
from twinarm.llm.quality_model import drop_low_quality
from twinarm.llm.repetition import drop_rule_failures
from twinarm.llm.secret_scan import (
    redact_secrets,
    samples_from_corpus,
    train_secret_model,
)
from twinarm.llm.tables import read_corpus
from twinarm.scratch import stage_to_parquet, temporary_path


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train the quality classifier on the labels in `sf_dir` and drop documents that score below 0.7."""
    return drop_low_quality(docs, train_quality_model_from_dir(spark, sf_dir))


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including those with null or empty text."""
    return drop_rule_failures(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` for modified texts. No rows are dropped."""
    original_text_col = temp_column_name()
    redacted_df = redact_secrets(
        docs.withColumn(original_text_col, F.col("text")),
        train_secret_model(samples_from_corpus(docs)),
    )
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each piece's placement within 1,024-token sequences."""
    return plan_sequences(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("minhash_near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing to Parquet between stages."""
    docs = read_corpus(spark, sf_dir)
    with temporary_path(spark, "corpus-pipeline") as staging_dir:
        for name, stage in STAGES[:-1]:
            docs = stage_to_parquet(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
        return stage_to_parquet(STAGES[-1][1](spark, docs, sf_dir))
