"""Query plans that apply the corpus operators to the tables in a data directory. Each takes `(spark, data_dir)`."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinarm.llm import bpe, packing, personal_data, secret_scan
from twinarm.llm.main_text import extract_main_text
from twinarm.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from twinarm.llm.quality_model import QualityModel, score_quality, train_quality_model
from twinarm.llm.repetition import apply_quality_rules
from twinarm.llm.spans import Detector, format_spans
from twinarm.llm.tables import read_corpus, tokenizer_file

END_OF_DOCUMENT = 2


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


NEAR_DUPLICATES_SQL = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id,
               regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \t-\r]+') AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[place:place + 3], ' ') FOR place IN range(1, greatest(len(words) - 2, 2))])
                   AS shingle
        FROM split WHERE len(words) > 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id AS a, b.doc_id AS b FROM sized AS a JOIN sized AS b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
    )
    SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
           min(other) AS component_id, component_id = doc_id AS kept
    FROM reach GROUP BY doc_id
"""


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocab_file = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded_df = bpe.encode(read_corpus(spark, data_dir), vocab_file).select(
        "doc_id", "ids"
    )
    return bpe.decode(encoded_df, vocab_file).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def _span_report(spans_df: DataFrame, rules: Sequence[Detector]) -> DataFrame:
    """Return each document's span count per rule, a digest of those spans, and all spans formatted as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [rule.kind for rule in rules]
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) spans in each document."""
    return _span_report(
        personal_data.find_personal_data(read_corpus(spark, data_dir)),
        personal_data.RULES,
    )


def _is_held_out() -> Column:
    """Flag the deterministic 25% holdout set whose labels are reserved for evaluating the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_quality_model_from_dir(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in a data directory, excluding the holdout set."""
    train_labels_df = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(read_corpus(spark, data_dir), train_labels_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored_df = score_quality(
        read_corpus(spark, data_dir), train_quality_model_from_dir(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length and repetition metrics and whether it passes the quality rules."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = apply_quality_rules(read_corpus(spark, data_dir))
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_covered_words",
        "longest_repeat",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets detected in each document."""
    docs_df = read_corpus(spark, data_dir)
    model = secret_scan.train_secret_model(secret_scan.samples_from_corpus(docs_df))
    return _span_report(secret_scan.find_secrets(docs_df, model), secret_scan.RULES)


def plan_sequences(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents and assign their pieces to sequences of at most 1,024 tokens, without shuffling token ids."""
    encoded_df = bpe.encode(
        docs_df, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), offsets=False
    )
    return packing.pack(
        packing.split_into_pieces(encoded_df, END_OF_DOCUMENT, with_ids=False)
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset assigned to each document piece."""
    return plan_sequences(read_corpus(spark, data_dir), tokenizer_dir)
