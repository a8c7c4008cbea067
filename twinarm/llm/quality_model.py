"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). They are
sequential, so the examples are partitioned into shards that are trained in parallel and whose weights are
averaged. Scoring is one sparse dot product per text and needs no shuffle.

Features are unigrams and bigrams of lowercased words and of word shapes. A shape encodes a word's case,
approximate length, leading and trailing punctuation, and whether it repeats the previous word, so that
signals such as all-caps text, leftover markup and repeated words generalise to out-of-vocabulary words.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.llm.batches import (
    make_arrow_udf,
    segment_ids,
    prepare_workers,
    texts_to_bytes,
)
from twinarm.llm.columns import null_to_empty
from twinarm.llm.words import TokenizedTexts, hash_strings, run_starts, mix64

FEATURE_BITS = 20
THRESHOLD = 0.7

# Every text has this feature with value 1, so its weight is the intercept.
_BIAS_FEATURE = 0

# Word shapes map all digits to "0", and all letters and non-ASCII bytes to "a".
_BYTE_SHAPES = np.array(
    [ord("a") if byte > 127 or chr(byte).isalpha() else byte for byte in range(256)]
)
_BYTE_SHAPES[list(b"0123456789")] = ord("0")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality model.

    Attributes:
        max_examples: Maximum number of labelled rows to use, sampled by a hash of their ids.
        examples_per_shard: Approximate number of examples per training task.
        epochs: Number of passes each task makes over its examples.
        alpha: Scale of the per-feature learning rates.
        beta: Learning rate smoothing term that damps a feature's first updates.
        l1: L1 regularisation strength, which keeps the weights of uninformative features at exactly zero.
        l2: L2 regularisation strength, which penalises large weights.
    """

    max_examples: int = 20_000
    examples_per_shard: int = 1_000
    epochs: int = 8
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear model with one weight per hashed feature. Its size is 4 MB regardless of the corpus."""

    weights: np.ndarray

    @property
    def is_trained(self) -> bool:
        return bool(self.weights.any())


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    utf8_bytes, offsets = texts_to_bytes(words.vocabulary)
    byte_shapes = _BYTE_SHAPES[np.append(utf8_bytes, 0)]
    first, last = offsets[:-1], offsets[1:] - 1
    shape_features = (
        byte_shapes[first],
        byte_shapes[np.maximum(first, last - 1)],
        byte_shapes[last],
        np.log2(np.diff(offsets) + 1).astype(np.int64),
        np.asarray(pc.utf8_is_lower(words.vocabulary)),
        np.asarray(pc.utf8_is_upper(words.vocabulary)),
    )
    word_shapes = sum(
        feature.astype(np.int64) << (8 * index)
        for index, feature in enumerate(shape_features)
    )
    repeats_previous = ~run_starts(words.codes) & ~run_starts(segment_ids(words.bounds))
    return mix64(2 * word_shapes[words.codes] + repeats_previous)


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed features of the texts in CSR format: feature indices, values and row offsets.

    Each value is `sqrt(n-gram count / word count)`, which gives short and long texts the same norm.
    """
    words = TokenizedTexts.of(texts)
    row_keys = np.arange(len(texts) + 1) << FEATURE_BITS
    word_keys = np.repeat(row_keys[:-1], np.diff(words.bounds))
    unigram_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[
        words.codes
    ], _hash_word_shapes(words)
    ngram_hashes = (
        hashes
        for unigrams in unigram_hashes
        for hashes in (unigrams, words.gram_hashes(unigrams, 2))
    )
    keys = [
        word_keys | (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        for hashes in ngram_hashes
    ]
    keys = np.sort(np.concatenate([row_keys[:-1] | _BIAS_FEATURE, *keys]))

    starts = np.flatnonzero(run_starts(keys))
    counts = np.diff(starts, append=len(keys))
    keys = keys[starts]
    offsets = np.searchsorted(keys, row_keys)
    values = np.sqrt(
        counts / np.repeat(np.maximum(np.diff(words.bounds), 1), np.diff(offsets)),
        dtype=np.float32,
    )
    values[offsets[:-1]] = 1
    return (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), values, offsets


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _sparse_rows(
    texts: pa.Array, batch_size: int = 64
) -> list[tuple[np.ndarray, np.ndarray]]:
    rows = []
    for start in range(0, len(texts), batch_size):
        features, values, offsets = hashed_features(texts[start : start + batch_size])
        rows += zip(np.split(features, offsets[1:-1]), np.split(values, offsets[1:-1]))
    return rows


def fit_ftrl(texts: pa.Array, labels: list[int], config: TrainingConfig) -> np.ndarray:
    """Run online FTRL-Proximal updates over the examples in order and return the full weight vector."""
    z, grad_sq_sum = np.zeros((2, 1 << FEATURE_BITS))

    def compute_weights(z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        thresholded_z = z - np.clip(z, -config.l1, config.l1)
        return -thresholded_z / (
            (config.beta + np.sqrt(grad_sq_sum)) / config.alpha + config.l2
        )

    for (features, values), label in (
        list(zip(_sparse_rows(texts), labels, strict=True)) * config.epochs
    ):
        prev_sq_sum = grad_sq_sum[features]
        weights = compute_weights(z[features], prev_sq_sum)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        grad_sq_sum[features] = new_sq_sum = prev_sq_sum + gradient**2
        z[features] += (
            gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum)) / config.alpha * weights
        )
    return compute_weights(z, grad_sq_sum)


def train_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on `text` from `docs_df` and `quality` (0 or 1) from `labels_df`, joined on `doc_id`.

    Labels with a null id, any other quality value or no matching document are ignored. Rows are deduplicated,
    and null text is treated as empty. With no examples, all weights are zero. The result is independent of
    row order and partitioning.
    """
    prepare_workers(docs_df.sparkSession)
    labels_df = (
        labels_df.select("doc_id", "quality")
        .filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
        .distinct()
    )
    num_labels = labels_df.count()
    max_examples = config.max_examples
    num_shards = max(
        1, math.ceil(min(num_labels, max_examples) / config.examples_per_shard)
    )
    # Pre-filter by hash so the top-k merges only about 2 * max_examples rows, regardless of the partition count.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(num_labels, 1)))
    sample_df = (
        labels_df.filter(bucket < 2 * max_examples)
        .orderBy(bucket, "doc_id", "quality")
        .limit(max_examples)
    )

    def fit_shard(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("turn")
        texts = examples["text"].combine_chunks()
        labels = examples["quality"].to_pylist()
        weights = fit_ftrl(texts, labels, config)
        active_features = np.union1d(np.flatnonzero(weights), [_BIAS_FEATURE])
        return pa.table(
            {
                "feature": active_features,
                "weight": weights[active_features],
                "examples": np.full(len(active_features), len(texts)),
            }
        )

    feature_sums = (
        docs_df.select("doc_id", null_to_empty("text").alias("text"))
        .join(F.broadcast(sample_df), "doc_id")
        .distinct()
        .withColumn("turn", F.xxhash64("doc_id", "quality", "text"))
        .withColumn("shard", F.pmod("turn", F.lit(num_shards)))
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature bigint, weight double, examples bigint")
        .groupBy("feature")
        .agg(F.sum(F.col("weight") * F.col("examples")), F.sum("examples"))
        .toArrow()
    )
    features, weighted_sums, example_counts = (
        column.to_numpy() for column in feature_sums.columns
    )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[features] = weighted_sums / example_counts.max(initial=1)
    return QualityModel(weights)


def _score(docs_df: DataFrame, model: QualityModel) -> Column:
    weights = docs_df.sparkSession.sparkContext.broadcast(model.weights)

    def score(texts: pa.Array) -> pa.Array:
        features, values, offsets = hashed_features(texts)
        return pa.array(
            _sigmoid(
                np.add.reduceat(
                    weights.value[features] * values, offsets[:-1], dtype=np.float64
                )
            )
        )

    return make_arrow_udf(docs_df.sparkSession, score, "double")("text")


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text, and `predicted`, which is 1 if the score meets the threshold.

    The score depends only on `text`. Null and empty texts are scored by the intercept, and an untrained model
    scores 0.5. Duplicate rows get identical results, and empty input produces empty output.
    """
    scored_df = docs_df.withColumn("score", _score(docs_df, model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows that score below the threshold. If the model is untrained, log a warning and keep all rows."""
    if not model.is_trained:
        _log.warning(
            "The quality model had no examples to learn from, so all documents are kept."
        )
        return docs_df
    return docs_df.filter(_score(docs_df, model) >= threshold)
