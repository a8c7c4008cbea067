"""Test the quality classifier, evaluating it on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_generated_rows,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, require_generated_data, to_tuples
from twinarm.llm import plans
from twinarm.llm.quality_model import (
    TrainingConfig,
    drop_low_quality,
    fit_ftrl,
    score_quality,
    train_quality_model,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_spam_and_ham_texts(seeds):
    """Generate spam for even seeds and ham for odd seeds. Only word order distinguishes the classes."""
    suffixes = "buy now", "now buy"
    return [
        " ".join(
            f"{random_text(9 * seed + i, 6)} {suffixes[seed % 2]}" for i in range(6)
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def examples(spark, frame):
    return documents(spark, make_spam_and_ham_texts(range(400))), frame(
        [(doc_id, doc_id % 2) for doc_id in range(400)], LABEL_SCHEMA
    )


def test_predicts_held_out_labels(spark):
    labels = dict(read_generated_rows("labels", "doc_id", "quality", scale="sf0.01"))
    scores = plans.quality_scores(spark, require_generated_data("sf0.01")).collect()
    assert len(scores) == 1_000
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores)
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality
            for row in scores
            if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert np.mean(is_correct) > 0.9


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(make_spam_and_ham_texts(range(40)))
    ]
    held_out_labels = [
        (doc_id, 1, 0)
        for doc_id in range(40)
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    sf_dir = write_corpus(tmp_path, {"documents": docs, "labels": held_out_labels})
    assert not plans.train_quality_model_from_dir(spark, sf_dir).is_trained


def test_shard_averaged_model_learns_word_order(spark, examples):
    model = train_quality_model(*examples, TrainingConfig(examples_per_shard=150))
    unseen_docs = documents(spark, make_spam_and_ham_texts(range(1_000, 1_100)))
    assert_rows(
        drop_low_quality(unseen_docs, model).select("doc_id"),
        [(doc_id,) for doc_id in range(1, 100, 2)],
    )


def test_training_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    frame, examples
):
    (docs, labels), config = examples, TrainingConfig(
        max_examples=100, examples_per_shard=50
    )
    dirty_labels = labels.union(labels).union(
        frame([(None, 1), (3, None), (4, 7)], LABEL_SCHEMA)
    )
    dirty_docs = with_conflicting_columns(
        docs.union(docs).repartition(5), "quality", "turn", "shard"
    )
    dirty_data_model = train_quality_model(
        dirty_docs, with_conflicting_columns(dirty_labels, "text"), config
    )
    assert np.allclose(
        dirty_data_model.weights, train_quality_model(docs, labels, config).weights
    )


def test_ftrl_updates_match_published_formula():
    config = TrainingConfig(epochs=1, alpha=0.5, beta=1, l1=0.1, l2=1)
    empty_texts = pa.array(["", ""])
    first_bias = (0.5 - 0.1) / ((1 + 0.5) / 0.5 + 1)
    gradient = 1 / (1 + np.exp(-first_bias)) - 1
    gradient_norm = np.hypot(0.5, gradient)
    second_bias = (0.5 - gradient + (gradient_norm - 0.5) / 0.5 * first_bias - 0.1) / (
        (1 + gradient_norm) / 0.5 + 1
    )
    assert fit_ftrl(empty_texts, [1, 1], config)[0] == pytest.approx(second_bias)
    assert not fit_ftrl(empty_texts, [1, 0], config).any()


def test_scores_edge_case_texts(spark, examples):
    model = train_quality_model(*examples)
    scored_df = score_quality(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_TEXTS * 2, [None] * 16), "score"
        ),
        model,
    )
    scores = [score for score, in to_tuples(scored_df.select("score"))]
    assert all(0 <= score <= 1 for score in scores) and scores[:8] == scores[8:]
    assert scores[:3] == pytest.approx([1 / (1 + np.exp(-model.weights[0]))] * 3)


def test_untrained_model_keeps_all_documents(spark, frame):
    model = train_quality_model(documents(spark, []), frame([], LABEL_SCHEMA))
    docs = documents(spark, ["text"])
    assert_rows(score_quality(docs, model), [(0, "text", 0.5, 0)])
    assert_rows(drop_low_quality(docs, model), [(0, "text")])
    assert_rows(score_quality(documents(spark, []), model), [])
