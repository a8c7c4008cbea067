"""Test the effect of each corpus pipeline stage. The low-quality text and the credential are synthetic."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.support import random_text, with_conflicting_columns, write_corpus
from tests.support import assert_rows
from twinarm.llm.tables import SCHEMAS
from twinarm.scratch import stage_to_parquet


def low_quality_text(seed):
    return random_text(seed).upper().replace(" ", "!! ")


def make_document(doc_id, text):
    return doc_id, text, None, "web", text and len(text) or None


def test_each_stage_drops_or_modifies_only_targeted_rows(spark, frame, tmp_path):
    training_rows = [
        make_document(seed, random_text(seed) if seed % 4 else low_quality_text(seed))
        for seed in range(100, 200)
    ]
    labels = [(seed, int(seed % 4 > 0), 0) for seed in range(100, 200)]
    sf_dir = write_corpus(tmp_path, {"documents": training_rows, "labels": labels})
    texts = {
        1: random_text(1),
        2: low_quality_text(2),
        3: random_text(3, 40),
        4: f"{random_text(1)} again",
        5: f"{random_text(5)} password=not-a-real-password",
        6: None,
        7: random_text(7, 30_000),
        None: random_text(8),
    }
    rows = [make_document(*row) for row in texts.items()]
    docs = with_conflicting_columns(
        frame([*rows, rows[0]], SCHEMAS["documents"]),
        "score",
        "kept",
        "rank",
        "spans",
        "ids",
    )

    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs.collect() if row.text)
        )
    assert doc_ids_by_stage == [
        [0, 1, 1, 3, 4, 5, 7],
        [0, 1, 1, 4, 5, 7],
        [0, 1, 5, 7],
        [0, 1, 5, 7],
    ]
    redacted_row = make_document(5, f"{random_text(5)} [SECRET]")
    assert_rows(
        docs,
        [(*row, *["clash"] * 5) for row in (rows[0], redacted_row, rows[6], rows[7])],
    )

    pieces_df = corpus_pipeline.pack_sequences(spark, docs, sf_dir)
    assert_rows(
        pieces_df.filter("piece = 0").select("doc_id"), [(None,), (1,), (5,), (7,)]
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, {}))
    assert pieces_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert_rows(pieces_df, [])
