"""Tests that anchors match the closed syncmer definition and that similarity tracks text overlap."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows
from twinarm.llm.syncmers import (
    ClosedSyncmers,
    likeness,
    read_anchors,
    with_fingerprint,
    with_similarity,
)
from twinarm.llm.words import mix64


def fingerprints(*texts, syncmers=ClosedSyncmers()):
    return syncmers.fingerprints(pa.array(texts, pa.string())).to_pylist()


def reference_anchor_ends(content, k, s):
    smers = [
        int.from_bytes(content[i : i + s], "little")
        for i in range(len(content) - s + 1)
    ]
    ranks = dict(enumerate(mix64(np.array(smers, np.uint64)) >> np.uint64(33)))
    for start in range(-k, len(content)):
        window_ranks = [ranks[i] for i in range(start, start + k - s + 1) if i in ranks]
        if window_ranks and min(window_ranks) in (
            ranks.get(start),
            ranks.get(start + k - s),
        ):
            yield start + k


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=8, max_size=90), min_size=1, max_size=4),
    st.sampled_from([(32, 8), (9, 3)]),
)
def test_anchors_are_kmers_with_minimal_smer_at_either_end(texts, lengths):
    for text, fingerprint in zip(
        texts, fingerprints(*texts, syncmers=ClosedSyncmers(*lengths))
    ):
        assert read_anchors(fingerprint)[1].tolist() == list(
            reference_anchor_ends(text.encode(), *lengths)
        )


def test_anchors_have_expected_density_and_are_context_independent():
    passage = random_text(1, 2_000)
    (hashes, ends), (embedded_hashes, _) = map(
        read_anchors, fingerprints(passage, random_text(2) + passage + random_text(3))
    )
    assert np.diff(ends).max() <= 24
    assert len(ends) / len(passage) == pytest.approx(2 / 25, rel=0.1)
    assert set(hashes[(ends >= 32) & (ends <= len(passage))]) <= set(embedded_hashes)


def test_similarity_tracks_overlap_regardless_of_position():
    first, second, other = (random_text(seed, 400) for seed in range(3))
    original, reordered, half_shared, unrelated = fingerprints(
        first + second, second + first, first + other, other
    )
    assert likeness(original, original) == 1
    assert likeness(original, reordered) > 0.95
    assert (
        likeness(original, half_shared)
        == likeness(half_shared, original)
        == pytest.approx(0.5, abs=0.05)
    )
    assert likeness(original, unrelated) == 0


def test_anchors_with_inconsistent_offsets_do_not_match():
    anchors = [bytes([0, 0, 0, i, 10]) for i in range(6)]
    assert likeness(b"".join(anchors), b"".join(reversed(anchors))) == 0


def test_edge_case_texts_match_only_themselves(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None] * 16), "fingerprint", "likeness"
    )
    similarity_df = with_similarity(
        with_fingerprint(docs_df), "fingerprint", "fingerprint"
    )
    assert "Exchange" not in get_physical_plan(similarity_df)
    assert_rows(
        similarity_df,
        [(None, text, *fingerprints(text), 1.0) for text in EDGE_CASE_TEXTS * 2],
    )
    assert fingerprints(None, "") == [b"", b""]
    assert [likeness(*fingerprints("x", other)) for other in ("x", "y", "", None)] == [
        1,
        0,
        0,
        0,
    ]
    assert_rows(with_fingerprint(documents(spark, [])), [])
