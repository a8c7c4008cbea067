"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, settings, require_generated_data, to_tuples
from twinarm.llm import minhash, near_duplicates, plans
from twinarm.llm.components import connected_components
from twinarm.llm.minhash import CirculantMinHash
from twinarm.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_groups(texts, shingle_size):
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in word_lists
    ]
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2)
        if shingles_a
        and 100 * len(shingles_a & shingles_b) >= 80 * len(shingles_a | shingles_b)
    ]
    component_ids = reference_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(words, num_edits, rng, replacements=None):
    edited = list(words)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = rng.choice(replacements) if replacements else f"new{rng.random()}"
    return edited


def make_adversarial_texts():
    """Generate near-threshold variants, a chain of cumulative edits, texts sharing a passage, and exact ties."""
    rng, base_words, chain_words = (
        random.Random(0),
        random_words(1, 120),
        random_words(2, 100),
    )
    texts = [
        " ".join(
            apply_random_edits(
                base_words[rng.randrange(4) :], rng.randrange(6), rng, ["the", "of"]
            )
        )
        for _ in range(150)
    ]
    texts += [
        " ".join(chain_words := apply_random_edits(chain_words, 1, rng))
        for _ in range(40)
    ]
    texts += [
        f"{random_text(3, 60)} {random_text(100 + i, rng.randrange(3, 40))}"
        for i in range(80)
    ]
    texts += [
        random_text(4, 103),
        random_text(4, 83),
        random_text(5, 103),
        random_text(5, 82),
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "",
        None,
    ]
    rng.shuffle(texts)
    return texts + EDGE_CASE_TEXTS


def test_groups_match_brute_force(spark):
    texts = make_adversarial_texts()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs = with_conflicting_columns(
            documents(spark, texts), "id", "sketch", "component_id", "kept"
        )
        assert_rows(
            near_duplicate_groups(docs, SimilarityConfig(4)),
            brute_force_groups(texts, 4),
        )


def test_prefix_filter_finds_pairs_missed_by_centre_comparison(spark, monkeypatch):
    rng = random.Random(1)
    texts = [
        " ".join(
            apply_random_edits(
                random_words(1, 60)[rng.randrange(5) :], rng.randrange(1, 4), rng, ["x"]
            )
        )
        for _ in range(120)
    ]
    original_pairs_with_centres = near_duplicates._pairs_with_centres
    monkeypatch.setattr(
        near_duplicates,
        "_pairs_with_centres",
        lambda *args: original_pairs_with_centres(*args).limit(0),
    )
    high_collision_config = SimilarityConfig(
        4, minhash=CirculantMinHash(bands=20, rows=1)
    )
    expected = brute_force_groups(texts, 4)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 110
    assert_rows(
        near_duplicate_groups(documents(spark, texts), high_collision_config), expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (7, random_text(1)),
        (7, random_text(1)),
        (9, random_text(1) + " more"),
        (-3, random_text(2)),
        (4, random_text(2).upper()),
    ]
    rows += [(None, random_text(1)), (None, random_text(1)), (5, None), (6, None)]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        "rank",
        "row",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df, [(*rows[i], "clash", "clash") for i in (0, 3, 5, 6, 7, 8)]
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows(near_duplicate_groups(documents(spark, [])), [])


def test_near_duplicates_plan_matches_reference_sql(spark):
    sf_dir = require_generated_data("sf0.001")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet'"
        )
        assert_rows(
            plans.near_duplicates(spark, sf_dir),
            connection.sql(plans.NEAR_DUPLICATES_SQL).fetchall(),
        )


def test_signature_uses_circular_shifts_of_one_permutation():
    hasher = CirculantMinHash()
    shingles = np.random.default_rng(0).integers(2**64, size=1_500, dtype=np.uint64)
    initial_permutation, shifts = minhash._permutations(hasher.seed, 180)
    elements = initial_permutation[shingles >> np.uint64(42)]
    assert len(np.unique(shifts[:, 0])) == len(np.unique(initial_permutation)) == 2**22
    for shift in (0, 1, 179):
        assert (
            hasher.signature(shingles)[shift]
            == np.roll(shifts[:, 0], -shift)[elements].min()
        )


@pytest.mark.parametrize("shared", [20, 50, 80])
def test_signature_match_rate_approximates_jaccard_similarity(shared):
    hasher = CirculantMinHash()
    unions = np.random.default_rng(0).integers(2**64, size=(100, 100), dtype=np.uint64)
    num_exclusive = (100 - shared) // 2
    match_rate = np.mean(
        [
            hasher.signature(union[num_exclusive:])
            == hasher.signature(union[:-num_exclusive])
            for union in unions
        ]
    )
    assert match_rate == pytest.approx(shared / 100, abs=0.015)


def test_connected_components_on_chain_star_and_random_graphs(frame, tmp_path):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(200, 300))]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    expected_components = reference_components(range(500), edges)
    components_df = connected_components(
        frame(edges + edges[:9], "a bigint, b bigint"), str(tmp_path)
    )
    assert sorted(to_tuples(components_df)) == [
        (node, root) for node, root in expected_components.items() if node != root
    ]
