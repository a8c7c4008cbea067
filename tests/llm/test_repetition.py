"""Tests that repetition metrics match a brute-force n-gram count."""

from __future__ import annotations

from collections import Counter
from os.path import commonprefix

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_generated_rows,
    get_physical_plan,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, require_generated_data
from twinarm.llm import plans
from twinarm.llm.repetition import (
    apply_quality_rules,
    drop_rule_failures,
    repeat_lengths,
)
from twinarm.llm.words import TokenizedTexts

METRIC_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept n_covered_words".split()


def count_covered_words(words, n):
    ngrams = [hash(tuple(words[i : i + n])) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(min(n, 5))
        }
    )


def measures(text):
    words = split_words(text)
    lines = list(filter(split_words, (text or "").split("\n")))
    base_failed = len(words) < 50 or 2 * count_covered_words(words, 3) > len(words)
    kept = (
        not base_failed
        and 100 * count_covered_words(words, 5) <= 40 * len(words)
        and not count_covered_words(words, 201)
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        count_covered_words(words, 3),
        base_failed,
        kept,
        count_covered_words(words, 5),
    )


def make_text_with_repeat(passage_words, total_words):
    passage = [f"p{i}" for i in range(passage_words)]
    return " ".join(
        [*passage, *map(str, range(total_words - 2 * passage_words)), *passage]
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from("aabc"), max_size=30), min_size=1, max_size=4))
def test_repeat_lengths_match_brute_force(word_lists):
    longest_repeats = [
        max(
            len(commonprefix([words[i:], words[j:]])) * (j != i)
            for j in range(len(words))
        )
        for words in word_lists
        for i in range(len(words))
    ]
    actual = repeat_lengths(TokenizedTexts.of(pa.array(map(" ".join, word_lists))))
    assert actual.tolist() == [length * (length >= 3) for length in longest_repeats]


def test_quality_rules_handle_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *["a <b>\n\n \v\n \v\na <b>\na <b>\r\n\xa0\n\xa0"] * 2]
    metrics_df = apply_quality_rules(
        with_conflicting_columns(
            documents(spark, texts, [None] * len(texts)), "kept", "n_words"
        )
    )
    assert "Exchange" not in get_physical_plan(metrics_df)
    assert_rows(metrics_df.select(METRIC_COLUMNS), map(measures, texts))
    assert_rows(apply_quality_rules(documents(spark, [])), [])


def test_quality_thresholds_are_inclusive(spark):
    sizes = [(0, 50), (0, 49), (20, 100), (20, 99), (200, 2_000), (201, 2_000)]
    docs_df = with_conflicting_columns(
        documents(spark, [make_text_with_repeat(*size) for size in sizes]), "kept"
    )
    assert_rows(
        drop_rule_failures(docs_df).drop("text"),
        [(0, "clash"), (2, "clash"), (4, "clash")],
    )


def test_quality_rule_report_matches_reference(spark):
    expected = [
        (doc_id, *measures(text))
        for doc_id, text in read_generated_rows("documents", "doc_id", "text")
    ]
    assert_rows(
        plans.quality_rule_report(spark, require_generated_data("sf0.001")).drop(
            "longest_repeat"
        ),
        expected,
    )
