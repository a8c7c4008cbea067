"""Test PII rules against reference regexes, and context-based detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    format_spans,
    documents,
    read_generated_rows,
    random_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_rows, require_generated_data, to_tuples
from twinarm.llm import personal_data, plans
from twinarm.llm.personal_data import LEARNT_KIND, BootstrapConfig, find_personal_data
from twinarm.llm.spans import redact


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_learnt_values(spans_df):
    return {
        row.text[span.start : span.end]
        for row in spans_df.collect()
        for span in row.spans
        if span.kind == LEARNT_KIND
    }


def test_rules_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "0255",
        "256",
        "4111 1111-1111 1111",
        "+1 (555) 010",
        "9" * 30,
        *"a_@..  -+1é😀\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)
    ] + ["é 10.0.0.1 a@b.c, " * 3_000]
    assert_no_python_udfs(
        personal_data._scan(documents(spark, texts).repartition(2), ["doc_id"])
    )
    rows = find_personal_data(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for doc_id, spans in rows:
        assert [
            (span.kind, span.start, span.end)
            for span in spans
            if span.kind != LEARNT_KIND
        ] == reference_spans(texts[doc_id])


def make_contact_texts():
    """Generate texts where bootstrapping learns "call me at" from seeds, then "hotline", the only cue for 555-030-9999."""
    sentences = [f"call me at +1 555 010 {number:04}" for number in range(40)]
    sentences += [
        f"{cue} 555-020-{number:04}"
        for cue in ("call me at", "hotline")
        for number in range(8)
    ]
    sentences += ["hotline 555-030-9999", "call me at 2031-05-17"]
    sentences += [
        f"order number {number}" for number in range(7_000_000, 7_000_020)
    ] + ["order number 10.0.0.1"]
    sentences += (
        [f"the 10.0.1.{number}" for number in range(20)]
        + ["the 8675309"]
        + ["the " * 60] * 20
    )
    return [
        f"{random_text(i, 30)} {sentence} {random_text(-i - 1_000, 30)}"
        for i, sentence in enumerate(sentences)
    ]


def test_bootstrapping_finds_identifiers_missed_by_rules(spark):
    docs = documents(spark, make_contact_texts())
    first_iteration_values = {f"555-020-{number:04}" for number in range(8)}
    assert (
        collect_learnt_values(
            find_personal_data(docs, BootstrapConfig(iterations=1), ["text"])
        )
        == first_iteration_values
    )
    assert collect_learnt_values(
        find_personal_data(docs, keep=["text"])
    ) == first_iteration_values | {"555-030-9999"}


@pytest.mark.parametrize(
    ("others", "is_telling"),
    [
        (["me too, at last " * 1_000], True),
        (["me at last " * 1_000], False),
        (["me at last"] * 1_000, True),
    ],
    ids=["common words", "common phrase", "copied text"],
)
def test_patterns_are_scored_by_phrase_frequency_in_distinct_texts(
    spark, others, is_telling
):
    phone_numbers = {f"555-020-{number:04}" for number in range(8)} | {"555-030-9999"}
    spans_df = find_personal_data(
        documents(spark, make_contact_texts() + others), keep=["text"]
    )
    assert collect_learnt_values(spans_df) == (phone_numbers if is_telling else set())


def test_counts_each_phrase_occurrence_once(spark, frame):
    fillers = ["", "me", "12", "555-020-0001", "a@b.example", "user123", "me again"]
    docs = documents(
        spark, [None, "", *[f"Call {filler}, NOW" for filler in fillers] * 2]
    )
    edges = [
        ("call # now", "555-020-0001", 1),
        ("call @ now", "a@b.example", 1),
        ("call @ now", "user123", 1),
    ]
    graph_df = frame(edges, "pattern string, identifier string, mentions bigint")
    expected = [
        ("*", 21),
        ("call", 7),
        ("call me", 2),
        ("call now", 3),
        ("call _ now", 5),
    ]
    phrases_df = frame(
        [("now call",), *((phrase,) for phrase, _ in expected)], "phrase string"
    )
    assert_rows(personal_data._phrase_counts(docs, graph_df, phrases_df), expected)


def test_preserves_edge_case_rows_and_redacts_overlapping_spans_once(spark):
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "1" * 100_000,
        "a" * 100_000 + "@",
        "1 " * 50_000,
    ]
    texts = [*non_pii_texts, *["😀 10.0.0.1@a.example, +1 555 010 0000"] * 2]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "row", "spans", "mentions"
    )
    redacted_df = find_personal_data(docs, keep=["text", "row"]).select(
        redact(F.col("text"), F.col("spans"), "_")
    )
    assert_rows(
        redacted_df, [(text,) for text in [*non_pii_texts, "😀 _, _", "😀 _, _"]]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_personal_data(documents(spark, [])), [])


def test_report_span_counts_and_hashes_match_reference(spark):
    expected = []
    for doc_id, text in read_generated_rows(
        "documents", "doc_id", "text", scale="sf0.01"
    ):
        spans = reference_spans(text)
        counts = (
            sum(span_kind == kind for span_kind, *_ in spans)
            for kind in REFERENCE_RULES
        )
        expected.append(
            (doc_id, *counts, sha256(format_spans(spans)), format_spans(spans))
        )
    assert (
        sorted(
            to_tuples(
                plans.personal_data_report(spark, require_generated_data("sf0.01"))
            )
        )
        == expected
    )
