"""Tests that rules match reference regexes and models separate keys from identifiers. All credentials are fake."""

from __future__ import annotations

import builtins
import logging
import random
import re
import socket
import string
import unittest

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    format_spans,
    documents,
    read_generated_rows,
    get_physical_plan,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_rows, require_generated_data, to_tuples
from twinarm.llm import plans
from twinarm.llm.secret_scan import (
    MODEL_SPAN_KIND,
    find_secrets,
    redact_secrets,
    samples_from_corpus,
    train_secret_model,
)
from twinarm.llm.tables import read_corpus

# Rule name -> (regex, capture group, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        samples_from_corpus(read_corpus(spark, require_generated_data("sf0.001")))
    )


def detection_rate(spark, model, tokens):
    rows = find_secrets(
        documents(spark, [f"see {token}, then" for token in tokens]), model
    ).collect()
    return sum(
        row.spans == [(4, len(row.text) - 6, MODEL_SPAN_KIND)] for row in rows
    ) / len(tokens)


def test_rules_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_Key",
        "paSSwd",
        "AKIA",
        "EXAMPLE",
        "0123abcd",
        "0123abcd",
        *"=: \"'x.é😀\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(4_000)]
    texts += [*EDGE_CASE_TEXTS, "é 0123456789abcdef " * 20_000]
    rows = find_secrets(
        with_conflicting_columns(documents(spark, texts), "spans").repartition(4), model
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != MODEL_SPAN_KIND
        ] == reference_spans(row.text)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        string.digits + "ABCDEF",
    ],
    ids=["base62", "base36", "upper hex"],
)
def test_detects_unseen_random_keys(spark, model, alphabet):
    rng = random.Random(0)
    assert (
        detection_rate(
            spark, model, ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
        )
        > 0.97
    )


def test_false_positive_rate_is_low_on_unseen_identifiers(spark, model):
    identifiers = [
        name
        for namespace in (builtins, logging, socket, unittest.TestCase)
        for name in dir(namespace)
        if len(name) >= 16
    ]
    assert len(identifiers) > 50
    assert detection_rate(spark, model, identifiers) < 0.03


def test_model_learns_from_labelled_samples(spark, frame):
    samples = [
        ("zqzqzqzq" * 50, True),
        ("lalalala" * 50, False),
        (None, True),
        ("lalalala" * 500, None),
    ]
    trained_model = train_secret_model(
        frame(samples, "sample string, is_secret boolean")
    )
    assert [
        detection_rate(spark, trained_model, [token * 10]) for token in ("zq", "la")
    ] == [1, 0]


def test_untrained_model_detects_nothing(spark):
    untrained_model = train_secret_model(samples_from_corpus(documents(spark, [])))
    assert detection_rate(spark, untrained_model, ["x7Qp2Lm9Zr4Tk8Vw1Ys6Hn3J"]) == 0
    assert_rows(find_secrets(documents(spark, []), untrained_model), [])


def test_redaction_replaces_each_secret_once_and_preserves_other_text(spark, model):
    texts = [
        None,
        "",
        "plain",
        *['😀 token = "0123456789abcdef0123" or x7Qp2Lm9Zr4Tk8Vw1Ys6Hn3J'] * 2,
    ]
    expected = [None, "", "plain", *['😀 [SECRET]" or [SECRET]'] * 2]
    assert_rows(
        redact_secrets(documents(spark, texts, [None] * 5), model),
        [(None, text) for text in expected],
    )


def test_secret_report_matches_reference_without_false_positives(spark):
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
    report_df = plans.secret_report(spark, require_generated_data("sf0.01"))
    assert_no_python_udfs(report_df)
    assert "Exchange" not in get_physical_plan(report_df)
    assert sorted(to_tuples(report_df)) == expected
