"""Test that packed sequences contain every token exactly once, respect capacity limits and waste little space."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    read_generated_rows,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows, require_generated_data
from twinarm.llm import bpe, plans
from twinarm.llm.packing import (
    Capacity,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack,
)
from twinarm.llm.tables import tokenizer_file

ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


def validate_and_count_sequences(placements, capacity):
    """Assert that (sequence, offset, length) placements are contiguous and within capacity; return the sequence count."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)
    for lengths in lengths_by_sequence.values():
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(np.less_equal(usage, capacity.limits))
    return len(lengths_by_sequence)


@pytest.mark.parametrize(
    ("capacity", "slack"),
    [
        (Capacity(), 1.01),
        (Capacity(documents=3), 1.01),
        (Capacity(tokens=10**6, documents=10**6, attention=200_000), 1.01),
        # When the token limit also binds, the lower bound from the tightest constraint alone may be unachievable.
        (Capacity(attention=200_000), 1.03),
        (Capacity(documents=5), 1.07),
    ],
    ids=str,
)
def test_best_fit_sequence_count_is_near_lower_bound(capacity, slack):
    lengths = np.sort(np.random.default_rng(0).integers(1, 440, 3_000))[::-1]
    lower_bound = max(
        np.divide([lengths.sum(), len(lengths), (lengths**2).sum()], capacity.limits)
    )
    assert (
        validate_and_count_sequences(
            zip(*best_fit(lengths, capacity), lengths), capacity
        )
        <= slack * lower_bound
    )


def test_assigns_pieces_by_best_fit_not_first_fit():
    sequence_ids, offsets = best_fit(np.array([7, 4, 4, 2]), Capacity(tokens=10))
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 4, 8])


def test_rejects_pieces_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 3 tokens"):
        best_fit(np.array([4]), Capacity(tokens=10, attention=15))


def test_splits_only_long_documents_with_remainder_first(frame):
    rows = [(1, [5, 6, 7]), (2, [5, 6, 7, 8, 9]), (3, []), (None, None)]
    pieces_df = split_into_pieces(
        with_conflicting_columns(frame(rows, ENCODED_SCHEMA), "piece", "length"),
        0,
        Capacity(tokens=4),
    )
    expected = [
        (1, 0, 0, 4, [5, 6, 7, 0]),
        (2, 0, 0, 2, [5, 6]),
        (2, 1, 2, 4, [7, 8, 9, 0]),
    ]
    assert_rows(
        pieces_df.drop("ids_crc32"),
        [*expected, (3, 0, 0, 1, [0]), (None, 0, 0, 1, [0])],
    )


def test_sharded_packing_preserves_all_pieces_with_heavily_duplicated_row(frame):
    rng = random.Random(0)
    capacity = Capacity(tokens=32, documents=4)
    rows = [(doc_id, [doc_id] * rng.randrange(70)) for doc_id in range(1, 400)] + [
        (None, [7] * 9)
    ] * 300
    packed_df = pack(
        with_conflicting_columns(
            split_into_pieces(frame(rows, ENCODED_SCHEMA), 0, capacity), "offset"
        ),
        capacity,
        100,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    placements = [(row.sequence_id, row.offset, row.length) for row in pieces]
    assert validate_and_count_sequences(placements, capacity) == len(sequences)
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(ids) + 1 for _, ids in rows
    )
    assert all(
        sequences[row.sequence_id].ids[row.offset :][: row.length] == row.ids
        for row in pieces
    )
    num_shards = math.ceil(len(pieces) / 100)
    assert (
        len({row.sequence_id % num_shards for row in pieces if row.doc_id is None})
        == num_shards
    )


def test_encoding_and_splitting_share_one_python_worker(spark):
    encoded_df = bpe.encode(
        documents(spark, ["a b"]), tokenizer_file("byte_bpe_50k.json"), offsets=False
    )
    pieces_df = split_into_pieces(encoded_df, 2, with_ids=False)
    assert get_physical_plan(pieces_df).count("ArrowEvalPython") == 1
    assert_rows(pieces_df.drop("ids_crc32"), [(0, 0, 0, 3)])


def test_empty_input_returns_no_pieces(frame):
    assert_rows(pack(split_into_pieces(frame([], ENCODED_SCHEMA), 0)), [])


def test_packing_plan_matches_reference_tokenizer_with_high_utilization(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in read_generated_rows(
        "documents", "doc_id", "text", scale="sf0.01"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        ends = sorted(range(len(ids), 0, -1024))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    pieces = plans.packing_plan(spark, require_generated_data("sf0.01")).collect()
    assert sorted(row[:5] for row in pieces) == expected
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in pieces], Capacity()
    )
    assert num_sequences <= 1.01 * sum(row.length for row in pieces) / 1024
