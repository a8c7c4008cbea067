"""Test pretokenization against the split regex, and token IDs against the public tokenizer libraries."""

from __future__ import annotations

import base64
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_generated_rows,
    get_physical_plan,
    random_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_rows, require_generated_data, to_tuples
from twinarm.llm import bpe, plans
from twinarm.llm.batches import (
    MAX_BATCH_BYTES,
    make_arrow_udf,
    bytes_to_texts,
    texts_to_bytes,
)
from twinarm.llm.merging import MergeCache, PairMerger
from twinarm.llm.pretokenize import pretoken_offsets
from twinarm.llm.tables import tokenizer_file

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "I'll've 'tis ''s !'s 12 ½x  \n\n y\t'd<|endoftext|>  ",
    random_text(0),
    random_text(0),
]


@cache
def library_encoding(name="byte_bpe_50k.tiktoken"):
    lines = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_codec(name, texts):
    codec = bpe.load_codec(Path(tokenizer_file(name)).read_bytes())
    return codec.encode(pa.array(texts, pa.string())).to_pylist()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text("'' \n\t\xa0stremvldS1½.é中😀", max_size=12), min_size=1, max_size=20
    )
)
def test_pretokenization_matches_split_regex(texts):
    content, bounds = texts_to_bytes(pa.array(texts))
    expected = [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]
    assert (
        bytes_to_texts(content, pretoken_offsets(content, bounds)).to_pylist()
        == expected
    )


def test_code_point_classification_matches_tiktoken_across_unicode_planes():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert encode_with_codec("byte_bpe_50k.tiktoken", [text]) == [
        library_encoding().encode_ordinary(text)
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text("aeht", max_size=80) | st.text("=-\0", min_size=60, max_size=70),
        min_size=1,
        max_size=20,
    )
)
def test_merge_tie_breaking_matches_tiktoken_for_short_and_long_pieces(texts):
    assert encode_with_codec("byte_bpe_50k.tiktoken", texts) == [
        library_encoding().encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("slot_bits", [1, 16])
def test_merge_cache_avoids_recomputation_and_handles_evictions(slot_bits):
    vocabulary = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"aab": 257,
    }
    merger = PairMerger(
        vocabulary, {(b"a", b"a"): 0, (b"aa", b"b"): 1}, whole_pieces=False
    )
    merge_calls = []

    def merge_spy(pieces):
        merge_calls.append(pieces.to_pylist())
        return merger.merge(pieces)

    cacheable = {
        b"a": [97],
        b"a\0": [97, 0],
        b"aaab": [256, 97, 98],
        b"aab": [257],
        b"a" * 15: [256] * 7 + [97],
    }
    too_long_to_cache = {b"a" * 16: [256] * 8, b"a" * 15 + b"b": [256] * 7 + [97, 98]}
    merge_cache = MergeCache(merge_spy, slot_bits)
    for _ in range(2):
        ids = merge_cache.merge(pa.array([*cacheable, *too_long_to_cache]))
        assert ids.to_pylist() == [*cacheable.values(), *too_long_to_cache.values()]
    assert (
        merge_calls[1] == list(too_long_to_cache)
        if slot_bits > 1
        else len(too_long_to_cache) < len(merge_calls[1]) < len(merge_calls[0])
    )


def test_other_vocabularies_and_formats():
    name = "byte_bpe_multi_50k.tiktoken"
    assert encode_with_codec(name, TEXTS) == [
        library_encoding(name).encode_ordinary(text or "") for text in TEXTS
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    assert encode_with_codec("byte_bpe_50k.json", TEXTS) == [
        tokenizer.encode(text or "").ids for text in TEXTS
    ]
    with pytest.raises(ValueError, match="byte-level"):
        encode_with_codec("word_bpe_49k.json", TEXTS)


def test_edge_case_texts_round_trip_with_token_offsets(spark):
    tokenizer_path = tokenizer_file("byte_bpe_50k.tiktoken")
    reference_encoding = library_encoding()
    docs = with_conflicting_columns(
        documents(spark, TEXTS, [None] * len(TEXTS)), "ids", "decoded"
    )
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path)
    assert "Exchange" not in get_physical_plan(decoded_df)
    rows = to_tuples(decoded_df.select("text", "ids", "offsets", "decoded"))
    assert [text for text, *_ in rows] == TEXTS
    for text, ids, offsets, decoded_bytes in rows:
        assert ids == reference_encoding.encode_ordinary(text or "")
        assert decoded_bytes == (text or "").encode()
        assert (
            offsets
            == list(
                accumulate(
                    map(len, reference_encoding.decode_tokens_bytes(ids)), initial=0
                )
            )[:-1]
        )


def test_null_ids_and_empty_tables(spark, frame):
    tokenizer_path = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded_df = bpe.decode(
        frame([(None,), ([None, 64],)], "ids array<int>").coalesce(1), tokenizer_path
    )
    assert_rows(decoded_df.select("decoded"), [(b"",), (b"a",)])
    assert_rows(bpe.encode(documents(spark, []), tokenizer_path), [])


def test_token_round_trip_hashes_match_tiktoken(spark):
    expected = []
    for doc_id, text in read_generated_rows("documents", "doc_id", "text"):
        ids = library_encoding().encode_ordinary(text)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        )
    assert_rows(
        plans.token_round_trip(spark, require_generated_data("sf0.001")), expected
    )


def test_batches_respect_byte_limit(spark):
    batch_bytes_udf = make_arrow_udf(
        spark, lambda texts: pa.array([texts.nbytes] * len(texts)), "bigint"
    )
    texts_df = spark.range(0, 1_000, 1, 1).selectExpr(
        "repeat('x', 10000) || id AS text"
    )
    assert (
        max(size for size, in to_tuples(texts_df.select(batch_bytes_udf("text"))))
        < 1.1 * MAX_BATCH_BYTES
    )
