"""Byte-level BPE: encode texts to token ids with byte offsets, and decode ids back to bytes.

Neither operation shuffles. `pretokenize` splits a batch into pre-tokens, each distinct pre-token is merged
once, and every worker keeps a bounded cache of recent pre-tokens. The vocabulary file is read on the
driver and broadcast; its size does not depend on the corpus.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from twinarm.llm.batches import (
    make_arrow_udf,
    lengths_to_bounds,
    bytes_to_texts,
    to_list_array,
    texts_to_bytes,
)
from twinarm.llm.columns import with_struct_fields
from twinarm.llm.merging import MergeCache, PairMerger
from twinarm.llm.pretokenize import pretoken_offsets


class Codec:
    """Batch encoder and decoder for a single vocabulary."""

    def __init__(self, merger: PairMerger) -> None:
        self._tokens = merger.tokens
        self._token_lengths = pc.binary_length(self._tokens).to_numpy()
        self._cache = MergeCache(merger.merge)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        content, text_bounds = texts_to_bytes(texts)
        pretoken_bounds = pretoken_offsets(content, text_bounds)
        pretokens = bytes_to_texts(content, pretoken_bounds).dictionary_encode()
        encoded = self._cache.merge(pretokens.dictionary).take(pretokens.indices)
        return to_list_array(
            encoded.flatten(),
            encoded.offsets.to_numpy()[np.searchsorted(pretoken_bounds, text_bounds)],
        )

    def encode_with_offsets(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token `ids` and their start `offsets` in UTF-8 bytes."""
        ids = self.encode(texts)
        bounds = ids.offsets.to_numpy()
        starts = lengths_to_bounds(self._token_lengths[ids.flatten().to_numpy()])
        offsets = starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))
        return pa.StructArray.from_arrays(
            [ids, to_list_array(offsets.astype(np.int32), bounds)], ["ids", "offsets"]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        content, token_bounds = texts_to_bytes(self._tokens.take(ids.flatten()))
        return bytes_to_texts(
            content,
            token_bounds[
                lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )


def _load_rank_file_codec(content: bytes) -> Codec:
    """Parse a rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    fields = content.split()
    ranks = dict(
        zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2]), strict=True)
    )
    merges = {
        (token[:split_index], token[split_index:]): rank
        for token, rank in ranks.items()
        for split_index in range(1, len(token))
        if token[:split_index] in ranks and token[split_index:] in ranks
    }
    return Codec(PairMerger(ranks, merges, whole_pieces=True))


def _load_tokenizers_codec(content: bytes) -> Codec:
    """Parse a Hugging Face `tokenizers` JSON file, which lists its merges in rank order."""
    config = json.loads(content)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_standard_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        config.get("normalizer")
        or not is_standard_byte_level
        or pre_tokenizer.get("add_prefix_space")
    ):
        raise ValueError(
            "only byte-level tokenizers that neither normalise nor add a space are supported"
        )
    if "merges" not in model or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    ):
        raise ValueError(
            "only BPE without dropout and without marks on its tokens is supported"
        )

    # This format maps printable bytes to themselves and all other bytes to consecutive code points from 256.
    unprintable_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    unicode_to_byte = dict(enumerate(unprintable_bytes, 256))
    token_bytes = {
        token: token.translate(unicode_to_byte).encode("latin-1")
        for token in model["vocab"]
    }
    vocabulary = {
        token_bytes[token]: token_id for token, token_id in model["vocab"].items()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = {
        (token_bytes[left], token_bytes[right]): rank
        for rank, (left, right) in enumerate(pairs)
    }
    return Codec(
        PairMerger(vocabulary, merges, whole_pieces=bool(model.get("ignore_merges")))
    )


@lru_cache(maxsize=1)
def load_codec(content: bytes) -> Codec:
    """Build a codec from the content of a `.tiktoken` or `.json` vocabulary. Cached per worker across tasks."""
    return (
        _load_tokenizers_codec(content)
        if content.lstrip().startswith(b"{")
        else _load_rank_file_codec(content)
    )


def _make_codec_udf(
    df: DataFrame, vocabulary_path: str, method: Callable, return_type: str
) -> Callable[..., Column]:
    """Broadcast the vocabulary and wrap a `Codec` method as an Arrow UDF."""
    vocabulary = df.sparkSession.sparkContext.broadcast(
        Path(vocabulary_path).read_bytes()
    )
    return make_arrow_udf(
        df.sparkSession,
        lambda batch: method(load_codec(vocabulary.value), batch),
        return_type,
    )


def encode(docs: DataFrame, vocabulary_path: str, *, offsets: bool = True) -> DataFrame:
    """Tokenize `text` without truncation, adding token `ids` and optionally their start `offsets` in UTF-8 bytes.

    Null and empty texts produce empty arrays. Special-token strings are encoded as ordinary text. Rows are
    processed independently, so duplicate rows get identical results and empty input gives empty output.
    """
    if not offsets:
        return docs.withColumn(
            "ids",
            _make_codec_udf(docs, vocabulary_path, Codec.encode, "array<int>")("text"),
        )
    encode_udf = _make_codec_udf(
        docs,
        vocabulary_path,
        Codec.encode_with_offsets,
        "ids array<int>, offsets array<int>",
    )
    return with_struct_fields(docs, encode_udf("text"))


def decode(df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode `ids` into a binary `decoded` column. A partial token sequence may end mid-character.

    Null arrays and null ids produce no bytes; an id outside the vocabulary raises an error.
    """
    return df.withColumn(
        "decoded", _make_codec_udf(df, vocabulary_path, Codec.decode, "binary")("ids")
    )
