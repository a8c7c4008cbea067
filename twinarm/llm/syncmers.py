"""Document fingerprints based on closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer, here `k` bytes of UTF-8, is an anchor if its lowest-ranked `s`-byte substring is its first
or last. Selection depends only on the k-mer, so a passage has the same anchors wherever it appears,
and consecutive anchors are at most `k - s` bytes apart. A fingerprint stores the anchors in order, five
bytes each: the k-mer's hash and its distance from the previous anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twinarm.llm.batches import make_arrow_udf, bytes_to_texts, texts_to_bytes
from twinarm.llm.words import run_starts, mix64

ANCHOR_DTYPE = np.dtype([("hash", ">u4"), ("gap", "u1")])

# Pad texts with a byte that never occurs in UTF-8, so that both ends of a text also get anchors.
_PADDING = 0xFF
_UNRANKED = np.iinfo(np.uint32).max
_WORD_BYTES = 8


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding-window minimum over `width` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _low_bytes(words: np.ndarray, num_bytes: int) -> np.ndarray:
    return words if num_bytes >= _WORD_BYTES else words & np.uint64(256**num_bytes - 1)


@dataclass(frozen=True)
class ClosedSyncmers:
    """Closed syncmer scheme with k-mer length `k` and s-mer length `s`. About 2 in `k - s + 1` k-mers are anchors."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.s <= _WORD_BYTES and self.s < self.k < 256):
            raise ValueError(
                f"s must be from 1 to {_WORD_BYTES}, and k above s and below 256"
            )

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprint of each text. A non-empty text shorter than `s` bytes forms a single anchor."""
        content, bounds = texts_to_bytes(texts)
        padded = np.insert(content, np.repeat(bounds, self.k), _PADDING)
        starts = bounds + self.k * np.arange(1, len(bounds) + 1)
        # Strided view that reads the eight bytes starting at each position as one integer.
        words = np.ndarray(
            len(padded), "<u8", np.pad(padded, (0, _WORD_BYTES)), strides=1
        )

        is_text = _window_minimum(padded != _PADDING, self.s)
        smer_hashes = mix64(_low_bytes(words[: len(is_text)], self.s)) >> np.uint64(33)
        ranks = np.where(is_text, smer_hashes.astype(np.uint32), np.uint32(_UNRANKED))
        minima = _window_minimum(ranks, self.k - self.s + 1)
        is_anchor = (minima != _UNRANKED) & (
            (ranks[: len(minima)] == minima) | (ranks[self.k - self.s :] == minima)
        )
        is_anchor[starts[:-1][(np.diff(bounds) > 0) & (np.diff(bounds) < self.s)]] = (
            True
        )

        positions = np.flatnonzero(is_anchor)
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, self.k, _WORD_BYTES):
            hashes = mix64(
                hashes ^ _low_bytes(words[positions + offset], self.k - offset)
            )
        anchor_bounds = np.searchsorted(positions, starts - self.k)
        previous = np.maximum(
            np.append(0, positions[:-1]),
            np.repeat(starts[:-1] - self.k, np.diff(anchor_bounds)),
        )
        anchors = np.empty(len(positions), ANCHOR_DTYPE)
        anchors["hash"], anchors["gap"] = hashes >> np.uint64(32), positions - previous
        return bytes_to_texts(
            anchors.view(np.uint8), anchor_bounds * ANCHOR_DTYPE.itemsize
        )


def read_anchors(fingerprint: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into its anchor hashes and the byte offset in the text where each anchor ends."""
    anchors = np.frombuffer(fingerprint, ANCHOR_DTYPE)
    return anchors["hash"].astype(np.uint64), np.cumsum(anchors["gap"], dtype=np.uint64)


def _occurrence_keys(fingerprint: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys that combine each anchor's hash and occurrence index, and the anchors' positions."""
    hashes, positions = read_anchors(fingerprint)
    sorted_anchors = np.sort(hashes << np.uint64(32) | positions)
    positions = sorted_anchors & np.uint64(0xFFFFFFFF)
    hashes = sorted_anchors - positions
    indices = np.arange(len(sorted_anchors), dtype=np.uint64)
    return hashes + indices - np.maximum.accumulate(
        indices * run_starts(hashes)
    ), positions.view(np.int64)


def likeness(first: bytes | None, second: bytes | None) -> float:
    """Return the similarity of two fingerprints: the fraction of their anchors that align, from 0 to 1.

    The n-th occurrences of an anchor in the two texts are paired. A pair aligns if it has the same
    offset in both texts, or if another pair has the same shift, as happens when a passage is moved.
    An isolated shifted anchor is therefore ignored. Equal fingerprints, including empty or null ones, score 1.
    """
    if not first or not second:
        return float(not first and not second)
    (keys, positions), (other_keys, other_positions) = _occurrence_keys(
        first
    ), _occurrence_keys(second)
    other_indices = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
    is_paired = other_keys[other_indices] == keys
    shifts, counts = np.unique(
        other_positions[other_indices[is_paired]] - positions[is_paired],
        return_counts=True,
    )
    return (
        2
        * int(counts[(counts > 1) | (shifts == 0)].sum())
        / (len(keys) + len(other_keys))
    )


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    syncmers: ClosedSyncmers = ClosedSyncmers(),
) -> DataFrame:
    """Add a binary fingerprint of each document's full text, without a shuffle.

    Null and empty texts get an empty fingerprint. Identical texts, including duplicate rows, get
    identical fingerprints. An empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        output_col,
        make_arrow_udf(docs.sparkSession, syncmers.fingerprints, "binary")(text_col),
    )


def with_similarity(
    pairs: DataFrame, first: str, second: str, output_col: str = "likeness"
) -> DataFrame:
    """Add the similarity score of two fingerprint columns, as computed by `likeness`."""

    def score_batch(first_batch: pa.Array, second_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(likeness, first_batch.to_pylist(), second_batch.to_pylist()),
            pa.float64(),
        )

    return pairs.withColumn(
        output_col,
        make_arrow_udf(pairs.sparkSession, score_batch, "double")(first, second),
    )
