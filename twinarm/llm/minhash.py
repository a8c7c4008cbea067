"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation per coordinate. C-MinHash uses two: the first permutes a set's elements,
and the second, circularly shifted by one position per coordinate, yields all the minima. An element's
shifted values are contiguous in memory, so a signature costs one short copy per shingle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from twinarm.llm.batches import lengths_to_bounds, to_list_array
from twinarm.llm.words import TokenizedTexts, hash_strings, run_starts, mix64

SKETCH_SCHEMA = "n_shingles bigint, set_digest binary, buckets array<bigint>"

_UNIVERSE_BITS = 22
_SHINGLE_BATCH_SIZE = 512


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
    shingles = tokenized.gram_hashes(
        hash_strings(tokenized.vocabulary)[tokenized.codes], shingle_words
    )
    starts = tokenized.bounds[:-1]
    word_counts = np.diff(tokenized.bounds)
    ends = starts + np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    sorted_hashes = (np.sort(shingles[start:end]) for start, end in zip(starts, ends))
    return [hashes[run_starts(hashes)] for hashes in sorted_hashes]


def shingle_sets(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the distinct shingles of each text as 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `shingle_words` words yields a single shingle. A text with no words yields none.
    """
    sets = _shingle_sets(texts, shingle_words)
    return to_list_array(
        np.concatenate(sets).view(np.int64), lengths_to_bounds(list(map(len, sets)))
    )


@lru_cache(maxsize=1)
def _permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and a view whose row `i` holds element `i` of every circulant shift."""
    rng = np.random.RandomState(seed)
    universe = np.arange(1 << _UNIVERSE_BITS, dtype=np.int32)
    initial_perm = rng.permutation(universe)
    circulant = rng.permutation(universe)
    return initial_perm, sliding_window_view(
        np.concatenate([circulant, circulant[: coordinates - 1]]), coordinates
    )


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash LSH with signatures of `bands * rows` coordinates. Two sets share a bucket if an entire band matches.

    With the defaults, the false negative rate is below one in a million at Jaccard similarity 0.8, and
    below one in a billion at 0.85.
    """

    bands: int = 36
    rows: int = 5
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of a set of 64-bit hashes: its minimum under each circulant shift."""
        initial_perm, shifts = _permutations(self.seed, self.bands * self.rows)
        elements = initial_perm[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
        minima = np.full(self.bands * self.rows, 1 << _UNIVERSE_BITS, np.int32)
        for start in range(0, len(elements), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                shifts[elements[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=minima,
            )
        return minima

    def sketches(self, texts: pa.Array, shingle_words: int) -> pa.StructArray:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its LSH bucket per band."""
        sets = _shingle_sets(texts, shingle_words)
        signatures = np.array(list(map(self.signature, sets)), np.uint64).reshape(
            -1, self.rows
        )
        buckets = mix64(np.arange(len(signatures)) % self.bands)
        for coordinate in signatures.T:
            buckets = mix64(buckets ^ coordinate)
        fields = (
            pa.array(map(len, sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            to_list_array(
                buckets.view(np.int64), np.arange(len(sets) + 1) * self.bands
            ),
        )
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "set_digest", "buckets"]
        )
