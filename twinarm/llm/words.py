"""Tokenize batches of texts into integer-encoded words, splitting on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from twinarm.llm.batches import lengths_to_bounds

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element in each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's words, in order, as indices into `vocabulary`; `bounds` holds the offsets that delimit each text."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words. Null texts produce no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        bounds = lengths_to_bounds(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.indices.to_numpy()[is_word], encoded.dictionary, bounds)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )

    def gram_hashes(self, word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        ngram_hashes = word_hashes.copy()
        for offset in range(1, ngram_size):
            ngram_hashes *= _GOLDEN_RATIO
            ngram_hashes[:-offset] += word_hashes[offset:] * (
                remaining[:-offset] > offset
            )
        return mix64(ngram_hashes)
