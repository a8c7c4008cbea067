"""Quality rules: reject texts that are too short or too repetitive.

Repeats are found with a word-level suffix array. Suffixes with a common prefix form an LCP interval of that
array, and the deepest interval containing a suffix gives the longest repeat that starts there. The spans
of the maximal repeats are merged, and the rules limit their total coverage and the longest repeat's length.
Each text is processed independently and in full, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.llm.batches import (
    make_arrow_udf,
    count_per_segment,
    segment_ids,
    texts_to_bytes,
)
from twinarm.llm.columns import let, null_to_empty, with_struct_fields
from twinarm.llm.words import TokenizedTexts, run_starts, mix64

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3

_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_covered_words",
    "longest_repeat",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a text must meet to pass the quality rules.

    Attributes:
        min_words: Minimum word count (a base rule).
        max_repeat_pct: Maximum percentage of words in repeated three-word windows (a base rule).
        min_repeat_words: Minimum length in words for a maximal repeat to count as a repeated passage.
        max_covered_pct: Maximum percentage of words in repeated passages, including first occurrences.
        max_repeat_words: Maximum length in words of a single repeat.
    """

    min_words: int = 50
    max_repeat_pct: int = 50
    min_repeat_words: int = 5
    max_covered_pct: int = 40
    max_repeat_words: int = 200

    def __post_init__(self) -> None:
        if self.min_repeat_words < WINDOW_WORDS:
            raise ValueError(f"min_repeat_words must be at least {WINDOW_WORDS}")


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array by prefix doubling. Returns the start positions in sorted order and each suffix's rank."""
    keys = symbols
    ranks = np.empty(len(symbols), np.int64)
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        is_new_key = run_starts(keys[order])
        ranks[order] = np.cumsum(is_new_key) - 1
        if is_new_key.all():
            return order, ranks
        keys = ranks * (len(ranks) + 1)
        keys[:-prefix_length] += ranks[prefix_length:] + 1
        prefix_length *= 2


def lcp_array(symbols: np.ndarray, order: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, plus a trailing 0.

    Uses Kasai's algorithm. The last symbol must be unique.
    """
    lcp = np.zeros(len(symbols) + 1, np.int64)
    text = memoryview(symbols)
    starts = memoryview(order)
    lcp_view = memoryview(lcp)
    length = 0
    for start, rank in enumerate(memoryview(ranks)):
        if rank:
            prev_start = starts[rank - 1]
            while text[start + length] == text[prev_start + length]:
                length += 1
            lcp_view[rank] = length
        length = length - 1 if rank and length else 0
    return lcp


def _coverage_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any span, where the span starting at `i` has length `lengths[i]`."""
    positions = np.arange(len(lengths))
    return np.maximum.accumulate(positions + lengths) > positions


def _find_repeat_candidates(words: TokenizedTexts, symbols: np.ndarray) -> np.ndarray:
    """Return the positions of words in windows with a duplicate hash. No other word can be part of a repeat."""
    is_full_window = words.remaining() >= WINDOW_WORDS
    window_hashes = words.gram_hashes(mix64(symbols), WINDOW_WORDS)
    sorted_hashes = np.sort(window_hashes[is_full_window])
    is_duplicate = np.asarray(
        pc.is_in(
            pa.array(window_hashes), pa.array(sorted_hashes[~run_starts(sorted_hashes)])
        )
    )
    return np.flatnonzero(
        _coverage_mask((is_full_window & is_duplicate) * WINDOW_WORDS)
    )


def repeat_lengths(words: TokenizedTexts) -> np.ndarray:
    """Return the length of the longest within-text repeat starting at each word, or 0 if under three words.

    Words that cannot be part of a repeat are excluded from the suffix array, and a unique sentinel marks each gap.
    """
    text_ids = segment_ids(words.bounds)
    symbols = text_ids * len(words.vocabulary) + words.codes
    positions = _find_repeat_candidates(words, symbols)
    gaps = np.append(
        np.flatnonzero(np.diff(positions + text_ids[positions]) > 1) + 1, len(positions)
    )
    compacted = np.insert(symbols[positions], gaps, -1 - np.arange(len(gaps)))

    order, ranks = suffix_array(compacted)
    lcp = lcp_array(compacted, order, ranks)
    max_lcp = np.maximum(lcp[ranks], lcp[ranks + 1])[compacted >= 0]
    lengths = np.zeros(len(symbols), np.int64)
    lengths[positions] = np.where(max_lcp >= WINDOW_WORDS, max_lcp, 0)
    return lengths


def _compute_text_metrics(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    utf8_bytes, byte_offsets = texts_to_bytes(texts)
    is_whitespace = (utf8_bytes == 0x20) | ((utf8_bytes >= 0x09) & (utf8_bytes <= 0x0D))
    is_continuation = (utf8_bytes & 0xC0) == 0x80
    words = TokenizedTexts.of(texts)
    lengths = repeat_lengths(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, segment_ids(words.bounds), lengths)
    metrics = (
        np.diff(words.bounds),
        np.diff(byte_offsets)
        - count_per_segment(is_whitespace | is_continuation, byte_offsets),
        count_per_segment(
            np.isin(np.arange(256), list(SYMBOLS)).take(utf8_bytes), byte_offsets
        ),
        count_per_segment(_coverage_mask(lengths), words.bounds),
        count_per_segment(
            _coverage_mask(lengths * (lengths >= min_repeat_words)), words.bounds
        ),
        longest_repeat,
    )
    return pa.StructArray.from_arrays(metrics, _COUNTS)


def _counts(docs_df: DataFrame, thresholds: QualityThresholds) -> Column:
    compute_metrics = partial(
        _compute_text_metrics, min_repeat_words=thresholds.min_repeat_words
    )
    return make_arrow_udf(
        docs_df.sparkSession,
        compute_metrics,
        ", ".join(f"{name} bigint" for name in _COUNTS),
    )("text")


def _evaluate_rules(
    metrics: Column, thresholds: QualityThresholds
) -> dict[str, Column]:
    n_words = metrics["n_words"]
    base_failed = (n_words < thresholds.min_words) | (
        100 * metrics["n_repeat_words"] > thresholds.max_repeat_pct * n_words
    )
    coverage_too_high = (
        100 * metrics["n_covered_words"] > thresholds.max_covered_pct * n_words
    )
    repeat_too_long = metrics["longest_repeat"] > thresholds.max_repeat_words
    return {
        "base_failed": base_failed,
        "kept": ~(base_failed | coverage_too_high | repeat_too_long),
    }


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("bigint")


def apply_quality_rules(
    docs_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics for each `text` and the rule results, `base_failed` and `kept`.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier line), `n_repeat_words` (words in repeated three-word windows),
    `n_covered_words` (words in repeated passages) and `longest_repeat` (in words, 0 if under three).
    Occurrences may overlap, and matching is case-sensitive.

    Null and empty texts get 0 for every metric and fail as too short. A text exactly at a threshold passes.
    Duplicate rows get identical results, and empty input produces empty output.
    """
    metrics_df = with_struct_fields(docs_df, _counts(docs_df, thresholds)).withColumn(
        "n_dup_lines", _count_duplicate_lines(null_to_empty("text"))
    )
    return metrics_df.withColumns(_evaluate_rules(F.struct(*_COUNTS), thresholds))


def drop_rule_failures(
    docs_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that `apply_quality_rules` marks as `kept`, without adding columns."""
    return docs_df.filter(
        _evaluate_rules(_counts(docs_df, thresholds), thresholds)["kept"]
    )
