"""Secret detection using only Spark SQL functions: regex rules plus a statistical test for random-looking tokens.

Two character-level first-order Markov models are trained from labelled samples, one on random strings
and one on ordinary identifiers. A long token is reported if it is far more likely under the first than the
second. Spark counts the transitions; only the fixed-size count table is collected to the driver for smoothing,
and the result is sent to the executors as a literal in the query plan. Scanning needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.llm.columns import let, null_to_empty
from twinarm.llm.spans import Detector, find_spans, redact, drop_span_values

MODEL_SPAN_KIND = "random"
PLACEHOLDER = "[SECRET]"

# Token characters, grouped into the classes that the models back off to for rare bigrams.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_FALLBACK_WEIGHT = 0.5

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""

RULES = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda value: F.length(F.regexp_extract(value, _ASSIGNMENT_PATTERN, 1)) >= 12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}+", needs="AKIA"),
    Detector("hex", r"[0-9a-f]{16,}+"),
)


def _char_bigrams(token: Column) -> Column:
    """Extract all overlapping bigrams of alphabet characters from a token."""
    return F.regexp_extract_all(token, F.lit(f"(?=({_TOKEN_CHAR_PATTERN}{{2}}))"), 1)


@dataclass(frozen=True)
class SecretModel:
    """Per-transition log-likelihood ratios (random string vs. identifier) and the detection thresholds.

    Attributes:
        log_ratios: Ratio matrix in row-major order, indexed by character and next character.
        min_length: Minimum token length; shorter tokens are not scored.
        min_evidence: Minimum log-likelihood ratio of a whole token, in nats.
        min_evidence_per_char: Minimum ratio per character, so that no token is flagged on length alone.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_evidence: float = 8.0
    min_evidence_per_char: float = 0.3

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token, which is positive if it looks random."""

        def get_bigram_index(bigram: Column) -> Column:
            row, column = (
                F.position(F.substring(bigram, position, 1), F.lit(_ALPHABET)) - 1
                for position in (1, 2)
            )
            return row * len(_ALPHABET) + column

        def sum_log_ratios(table: Column) -> Column:
            return F.aggregate(
                _char_bigrams(token),
                F.lit(0.0),
                lambda acc, bigram: acc + table[get_bigram_index(bigram)],
            )

        return let(
            F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
                "array<double>"
            ),
            sum_log_ratios,
        )

    @property
    def detector(self) -> Detector:
        """A detector for random-looking tokens. Tokens without letters, such as numbers, are never flagged."""

        def looks_random(token: Column) -> Column:
            threshold = F.greatest(
                F.lit(self.min_evidence), self.min_evidence_per_char * F.length(token)
            )
            return token.rlike("[A-Za-z]") & (self.evidence(token) >= threshold)

        return Detector(
            MODEL_SPAN_KIND,
            f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{self.min_length},}}+={{0,2}}",
            looks_random,
        )


def _log_probabilities(bigram_counts: Counter[str]) -> list[float]:
    """Compute one model's transition log-probabilities, interpolated with character-class transitions."""
    class_counts = Counter(
        {(first, second): 1 for first in _CHAR_CLASSES for second in _CHAR_CLASSES}
    )
    for (first, second), count in bigram_counts.items():
        class_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += count

    log_probs = []
    for first in _ALPHABET:
        char_total = sum(bigram_counts[first + second] for second in _ALPHABET)
        class_total = sum(
            class_counts[_CHAR_TO_CLASS[first], char_class]
            for char_class in _CHAR_CLASSES
        )
        for second in _ALPHABET:
            fallback_prob = (
                class_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]]
                / class_total
                / len(_CHAR_TO_CLASS[second])
            )
            bigram_prob = (
                bigram_counts[first + second] + len(_ALPHABET) * fallback_prob
            ) / (char_total + len(_ALPHABET))
            log_probs.append(
                math.log(
                    (1 - _FALLBACK_WEIGHT) * bigram_prob
                    + _FALLBACK_WEIGHT * fallback_prob
                )
            )
    return log_probs


def train_secret_model(samples_df: DataFrame) -> SecretModel:
    """Train both Markov models on the `sample` and `is_secret` columns, ignoring rows with a null.

    If either class has no samples, all ratios are 0 and the model reports nothing.
    """
    bigrams_df = samples_df.select(
        "is_secret", F.explode(_char_bigrams(F.col("sample"))).alias("pair")
    ).dropna()
    counts = {True: Counter(), False: Counter()}
    for is_secret, bigram, count in (
        bigrams_df.groupBy("is_secret", "pair").count().collect()
    ):
        counts[is_secret][bigram] = count
    if not all(counts.values()):
        return SecretModel((0.0,) * len(_ALPHABET) ** 2)
    secret_log_probs = _log_probabilities(counts[True])
    identifier_log_probs = _log_probabilities(counts[False])
    return SecretModel(
        tuple(
            round(secret - identifier, 3)
            for secret, identifier in zip(secret_log_probs, identifier_log_probs)
        )
    )


def _synthetic_identifiers(words: Column) -> list[Column]:
    """Format words in common identifier styles: concatenated, delimited, uppercase, camel case and numbered."""
    joined = [
        F.replace(F.lower(words), F.lit(" "), F.lit(separator))
        for separator in ("", "_", "-", "/")
    ]
    pascal_case = F.replace(F.initcap(words), F.lit(" "))
    camel_case = F.concat(
        F.substring(F.lower(words), 1, 1), F.substr(pascal_case, F.lit(2))
    )
    short_number, long_number = (
        (F.crc32(words) % modulus).cast("string") for modulus in (100, 100_000_000)
    )
    numbered = F.concat(pascal_case, short_number), F.concat_ws(
        "_", joined[1], long_number
    )
    return [*joined, *map(F.upper, joined[:2]), pascal_case, camel_case, *numbered]


def _synthetic_secrets(words: Column) -> list[Column]:
    """Return the SHA-256 digest of the words in common key encodings: bases 16, 36, 62 and 64."""
    digest = F.sha2(words, 256)
    base36 = F.concat(
        *(F.conv(F.substring(digest, start, 15), 16, 36) for start in (1, 16, 31))
    )
    base64 = [
        F.translate(F.base64(F.unhex(digest)), "+/", symbols)
        for symbols in ("+/", "-_", "")
    ]
    return [digest, F.upper(digest), base36, F.lower(base36), *base64]


def samples_from_corpus(docs_df: DataFrame, num_docs: int = 1_000) -> DataFrame:
    """Generate labelled samples for an unlabelled corpus from about `num_docs` texts, sampled by hash.

    Three consecutive words formatted as an identifier give a negative sample in the corpus's own languages.
    Their digest, encoded as a key, gives a positive sample.
    """

    def make_sample(variants: list[Column], is_secret: bool) -> Column:
        sample = F.elt(F.pmod(F.hash("words"), F.lit(len(variants))) + 1, *variants)
        return F.struct(sample.alias("sample"), F.lit(is_secret).alias("is_secret"))

    bucket = F.pmod(F.xxhash64("text"), F.lit(max(docs_df.count(), 1)))
    words = F.col("words")
    phrases = F.regexp_extract_all(
        "text", F.lit(r"\b[A-Za-z]++ [A-Za-z]++ [A-Za-z]++\b"), 0
    )
    return (
        docs_df.select("text")
        .filter(bucket < num_docs)
        .distinct()
        .select(F.explode(phrases).alias("words"))
        .select(
            F.inline(
                F.array(
                    make_sample(_synthetic_identifiers(words), False),
                    make_sample(_synthetic_secrets(words), True),
                )
            )
        )
    )


def secret_spans(text: Column, model: SecretModel) -> Column:
    """Return the spans of `RULES` matches and of random tokens outside them, sorted by start, then detector order."""
    kinds = F.array(*(F.lit(detector.kind) for detector in (*RULES, model.detector)))

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], F.array_position(kinds, span["kind"]), span.alias("span")
        )

    spans = let(
        find_spans(text, RULES),
        lambda rule_spans: F.concat(
            rule_spans, model.detector.find_outside(text, rule_spans)
        ),
    )
    return F.sort_array(F.transform(drop_span_values(spans), add_sort_key))["span"]


def find_secrets(docs_df: DataFrame, model: SecretModel) -> DataFrame:
    """Add a `spans` column locating the secrets in each full `text`.

    Null and empty texts have no spans. A token exactly at a threshold is reported. Rows are independent, so
    duplicate rows get identical results and empty input produces empty output.
    """
    return docs_df.withColumn("spans", secret_spans(null_to_empty("text"), model))


def redact_secrets(
    docs_df: DataFrame, model: SecretModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Redact the spans `find_secrets` detects in `text`. Keeps all rows; null and secret-free texts are unchanged."""
    return docs_df.withColumn(
        "text",
        redact(F.col("text"), secret_spans(null_to_empty("text"), model), placeholder),
    )
