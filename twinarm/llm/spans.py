"""Text spans as array columns, built with Spark SQL functions only, in roughly linear time in the text length.

A span has a `kind`, a `start` and an `end`. Offsets are zero-based code point positions, and `end` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinarm.llm.columns import let, prefix_scan

_BYTES_PER_CODE_POINT = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def span(start: Column, end: Column, **fields: Column) -> Column:
    """Build a span struct from `start`, `end` and any additional fields."""
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        *(value.alias(name) for name, value in fields.items()),
    )


@dataclass(frozen=True)
class Detector:
    """Regex-based detector for one kind of span.

    Attributes:
        kind: The label assigned to detected spans.
        pattern: A Java regular expression. It must not match the empty string.
        accepts: A predicate on the matched text. Rejected matches are dropped, and their text is not rescanned.
        needs: A substring that every match contains. Texts without it skip regex evaluation.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)
    needs: str = ""

    def find(self, text: Column, offset: Column | int = 0) -> Column:
        """Return the accepted leftmost, non-overlapping matches with their `value`, shifted by `offset`.

        Spark does not return match positions, so they are computed as a running sum of match and gap lengths.
        """

        def build_span(value: Column, end: Column) -> Column:
            return span(
                end + offset - F.length(value),
                end + offset,
                kind=F.lit(self.kind),
                value=value,
            )

        def build_accepted_spans(matches: Column) -> Column:
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(matches))
            ends = prefix_scan(
                F.zip_with(
                    gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
                )
            )
            spans = F.filter(
                F.zip_with(matches, ends, build_span),
                lambda match: self.accepts(match["value"]),
            )
            return F.when(F.exists(matches, lambda value: self.accepts(value)), spans)

        matches = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        return F.coalesce(
            F.when(text.contains(self.needs), let(matches, build_accepted_spans)),
            F.array(),
        )

    def find_outside(self, text: Column, spans: Column) -> Column:
        """Apply `find` to each segment of the text not covered by `spans`."""

        def find_in_gaps(gaps: Column) -> Column:
            return F.zip_with(
                gaps,
                extract_span_texts(text, gaps),
                lambda gap, segment: self.find(segment, gap["start"]),
            )

        return F.flatten(let(extract_gaps(text, spans), find_in_gaps))


def find_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Concatenate the spans from each detector, in detector order. Spans of different kinds may overlap."""
    return F.concat(*(detector.find(text) for detector in detectors))


def drop_span_values(spans: Column) -> Column:
    """Keep only `start`, `end` and `kind`, so that reports do not expose the matched text."""
    return F.transform(
        spans, lambda match: span(match["start"], match["end"], kind=match["kind"])
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring covered by each span.

    Each UTF-8 substring requires a scan from the start, so texts with many spans are sliced as fixed-width UTF-32.
    """

    def slice_utf32(utf32: Column, item: Column) -> Column:
        start = item["start"] * _BYTES_PER_CODE_POINT
        length = (item["end"] - item["start"]) * _BYTES_PER_CODE_POINT
        return F.decode(
            F.concat(F.lit(_BYTE_ORDER_MARK), F.substring(utf32, start + 1, length)),
            "UTF-32",
        )

    from_utf8 = F.transform(
        spans,
        lambda item: F.substring(text, item["start"] + 1, item["end"] - item["start"]),
    )
    from_utf32 = let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda item: slice_utf32(utf32, item)),
    )
    return F.when(F.size(spans) <= 2, from_utf8).otherwise(from_utf32)


def extract_gaps(text: Column, spans: Column) -> Column:
    """Return the gaps before, between and after possibly overlapping spans. Only the first and last can be empty."""

    def compute_gaps(sorted_spans: Column) -> Column:
        starts = F.concat(
            F.array(F.lit(0)), prefix_scan(sorted_spans["end"], F.greatest)
        )
        ends = F.concat(sorted_spans["start"], F.array(F.length(text)))
        return F.filter(
            F.zip_with(starts, ends, lambda start, end: span(start, end)),
            lambda gap, index: (gap["start"] < gap["end"])
            | (index == 0)
            | (index == F.size(sorted_spans)),
        )

    return let(F.sort_array(spans), compute_gaps)


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each run of overlapping or adjacent spans with one placeholder. Null text returns null."""

    def replace_spans(matches: Column) -> Column:
        gap_texts = let(
            extract_gaps(text, matches), lambda gaps: extract_span_texts(text, gaps)
        )
        return F.when(
            F.size(matches) > 0, F.array_join(gap_texts, placeholder)
        ).otherwise(text)

    return let(spans, replace_spans)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, preserving their order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
