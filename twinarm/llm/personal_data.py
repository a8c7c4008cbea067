"""Finding personal data with SQL functions only: fixed rules, and contexts learnt from what they find.

The rules find e-mail addresses, IP addresses, card and phone numbers. These seeds induce patterns, the
words around them, as in "call me at _". Patterns and the identifiers that they occur with form a graph,
over which confidence is passed back and forth (Agichtein and Gravano, "Snowball", 2000): a pattern is as
good as its identifiers, and an identifier as good as its best pattern. So a number that no rule knows is
found by its context, and the other contexts that it appears in are learnt in turn.

All counts cover the distinct texts of the whole corpus, so a copied text is evidence only once.
Frequent patterns and identifiers are counted before the shuffle and joined as stored tables, whose large
partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.functions.arithmetic import total
from twinarm.llm.columns import let
from twinarm.llm.spans import (
    Detector,
    find_spans,
    extract_span_texts,
    span,
    drop_span_values,
)
from twinarm.operators.joins import prefilter_by_keys
from twinarm.scratch import stage_to_parquet, temporary_path

LEARNT_KIND = "contextual"

_CONTEXT_CHARS = 48
_WORD = r"\p{L}++"
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"

# A word, or a number with all that follows it up to the next word.
_TOKEN = rf"{_WORD}|[0-9]\P{{L}}*+"

# The phrase that every word is counted under, to tell the size of the corpus.
_ANY_WORD = "*"

# Dates, ranges of years, decimal numbers and versions. They count against a pattern and are never reported.
_NON_PII_PATTERN = (
    r"^(?:[12][0-9]{3}[-/.][01]?[0-9][-/.][0-3]?[0-9](?:[ t][0-9]{1,2})?|[0-3]?[0-9][-/.][0-3]?[0-9][-/.][12][0-9]{3}"
    r"|[12][0-9]{3}-[12][0-9]{3}|[0-9]+\.[0-9]+|v?[0-9]{1,2}\.[0-9]+\.[0-9]+)$"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET})+$")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def passes(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
        )
        checksum = F.aggregate(terms, F.lit(0), lambda so_far, term: so_far + term)
        return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes)


# The lookbehinds and possessive quantifiers change no match. They keep long runs from taking quadratic time or stack.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

RULES = (
    Detector("email", _EMAIL, needs="@"),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
        needs="+",
    ),
)

# What could identify someone: seven or more digits in groups, or six or more characters with a digit or an at sign.
_CANDIDATE_DETECTOR = Detector(
    LEARNT_KIND,
    r"(?<![\p{L}0-9._%+@-])(?:[+(]{0,2}[0-9](?:[ ()./-]{0,2}[0-9]){6,}+(?![\p{L}@])"
    r"|(?=[\p{L}._%+-]*+[0-9@])[\p{L}0-9._%+@-]{5,}[\p{L}0-9])",
)


@dataclass(frozen=True)
class BootstrapConfig:
    """How far the learnt patterns are trusted.

    Attributes:
        iterations: The most times that confidence goes from identifiers to patterns and back.
        min_confidence: What a pattern needs to report the identifiers that it occurs with.
        doubt: Unknown identifiers that each pattern is assumed to have too, so that one lucky seed proves nothing.
        min_lift: How much likelier than words at large a pattern's words must be to stand by an identifier.
            That rules out patterns such as "the _".
        ample_share: If this share of their occurrences stands by an identifier, no lift is asked for.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    doubt: float = 1.0
    min_lift: float = 10.0
    ample_share: float = 0.2


def _context_patterns(value: Column, before: Column, after: Column) -> Column:
    """The patterns of a mention. Its place is marked `#` if it is a number and `@` otherwise."""
    slot = F.when(value.rlike(r"[\p{L}@]"), "@").otherwise("#")

    def phrase(*parts: Column) -> Column:
        return F.concat(*(piece for part in parts for piece in (F.lit(" "), part)))

    def around(words: Column) -> Column:
        second_last, last = (
            F.try_element_at(words[0], F.lit(place)) for place in (-2, -1)
        )
        first, second = (F.try_element_at(words[1], F.lit(place)) for place in (1, 2))
        phrases = (
            (last, slot),
            (second_last, last, slot),
            (last, slot, first),
            (slot, first, second),
        )
        return F.array_compact(F.array(*(F.ltrim(phrase(*parts)) for parts in phrases)))

    return let(
        F.array(
            *(
                F.regexp_extract_all(F.lower(side), F.lit(_WORD), 0)
                for side in (before, after)
            )
        ),
        around,
    )


def _extract_mentions(text: Column, found: Column) -> Column:
    """The spans, each with the `identifier` that it spells and its `patterns`."""
    before = F.transform(
        found,
        lambda at: span(
            F.greatest(at["start"] - _CONTEXT_CHARS, F.lit(0)), at["start"]
        ),
    )
    after = F.transform(found, lambda at: span(at["end"], at["end"] + _CONTEXT_CHARS))

    def described(contexts: Column) -> Column:
        def mention(at: Column, place: Column) -> Column:
            patterns = _context_patterns(
                at["value"], contexts[place], contexts[place + F.size(found)]
            )
            return span(
                at["start"],
                at["end"],
                kind=at["kind"],
                identifier=F.lower(at["value"]),
                patterns=patterns,
            )

        return F.transform(found, mention)

    return let(
        let(F.concat(before, after), lambda windows: extract_span_texts(text, windows)),
        described,
    )


def _scan(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each row's mentions of seeds and candidates, and a `digest` that it shares with its copies.

    All mentions hold a digit or an at sign, so other texts are passed over.
    """
    text = F.col("text")
    row = F.monotonically_increasing_id()
    digest = F.unhex(F.sha2("text", 256))
    found = let(
        find_spans(text, RULES),
        lambda seeds: F.concat(seeds, _CANDIDATE_DETECTOR.find_outside(text, seeds)),
    )
    mentions = F.when(
        text.rlike("[0-9@]"), let(found, lambda spans: _extract_mentions(text, spans))
    ).otherwise(F.array())
    return docs.select(row, digest, F.struct(*keep), mentions).toDF(
        "row", "digest", "kept", "mentions"
    )


def _pattern_to_phrase(pattern: Column) -> Column:
    """A pattern's words, with `_` for its place if that lies between them."""
    return F.translate(F.btrim(pattern, F.lit("#@ ")), "#@", "__")


def _phrase_counts(docs: DataFrame, graph: DataFrame, wanted: DataFrame) -> DataFrame:
    """The `occurrences` in the distinct texts of each `phrase` that is wanted, and perhaps of others.

    As in a pattern, words follow each other whatever else than letters lies between. The place in "call _ now"
    is filled by one word, number or mention. Mentions that are not one token are known from the graph.
    """
    texts = docs.select("text").distinct()
    tokens = texts.select(
        F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN), 0).alias("tokens")
    )
    triples = F.inline(
        F.arrays_zip(
            *(F.slice("tokens", start, F.size("tokens")) for start in (1, 2, 3))
        )
    )
    first, second, third = map(F.col, names := ("first", "second", "third"))

    def is_word(token: Column) -> Column:
        return token >= "A"

    pair = F.concat(first, F.lit(" "), F.when(is_word(second), second).otherwise(third))
    phrases = F.array(
        F.lit(_ANY_WORD), first, pair, F.concat(first, F.lit(" _ "), third)
    )
    in_texts = (
        tokens.select(triples.alias(*names))
        .filter(is_word(first))
        .select(F.explode(phrases), F.lit(1))
    )
    is_enclosed = F.col("pattern").rlike(" [#@] ") & (
        F.regexp_count("identifier", F.lit(_TOKEN)) != 1
    )
    around_mentions = graph.filter(is_enclosed).select(
        _pattern_to_phrase(F.col("pattern")), "mentions"
    )
    found = prefilter_by_keys(
        in_texts.union(around_mentions).toDF("phrase", "occurrences"), wanted
    )
    return found.groupBy("phrase").agg(F.sum("occurrences").alias("occurrences"))


def _select_informative_patterns(
    docs: DataFrame,
    graph: DataFrame,
    mentions: int,
    trust: BootstrapConfig,
    folder: str,
) -> DataFrame:
    """The patterns whose phrase goes with identifiers far more often than by chance, and their number of `identifiers`.

    A pattern that could not be trusted even if all of its identifiers were seeds is not looked for.
    """
    patterns = (
        graph.groupBy("pattern")
        .agg(F.count("*").alias("identifiers"), F.sum("mentions").alias("mentions"))
        .filter(
            F.col("identifiers")
            >= trust.min_confidence * (F.col("identifiers") + trust.doubt)
        )
        .withColumn("phrase", _pattern_to_phrase(F.col("pattern")))
    )
    patterns = stage_to_parquet(patterns, f"{folder}/candidates")
    wanted = patterns.select("phrase").union(
        docs.sparkSession.range(1, numPartitions=1).select(F.lit(_ANY_WORD))
    )
    counts = stage_to_parquet(_phrase_counts(docs, graph, wanted), f"{folder}/phrases")
    words = (
        counts.filter(F.col("phrase") == _ANY_WORD).agg(total("occurrences")).first()[0]
    )
    least_share = min(trust.min_lift * (mentions / max(words, 1)), trust.ample_share)
    return (
        patterns.join(counts, "phrase", "left")
        .filter(F.col("mentions") >= least_share * F.zeroifnull("occurrences"))
        .select("pattern", "identifiers")
    )


def _propagate_confidence(
    graph: DataFrame, patterns: DataFrame, trust: BootstrapConfig, folder: str
) -> DataFrame:
    """Every accepted `identifier` with its `confidence`, which is 1 for the seeds."""
    seeds = graph.filter("is_seed").select("identifier", F.lit(1.0).alias("confidence"))
    edges = stage_to_parquet(
        graph.join(patterns, "pattern").select("pattern", "identifiers", "identifier"),
        f"{folder}/edges",
    )
    known = stage_to_parquet(seeds.distinct(), f"{folder}/seeds")
    weight = None
    for iteration in range(trust.iterations):
        previous = weight
        weight = round(known.agg(F.sum("confidence")).first()[0] or 0, 6)
        if weight == previous:
            break
        confidence = F.round(
            F.sum("confidence") / (F.max("identifiers") + trust.doubt), 9
        ).alias("confidence")
        trusted = edges.join(known, "identifier").groupBy("pattern").agg(confidence)
        trusted = stage_to_parquet(
            trusted.filter(F.col("confidence") >= trust.min_confidence),
            f"{folder}/trusted-{iteration}",
        )
        reached = (
            edges.filter(~F.col("identifier").rlike(_NON_PII_PATTERN))
            .join(trusted, "pattern")
            .select(known.columns)
        )
        known = (
            known.union(reached)
            .groupBy("identifier")
            .agg(F.max("confidence").alias("confidence"))
        )
        known = stage_to_parquet(known, f"{folder}/known-{iteration}")
    return known


def find_personal_data(
    docs: DataFrame,
    trust: BootstrapConfig = BootstrapConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """One row per row of `docs`, with only the columns in `keep` and the `spans` of personal data in `text`.

    The spans of the `RULES` come first, by kind and then start. Those found by context follow under
    `LEARNT_KIND` and overlap no others. Keep `text` too in order to pass the result to `spans.redact`.
    The identifiers themselves are stored only while the job runs.

    Null and empty texts have no spans. Ids play no part, so they may be null or repeated; repeated rows
    get equal results. A pattern exactly at a limit is accepted, and an empty table stays empty.
    """
    with temporary_path(docs.sparkSession, "personal-data") as folder:
        scanned = stage_to_parquet(_scan(docs, keep), f"{folder}/scanned")
        mentions = scanned.select("row", F.inline("mentions"))
        originals = (
            scanned.filter(F.size("mentions") > 0)
            .select("digest", "mentions")
            .dropDuplicates(["digest"])
        )
        evidence = stage_to_parquet(
            originals.select(F.inline("mentions")).drop("start", "end"),
            f"{folder}/evidence",
        )
        is_seed = F.col("kind") != LEARNT_KIND
        graph = (
            evidence.withColumn("pattern", F.explode("patterns"))
            .groupBy("pattern", "identifier")
            .agg(F.count("*").alias("mentions"), F.bool_or(is_seed).alias("is_seed"))
        )
        graph = stage_to_parquet(graph, f"{folder}/graph")
        patterns = stage_to_parquet(
            _select_informative_patterns(docs, graph, evidence.count(), trust, folder),
            f"{folder}/patterns",
        )

        learnt = (
            mentions.filter(~is_seed)
            .join(_propagate_confidence(graph, patterns, trust, folder), "identifier")
            .groupBy("row")
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias(
                    "learnt"
                )
            )
        )
        by_rule = drop_span_values(
            F.filter("mentions", lambda mention: mention["kind"] != LEARNT_KIND)
        )
        rows = scanned.select("row", "kept", by_rule.alias("by_rule")).join(
            learnt, "row", "left"
        )
        return stage_to_parquet(
            rows.select(
                "kept.*",
                F.concat("by_rule", F.coalesce("learnt", F.array())).alias("spans"),
            )
        )
