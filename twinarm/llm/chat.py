"""Chat formatting that is proved by reading it back, with SQL functions only.

A turn is rendered, parsed by the template's grammar and compared with its source. If the two differ,
its content collides with the template, and it is escaped more strongly until they are identical. So no
text can forge or end a turn, and ordinary text is left exactly as it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.llm.columns import let, null_to_empty, prefix_scan
from twinarm.llm.spans import extract_span_texts, span


def _escape_regex(text: str) -> str:
    """A regular expression for exactly this text."""
    return "".join(
        character if character.isalnum() else rf"\x{{{ord(character):x}}}"
        for character in text
    )


def _markers_pattern(markers: Sequence[str]) -> str:
    return "|".join(map(_escape_regex, markers))


def _content_pattern(markers: Sequence[str]) -> str:
    """The grammar of a role or text: escaped characters, and others that start no marker. It never backtracks."""
    initials = _escape_regex("".join(marker[0] for marker in markers))
    return rf"((?:[^\\{initials}]++|\\.|(?!{_markers_pattern(markers)})[^\\])*+)"


def _no_escape(content: Column, markers: Sequence[str]) -> Column:
    return content


def _escape_markers(content: Column, markers: Sequence[str]) -> Column:
    """Double the backslashes, and put one after the first character of every marker."""
    return F.regexp_replace(
        content, rf"(?s)(?=\\|{_markers_pattern(markers)}).", r"$0\\"
    )


def _escape_all(content: Column, markers: Sequence[str]) -> Column:
    """For content that only forms a marker together with the template around it."""
    return F.regexp_replace(content, r"(?s).", r"\\$0")


def unescape(content: Column) -> Column:
    """Undo any of the escapes: a backslash stands for the character after it."""
    return F.when(
        content.contains("\\"), F.regexp_replace(content, r"(?s)\\(.)", "$1")
    ).otherwise(content)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `turn_start`, its role, `role_end`, its text, `turn_end` and `after_turn`."""

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>"
    after_turn: str = "\n"

    def __post_init__(self) -> None:
        if not all(self._role_markers) or "\\" in "".join(astuple(self)):
            raise ValueError("markers must neither be empty nor hold a backslash")

    @property
    def _text_markers(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end

    @property
    def _role_markers(self) -> tuple[str, ...]:
        return *self._text_markers, self.role_end

    def render(self, turn: Column) -> Column:
        """Write a turn whose `role` and `text` are escaped already."""
        closing = F.lit(self.turn_end + self.after_turn)
        return F.concat(
            F.lit(self.turn_start),
            turn["role"],
            F.lit(self.role_end),
            turn["text"],
            closing,
        )

    def parse(self, formatted: Column) -> Column:
        """The `role` and `text` of each turn, unescaped, up to the first place that breaks the grammar."""
        opening = rf"(?s)\G{_escape_regex(self.turn_start)}{_content_pattern(self._role_markers)}{_escape_regex(self.role_end)}"
        grammar = F.lit(
            opening
            + _content_pattern(self._text_markers)
            + _escape_regex(self.turn_end + self.after_turn)
        )
        roles, texts = (
            F.regexp_extract_all(formatted, grammar, group) for group in (1, 2)
        )
        return F.zip_with(
            roles,
            texts,
            lambda role, text: _turn_struct(unescape(role), unescape(text)),
        )

    def escape(self, role: Column, text: Column) -> Column:
        """The turn under the mildest escape that reads back as exactly this one turn. The last always does."""

        def if_identical(escaped: Column) -> Column:
            return F.when(
                self.parse(self.render(escaped)) == F.array(_turn_struct(role, text)),
                escaped,
            )

        attempts = (
            let(
                _turn_struct(
                    escape(role, self._role_markers), escape(text, self._text_markers)
                ),
                if_identical,
            )
            for escape in (_no_escape, _escape_markers, _escape_all)
        )
        return F.coalesce(
            *attempts, F.raise_error("a turn does not survive its template")
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Write the rows (`conv_id`, `turn`, `role`, `text`) of each conversation as one training text.

    Returns only `conv_id`, `part`, `formatted` and `loss_spans`, the code points of the trained roles' texts.
    Turns are escaped and checked where they are read; the one shuffle only puts them together.

    A null role or text is empty, and bytes that are not UTF-8 become U+FFFD. Turns are ordered by `turn`,
    nulls last, and ties by escaped role and text. Repeated rows are repeated turns. Rows without a `conv_id`
    form one conversation, and no rows give no conversations.

    Args:
        turns_per_part: One result row has to fit a task. For logs in which an id may hold endless turns,
            this splits conversations by `turn` into numbered parts, whose texts add up to the whole.
    """
    role, text = F.col("role"), F.col("text")
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("bigint")
    )
    entry = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        template.escape(role, text).alias("escaped"),
        role.isin(*trained_roles).alias("is_trained"),
    )
    conversations = (
        turns.select(
            "conv_id",
            "turn",
            *(
                F.make_valid_utf8(null_to_empty(name)).alias(name)
                for name in ("role", "text")
            ),
        )
        .select("conv_id", part.alias("part"), entry.alias("entry"))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .withColumn(
            "rendered",
            F.transform("entries.escaped", lambda escaped: template.render(escaped)),
        )
    )

    def loss_span(entry: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.turn_end + template.after_turn)
        return F.when(
            entry["is_trained"], span(end - F.length(entry["escaped"]["text"]), end)
        )

    turn_ends = prefix_scan(
        F.transform("rendered", lambda rendered: F.length(rendered))
    )
    return conversations.select(
        "conv_id",
        "part",
        F.array_join("rendered", "").alias("formatted"),
        F.array_compact(F.zip_with("entries", turn_ends, loss_span)).alias(
            "loss_spans"
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that the loss mask covers, unescaped, with nothing between the turns."""
    return F.array_join(
        F.transform(extract_span_texts(formatted, loss_spans), unescape), ""
    )
