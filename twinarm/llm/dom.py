"""Lenient, single-pass, non-recursive HTML parser that extracts block elements and their text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements used for prose and for page layout, respectively.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address".split()
)
LAYOUT_TAGS = frozenset(
    "main article section div center nav menu header footer aside form fieldset dialog details summary "
    "hgroup table tr td th".split()
)

# Elements without content, and elements whose content is not part of the page's text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)

# Structural wrappers that are not inline but do not need their own tree node.
_TRANSPARENT_TAGS = frozenset("html head body thead tbody tfoot".split())

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_CELLS, _TERMS = {"td", "th"}, {"dt", "dd"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|iframe)(?![^\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*+>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element with the words from its class, id and role. Callers set `key` to locate it in a larger tree."""

    tag: str
    names: tuple[str, ...]
    children: list[Element] = field(default_factory=list)
    key: int = 0


@dataclass(slots=True)
class Block:
    """Whitespace-normalized text between block boundaries or line breaks, with its link density."""

    element: Element
    text: str
    link_share: float


@dataclass(slots=True)
class Page:
    """A parsed page: its elements in pre-order (root first) and its text blocks in document order."""

    elements: list[Element]
    blocks: list[Block]


@lru_cache(maxsize=1024)
def _parse_attributes(source: str) -> tuple[tuple[str, ...], bool]:
    """Return the words in an element's class, id and role (excluding digits), and whether it is hidden."""
    attributes = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }
    names = _NAME.findall(
        " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return tuple(map(str.lower, names)), bool(is_hidden)


class _PageParser:
    """Builds a `Page` from tag and text events. Ignored elements are pushed on the stack without an `Element`."""

    def __init__(self, ignored_names: frozenset[str]) -> None:
        self.page = Page([Element("body", ())], [])
        self._muted_names = ignored_names
        self._stack: list[tuple[str, Element | None]] = [
            ("body", self.page.elements[0])
        ]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._owner = self.page.elements[0]
        self._link_chars = 0
        self._in_link = False

    def text(self, source: str) -> None:
        if element := self._stack[-1][1]:
            self._owner = element
            self._parts.append(text := unescape(source))
            self._link_chars += len(text.strip()) if self._in_link else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.page.blocks.append(
                    Block(self._owner, text, min(self._link_chars / len(text), 1))
                )
            self._parts, self._link_chars = [], 0

    def _push(self, tag: str, element: Element | None) -> None:
        self._stack.append((tag, element))
        self._open[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._stack.pop()
        self._open[tag] -= 1
        return tag

    def start(self, tag: str, attributes: str) -> None:
        names, is_hidden = _parse_attributes(attributes)
        if tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self.end_block()
            while (
                (top := self._stack[-1][0]) == "p"
                or top in HEADING_TAGS
                or top in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
            parent = self._stack[-1][1]
            element = Element(tag, names) if parent and not is_hidden else None
            if element:
                parent.children.append(element)
                self.page.elements.append(element)
            self._push(tag, element)
        elif (
            tag in _VOID_TAGS
            or tag in _TRANSPARENT_TAGS
            or (attributes.endswith("/") and tag != "a")
        ):
            if tag in ("br", "hr") and self._stack[-1][1]:
                self.end_block()
        elif (
            is_hidden
            or tag in _IGNORED_TAGS
            or self._open.get(tag)
            or not self._muted_names.isdisjoint(names)
        ):
            self._push(tag, None)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if is_block := tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self.end_block()
        if is_block or tag == "a":
            self._in_link = False
        while self._open.get(tag) and self._pop() != tag:
            pass


def parse_page(html: str, ignored_names: frozenset[str] = frozenset()) -> Page:
    """Parse an HTML page, inferring missing end tags and ignoring unmatched ones.

    Skips scripts, styles, comments, form controls and hidden elements, as well as inline elements whose
    class, id or role contains a word in `ignored_names`.
    """
    parser = _PageParser(ignored_names)
    parts = _MARKUP.split(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    parser.text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.page
