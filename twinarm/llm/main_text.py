"""Main text extraction: map each web page onto its site style tree and prune low-importance subtrees.

Entropy cannot distinguish reader comments or rotating ads from an article, and gives no signal for a
single-page host, so elements that the markup identifies as boilerplate are pruned as well.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinarm.llm.batches import make_arrow_udf
from twinarm.llm.columns import temp_column_name
from twinarm.llm.dom import PROSE_TAGS, Block, Element, Page
from twinarm.llm.site_style import (
    ADVERT_NAMES,
    extract_host,
    learn_site_trees,
    node_keys,
    parse_page_with_node_keys,
    text_key,
)
from twinarm.operators.joins import join_dimension, salted_join
from twinarm.scratch import stage_to_parquet, temporary_path

# Text is treated as noise below this fraction of the highest importance score in the article.
MIN_IMPORTANCE = 0.3

# A subtree is treated as peripheral below this fraction of the maximum weight among its siblings.
MIN_WEIGHT = 0.25

# Fraction of a subtree's importance that comes from its content rather than its own presentation.
ATTENUATION = 0.9

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup recommended related replies reply respond share sharing sidebar signup social subscribe toolbar "
    "widget".split()
)

# Keywords that identify the article or a part of it.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_LANDMARKS = frozenset(("article", "main"))
_GENERIC_TAGS = frozenset(("div", "table", "td", "tr"))


class Node(NamedTuple):
    """Site style tree statistics for an element. `chars` is None for page-specific elements."""

    chars: float | None = None
    presentation: float = 1.0
    content: float = 1.0


_PAGE_SPECIFIC_NODE = Node()


@dataclass(slots=True)
class _SubtreeStats:
    """Text length and importance statistics for an element and its descendants, excluding boilerplate."""

    chars: int = 0
    information: float = 0.0
    title_chars: int = 0
    weight: float = 0.0
    has_landmark: bool = False
    is_furniture: bool = False


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in element.names


def _is_boilerplate(element: Element, stats: _SubtreeStats, page_chars: int) -> bool:
    """Detect boilerplate from markup. Forms and names such as `has-sidebar` are exempt if they wrap the article."""
    if element.tag in BOILERPLATE_TAGS:
        return True
    has_boilerplate_hint = element.tag == "form" or not BOILERPLATE_NAMES.isdisjoint(
        element.names
    )
    contains_article = stats.title_chars and (
        stats.has_landmark or 2 * (stats.chars - stats.title_chars) > page_chars
    )
    return has_boilerplate_hint and not contains_article


def _score_subtrees(
    page: Page, content_scores: list[float], tree: dict[int, Node]
) -> dict[Element, _SubtreeStats]:
    """Aggregate importance bottom-up. A subtree's weight is its importance times its typical text length."""
    subtree_stats = {element: _SubtreeStats() for element in page.elements}
    for block, score in zip(page.blocks, content_scores):
        stats = subtree_stats[block.element]
        stats.chars += len(block.text)
        stats.information += score * (1 - block.link_share) * len(block.text)
        if block.element.tag == "h1" and score >= MIN_IMPORTANCE:
            stats.title_chars += len(block.text)

    page_chars = sum(len(block.text) for block in page.blocks)
    for element in reversed(page.elements):
        stats = subtree_stats[element]
        node = tree.get(element.key, _PAGE_SPECIFIC_NODE)
        for child_stats in map(subtree_stats.get, element.children):
            if not child_stats.is_furniture:
                stats.chars += child_stats.chars
                stats.information += child_stats.information
                stats.title_chars += child_stats.title_chars
                stats.has_landmark |= child_stats.has_landmark
        importance = (
            stats.information / stats.chars
            if stats.chars
            else float(not element.children)
        )
        composite_importance = (
            ATTENUATION * importance + (1 - ATTENUATION) * node.presentation
        )
        stats.weight = composite_importance * (
            stats.chars if node.chars is None else node.chars
        )
        stats.has_landmark |= element.tag in _LANDMARKS
        stats.is_furniture = _is_boilerplate(element, stats, page_chars)
    return subtree_stats


def _is_continuation(element: Element, main: Element) -> bool:
    """Check whether a sibling continues the main subtree, e.g. as another section or paragraph."""
    has_same_markup = (element.tag, element.names) == (main.tag, main.names)
    return has_same_markup and bool(
        main.names
        or main.tag not in _GENERIC_TAGS
        or not (main.children or element.children)
    )


def _find_peripheral_subtrees(
    root: Element, subtree_stats: dict[Element, _SubtreeStats]
) -> set[Element]:
    """Traverse from the root to the article and return the peripheral subtrees along that path."""
    peripheral, element = set(), root
    while element.tag != "article":
        children = {
            child: subtree_stats[child]
            for child in element.children
            if not subtree_stats[child].is_furniture
        }
        weight_threshold = MIN_WEIGHT * max(
            (stats.weight for stats in children.values()), default=0
        )
        article_candidates = [
            child
            for child, stats in children.items()
            if (stats.title_chars and stats.has_landmark)
            or (
                (stats.title_chars or stats.has_landmark)
                and stats.weight - stats.title_chars >= weight_threshold
            )
        ]
        main = max(
            article_candidates or children,
            key=lambda child: children[child].weight,
            default=None,
        )
        if main is None or main.tag in PROSE_TAGS:
            break
        for child, stats in children.items():
            is_title = stats.title_chars and not children[main].title_chars
            is_minor = bool(article_candidates) or (
                child.tag not in PROSE_TAGS and stats.weight < weight_threshold
            )
            if is_minor and not (
                child is main or is_title or _is_continuation(child, main)
            ):
                peripheral.add(child)
        element = main
    return peripheral


def _article_elements(
    page: Page, subtree_stats: dict[Element, _SubtreeStats]
) -> set[Element]:
    """Return the elements outside boilerplate and peripheral subtrees, plus the title from the article's header."""
    peripheral = _find_peripheral_subtrees(page.elements[0], subtree_stats)
    selected = {page.elements[0]}
    in_article = set()
    for element in filter(selected.__contains__, page.elements):
        if (
            element in in_article
            or element.tag in _LANDMARKS
            or not _ARTICLE_NAMES.isdisjoint(element.names)
        ):
            in_article.update(element.children)
        for child in element.children:
            if not subtree_stats[child].is_furniture and child not in peripheral:
                selected.add(child)
            elif child in in_article and _is_header(child):
                selected.update(
                    title for title in (child, *child.children) if title.tag == "h1"
                )
    return selected


def _is_link_list(block: Block) -> bool:
    return block.link_share > 0.8 and (
        block.element.tag == "li" or block.element.tag not in PROSE_TAGS
    )


def main_text(html: str | None, tree: dict[int, Node]) -> str:
    """Extract the main text of a single page using its site style tree, with one block per line."""
    page = parse_page_with_node_keys(html)
    nodes = (
        tree.get(text_key(block)) or tree.get(block.element.key, _PAGE_SPECIFIC_NODE)
        for block in page.blocks
    )
    content_scores = [node.content for node in nodes]
    elements = _article_elements(page, _score_subtrees(page, content_scores, tree))
    candidates = [
        (block.text, score)
        for block, score in zip(page.blocks, content_scores)
        if block.element in elements and not _is_link_list(block)
    ]
    score_threshold = MIN_IMPORTANCE * max(
        (score for _, score in candidates), default=0
    )
    return "\n".join(text for text, score in candidates if score >= score_threshold)


def _extract_batch(htmls: pa.Array, trees: pa.Array) -> pa.Array:
    texts = [
        main_text(
            html, {entry.pop("node"): Node(**entry) for entry in tree.as_py() or ()}
        )
        for html, tree in zip(htmls.to_pylist(), trees)
    ]
    return pa.array(texts, pa.string())


def _page_digest() -> Column:
    """Hash `url` and `html` into a page key that is deterministic across scans. Null if either input is null."""
    return F.unhex(F.sha2(F.concat(F.sha2("url", 256), "html"), 256))


def _page_trees(pages: DataFrame, trees: DataFrame) -> DataFrame:
    """Collect the matching site tree nodes per distinct `page` into `tree`, which is no larger than the page's DOM."""
    spark = pages.sparkSession
    node_keys_udf = make_arrow_udf(
        spark,
        lambda htmls: pa.array(map(node_keys, htmls.to_pylist()), pa.list_(pa.int64())),
        "array<bigint>",
    )
    pages_with_host = pages.select(
        _page_digest().alias("page"), extract_host(F.col("url")).alias("host"), "html"
    ).dropna()
    with temporary_path(spark, "page-keys") as path:
        keys_df = stage_to_parquet(
            pages_with_host.select(
                "page", "host", node_keys_udf("html").alias("nodes")
            ),
            path,
        )
        return stage_to_parquet(
            join_dimension(
                keys_df.select("page", "host", F.explode("nodes").alias("node")),
                trees,
                ["host", "node"],
            )
            .groupBy("page")
            .agg(F.collect_set(F.struct("node", *Node._fields)).alias("tree"))
        )


def extract_main_text(pages: DataFrame, trees: DataFrame | None = None) -> DataFrame:
    """Add the main `text` of each page (`url`, `html`). If `trees` is None, site trees are learned from `pages`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Null or empty HTML produces empty text. A page without a host is scored on its own. Duplicate
    rows get identical results, and since importance is relative, a site with only duplicates keeps its article.
    Empty input gives empty output. Each page is joined to its own nodes: the trees are broadcast if their
    measured size is small enough; otherwise the join keys of skewed hosts are salted.
    """
    page_col = temp_column_name()
    tree_col = temp_column_name()
    page_trees = _page_trees(
        pages, learn_site_trees(pages) if trees is None else trees
    ).toDF(page_col, tree_col)
    joined_df = salted_join(
        pages.withColumn(page_col, _page_digest()),
        page_trees,
        [page_col],
        "left",
        right_is_aggregated=True,
    )
    text = make_arrow_udf(pages.sparkSession, _extract_batch, "string")(
        "html", tree_col
    )
    return joined_df.withColumn("text", text).drop(page_col, tree_col)
