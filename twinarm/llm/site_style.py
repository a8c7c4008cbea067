"""Site style trees (Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", 2003).

The pages of a host are merged into one tree, in which an element is identified by its path from the root.
Template boilerplate has the same layout and text on every page, whereas articles differ. A node's
presentation importance therefore measures how varied its layouts are, and its content importance how
page-specific its texts are; both are based on entropy.

The merge is an aggregation by node, with partial aggregation in the tasks that parse the pages, so no task
has to hold all of a host's pages in memory. The same applies to a host's tree, which is stored as one row per node.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinarm.llm.batches import make_arrow_udf
from twinarm.llm.dom import PROSE_TAGS, Block, Page, parse_page
from twinarm.scratch import stage_to_parquet, temporary_path

# Minimum fraction and number of a node's pages on which a text must appear to count as boilerplate.
FIXED_TEXT_SHARE = 0.8
FIXED_TEXT_PAGES = 4

# Names that mark an element as an advert, even if it is inline.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)

_NUMBER = re.compile(r"[0-9]+")
_LABEL_CHARS = 200
_OBSERVATION = pa.struct(
    {
        "node": pa.int64(),
        "is_text": pa.bool_(),
        "feature": pa.int64(),
        "chars": pa.int64(),
    }
)


def _node_key(label: str, parent_key: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(label.encode(), parent_key) >> 1


def text_key(block: Block) -> int:
    """Return a text's key within its node. Short texts that differ only in numbers, such as dates, share a key."""
    text = (
        _NUMBER.sub("0", block.text) if len(block.text) < _LABEL_CHARS else block.text
    )
    return _node_key(f" {text}", block.element.key)


def parse_page_with_node_keys(html: str | None) -> Page:
    """Parse a page and assign each element its node key. The root's key is 0.

    Prose elements with the same tag and names share a node, since their count varies by article.
    Layout siblings with the same tag and names are distinguished by their index and count.
    """
    page = parse_page(html or "", ADVERT_NAMES)
    for element in page.elements:
        children_by_label: dict[tuple, list] = {}
        for child in element.children:
            children_by_label.setdefault((child.tag, *child.names), []).append(child)
        for label, children in children_by_label.items():
            group_key = _node_key(".".join(label), element.key)
            for index, child in enumerate(children):
                child.key = (
                    group_key
                    if child.tag in PROSE_TAGS
                    else _node_key(f"{index}/{len(children)}", group_key)
                )
    return page


def node_keys(html: str | None) -> list[int]:
    """Return a page's distinct element and text keys, which are the only keys it looks up in its site tree."""
    page = parse_page_with_node_keys(html)
    return list(
        {*(element.key for element in page.elements), *map(text_key, page.blocks)}
    )


def _extract_observations(html: str | None) -> list[tuple[int, bool, int, int]]:
    """Extract each node's layout, subtree character count and distinct texts from one page."""
    page = parse_page_with_node_keys(html)
    subtree_chars = dict.fromkeys(page.elements, 0)
    node_chars = Counter()
    layouts = {}
    for block in page.blocks:
        subtree_chars[block.element] += len(block.text)
    for element in reversed(page.elements):
        for child in element.children:
            subtree_chars[element] += subtree_chars[child]
        node_chars[element.key] += subtree_chars[element]
        layouts[element.key] = element.children
    blocks_by_key = {text_key(block): block for block in page.blocks}
    return [
        *(
            (
                node,
                False,
                _node_key(" ".join([child.tag for child in layouts[node]])),
                node_chars[node],
            )
            for node in layouts
        ),
        *(
            (block.element.key, True, key, len(block.text))
            for key, block in blocks_by_key.items()
        ),
    ]


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has none."""
    return F.nullif(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:\s]*)", 1)
        ),
        F.lit(""),
    )


def _compute_node_importance(features_df: DataFrame) -> DataFrame:
    """Compute each node's `pages` count, mean subtree `chars`, and `presentation` and own `content` importance.

    A text on `n` of `m` pages has entropy `log n / log m`. Smoothing adds one page without the text,
    so that two pages alone are not enough to mark it as boilerplate.
    """
    is_text = F.col("is_text")
    pages = F.col("pages")
    chars = F.col("chars")
    total_pages = F.sum(F.when(~is_text, pages))
    layout_entropy = 1 - F.try_divide(
        F.sum(F.when(~is_text, pages * F.log(pages))), total_pages * F.log(total_pages)
    )
    text_entropy = (
        F.sum(F.when(is_text, chars * F.log(pages)))
        / F.sum(F.when(is_text, chars))
        / F.log(total_pages + 1)
    )
    return features_df.groupBy("host", "node").agg(
        total_pages.alias("pages"),
        (F.sum(F.when(~is_text, chars)) / total_pages).cast("float").alias("chars"),
        F.round(F.coalesce(layout_entropy, F.lit(1.0)), 4)
        .cast("float")
        .alias("presentation"),
        F.round(1 - F.coalesce(text_entropy, F.lit(0.0)), 4)
        .cast("float")
        .alias("content"),
    )


def learn_site_trees(pages_df: DataFrame) -> DataFrame:
    """Merge all pages (`url`, `html`) into one row per `host` and `node`, with `chars`, `presentation` and `content`.

    Boilerplate texts become nodes with zero importance. Nodes found on only one page are page-specific, so they
    are implicitly fully important and omitted. All other nodes get a row, however rare they are within the host.
    """
    spark = pages_df.sparkSession
    observations_udf = make_arrow_udf(
        spark,
        lambda html_batch: pa.array(
            map(_extract_observations, html_batch.to_pylist()), pa.list_(_OBSERVATION)
        ),
        "array<struct<node: bigint, is_text: boolean, feature: bigint, chars: bigint>>",
    )
    host_pages_df = pages_df.select(
        extract_host(F.col("url")).alias("host"), "html"
    ).filter(F.isnotnull("host"))
    features_df = (
        host_pages_df.select("host", F.inline(observations_udf("html")))
        .groupBy("host", "node", "is_text", "feature")
        .agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"))
    )
    with temporary_path(spark, "site-trees") as staging_dir:
        features_df = stage_to_parquet(features_df, f"{staging_dir}/features")
        nodes_df = stage_to_parquet(
            _compute_node_importance(features_df).filter(F.col("pages") > 1),
            f"{staging_dir}/nodes",
        )
        zero = F.lit(0).cast("float")
        boilerplate_df = (
            features_df.filter(F.col("is_text") & (F.col("pages") >= FIXED_TEXT_PAGES))
            .join(
                nodes_df.select("host", "node", F.col("pages").alias("node_pages")),
                ["host", "node"],
            )
            .filter(F.col("pages") >= FIXED_TEXT_SHARE * F.col("node_pages"))
            .select("host", "feature", zero, zero, zero)
        )
        return stage_to_parquet(nodes_df.drop("pages").union(boilerplate_df))
