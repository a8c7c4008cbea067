"""Test main-text extraction on synthetic sites with known article text."""

from __future__ import annotations

import html
import re

import pytest

from tests.llm.support import read_generated_rows, random_text, with_conflicting_columns
from tests.support import assert_rows, require_generated_data, to_tuples
from twinarm.llm import plans
from twinarm.llm.main_text import extract_main_text, main_text
from twinarm.llm.site_style import learn_site_trees

PAGE_SCHEMA = "url string, html string, article string"
LINKS = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News", "About")
)

# In each layout, `{body}` is the article's paragraphs, and `{short}` and `{long}` are noise that varies by page.
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article><header><h1>{{title}}</h1>"
    "<p>By {short}</header>{body}<aside>{short}</aside></article><section id=comments><article><p>{long}</article>"
    "</section></main><footer>{short}</footer>",
    "named": "<div class='page has-sidebar'><div id=cookieNotice>{short}</div><main><div class=post><h1>{title}</h1>"
    "<div class=entry>{body}<div class='ad-slot'>{short}</div></div></div><div class=comment><p>{long}</div></main>"
    "<div class=sidebar><p>{long}</div><form><p>{short}<button>Go</button></form></div>",
    "anonymous": f"<div><div><h1>Site</h1><ul>{LINKS}</ul></div><div>{random_text(-1, 200)}</div><div><h1>{{title}}</h1>"
    "{body}<p>Tell your friends.<div>Read {number} times</div></div><div><p>{long}</div><div>{short}</div></div>",
    "untitled": f"<div class=x1><p>{random_text(-2, 300)}</div><div class=y2><h2>{{title}}</h2>{{body}}</div>"
    "<div class=z3>{short}</div>",
    "table": f"<table><tr><td>Welcome to our site<tr><td><ul>{LINKS}</ul><td><h2>{{title}}</h2>{{body}}<td>{{short}}"
    f"<tr><td>{random_text(-3, 150)}</table>",
}


def generate_site_pages(layout, num_pages):
    for page_num in range(num_pages):
        title, *paragraphs = [
            random_text(100 * page_num + i, 40 if i else 5)
            for i in range(3 + page_num % 4)
        ]
        noise = {
            "short": random_text(100 * page_num + 50, 6),
            "long": random_text(100 * page_num + 51, 90),
            "number": page_num,
        }
        page = LAYOUTS[layout].format(
            title=title, body="".join(f"<p>{text}</p>" for text in paragraphs), **noise
        )
        yield f"https://{layout}.example.org/{page_num}", page, "\n".join(
            [title, *paragraphs]
        )


def test_extracts_exact_article_text_from_all_layouts(frame):
    pages_df = frame(
        [page for layout in LAYOUTS for page in generate_site_pages(layout, 12)],
        PAGE_SCHEMA,
    )
    rows = extract_main_text(
        with_conflicting_columns(pages_df, "host", "tree", "text")
    ).collect()
    assert len(rows) == 60
    for row in rows:
        assert (row.url, row.text, row.host) == (row.url, row.article, "clash")


def test_removes_boilerplate_from_templates_rare_on_their_host(frame):
    layouts = ("untitled", "table", "anonymous")
    rare_pages = [
        page for layout in layouts for page in generate_site_pages(layout, 12)
    ]
    common_pages = [
        (
            f"https://{layout}.example.org/news/{page_num}",
            f"<article><p>{random_text(page_num, 8)}</article>",
            random_text(page_num, 8),
        )
        for layout in layouts
        for page_num in range(1_300)
    ]
    rows = extract_main_text(frame(rare_pages + common_pages, PAGE_SCHEMA)).collect()
    assert len(rows) == len(rare_pages + common_pages)
    assert [row.url for row in rows if row.text != row.article] == []


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts_without_markup_hints_require_site_tree(layout):
    ((_, page, article),) = generate_site_pages(layout, 1)
    assert (main_text(page, {}) == article) == (layout in ("semantic", "named"))


def test_node_importance_is_layout_and_text_entropy(frame):
    pages = [
        (
            "http://A.example.org:80/",
            f"<div>same</div>{f'<p>{text}' * (1 + (text > 'b'))}",
            "",
        )
        for text in "abcd"
    ]
    tree = learn_site_trees(frame(pages, PAGE_SCHEMA)).collect()
    nodes = sorted(
        (node.chars, round(node.presentation, 2), round(node.content, 2))
        for node in tree
    )
    fixed_text = (0, 0, 0)
    paragraphs = (1.5, 0, 1)
    notice = (4, 0, 0.14)
    root = (5.5, 0.5, 1)
    assert ({node.host for node in tree}, nodes) == (
        {"a.example.org"},
        [fixed_text, paragraphs, notice, root],
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; &#233;&nbsp;\n b<b>c</b><br>d<P>e", "a &lt; é bc\nd\ne"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>no -->1 < 2",
            "1 < 2",
        ),
        (
            "<p title='a>b'>x<span hidden>no</span> <a href=/>link</a><svg><path/>no</svg></i></div>",
            "x link",
        ),
        ("<p>a<span class=ad>no<span>no</span>no</span>b", "ab"),
        (
            "<div><div>short</div><div>" + random_text(1) + "</div></div>",
            "short\n" + random_text(1),
        ),
        ("<p>cut off <a hre", "cut off"),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, "deep"),
        ("<p>" + "long " * 200_000, ("long " * 200_000).strip()),
    ],
    ids=range(8),
)
def test_handles_malformed_and_edge_case_html(page, text):
    assert main_text(page, {}) == text


def test_handles_null_empty_and_duplicate_pages(frame):
    rows = [
        (None, "<p>alone", "alone"),
        ("not a url", None, ""),
        ("", "", ""),
        *list(generate_site_pages("semantic", 1)) * 9,
    ]
    assert_rows(
        extract_main_text(frame(rows, PAGE_SCHEMA)), [(*row, row[2]) for row in rows]
    )
    assert_rows(extract_main_text(frame([], PAGE_SCHEMA)), [])


def test_page_texts_returns_generated_articles(spark):
    expected = []
    for page_id, url, page in read_generated_rows(
        "pages", "page_id", "url", "html", scale="sf0.01"
    ):
        blocks = re.split(
            r"<[^>]*>?", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(
        to_tuples(plans.page_texts(spark, require_generated_data("sf0.01")))
    ) == sorted(expected)
