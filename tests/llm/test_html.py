"""Tests for HTML main text extraction. Pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dialworth.llm import queries
from dialworth.llm.html.density import composite_density, extract_main_text
from dialworth.llm.html.extract import with_main_text
from dialworth.llm.html.tree import Node, parse_page
from tests.comparison import explain_plan, rows
from tests.llm.corpora import read_rows

SENTENCES = [
    f"Sentence {n} of the story goes on for a while, as tales do. " * 3
    for n in range(4)
]
STORY = [sentence.strip() for sentence in SENTENCES]
PARAGRAPHS = [f"<p>{sentence}</p>" for sentence in SENTENCES]
BODY, FIRST_HALF, SECOND_HALF = map(
    "".join, (PARAGRAPHS, PARAGRAPHS[:2], PARAGRAPHS[2:])
)
TITLE = "<h1>Title</h1>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Another page {n}</a>' for n in range(8))
    + "</ul>"
)
LONG_COMMENT = "<p>" + "What a reader has to say at great length. " * 60 + "</p>"
SHORT_COMMENT = (
    "<div><b>A reader</b><p>" + "A remark on the story. " * 12 + "</p></div>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}"
    f"</header>{BODY}<footer>Filed under</footer></article></main><aside>{LONG_COMMENT}</aside>",
    "bare divisions": f"<div>{LINKS}</div><div><div>{TITLE}{BODY}</div><div>{LINKS}</div></div>"
    '<div>All rights reserved. <a href="/">Imprint</a></div>',
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td>Small print</table>",
    "long comments": f'<div class="post">{TITLE}{BODY}</div><div id="allComments">{LONG_COMMENT * 5}</div>',
    "comments as articles": f"<article>{TITLE}{BODY}<section><article>{LONG_COMMENT * 2}</article>"
    "</section></article>",
    "unnamed comments": f"<div>{TITLE}{BODY}</div><div>{SHORT_COMMENT * 90}</div><div>{LINKS}</div>",
    "unnamed notices": f"<div>{SENTENCES[0] * 2}</div><div>{TITLE}{BODY}</div>"
    f"<div>{SENTENCES[1] * 2}</div>{LINKS}",
    "inserts": f'<div>{TITLE}{FIRST_HALF}<div class="ad-slot">Buy now</div>{LINKS}<form><p>Join us'
    f'</p><input></form><p hidden>Unseen</p><script>let a="</div>"</script>{SECOND_HALF}</div>',
    "split by an advert": f'<div>{LINKS}</div>{TITLE}<div>{FIRST_HALF}</div><div class="ad">Buy'
    f"</div><div>{SECOND_HALF}</div>",
    "sections": f"<div>{LINKS}</div><div>{TITLE}<section>{PARAGRAPHS[0]}</section>"
    f"<section>{''.join(PARAGRAPHS[1:])}</section></div>",
    "wrapped in a form": f'<form><div class="has-sidebar"><div>{TITLE}{BODY}</div>'
    f'<div class="sidebar">{LONG_COMMENT}</div></div></form>',
    "misnamed wrapper": f'<div class="sidebar-left"><div>{TITLE}{BODY}</div>{LINKS}</div>',
    "line breaks": f"<div>{LINKS}</div><div>{TITLE}{'<br> <br>'.join(SENTENCES)}</div>",
    "unclosed": f"<title>Tab</title><body><h1>Title<p><b>{'<p>'.join(SENTENCES)}",
    "a division each": f"<div>{LINKS}</div><div>{TITLE}<div>{'</div><div>'.join(PARAGRAPHS)}",
    "a notice": f'<div role="dialog">{LONG_COMMENT}</div><div>{TITLE}<div>{BODY}</div></div>',
}

UNTITLED_LAYOUTS = {
    "a row of replies": f"<main><article>{BODY}</article><section>"
    f"{f'<article>{LONG_COMMENT * 2}</article>' * 3}</section></main>",
    "headed comments": f"<div>{LINKS}</div><div>{BODY}<div><h3>3 Comments</h3>{SHORT_COMMENT * 3}</div>",
    "headed teasers": f"<article>{BODY}<section><h2>Related posts:</h2>{LONG_COMMENT}</section></article>",
    "microdata": f'<article>{BODY}<div itemprop="comment">{LONG_COMMENT}</div></article>',
    "wrapper of a sidebar": f'<nav>{LINKS}</nav><div class="content-sidebar-wrap"><div>{BODY}</div>'
    f'<div class="sidebar">{LONG_COMMENT}</div></div>',
    "wrapper of an article": f'<div class="layout sidebar-right"><article>{BODY}</article></div>',
    "form beside a line": f"<div>Welcome</div><form><nav>{LINKS}</nav><article>{BODY}</article>",
}


def extract(page: str) -> str:
    return extract_main_text(parse_page(page))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_main_content(layout):
    assert extract(LAYOUTS[layout]).split("\n\n") == ["Title", *STORY]


@pytest.mark.parametrize("layout", UNTITLED_LAYOUTS)
def test_extracts_main_content_without_title(layout):
    assert extract(UNTITLED_LAYOUTS[layout]).split("\n\n") == STORY


def test_keeps_content_section_whose_heading_mentions_comments():
    page = f"<article>{FIRST_HALF}<section><h2>Comments on the law</h2>{SECOND_HALF}</article>"
    assert extract(page).split("\n\n") == [
        *STORY[:2],
        "Comments on the law",
        *STORY[2:],
    ]


def test_boilerplate_only_page_yields_empty_text():
    assert (
        extract(f'<div class="cookie-notice">{LONG_COMMENT}<form>Accept</form></div>')
        == ""
    )
    assert extract(f'<nav>{LINKS}</nav><div class="sidebar">{LONG_COMMENT}</div>') == ""


def test_handles_inline_markup_entities_and_whitespace():
    page = (
        '<article><p> A<b>B</b>\n\t<a href="/">C &amp; D</a><br>&lt;p&gt; &#233;<!-- no --> </p>'
        "<ul><li>One<li>Two</ul><table><tr><td>x<td>y</table></article>"
    )
    assert extract(page) == "AB C & D <p> é\n\nOne\n\nTwo\n\nx\n\ny"


def test_links_and_tags_reduce_text_density():
    def compute_density(**counts: int) -> float:
        body = Node("body", 0, -1, chars=5000, link_chars=1000, tags=200, link_tags=60)
        return composite_density(Node("div", 1, 0, chars=600, **counts), body)

    link_heavy_density = compute_density(tags=6, link_tags=5, link_chars=550)
    assert compute_density(tags=6) > compute_density(tags=30) > link_heavy_density > 0


HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<p>",
    "</p>",
    "<li>",
    "<td>",
    "<a href=x>",
    "</a>",
    "<h1>",
    "<nav>",
]
HTML_FRAGMENTS += [
    "<article>",
    "<script>",
    "<!--",
    "<![",
    "<",
    "&",
    "&#",
    "<br>",
    "<svg/>",
    "word",
    " ",
]
HTML_FRAGMENTS += ["<main>", "<form>", "<section>", "</h1>", "9" * 5000]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_malformed_html_yields_trimmed_blocks(page):
    text = extract(page)
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )
    assert text.count("word") <= page.count("word")


def test_with_main_text_preserves_edge_case_rows(table):
    nested_html = "<div>" * 20_000 + "Deep"
    long_html = "<p>Words and words.</p>" * 20_000
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (4, nested_html),
        (5, long_html),
        (None, "Plain"),
    ]
    df = table(
        "page_id INT, html STRING, text INT",
        [(*page, 0) for page in [*pages, pages[3]]],
    )
    long_text = "\n\n".join(["Words and words."] * 20_000)
    expected = [
        (None, "Plain"),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "Deep"),
        (4, "Deep"),
        (5, long_text),
    ]
    assert rows(with_main_text(df).drop("html")) == expected
    assert "Exchange" not in explain_plan(with_main_text(df))
    assert rows(with_main_text(df.limit(0))) == []


def test_page_texts_query_returns_article_text(spark, medium_folder):
    expected = []
    for page in read_rows(medium_folder, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(queries.page_texts(spark, medium_folder)) == sorted(expected)
