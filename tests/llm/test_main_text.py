"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

import html
import re

import pytest
from pyspark.sql import functions as F

from quakelight.llm.main_text import extract_main_text
from quakelight.llm.queries import page_texts
from quakelight.llm.tables import read_corpus_table
from tests.llm.corpus import make_random_text

FIRST = make_random_text(1, 70)
SECOND = make_random_text(2, 50)
NOISE = make_random_text(3, 12)
MENU_HTML = "".join(f'<li><a href="/{word}">{word}</a>' for word in NOISE.split())
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Yes.<p>No.<p>So.<p>Ah.<p>{SECOND}<p>End."
ARTICLE_TEXT = "\n\n".join(
    ["Title", FIRST, "Yes.", "No.", "So.", "Ah.", SECOND, "End."]
)

CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only_furniture": (
        f"<nav>{NOISE}</nav><ul>{MENU_HTML}</ul><footer>{FIRST}</footer>",
        "",
    ),
    "bare_text": ("\ufeffone < two", "one < two"),
    "marked_article": (
        f"<header><h1>Site</h1></header><div>{NOISE}</div><main><article>{ARTICLE_HTML}</article>"
        f"<section id='comments'><article><p>{FIRST * 9}</article></section></main><aside>{SECOND}</aside>",
        ARTICLE_TEXT,
    ),
    "density_alone": (
        f"<div><ul>{MENU_HTML}</ul></div><div>{NOISE}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3><p>{NOISE}</div>"
        f"<div><p><a href=/a>About</a> | <a href=/b>Terms</a></p></div>",
        ARTICLE_TEXT,
    ),
    "named_boxes": (
        f"<form><div class='page with-sidebar'><div class='cookieNotice'>{FIRST}</div><div>{ARTICLE_HTML}</div>"
        f"<div class='comment-list'><p>{SECOND}</div></div></form>",
        ARTICLE_TEXT,
    ),
    "comments_under_a_heading": (
        f"<div><div><h1>Title</h1></div><div><p>{FIRST}</div></div><div><h3>2 Comments</h3><p>{SECOND * 5}</div>",
        f"Title\n\n{FIRST}",
    ),
    "sections": (
        f"<section><p>{FIRST}</section><section><h2>Last</h2><p>End.</section>",
        f"{FIRST}\n\nLast\n\nEnd.",
    ),
    "table_layout": (
        f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<td><p>{NOISE}</table>",
        ARTICLE_TEXT,
    ),
    "interruptions": (
        f"<div><p>{FIRST}</p><div class=ad><p>{NOISE}</div><form><label>Mail</label><input></form><p>End.</div>",
        f"{FIRST}\n\nEnd.",
    ),
    "tied_stretches": (
        f"<div><p>{FIRST}</div><div><p>{FIRST}</div>",
        f"{FIRST}\n\n{FIRST}",
    ),
    "short_article": (
        f"<div>{FIRST}</div><article><header><h1>Hi</h1></header><p>Ok.</article>",
        "Hi\n\nOk.",
    ),
    "inline_markup": (
        "<P title='a > b'>\n caf&eacute;&nbsp; &#x1F600; &amp;lt; <b>bo</b>ld<br>next <a href=x>link</a>"
        "<span hidden>no</span><br> <br>apart<ul><li>one<li>two</ul>",
        "café 😀 &lt; bold next link\n\napart\n\none\n\ntwo",
    ),
    "code_and_comments": (
        '<title>No</title><style>p{}</style><SCRIPT>var t="</p><p>no";</SCRIPT ><!-- <p>no --><p>yes<script>no',
        "yes",
    ),
    "highlighted_code": (
        "<pre><code>x = 1 <span class=hljs-comment># why</span></code></pre>",
        "x = 1 # why",
    ),
    "heads_of_content": (
        "<article><h1><a class=header href=#t>Title</a></h1><h2 class=section-header><span id=Social_life>Life</h2>"
        "<table><tr class=header><th>Name<tr><td>Ann</table><h3 class=share-title>Share</h3>"
        "<section><header><h2>Last</h2></header><p>End.</section>"
        f"<section><header><h2>Comments</h2></header><p>{NOISE}</section></article>",
        "Title\n\nLife\n\nName\n\nAnn\n\nLast\n\nEnd.",
    ),
    "endless_references": (
        f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};",
        "\ufffd A \ufffd",
    ),
    "very_long": (
        "<div>" * 5000 + f"<p>{NOISE}" * 20_000,
        "\n\n".join([NOISE] * 20_000),
    ),
    "never_closed": ("<p>text" + "<a b='" * 50_001, "text"),
}


@pytest.fixture(scope="module")
def extracted(table):
    pages = table(
        [(name, page, 7) for name, (page, _) in CASES.items()] * 2,
        "name string, html string, text int",
    )
    return extract_main_text(pages).drop("html").collect()


@pytest.mark.parametrize("name", CASES)
def test_extracts_only_article_text(extracted, name):
    expected = CASES[name][1]
    assert [tuple(row) for row in extracted if row.name == name] == [
        (name, expected, len(expected))
    ] * 2


def test_extracts_article_blocks_from_sample_pages(spark, sample_corpus):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_corpus_table(spark, sample_corpus, "pages").collect()
    result = page_texts(spark, sample_corpus).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (page_id, url, extract_article_text(page)) for page_id, url, page in pages
    )


def test_density_heuristic_extracts_same_text_without_semantic_tags(
    spark, sample_corpus
):
    pages = read_corpus_table(spark, sample_corpus, "pages")
    untagged_pages = pages.withColumn(
        "html", F.regexp_replace("html", r"<(/?)(article|main)\b", "<$1div")
    )
    with_tags, without_tags = (
        extract_main_text(df).select("page_id", "text").collect()
        for df in (pages, untagged_pages)
    )
    assert sorted(without_tags) == sorted(with_tags)
