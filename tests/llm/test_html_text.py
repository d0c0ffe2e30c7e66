"""Test main-text extraction on synthetic pages with and without semantic markup, and on the sample pages."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sheetmill.llm import html_text, queries
from sheetmill.llm.html_blocks import split_blocks
from sheetmill.llm.html_text import (
    BAD,
    GOOD,
    LIKELY,
    SHORT,
    BlockRules,
    extract_main_text,
    first_pass,
    extract_main_blocks,
)
from tests.support.compare import assert_rows_equal

SENTENCE = (
    "The river rose in the night and the people of the town had to leave for the hills."
)
PARAGRAPH = " ".join([SENTENCE] * 3)
OTHER_PARAGRAPH = PARAGRAPH.replace("river", "tide")
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"

BOILERPLATE_HTML = [
    f"<header><p>{OTHER_PARAGRAPH}</p></header>",
    f"<aside>{OTHER_PARAGRAPH}</aside>",
    f"<footer>{OTHER_PARAGRAPH}</footer>",
    f"<form><label>{OTHER_PARAGRAPH}</label><input name=q><button>Go</button></form>",
    f"<div class='cookieNotice'>{OTHER_PARAGRAPH}</div>",
    f"<div id='ad-slot_2'>{OTHER_PARAGRAPH}</div>",
    f"<div role=complementary>{OTHER_PARAGRAPH}</div>",
    f"<section id=comments><article><p>{OTHER_PARAGRAPH}</article></section>",
    f"<div hidden><p>{OTHER_PARAGRAPH}</p></div>",
    f"<script>document.write('</p>{OTHER_PARAGRAPH}')</script><style>p {{}}</style><!-- {OTHER_PARAGRAPH} -->",
    MENU,
]


@pytest.mark.parametrize(
    ("markup", "label"),
    [
        (PARAGRAPH, GOOD),
        (SENTENCE, LIKELY),
        ("A caption", SHORT),
        ("price size colour weight " * 4, BAD),
        (f"<a href=x>{SENTENCE}</a> {SENTENCE}", BAD),
        (f"&copy; {PARAGRAPH}", BAD),
    ],
)
def test_first_pass_classifies_blocks(markup, label):
    assert [
        first_pass(block, BlockRules())
        for block in split_blocks(f"<div>{markup}</div>")
    ] == [label]


def test_short_blocks_are_classified_by_neighbouring_labels():
    blocks = [
        MENU,
        "Sign in",
        MENU,
        "<h2>Floods</h2>",
        PARAGRAPH,
        "Later.",
        SENTENCE,
        OTHER_PARAGRAPH,
        "Print",
        MENU,
        SENTENCE,
        MENU,
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_main_blocks(page) == [
        "Floods",
        PARAGRAPH,
        "Later.",
        SENTENCE,
        OTHER_PARAGRAPH,
    ]


def test_keeps_short_leading_and_trailing_paragraphs_in_container():
    page = f"{MENU}<div><p>First.<p>{PARAGRAPH}<p>Last.</div><p>Imprint</p>"
    assert extract_main_blocks(page) == ["First.", PARAGRAPH, "Last."]


@pytest.mark.parametrize("furniture", BOILERPLATE_HTML)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate(furniture, container):
    page = f"<body>{furniture}<{container}><h1>Title</h1><p>{PARAGRAPH}</p><p>End.</p></{container}>{furniture}"
    assert extract_main_blocks(page) == ["Title", PARAGRAPH, "End."]


def test_keeps_non_prose_article_blocks_and_removes_embedded_boilerplate():
    page = (
        f"<p>{OTHER_PARAGRAPH}</p><article><header><h1><a href=x>Title</a></h1></header><div class=ad>Buy</div><p>Yes."
        f"<div class=ad>Buy</div><p>{'x1 | ' * 30}x<p>{PARAGRAPH}<h3>See also</h3>{MENU}<h2>3 Comments</h2><div><p>{OTHER_PARAGRAPH}"
    )
    assert extract_main_blocks(page) == ["Title", "Yes.", "x1 | " * 30 + "x", PARAGRAPH]


@pytest.mark.parametrize(("outer", "inner"), [("div", "div"), ("main", "article")])
def test_removes_unmarked_prose_outside_title_container(outer, inner):
    article = f"<{inner}><div><h1>Title</h1><p>{SENTENCE}</div><div><p>{PARAGRAPH}<p>{PARAGRAPH}<p>End.</div></{inner}>"
    page = f"<{outer}><div>{OTHER_PARAGRAPH}</div>{article}<div><b>Kim</b> wrote:<p>{OTHER_PARAGRAPH}</div></{outer}>"
    assert extract_main_blocks(page) == [
        "Title",
        SENTENCE,
        PARAGRAPH,
        PARAGRAPH,
        "End.",
    ]


def test_teasers_and_comments_do_not_replace_unmarked_main_text():
    page = f"<div><p>{PARAGRAPH}</div><div><h3>Comments</h3><p>{SENTENCE}</div><div><p>{OTHER_PARAGRAPH}</div>{MENU}<article>Next up"
    assert extract_main_blocks(page) == [PARAGRAPH, OTHER_PARAGRAPH]


def test_keeps_main_content_nested_in_form():
    assert extract_main_blocks(
        f"<form>{OTHER_PARAGRAPH}<main class='has-sidebar'><p>{PARAGRAPH}</main></form>"
    ) == [PARAGRAPH]
    assert extract_main_blocks(
        f"<form>{OTHER_PARAGRAPH}<article><h1>Title</h1><p>{PARAGRAPH}<aside>{OTHER_PARAGRAPH}"
    ) == ["Title", PARAGRAPH]


ARTICLE_HTML = f"<h1>Title</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>"
RUSSIAN = "Ночью река вышла из берегов, и жителям города пришлось уйти на холмы, где они оставались до самого утра."
CHINESE = (
    "夜里河水上涨，镇上的居民不得不离开家园前往山上，" * 4 + "直到第二天早晨才回来。"
)
BOILERPLATE_TEXTS = [
    "Advertisement",
    "© 2024 The Paper. All rights reserved.",
    "Share Tweet Email Print",
]


@pytest.mark.parametrize("title", [True, False])
@pytest.mark.parametrize(
    "page",
    [
        "<article class='post comments-open'>{}</article><p>Imprint</p>",
        "<div class='content-sidebar-wrap'><article>{}</article></div><p>Powered by X</p>",
        f"<div class='layout sidebar-right'>{{}}<div class=sidebar>{OTHER_PARAGRAPH * 5}</div></div>",
        f"<form>{MENU}<div>{{}}</div><footer>{OTHER_PARAGRAPH}</footer></form>",
    ],
)
def test_keeps_article_in_wrapper_named_like_boilerplate(page, title):
    article = ARTICLE_HTML if title else ARTICLE_HTML.removeprefix("<h1>Title</h1>")
    assert (
        extract_main_blocks(page.format(article))
        == ["Title", PARAGRAPH, PARAGRAPH][not title :]
    )


@pytest.mark.parametrize("name", ["comments", "comments-wrapper"])
def test_comments_do_not_replace_shorter_article(name):
    page = f"<div><h1>Title</h1><p>{SENTENCE}</div><div class={name}>{f'<p>{OTHER_PARAGRAPH}' * 50}</div>"
    assert extract_main_blocks(page) == ["Title", SENTENCE]
    assert (
        extract_main_blocks(
            f"{MENU}<footer>{PARAGRAPH}</footer><div class=cookie-notice>{PARAGRAPH}</div>"
        )
        == []
    )


@pytest.mark.parametrize("paragraph", [RUSSIAN, CHINESE])
def test_keeps_prose_in_languages_without_stop_word_list(paragraph):
    page = f"{MENU}<p>{paragraph}</p><p>{paragraph}</p>{MENU}<div>{'цена размер цвет вес ' * 4}</div>"
    assert extract_main_blocks(page) == [paragraph, paragraph]


def test_removes_unmarked_boilerplate_inside_article():
    boilerplate = "".join(f"<div>{text}</div>" for text in BOILERPLATE_TEXTS)
    page = f"<article>{ARTICLE_HTML}<div>Advertisement</div><p>{OTHER_PARAGRAPH}<div>A pull quote</div><p>{PARAGRAPH}<p>End{boilerplate}"
    assert extract_main_blocks(page) == [
        "Title",
        PARAGRAPH,
        PARAGRAPH,
        OTHER_PARAGRAPH,
        "A pull quote",
        PARAGRAPH,
        "End",
    ]


def test_keeps_trailing_article_blocks_after_link_list():
    page = f"<article>{ARTICLE_HTML}{MENU}<p>{SENTENCE}<p>Last.<h2>The end</h2></article><footer>Imprint</footer>"
    assert extract_main_blocks(page) == [
        "Title",
        PARAGRAPH,
        PARAGRAPH,
        SENTENCE,
        "Last.",
        "The end",
    ]


@pytest.mark.parametrize(
    ("name", "without"),
    [
        ("first_pass", lambda *_: GOOD),
        ("second_pass", lambda blocks, labels, *_: labels),
    ],
)
def test_each_pass_affects_output_inside_article_element(monkeypatch, name, without):
    page = f"<article>{ARTICLE_HTML}<p>End.</p>{MENU}</article>"
    assert extract_main_blocks(page) == ["Title", PARAGRAPH, PARAGRAPH, "End."]
    monkeypatch.setattr(html_text, name, without)
    assert extract_main_blocks(page) != ["Title", PARAGRAPH, PARAGRAPH, "End."]


def test_decodes_entities_and_normalises_whitespace():
    page = "<article><p> caf&eacute;&#32;&amp;amp;\n\t<b>bo</b>ld<br>next&nbsp; &lt;p&gt; &#x1F600;</article>"
    assert extract_main_blocks(page) == ["café &amp; bold next <p> 😀"]


@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <!-- <? &# &#x110000; &#xD800; <p> </p> <a <article> </div> x '".split()
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    assert all(block.encode() for block in extract_main_blocks("".join(fragments)))


@pytest.mark.parametrize(
    "damage", ["<a ", "<!--", "<a x='", "<script>", "</b>", "<", "<p class=" + "a" * 50]
)
def test_parses_long_malformed_markup_in_one_pass(damage):
    assert extract_main_blocks(
        f"<article><p>{PARAGRAPH}</p></article>" + damage * 100_000
    ) == [PARAGRAPH]


def test_handles_edge_case_rows(spark):
    nested_html = "<article>" + f"<div>{SENTENCE}" * 20_000
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, MENU, "x"),
        (3, "plain", ""),
        (3, "plain", ""),
        (4, nested_html, ""),
    ]
    rows.append((5, f"<article>a &#{'9' * 5000}; b", ""))
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    expected = [
        (1, ""),
        (2, ""),
        (None, ""),
        (3, "plain"),
        (3, "plain"),
        (4, " ".join([SENTENCE] * 20_000)),
    ]
    assert_rows_equal(
        extract_main_text(pages).drop("html"),
        [*expected, (5, "a \N{REPLACEMENT CHARACTER} b")],
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, medium_folder):
    expected = []
    for page in pq.read_table(f"{medium_folder}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.main_text(spark, medium_folder), expected)
