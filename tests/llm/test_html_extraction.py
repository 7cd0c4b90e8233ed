"""Tests for main-text extraction from HTML. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from musterkit.llm.html_extraction import extract_main_text, main_text
from tests.helpers import assert_rows, make_df

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday, after six weeks of repairs, and the ships came back. "
    * 3
)
LAST_PARAGRAPH = (
    "Officials said the old pier, built a century ago, will be next. Work starts in May. "
    * 2
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>What next</h2><ul><li>Piers<li>Cranes</ul><p>{LAST_PARAGRAPH}</p><p>End.</p>"
ARTICLE_TEXT = (
    f"Harbour opens {FIRST_PARAGRAPH}What next Piers Cranes {LAST_PARAGRAPH}End."
)
H1 = "<h1>Harbour opens</h1>"
MENU = "<ul>" + "<li><a href='/x'>World news</a></li>" * 8 + "</ul>"
COOKIE_NOTICE = "We use cookies, as everyone does. Please accept them."
USER_COMMENT = "<p>" + "I disagree with all of this, and strongly so. " * 30 + "</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav>{MENU}</nav></header><main><article><header>{H1}
        </header>{BODY}<footer>Share it</footer></article><section id=comments><article>{USER_COMMENT}
        </article></section></main><aside>{USER_COMMENT}</aside><form>{COOKIE_NOTICE}</form>
        <footer>{COOKIE_NOTICE}</footer>""",
    "named": f"""<div class=cookieBanner>{COOKIE_NOTICE}</div><div class="page has-sidebar"><div class=post>
        {H1}<div class=post-body>{BODY}<div class=ad-slot>{COOKIE_NOTICE}</div></div></div>
        <div class=sidebar>{USER_COMMENT}</div><div class=comment-list>{USER_COMMENT}</div></div>""",
    "meaningless names": f"""<div class=q>{MENU}</div><div class=r>{COOKIE_NOTICE}</div><div class=s>{H1}
        {BODY}</div><div class=t>{f"<div class=u><p>{COOKIE_NOTICE}</p></div>" * 5}</div>
        <div>{COOKIE_NOTICE}</div>""",
    "unmarked comments": f"""<div class=a>{H1}<div class=b>{BODY}</div></div>
        <div class=c>{f"<div class=d><div>Ann</div><div class=e>{FIRST_PARAGRAPH}</div></div>" * 30}</div>""",
    "named cells": f"<table><tr><td class=l><p>{COOKIE_NOTICE}{MENU}<td class=m>{H1}{BODY}</table>",
    "one long cell": f"<table><tr><td>{COOKIE_NOTICE}<td>{ARTICLE_TEXT.replace('. ', '.<br>')}</table>",
    "linked headline": f"<article><h1><a href=/>Harbour opens</a></h1>{BODY}{MENU}</article>",
    "no names": f"<div>{MENU}<p>{COOKIE_NOTICE}</div><div>{H1}{BODY}</div><div><p>{COOKIE_NOTICE}<p>{COOKIE_NOTICE}</div>",
    "table": f"<table><tr><td>{MENU}<p>{COOKIE_NOTICE}<td>{H1}{BODY}<tr><td>{COOKIE_NOTICE}</table>",
    "page in a form": f"<form><nav>{MENU}</nav><div id=x>{H1}{BODY}</div><div>{COOKIE_NOTICE}</div></form>",
    "bare": f"<head><title>Daily</title><body>{H1}{BODY}<div>{MENU}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "wanted"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&copy;\n\t x<b>y</b>z<br>w</p>",
            "a&b <i> é© xyz w",
        ),
        ('<script>var t="</p>x"</script><style>p{}</style><!-- no --><p>yes', "yes"),
        (
            "<p>a<span hidden>b</span><button>c</button></p><p style='display: none'>d<p>e",
            "a e",
        ),
        (
            f"<div class=ad>{COOKIE_NOTICE}</div><article><h1>A.</h1><p><b>A.<br><p>B</article>",
            "A. A. B",
        ),
        (
            "<p>one <a href=x>link<p>two, and the rest.</p></div></b>",
            "one link two, and the rest.",
        ),
        ("<div class=x>same</div><div class=y>size</div>", "same size"),
        (f"<nav>{MENU}</nav><footer>{COOKIE_NOTICE}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("plain text", "plain text"),
        ('<p>cut <![x]>off <a href="/pa', "cut off"),
        ("<p>cut off <!-- <p>in a comment", "cut off"),
        (f"<p>a&#{'1' * 5_000};b", "a\ufffdb"),
    ],
    ids=range(12),
)
def test_handles_markup_edge_cases(html, wanted):
    assert main_text(html) == wanted


def test_smoothing_keeps_short_block_between_long_blocks():
    blocks = [
        ("x", FIRST_PARAGRAPH),
        ("quote", "Well."),
        ("y", FIRST_PARAGRAPH),
        ("z", "Other."),
    ]
    html = "".join(f"<div class={css_class}>{text}</div>" for css_class, text in blocks)
    assert main_text(html) == f"{FIRST_PARAGRAPH}Well. {FIRST_PARAGRAPH}".strip()


TAGS = [
    f"<{slash}{tag}>"
    for tag in "p div li td tr h1 h2 svg b nav".split()
    for slash in ("", "/")
]
HTML_FRAGMENTS = ["<a href=x>", "</a>", "<p hidden>", "<![", "&#", "<", "x "]


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from(TAGS + HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalised_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_duplicate_and_long_pages(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "<p>Some words.</p>" * 50_000)]
    pages_df = make_df(spark, "page_id long, html string", rows).withColumn(
        "text", lit(1)
    )
    expected = [(None, ""), (1, ""), (1, ""), (2, " ".join(["Some words."] * 50_000))]
    assert_rows(extract_main_text(pages_df).drop("html"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []
