"""Test main text extraction on synthetic HTML pages with known content and varied layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import make_df, prose, with_conflicting_columns
from tillsight.llm import jobs
from tillsight.llm.html_extraction import extract_main_text, extract_page_text

BODY = [prose(1, 60), "Short.", prose(2, 40), prose(3, 80)]
PARAGRAPHS = [f"<p>{text}</p>" for text in BODY]
ARTICLE_HTML = "".join(PARAGRAPHS)
LINKS_HTML = "".join(f'<li><a href="/{n}">{prose(n, 10)}</a>' for n in range(20, 30))
COMMENTS_HTML = "".join(
    f"<div><p>Well, {prose(n, 90)}, yes, indeed</p></div>" for n in range(40, 60)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav><main><article>{ARTICLE_HTML}
        <footer>Filed under news</footer></article><section id="comments">{COMMENTS_HTML}</section></main>
        <aside>{COMMENTS_HTML}</aside><footer>{prose(9)}</footer>""",
    "named_divs": f"""<div class="cookieNotice">{prose(9)}</div><div class="page has-sidebar">
        <div class="post">{PARAGRAPHS[0]}<div class="ad-slot">{prose(8)}</div>{PARAGRAPHS[1]}{PARAGRAPHS[2]}{PARAGRAPHS[3]}
        <form><label>Your address, please</label><input></form></div>
        <div id="sidebar">{COMMENTS_HTML}</div></div>""",
    "nameless_divs": f"""<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul></div>
        <div>Imprint</div>""",
    "siblings": f"<div><div>{PARAGRAPHS[0]}{PARAGRAPHS[1]}</div><div>{LINKS_HTML}</div>{PARAGRAPHS[2]}<div>{PARAGRAPHS[3]}</div></div>",
    "wrapped_siblings": f"<div><div>{PARAGRAPHS[0]}{PARAGRAPHS[1]}{PARAGRAPHS[2]}</div></div><div><div>{PARAGRAPHS[3]}</div></div>",
    "sections": f"""<article><section>{PARAGRAPHS[0]}</section><section>{PARAGRAPHS[1]}</section>
        <div>{PARAGRAPHS[2]}{PARAGRAPHS[3]}</div>""",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{'<br><br>'.join(BODY)}<tr><td>Imprint</table>",
    "unclosed": f"<DIV><P><b>{BODY[0]}<P>{BODY[1]}</i><p>{BODY[2]}<p>{BODY[3]}</div><footer>Bye",
    "hidden": f"""<script>x = "</p>"</script><style>p {{}}</style><!-- {ARTICLE_HTML} -->
        <div title="a>b">{ARTICLE_HTML}<p hidden>No</p><p style="display: none">No</p>
        <noscript>No</noscript><svg/></div>""",
    "divs_for_paragraphs": f"<div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>{prose(9, 10)}</div>",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(layout):
    page = (
        f"<!doctype html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
    )
    assert extract_page_text(page).split("\n") == BODY


def test_preserves_text_in_headings_lists_and_inline_markup():
    page = f"""<form id="page"><article><header><h1>Fish &amp; chips</h1></header>{PARAGRAPHS[0]}
        <p>A <a href="/x">li</a>nk,\n <em>5 &lt; 6</em> &#x1F41F; &amp;amp; 1 < 2</p>
        <ul><li>one<li>two</ul><pre>a\n  b</pre></article></form>"""
    expected = [
        "Fish & chips",
        BODY[0],
        "A link, 5 < 6 🐟 &amp; 1 < 2",
        "one",
        "two",
        "a b",
    ]
    assert extract_page_text(page).split("\n") == expected


def test_preserves_headings_with_boilerplate_keywords_in_anchor_ids():
    page = f"""<article>{PARAGRAPHS[0]}<h2 id="side-effects">Side effects</h2>{PARAGRAPHS[2]}
        <h2><span id="Social_life">Social life</span><span class="share">Share</span></h2>{PARAGRAPHS[3]}
        <h3 id="reply-title">Leave a reply</h3></article>"""
    assert extract_page_text(page).split("\n") == [
        BODY[0],
        "Side effects",
        BODY[2],
        "Social life",
        BODY[3],
    ]


def test_preserves_code_comments_and_removes_reader_comments():
    page = f"""<article>{PARAGRAPHS[0]}<pre><code>x = 1 <span class="token comment"># one</span></code></pre>
        <p class="comment">Nice post</p></article>"""
    assert extract_page_text(page).split("\n") == [BODY[0], "x = 1 # one"]


def test_invalid_character_references_become_replacement_characters():
    assert extract_page_text(f"<p>&#55296; &#{'9' * 5000};") == "\ufffd \ufffd"


def test_prefers_short_article_over_surrounding_boilerplate():
    page = f"<div>{prose(1, 10)}</div><article><h1>Hi</h1><p>Yes.</article><footer>{prose(2)}"
    assert extract_page_text(page) == "Hi\nYes."


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</p>", "<a href='", "<!--", "<li><ul>", "<&"]
)
def test_pathological_markup_takes_linear_time(unit):
    assert extract_page_text(f"{PARAGRAPHS[0]}<p><button>{unit * 50_000}").startswith(
        BODY[0]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &;x", "<p>", "<li>", "<td>", "</div>", "<main>", "<!"]
        )
    )
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<nav>Menu</nav>"),
        (3, ARTICLE_HTML * 2000),
        (4, PARAGRAPHS[0]),
        (4, PARAGRAPHS[0]),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id long, html string")
    )
    actual = extract_main_text(pages_df.withColumn("text", F.lit(1)))[
        "page_id", "text"
    ].collect()
    expected = [
        (1, ""),
        (2, ""),
        (None, ""),
        (3, "\n".join(BODY * 2000)),
        (4, BODY[0]),
        (4, BODY[0]),
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    rows_by_page_id = {
        row.page_id: row for row in jobs.page_texts(spark, medium_dir).collect()
    }
    for page in jobs.read(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert rows_by_page_id[page.page_id] == (
            page.page_id,
            page.url,
            text,
            len(text),
        )
