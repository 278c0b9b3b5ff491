import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_clashing_columns_kept,
    random_words,
    table,
    with_clashing_columns,
)
from tests.support import physical_plan, read_rows, sorted_rows
from tidemill.llm.main_text import ExtractionSettings, extract_main_text
from tidemill.llm.queries import page_texts

# All pages are synthetic test data.
ONE, TWO, THREE = (" ".join(random_words(seed, 40)) for seed in range(3))
LONG_COMMENT = " ".join(random_words(9, 300))
MENU = "<ul>" + '<li><a href="/x">Section</a>' * 8 + "</ul>"
ARTICLE = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
EXPECTED_TEXT = f"Title\n{ONE}\nShort.\n{TWO}"
MALFORMED_FRAGMENTS = [
    "<div>",
    "<a b='",
    "<!--",
    "<b><div></b>",
    "<i>x</u>",
    "<form><main>",
    "<script ",
]
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f"<aside><p>{THREE}</aside></main><footer>{THREE}</footer>",
    "named divisions": f'<div id="topBar">{MENU}</div><div class="cookie-notice">{THREE}</div><div>{ARTICLE}</div>'
    f'<div class="comments"><p>{LONG_COMMENT}</p></div><div id=footer>Legal</div>',
    "nameless divisions": f"<div><div>{MENU}</div><div><p>Sign in</p></div></div><div><div>{ARTICLE}</div></div>"
    f"<div><div><p>{THREE[:150]}</p></div></div><div><div><p>Imprint</p></div></div>",
    "meaningless names": f'<div class="k1">{THREE}</div><div class="k2">{ARTICLE}</div><div class="k3"><p>{THREE}</div>'
    + f'<div class="k4"><b>Reader</b><p>{LONG_COMMENT}</p></div>' * 3,
    "wrapped paragraphs": f"<div><h1>Title</h1><div><p>{ONE}</div><div><p>Short.</div><div><p>{TWO}</div></div>"
    f"<div><p>{THREE}</div>",
    "bare divisions": f"<div><div>Title</div><div>{ONE}</div><div>Short.</div>{TWO}</div><div><p>Imprint</div>",
    "interrupted": f"<div><h1>Title</h1><p>{ONE}<div><div><p>Photo</div></div><p>Short.<p>{TWO}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td><p>{THREE}<tr><td>Imprint</table>",
    "furniture within": f'<article><header><h1>Title</h1>By a writer</header><p>{ONE}<div class="ad">{THREE}</div>'
    f"<p>Short.<form><p>Join us<button>Go</button></form><p>{TWO}<p hidden>Unseen<article>{LONG_COMMENT}</article></article>",
    "misleading wrappers": f'<body class="sidebar"><form><div class="with-sidebar nav-open"><main>{ARTICLE}</main>',
    "code and comments": f'<title>Tab</title><script>a = "</p><p>{LONG_COMMENT}"</script><!-- <p>{LONG_COMMENT} -->'
    f'<STYLE>p {{}}</STYLE><div title="a > b">{ARTICLE}</div>',
    "teasers": f'<div>{ARTICLE}</div><article><h3><a href="/n">Next</a></h3><p>Read on.</p></article>',
    "title in a named header": '<div class="header"><h1>Site</h1></div><div class="post"><div class="post-header">'
    f'<h1>Title</h1>By a writer</div><div class="post-body"><p>{ONE}<p>Short.<p>{TWO}</div></div>',
    "wrapper named as furniture": f'<div class="layout-sidebar"><div>{ARTICLE}</div><div class="sidebar">{THREE}</div>',
    "linked paragraph": f'<article><h1>Title</h1><p>{ONE}<p><a href="/x">Short.</a><p>{TWO}{MENU}</article>',
    "unlike sections": f'<main><h1>Title</h1><section id="a"><p>{ONE}</section><section id="b"><p>Short.</section>'
    f'<section id="c"><p>{TWO}</section></main>',
    "comments under a heading": f"<article>{ARTICLE}<section><h2>2 Comments</h2><div><p>{LONG_COMMENT}</div></section>",
    "comments as articles": f"<div>{ARTICLE}</div><div>"
    + f"<article><p>{LONG_COMMENT}</article>" * 2,
    "main by role": f'<div><p>{LONG_COMMENT}</div><div role="main"><h2>Title</h2><p>{ONE}<p>Short.<p>{TWO}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert ExtractionSettings().main_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_extracts_short_article_between_long_notice_and_comments():
    comments = f'<div class="k4"><p>{LONG_COMMENT}</div>' * 2
    page = f'<div class="k1"><p>{LONG_COMMENT}</div><div class="k2"><h1>Title</h1><p>{ONE}</div><div>{comments}</div>'
    assert ExtractionSettings().main_text(page) == f"Title\n{ONE}"


@pytest.mark.parametrize(
    "part", ["<p>{}", "<section><p>{}</section>", '<div class="story-text"><p>{}</div>']
)
def test_keeps_introduction_when_body_is_in_separate_container(part):
    page = f'<div class="k1"><h1>Title</h1><p>{ONE}</div><div>{part.format(LONG_COMMENT) * 2}</div><div><p>{TWO}</div>'
    assert (
        ExtractionSettings().main_text(page)
        == f"Title\n{ONE}\n{LONG_COMMENT}\n{LONG_COMMENT}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;amp;\n\t&lt;b&gt;&#233;&#x1F600;&nbsp;z </p>", "a &amp; <b>é😀 z"),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a> text<br>next",
            "unbroken link text\nnext",
        ),
        (
            "<p>Data<table><tr><th>a<td><b>1</b><td><i>2</i></table><ul><li>end</ul>",
            "Data\na\n1\n2\nend",
        ),
        ("1 < 2 and no markup", "1 < 2 and no markup"),
        (f"<nav>{MENU}</nav><article></article><footer>{ONE}</footer>", ""),
        ("<p>kept<script>never closed", "kept"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
    ],
    ids=range(8),
)
def test_handles_entities_whitespace_and_malformed_markup(page, text):
    assert ExtractionSettings().main_text(page) == text


def test_text_segments_are_filtered_by_density_and_min_share():
    def build_page(*segments):
        return "".join(f"<div><div><p>{text}</p></div></div>" for text in segments)

    short_labels = "</p><p>".join(["A label"] * 60)
    assert (
        ExtractionSettings().main_text(build_page(short_labels, ONE, "Caption", TWO))
        == f"{ONE}\n{TWO}"
    )
    assert ExtractionSettings().main_text(build_page(LONG_COMMENT, ONE)) == LONG_COMMENT
    assert (
        ExtractionSettings(min_share=0).main_text(
            build_page(LONG_COMMENT, "Caption", ONE)
        )
        == f"{LONG_COMMENT}\n{ONE}"
    )
    assert (
        ExtractionSettings(window=5).main_text(build_page(LONG_COMMENT, "Caption"))
        == f"{LONG_COMMENT}\nCaption"
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- ' = & x <p> </p> <a> </b> <div> </div> <article> <h1> <header>".split()
        )
    )
)
def test_output_lines_are_always_trimmed_and_non_empty(tokens):
    assert all(
        line == line.strip() != ""
        for line in ExtractionSettings().main_text(" ".join(tokens)).splitlines()
    )


@pytest.mark.parametrize("repeated", MALFORMED_FRAGMENTS)
def test_pathological_pages_parse_in_linear_time(repeated):
    assert (
        ExtractionSettings().main_text(
            f"<article>{ARTICLE}</article>" + repeated * 100_000
        )
        == EXPECTED_TEXT
    )


def test_extraction_handles_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{ONE}</p>" * 10_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", long_page),
        (None, "u", ARTICLE),
        (None, "u", ARTICLE),
    ]
    pages = with_clashing_columns(table(spark, "pages", rows)).selectExpr(
        "*", "7 AS text"
    )
    extracted_df = extract_main_text(pages)
    texts = [row[1] for row in sorted_rows(extracted_df.select("page_id", "text"))]
    assert texts == [EXPECTED_TEXT, EXPECTED_TEXT, "", "", "\n".join([ONE] * 10_000)]
    assert_clashing_columns_kept(extracted_df)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_article_from_every_sample_page(spark, small):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = sorted(
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read_rows(small, "pages")
    )
    assert sorted_rows(page_texts(spark, small)) == [
        (*page, len(page[2])) for page in pages
    ]
    assert "Exchange" not in physical_plan(page_texts(spark, small))
