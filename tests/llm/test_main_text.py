"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_row_counts,
    generate_text,
    with_conflicting_columns,
)
from troygram.llm.main_text import extract_main_text, main_text
from troygram.llm.queries import page_texts

PAGE_SCHEMA = "page_id long, url string, html string, text int"
BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 40),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
FIRST, SECOND = (
    "".join(f"<p>{block}</p>" for block in part) for part in (BLOCKS[1:3], BLOCKS[3:])
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(9))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">user</a><p>{generate_text(n, 70)}</p></div>'
    for n in range(10, 16)
)

LAYOUTS = {
    "labelled": f"""<header><h1>Site</h1>{LINKS}</header><div id="cookieNotice">{generate_text(4, 40)}</div>
        <main><article><header>{TITLE}</header>{FIRST}<div class="ad-slot">{generate_text(5, 30)}</div>
        {SECOND}<footer>Share</footer></article><section id="comments">{COMMENTS_HTML}</section></main>
        <aside>{generate_text(6, 80)}</aside><form><label>Mail</label>Sign up now</form>""",
    "unlabelled": f"""<div class="a">{LINKS}</div><div class="b">{generate_text(4, 12)}</div>
        <div class="c"><div class="d">{TITLE}{FIRST}{LINKS}{SECOND}</div>
        <div class="e"><h3>More</h3>{LINKS}</div></div><div class="f">{generate_text(5, 9)}</div>""",
    "no attributes": f"""<div>{LINKS}</div><div>{TITLE}<div>{FIRST}{SECOND}</div></div>
        <div>{generate_text(5, 6)} <a href="/t">Terms</a></div>""",
    "unlabelled comments": f"""{LINKS}<div class="w"><div class="x">{TITLE}{FIRST}{SECOND}</div>
        <div class="y"><h3>Replies</h3>{COMMENTS_HTML}</div></div>""",
    "split article": f"""{LINKS}<div>{TITLE}<div class="part">{FIRST}</div>
        <div class="z"><a href="/buy">{generate_text(7, 8)}</a></div>
        <div class="part">{SECOND}</div></div>""",
    "sections": f"<article>{TITLE}<section>{FIRST}</section><section>{SECOND}</section></article>",
    "table": f"""<table><tr><td>{LINKS}<td>{TITLE}{"<br><br>".join(BLOCKS[1:])}
        <tr><td><a href="/">Home</a> 2026</table>""",
    "wrappers": f"""<form><div class="layout sidebar-left"><nav>{LINKS}</nav>
        <div class="post tag-cookies">{TITLE}{FIRST}<p hidden>No</p>{SECOND}</div></div></form>""",
    "title in the first part": f"""{LINKS}<div class="part">{TITLE}{FIRST}<p>{BLOCKS[3]}</div>
        <div class="part"><p>{BLOCKS[4]}</div><div>{generate_text(5, 14)}</div>""",
    "lead": f"""{LINKS}<div id="c3ad1">{TITLE}<div class="lead">{BLOCKS[1]}</div>
        <div class="text"><h2 id="cookies">{BLOCKS[2]}</h2>{SECOND}</div></div>""",
    "blocks in divs": f"""{LINKS}<div>{generate_text(4, 20)}</div><div>{TITLE}
        {"".join(f"<div><span>{block}</span></div>" for block in BLOCKS[1:])}</div>""",
    "line breaks": f"""{LINKS}<div>{generate_text(4, 20)}</div>
        <div>{TITLE}{"<br>".join(BLOCKS[1:])}</div><div>{generate_text(5, 12)}</div>""",
    "longer comments": f"{LINKS}<div>{TITLE}{FIRST}{SECOND}<div>{COMMENTS_HTML * 4}</div></div>",
    "wrapper without a title": f"""<div class="page sidebar-right"><script src=/js/>no</script>
        <article><h3>{BLOCKS[0]}</h3>{FIRST}{SECOND}</article><aside>{LINKS}</aside></div>""",
    "short sections": f"""{LINKS}<main>{TITLE}
        {"".join(f"<section><p>{block}</p></section>" for block in BLOCKS[1:3])}
        <section>{SECOND}</section></main><p>{generate_text(5, 14)}""",
    "headed comments": f"""{LINKS}<div>{TITLE}{FIRST}{SECOND}</div>
        <div><h3>Comments (1)</h3><p>{generate_text(6, 400)}</div>""",
    "wrapper named for its sidebar": f"""<div class="content-sidebar-wrap"><div class="content">
        <h2>{BLOCKS[0]}</h2>{FIRST}{SECOND}</div><div class="sidebar">{LINKS}</div></div>""",
    "post open for comments": f"""<article class="post comments-open">{TITLE}{FIRST}{SECOND}
        </article><div class="post-comments">{COMMENTS_HTML * 4}</div><div>{generate_text(5, 14)}</div>""",
    "form around the page": f"""<form>{LINKS}<div><h2>{BLOCKS[0]}</h2>{FIRST}{SECOND}</div></form>
        <footer>{generate_text(5, 60)}</footer>""",
    "logo and search box": f"""<div><h1><a href="/">Site</a></h1>{LINKS}</div>
        <div><div role="search">Search this site</div><h2>{BLOCKS[0]}</h2>{FIRST}{SECOND}</div>""",
    "bare": f"{LINKS}{TITLE}{FIRST}{SECOND}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<head><title>Site</title><style>p{}</style><script>x = "</p><p>no"</script></head>'
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}<!-- <p>no</p> --></body></html>"
    assert main_text(page).split("\n") == BLOCKS


def test_extracts_short_article_among_unlabelled_notices():
    notice = f"<div>{generate_text(4, 14)}</div>"
    page = f"{LINKS}{notice}<div>{TITLE}<p>{generate_text(5, 20)}</div>{notice}{notice}"
    assert main_text(page).split("\n") == [BLOCKS[0], generate_text(5, 20)]


@pytest.mark.parametrize(
    "name", ["sidebar", "page-footer", "post-comments-list", "cookie-content"]
)
def test_boilerplate_only_page_returns_empty_text(name):
    assert (
        main_text(f'<nav>{LINKS}</nav><div class="{name}">{FIRST}{SECOND}</div>') == ""
    )


def test_keeps_inline_text_unless_class_is_purely_boilerplate():
    page = '<p>It closed at <span class="share-price">12.40</span>.<span class="ad">Buy</span></p>'
    assert main_text(page) == "It closed at 12.40."


def test_handles_entities_whitespace_inline_markup_and_unclosed_tags():
    page = """<ARTICLE><p title="a > b"> Fish\n&amp;&nbsp; <b>chi</b>ps &#x20AC;5 &lt;p&gt; 1 < 2
        <p><i>See <a href=/x>this page</a> for more.<ul><li>One<li>Two</ul></ARTICLE>"""
    assert (
        main_text(page)
        == "Fish & chips €5 <p> 1 < 2\nSee this page for more.\nOne\nTwo"
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|\w+", LAYOUTS["labelled"]) + [*"<>&\"'=/!-"]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    long_text = generate_text(8, 50_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<script>never closed", ""),
        ("<nav><a href=/>Home</a></nav><footer>Legal</footer>", ""),
        ("plain text", "plain text"),
        ("plain text", "plain text"),
        ("<div>" * 30_000 + "deep", "deep"),
        ("<b>" * 30_000 + "bold" + "</i>" * 30_000 + "<a x='" * 30_000, "bold"),
        (f"<p>{long_text}</p>", long_text),
        ("😀 &#" + "9" * 5000 + ";", "😀 �"),
    ]
    pages = spark.createDataFrame(
        [(None, None, page, 0) for page, _ in cases], PAGE_SCHEMA
    )
    actual = collect_row_counts(
        extract_main_text(with_conflicting_columns(pages)), "text", "n_chars"
    )
    assert actual == Counter((text, len(text)) for _, text in cases)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample, sample_dir):
    expected = Counter()
    for page_id, url, page in sample("pages", "page_id", "url", "html"):
        parts = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected[page_id, url, text, len(text)] += 1
    assert collect_row_counts(page_texts(spark, sample_dir)) == expected
