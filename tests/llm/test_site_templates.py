"""Tests for HTML boilerplate removal. All pages, hosts and notices are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castlake.llm.html_blocks import extract_blocks
from castlake.llm.queries import page_texts
from castlake.llm.site_templates import extract_main_text
from tests.llm.corpus import (
    are_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, run_sql, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_block_texts(markup):
    return [block.text for block in extract_blocks(markup)]


def extract_page_texts(spark, pages):
    result_df = extract_main_text(
        table(spark, PAGES_SCHEMA, [(i, *page) for i, page in enumerate(pages)])
    )
    return [text for _, text in rows(result_df.select("page_id", "text"))]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#x1F3AC;\n\t c &zz; 1 < 2</p>",
            ["a &amp; b 🎬 c &zz; 1 < 2"],
        ),
        (
            "<P>in<B>line</b> <i>one<p>two<br>three</b></div>",
            ["inline one", "two", "three"],
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">ok',
            ["ok"],
        ),
        (
            "<title>no</title><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e",
            list("abcde"),
        ),
        (
            '<div class="ad-slot">no</div><div class="adept">yes</div><p hidden>no',
            ["yes"],
        ),
        (
            '<li><a href="/">Home</a><li>Text with <a href=x>a link</a>',
            ["Text with a link"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1>By X</header>t",
            ["T", "t"],
        ),
        (
            '<article><h1>T</h1><section id="comments"><article>no</article></section>',
            ["T"],
        ),
        (
            "<p>no<main><p>no<article>no</article><article><h1>T</h1></article></main>",
            ["T"],
        ),
        (
            '<form><div class="sidebar-layout"><main>yes<aside>no</aside></main></div>',
            ["yes"],
        ),
        ("<p>cut off <script>var x", ["cut off"]),
        ("no markup at all", ["no markup at all"]),
        (None, []),
    ],
)
def test_extracts_text_blocks(markup, expected):
    assert extract_block_texts(markup) == expected


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' x&;", "<p>", "</p>", "<li>", "<b>", "</div>", "<!--"]
        )
    )
)
def test_blocks_are_non_empty_and_whitespace_normalized(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for text in extract_block_texts("".join(fragments))
    )


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert extract_block_texts("<div><b>" * 50_000 + "deep" + "</i>" * 50_000) == [
        "deep"
    ]
    assert len(extract_block_texts("<p>x" * 100_000)) == 100_000
    assert extract_block_texts("<p>x</p>" + "<a b='" * 50_000) == ["x"]


def test_subtree_hash_depends_on_content_not_attributes_or_whitespace():
    a, b, c = extract_blocks(
        '<div id="1">x  y</div><div>\nx y</div><div>x y<p>z</p></div>'
    )[:3]
    assert a.subtree == b.subtree != c.subtree


def test_removes_unmarked_template_only_when_repeated_on_same_host(any_scale):
    def make_page(n):
        return f"<div><div>Welcome</div><p>Open daily</div><div><p>{generate_text(n)}</div>Imprint"

    same_host_urls = [
        "https://Shop.test/a",
        "http://u@shop.test:80?x",
        "//shop.test#y",
        "http://shop.test",
    ]
    other_urls = ["http://other.test/", None, None, None, "no address"]
    actual = extract_page_texts(
        any_scale,
        [(url, make_page(n)) for n, url in enumerate(same_host_urls * 3 + other_urls)],
    )
    assert actual[:12] == [generate_text(n) for n in range(12)]
    assert actual[12:] == [
        f"Welcome\nOpen daily\n{generate_text(n)}\nImprint" for n in range(12, 17)
    ]


def test_removes_per_section_templates_on_large_host(any_scale):
    pages = [
        f"<div>Welcome to section {n % 8}</div><p>{generate_text(n)}" for n in range(80)
    ]
    actual = extract_page_texts(
        any_scale, [("http://large.test/", page) for page in pages]
    )
    assert actual == [generate_text(n) for n in range(80)]


def test_marked_boilerplate_counts_towards_template_detection(spark):
    footers = [*["<footer><p>Open daily</footer>"] * 2, "<div><p>Open daily</div>"]
    data = [
        (n, "http://a.test/", f"<p>{generate_text(n)}{footer}")
        for n, footer in enumerate(footers)
    ]
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, data))
    expected = [(n, generate_text(n), 1) for n in range(3)]
    assert rows(result_df.select("page_id", "text", "template_blocks")) == expected


def test_keeps_article_lead_repeated_as_teaser_on_other_pages(spark):
    leads = [generate_text(n) for n in range(8)]
    pages = [
        f"<aside><p>{leads[0]}</aside><article><p>{lead}</article>" for lead in leads
    ]
    assert (
        extract_page_texts(spark, [("http://news.test/", page) for page in pages])
        == leads
    )


def test_removes_sitewide_notice_but_keeps_frequent_quote_in_articles(spark):
    quotes = ["<p>Often quoted" * (n < 6) for n in range(12)]
    pages = [
        f"<article><p>{generate_text(n)}{quotes[n]}<p>Mail us!</article>"
        for n in range(12)
    ]
    actual = extract_page_texts(spark, [("http://news.test/", page) for page in pages])
    assert actual == [generate_text(n) + "\nOften quoted" * (n < 6) for n in range(12)]


def test_duplicate_pages_are_not_treated_as_template(spark):
    duplicates = [
        (f"http://a.test/?{n}", f'<p class="ad">{n}<p>One story') for n in range(9)
    ]
    assert extract_page_texts(spark, duplicates) == ["One story"] * 9


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    data = [
        (None, None, None),
        (1, "http://a.test", ""),
        *[(2, "http://a.test", "<p>é🎬")] * 2,
    ]
    result_rows = extract_main_text(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, data))
    ).collect()
    assert are_conflicting_columns_preserved(result_rows)
    actual = rows((row.page_id, row.text, row.n_chars) for row in result_rows)
    assert actual == [(None, "", 0), (1, "", 0), (2, "é🎬", 2), (2, "é🎬", 2)]
    assert extract_page_texts(spark, []) == []


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    def extract_article(markup):
        parts = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", markup, re.S)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = rows(run_sql(medium_dir, "SELECT page_id, url, html FROM pages"))
    expected = [
        (id_, url, extract_article(markup), len(extract_article(markup)))
        for id_, url, markup in pages
    ]
    assert rows(page_texts(spark, medium_dir).drop("template_blocks")) == expected
