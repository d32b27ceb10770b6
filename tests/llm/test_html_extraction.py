"""Tests for wrapper inference and text extraction on synthetic pages, including malformed HTML."""

import re
from html import unescape

import pytest
from hypothesis import given, settings, strategies

from axleyard.llm.html_blocks import parse_blocks
from axleyard.llm.html_extraction import extract_main_text
from axleyard.llm.queries import page_texts
from axleyard.llm.wrappers import infer_wrapper
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import LONG_TEXT, prose, table, add_conflicting_columns


def normalize_whitespace(text):
    return " ".join(text.split())


def assert_extracted_text(spark, cases, **limits):
    """Check the extracted text for each (URL, HTML, expected text) case."""
    pages_df = table(
        spark, "pages", [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    actual_df = extract_main_text(
        add_conflicting_columns(pages_df, "host cohort cohorts text"), **limits
    )
    assert_same_rows(
        actual_df, [(n, url, text) for n, (url, _, text) in enumerate(cases)]
    )


@pytest.mark.parametrize(
    "pages, wrapper",
    [
        (["<h1>Shop</h1><p>a", "<h1>Shop</h1><p>b"], "<h1>Shop</h1><p>#text</p>"),
        (["<p>a", "<h2>Sale</h2><p>a"], "(<h2>Sale</h2>)?<p>a</p>"),
        (
            ["<ul><li>a</ul>", "<ul><li>b<li>c</ul>", "<ul></ul>"],
            "<ul>(<li>#text</li>)*</ul>",
        ),
        (
            ["<dt>Price<dd>1", "<dt>Price<dd>2<dt>Price<dd>3"],
            "(<dt>Price</dt><dd>#text</dd>)+",
        ),
        (['<div id="post-1">a', '<div id="post-22">b'], "<div.post->#text</div>"),
    ],
)
def test_infer_wrapper_generalizes_mismatches_to_slots_optionals_and_repeats(
    pages, wrapper
):
    assert (
        str(infer_wrapper(list(map(parse_blocks, pages)))) == f"<html>{wrapper}</html>"
    )


HTML_TOKENS = strategies.sampled_from(
    ["<p>", "</p>", "<div>", "</div>", "<li>", "<h2>", "</h2>", "w "]
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(strategies.lists(HTML_TOKENS, max_size=40), min_size=1, max_size=5)
)
def test_wrapper_preserves_all_page_text_exactly_once(pages):
    wrapper = infer_wrapper([parse_blocks("".join(page)) for page in pages])
    for page_index, page in enumerate(pages):
        blocks = [
            block for term in wrapper.walk() for block in term.texts.get(page_index, ())
        ]
        assert sum(block.text.count("w") for block in blocks) == page.count("w ")


def test_extracts_articles_from_sample_pages(spark, sample):
    def build_expected_row(page):
        article_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = normalize_whitespace(unescape(re.sub("<[^>]*>", " ", article_html)))
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        page_texts(spark, sample), map(build_expected_row, read_rows(sample, "pages"))
    )


def test_infers_template_without_semantic_markup(spark, as_if_large):
    def build_case(n):
        paragraphs = [
            normalize_whitespace(prose(n * 9 + k, 40 if n else 2))
            for k in range(1 + n % 4)
        ]
        comments = "".join(
            f"<div class=r>{prose(k - n, 8)}</div>" for k in range(n % 3 * 4)
        )
        html = (
            f"<div class=a><a href=/>{prose(n, 3)}</a></div><div class=b>We use biscuits.</div>"
            f"<div class=c><div class=d><h2>Title {n}</h2><p>{'<p>'.join(paragraphs)}</p>"
            f"<div class=e>Tell a friend</div></div><div class=f>{prose(-n, 6)}</div>"
            f"<div class=g>{comments}</div></div><div class=h>Printed on day {n}</div>"
        )
        return f"https://A.example/{n}", html, " ".join([f"Title {n}", *paragraphs])

    assert_extracted_text(spark, list(map(build_case, range(60))), cohort_pages=20)


@pytest.mark.parametrize(
    "limits",
    [
        {"cohort_pages": 1},
        {"cohort_pages": 7},
        {"cohort_pages": 64},
        {"cohort_bytes": 99},
    ],
)
def test_detects_boilerplate_per_host_regardless_of_cohort_size(
    spark, as_if_large, limits
):
    long_text = normalize_whitespace(prose(1, 60))

    def build_rare_notice_case(n):
        notice = "<div class=e>Tell a friend</div>" * (n % 20 == 0)
        below_threshold_notice = "<div class=f>Corrected</div>" * (n < 2)
        html = f"<article><h1>Title {n}</h1><p>Story {n}</p>{notice}{below_threshold_notice}"
        return html, f"Title {n} Story {n}" + " Corrected" * (n < 2)

    def build_moved_notice_case(n):
        parts = "".join(
            f"<h{k}>Part {n}</h{k}><div>Text {n}</div>" for k in range(2, 2 + n % 4)
        )
        html = f"<article>{parts}<p>End {n}</p><div>Tell a friend</div>"
        return html, f"Part {n} Text {n} " * (n % 4) + f"End {n}"

    def build_duplicate_page_case(n):
        n //= 59
        html = f"<article><h1>Title {n}</h1><div class=e>Story {n}</div><div class=f>Print</div>"
        return html, f"Title {n} Story {n}"

    def build_short_article_case(n):
        article = f"{long_text} {n}" if n else "Brief"
        html = f"<div class=a><p>{article}</div><div class=b><p>Seen by {n} of our readers</div>"
        return html, article

    cases = [
        (f"https://host{host}.example/{n}", *build_case(n))
        for host, build_case in enumerate(
            [
                build_rare_notice_case,
                build_moved_notice_case,
                build_duplicate_page_case,
                build_short_article_case,
            ]
        )
        for n in range(60)
    ]
    assert_extracted_text(spark, cases, **limits)


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    page = "<article><h1>Title</h1><div class=e>Story</div>"
    assert_extracted_text(
        spark, [(f"https://a.example/{n}", page, "Title Story") for n in range(5)]
    )


def assert_layouts_extracted(spark, layouts):
    """Check each (HTML, expected text) template pair using five pages on a dedicated host."""
    long_text = normalize_whitespace(prose(1, 60))
    cases = [
        (
            f"https://host{host}.example/{n}",
            *(template.format(n=n, long=long_text) for template in layout),
        )
        for host, layout in enumerate(layouts)
        for n in range(5)
    ]
    assert_extracted_text(spark, cases)


def assert_main_content_extracted(spark, page_templates):
    article_html = "<h1>Title {n}</h1><p>{long} {n}</p><p>End {n}</p>"
    expected = "Title {n} {long} {n} End {n}"
    assert_layouts_extracted(
        spark,
        [(page.replace("STORY", article_html), expected) for page in page_templates],
    )


def test_extracts_article_inside_mislabeled_or_unclosed_boilerplate(spark):
    page_templates = [
        "<div class=content-sidebar-wrap><div>STORY</div><div class=sidebar>Side {n}</div></div>",
        "<form><div id=nav>Menu {n}</div><div class=right-sidebar><div>STORY</div></div></form>",
        "<nav><a href=/>Home</a><article>STORY</article>",
        "<div class=widget><h1>Title {n}</h1><div class=post-body>{long} {n}<br>End {n}</div>",
        "<div class=header><h1>Site {n}</h1><p>Motto {n}</div><div>STORY</div>",
    ]
    assert_main_content_extracted(spark, page_templates)


def test_excludes_comments_and_layout_cells_regardless_of_length(spark):
    page_templates = [
        "<div class=a>STORY</div><div class=b>"
        + "<div><b>Reader {n}</b><p>{n} {long}</div>" * 3,
        "<article>STORY<section><h2>Replies</h2>"
        + "<article><p>{n} {long}</article>" * 2,
        "<article>STORY<div class=adSlot>Buy {n}</div><div id=commentList><p>{n} {long}",
        "<table><tr><td><a href=/>Home</a><td>STORY<td>Buy {n}<tr><td>All rights reserved</table>",
        "<h1>Title {n}</h1><div class=col-8><p>{long} {n}<p>End {n}</div><div class=col-4><p>{n}",
    ]
    assert_main_content_extracted(spark, page_templates)


def test_keeps_title_outside_article_body_and_drops_site_name(spark):
    page_templates = [
        "<div class=a><h1>Title {n}</h1></div><div class=b><p>{long} {n}<p>End {n}</div>",
        "<h1>Title {n}</h1><div itemprop=articleBody><p>{long} {n}<p>End {n}</div><p>Buy {n}",
        "<h1>My diary</h1><div><h2>Title {n}</h2><p>{long} {n}<p>End {n}</div>",
    ]
    assert_main_content_extracted(spark, page_templates)


def test_preserves_article_content_that_resembles_boilerplate(spark):
    layouts = [
        (
            "<article><h1>Title {n}</h1><p>One story</p></article>",
            "Title {n} One story",
        ),
        (
            "<p>Welcome<div><h2>Ingredients</h2><p>{n} eggs<table><tr><th>Serves<tr><td>{n}</table>"
            "<p class=z>Print me</p><div>Tell a friend</div></div>",
            "Ingredients {n} eggs Serves {n}",
        ),
        (
            "<article><p>Claim {n}<ul><li><a href=/s>Source {n}</a></ul>"
            "<ul class=z><li><a href=/t>Next {n}</a></ul></article>",
            "Claim {n} Source {n}",
        ),
        (
            "<main><h1>Title {n}</h1><section><p>{long} {n}</section>"
            "<section><h2>End</h2><p>So {n}</section><div>Seen {n} times</div></main>",
            "Title {n} {long} {n} End So {n}",
        ),
        (
            "<article class=comments-open><h2 id=social-life>Life {n}</h2></article>",
            "Life {n}",
        ),
        (
            "<article><pre>x = {n} <span class=comment># why</span></pre></article>",
            "x = {n} # why",
        ),
        (
            "<article><h2 class=section-header>Part {n}</h2><table><tr class=header><th>Year {n}",
            "Part {n} Year {n}",
        ),
    ]
    assert_layouts_extracted(spark, layouts)


def test_handles_edge_case_pages(spark):
    boilerplate = (
        "<nav>menu</nav><aside>side</aside><form>form</form><span class='ad-box'>buy</span>"
        "<section id=comments><article>rude</article></section><div role=alert>notice</div>"
        '<script>let a = "</p>";</script><style>p {}</style><!-- <p>hidden -->'
    )
    cases = [
        (None, ""),
        ("", ""),
        (boilerplate, ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        (f"<main><h1>A</h1>{boilerplate}<p>b<i>c</i><br>d</main><footer>end", "A bc d"),
        (
            "<p title='a>b'>&lt;p&gt; &amp;amp; &#x41;&#0000000066;&nbsp;\n x",
            "<p> &amp; AB x",
        ),
        ("<form><div class=has-sidebar><main><p>inside</main></div></form>", "inside"),
        ("<div>" * 3000 + "deep", "deep"),
        ("<p>cut &#" + "9" * 5000 + "; <a " * 20_000, "cut �"),
        (
            "<article><p>" + LONG_TEXT.replace("\n", "<p>"),
            normalize_whitespace(LONG_TEXT),
        ),
    ]
    duplicate_case = (
        "https://copies.example/",
        "<article><h1>Same</h1><p>every time",
        "Same every time",
    )
    unique_host_cases = [
        (f"http://host{n}.example/", *case) for n, case in enumerate(cases)
    ]
    assert_extracted_text(
        spark,
        unique_host_cases + [(None, *case) for case in cases] + [duplicate_case] * 5,
    )


def test_removes_boilerplate_and_keeps_article_in_deeply_nested_pages(spark):
    long_text = normalize_whitespace(prose(1, 60))
    article_html = f"<h1>Title</h1><p>{long_text}</p>"
    nested_divs = "<div>" * 100
    layouts = [
        f"<nav><ul><li>Menu</ul></nav>{article_html}<div class=ad>Buy</div><footer><p>End</footer>",
        f"<nav>{nested_divs}Menu</nav>{article_html}<footer>{nested_divs}End",
        f"<p>Welcome</p><article>{nested_divs}{article_html}</article><footer>End",
        f"<form><nav>Menu</nav><main>{article_html}</main><footer>End",
        f"<div class=sidebar-wrap>{article_html}<footer>End",
        article_html + "<div class=comment><p>Rude" * 500,
    ]
    pages = [
        "<div>" * depth + layout for depth in (0, 63, 70, 3000) for layout in layouts
    ]
    cases = [
        (f"http://host{n}.example/", page, f"Title {long_text}")
        for n, page in enumerate(pages)
    ]
    assert_extracted_text(spark, cases)


def test_preserves_duplicate_rows_and_null_ids(spark):
    pages_df = table(spark, "pages", [(1, "a", "<p>x")] * 4 + [(None, "a", "<p>y")])
    assert_same_rows(
        extract_main_text(pages_df), [(1, "a", "x")] * 4 + [(None, "a", "y")]
    )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert page_texts(spark, empty_corpus).collect() == []
