"""Test that the full article is extracted without boilerplate from synthetic pages in several layouts."""

import os
import re
from statistics import mean, pvariance

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    otsu_threshold,
)
from tests.llm import plain
from tests.llm.corpus import to_multiset, has_own_columns, generate_text, table

A = generate_text(60, 1)
B = generate_text(45, 2)
C = generate_text(80, 3)
NOISE = generate_text(150, 4)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{number}">Section {number}, more</a>' for number in range(30)
)
COMMENT_THREAD_HTML = "".join(
    f"<div class=c><div class=d>Reader {n}</div><p>{generate_text(20 + n % 40, n)}</div>"
    for n in range(60)
)
SOURCE_LINKS_HTML = (
    "<ul><li><a href=/1>First source</a><li><a href=/2>Second source</a></ul>"
)

PAGES = {
    "semantic": (
        f"<html><head><title>T</title><style>p{{}}</style><script>var t='</p>{NOISE}'</script></head><body>"
        f"<header>Site</header><nav><ul>{NAV_LINKS_HTML}</ul></nav><!-- <p>{NOISE} --><div class=ad>{NOISE}</div>"
        f"<article><header><h1>Title</h1></header><p><b>{A}<br><p>{B}</p><aside>{NOISE}</aside><h2>Part</h2>"
        f"<ul><li>one<li>two</ul><blockquote><p>Quote</blockquote><table><tr><td>x<td>y</table></article>"
        f"<section id='readerComments'><article><p>{NOISE}</article></section><form><p>{NOISE}</form>"
        f"<div>{B}</div><footer>&copy; {NOISE}</footer>",
        f"Title {A} {B} Part one two Quote x y",
    ),
    "no hints": (
        f"<div class=k><ul>{NAV_LINKS_HTML}</ul></div><div class=q>Open today</div>"
        f"<div class=z><h1>Title</h1><p>{A}<p>Yes.<p>{B} <a href=x>a link</a> {C}</div>"
        f"<div class=w><p>Made by us</p></div>",
        f"Title {A} Yes. {B} a link {C}",
    ),
    "wrapped in a form": (
        f"<form><div class='has-sidebar'><main><p>{A}</main><div hidden>{NOISE}",
        A,
    ),
    "regions in a wrapper": (
        f"<div id=page><div class=k>We use biscuits, you know.</div><h1>Title</h1><div class=z><p>{A}<p>{B}"
        f"<div class=y>A caption</div></div><div class=w><p>Made by us, with care.</div></div>",
        f"Title {A} {B} A caption",
    ),
    "misleading labels": (
        f"<div class='sidebar-left'><article><h1>Title</h1><div><div>Deep</div></div><p>{A}</article>"
        f"<div class=sidebar><article><p>{NOISE}</article></div></div>",
        f"Title Deep {A}",
    ),
    "a wrapper named after its columns": (
        f'<div class="content-sidebar-wrap"><div class=content><p>{A}<p>{B}</div><div class=sidebar><p>{NOISE}</div>'
        "</div><div>Made by us</div>",
        f"{A} {B}",
    ),
    "a state among the names": (
        f'<article class="post comments-open"><h2>Title</h2><p>{A}</article><div id=comments>{COMMENT_THREAD_HTML}</div>',
        f"Title {A}",
    ),
    "topics that sound like furniture": (
        f'<article><p>{A}<section id="social-policy"><p>Yes.</section><section id="related-work"><p>{B}</section>'
        f'<h2 id="market-share">Share</h2><div id="cookie-recipes"><h2>Baking</h2><p>{C}</div>'
        f'<div class="related-reading">{SOURCE_LINKS_HTML}</div><div class="share-buttons">Tell a friend</div>'
        f'<div class="inline-ad">{NOISE}</div><article><p>{NOISE}</article></article>',
        f"{A} Yes. {B} Share Baking {C}",
    ),
    "links in an article": (
        f"<ul>{NAV_LINKS_HTML}</ul><article><h1><a href=/here>Title</a></h1><p>{A}</p>{SOURCE_LINKS_HTML}</article>",
        f"Title {A} First source Second source",
    ),
    "links in a plain region": (
        f"<div><ul>{NAV_LINKS_HTML}</ul><h1><a href=/here>Title</a></h1><p>{A}</p>{SOURCE_LINKS_HTML}</div><div>{SOURCE_LINKS_HTML}</div>",
        f"Title {A} First source Second source",
    ),
    "a header in the main element": (
        f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header><div><p>{A}<p>{B}</div></main>",
        f"Title {A} {B}",
    ),
    "a title and byline in a region of their own": (
        f"<div class=k><div class=q><h1>Title</h1><p>By Ann</div><div class=z><p>{A}<p>{B}</div></div><div>{B}</div>",
        f"Title By Ann {A} {B}",
    ),
    "sections without an article": (
        f"<div><section id=one><h2>One</h2><p>{A}</section><section id=two><h2>Two</h2><p>Short.</section></div>"
        "<div>Made by us, with care.</div>",
        f"One {A} Two Short.",
    ),
    "inline adverts and hidden text": (
        f'<p>{A} <span class="ad">Buy <span>it</span> now</span> <img class=ad> and<span hidden> not this</span> '
        f'<i style="display: none">nor this</i><span class="token comment">code</span> <b class=sponsored>open<p>{B}',
        f"{A} and code {B}",
    ),
    "comments under neutral names": (
        f"<div class=k><div class=a><h1>Title</h1><p>{A}<p>{B}</div><div class=b><h2>Views</h2>{COMMENT_THREAD_HTML}</div></div>",
        f"Title {A} {B}",
    ),
    "paths that tie": (
        f"<div class=a><p>{A}</div><div class=b><p>{A}</div><div class=c>Menu</div>",
        f"{A} {A}",
    ),
    "short article": (
        f"<div class=ad>{NOISE}</div><article><p>Brief</article>",
        "Brief",
    ),
    "references and spaces": (
        "<P title='a > b'> 1 &lt;b&gt; &amp;amp;\n\t caf&eacute;&#33; un<i>bro</i>ken<BR/>2 < 3 </P><p> </p>",
        "1 <b> &amp; café! unbroken 2 < 3",
    ),
    "plain text": ("no markup at all", "no markup at all"),
    "only furniture": (
        f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>{NOISE}</footer>",
        "",
    ),
    "cut off": (f"<p>{A}</div></span><script>never closed", A),
    "deep": ("<div>" * 20_000 + A + "<a " * 20_000, A),
    "long": (f"<p>{A}</p>" * 3000, " ".join([A] * 3000)),
}
HTML_FRAGMENTS = sorted(
    {
        fragment
        for html, _ in PAGES.values()
        for fragment in re.findall("<[^<>]*>|[^<>]{1,250}", html[:3000])
    }
)
EDGE_CASE_PAGES = [
    PAGES["semantic"],
    PAGES["semantic"],
    PAGES["long"],
    (None, ""),
    ("", ""),
]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text(layout):
    html, expected = PAGES[layout]
    assert extract_page_text(html) == expected


@pytest.fixture(scope="module")
def sample_pages():
    return (
        pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.1/pages.parquet")["html"]
        .drop_null()
        .to_pylist()
    )


def test_sample_pages_match_reference_and_require_threshold(sample_pages):
    assert [extract_page_text(page) for page in sample_pages] == [
        plain.extract_article_text(page) for page in sample_pages
    ]
    assert all(
        extract_page_text(page, threshold=0) != extract_page_text(page)
        for page in sample_pages[:100]
    )


@pytest.mark.parametrize(
    "opening", ["<div>", r"<div class=x\1\2y>"], ids=["no names", "neutral names"]
)
def test_ratios_find_article_without_semantic_tags_or_class_names(
    sample_pages, opening
):
    def strip_semantic_hints(page):
        rewritten = re.sub('<(nav|article|footer)>|<div class="(ad)">', opening, page)
        return re.sub("</(nav|article|footer)>", "</div>", rewritten)

    assert (
        mean(
            extract_page_text(strip_semantic_hints(page))
            == plain.extract_article_text(page)
            for page in sample_pages
        )
        >= 0.95
    )


@settings(deadline=None, max_examples=100, database=None)
@given(st.sets(st.integers(1, 1000), min_size=1, max_size=12))
def test_otsu_threshold_minimises_within_class_variance(scores):
    def within_class_variance(threshold):
        classes = [
            [score for score in (0, *scores) if (score >= threshold) == is_upper]
            for is_upper in (False, True)
        ]
        return sum(len(members) * pvariance(members) for members in classes)

    assert within_class_variance(otsu_threshold(scores)) == pytest.approx(
        min(map(within_class_variance, scores))
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalised_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd rows", "no rows"])
def test_extracts_text_for_every_row(spark, pages):
    rows = [(None, html, "stale") for html, _ in pages]
    actual = extract_main_text(
        table(spark, rows, "page_id long, html string, text string")
    ).collect()
    assert to_multiset((row.html, row.text) for row in actual) == to_multiset(pages)
    assert all(map(has_own_columns, actual))
