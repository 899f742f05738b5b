"""Tests for main-text extraction on synthetic pages and the sample crawl."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import queries
from staylens.llm.html_outline import outline
from staylens.llm.site_templates import extract_text
from staylens.sources import lookup
from tests.llm.corpus import pages, generate_text, with_clashing_columns

ARTICLE_HTML = "<h1>Title</h1><p>First of the two paragraphs.</p><p>Second of the two paragraphs.</p>"
ARTICLE_BLOCKS = [
    "Title",
    "First of the two paragraphs.",
    "Second of the two paragraphs.",
]
HTML_FRAGMENTS = "< > </ <p> </p> <div> </div> <li> <a> </a> <script> <!-- <![ &# &#xD800; x <h1> <svg>"


@pytest.mark.parametrize(
    "page",
    [
        f"<title>Tab</title><script>x='</p>'</script><style>p{{}}</style><!-- c -->{ARTICLE_HTML}",
        f"<header><h1>Site</h1></header><nav>Home</nav><main>{ARTICLE_HTML}<aside>More</aside></main>",
        f"<div>Outside</div><article>{ARTICLE_HTML}<form>Join<button>Go</button></form></article>",
        f"<article>{ARTICLE_HTML}<div id=comments><article><p>{'Nice! ' * 40}</article></div></article>",
        f"<article><h2>Teaser</h2></article><article>{ARTICLE_HTML}<footer>Tags</footer></article>",
        f"<div class='cookieBanner'>OK?</div><div class='has-sidebar'>{ARTICLE_HTML}</div>",
        f"<body class=nav-open><form><div class=ad-slot>Buy</div><article>{ARTICLE_HTML}</article></form>",
        f"<ul><li><a href=/>Home</a><li><a href=/a>News</a></ul>{ARTICLE_HTML}<p hidden>Secret</p>",
        f"<div>{ARTICLE_HTML}</div><article><h2>Teaser</h2></article>",
        f"<div><div>{ARTICLE_HTML}</div><div>Unmarked side column</div></div>",
        f"<article>{ARTICLE_HTML}<span style='display: none'>x</span><svg><text>y</text></svg>",
    ],
)
def test_removes_boilerplate_based_on_markup(page):
    assert outline(page)[0] == ARTICLE_BLOCKS


def test_css_state_classes_do_not_mark_boilerplate():
    assert outline("<div class='post has-comments tag-social'>Text</div>")[0] == [
        "Text"
    ]


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = (
        "<p> a &amp;\n\tb&nbsp;<b>c</b>d&#233;<br>e<p><i>f<ul><li>g<li>h</ul><td>1 < 2"
    )
    assert outline(page)[0] == ["a & b cdé", "e", "f", "g", "h", "1 < 2"]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), "&#" + "9" * 5000]), max_size=25)
)
def test_outline_handles_malformed_html(fragments):
    blocks, subtrees = outline("".join(fragments))
    assert all(blocks) and all(
        0 <= tree.first < tree.last <= len(blocks) for tree in subtrees
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, lookup.BROADCAST_BYTES])
def test_removes_unmarked_boilerplate_repeated_within_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    records, expected = [], []

    def add_page(host: str, paragraphs: list[str], expect_boilerplate: bool) -> None:
        body = "".join(f"<p>{line}</p>" for line in paragraphs)
        page = f"<div><b>Welcome</b></div><div>{body}<p>Printed here</p></div>"
        records.append((len(records), f"http://{host}/{len(records)}", page))
        expected.append(
            "\n".join(
                ["Welcome", *paragraphs, "Printed here"]
                if expect_boilerplate
                else paragraphs
            )
        )

    for i in range(10):
        add_page(
            "big.test",
            [generate_text(i, 9), *["A popular quotation."] * (i < 6)],
            False,
        )
        add_page("copies.test", ["One story under ten addresses."], True)
    add_page("small.test", [generate_text(50, 9)], True)
    actual = sorted(extract_text(pages(spark, records)).collect())
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for text in expected
    ]


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "😀" + "</span>" * 20_000
    null_url_records = [(n, None, f"<div>Same</div>{n}") for n in (5, 6, 7)]
    records = [
        (1, "http://a.test/", None),
        (None, "x", ""),
        *[(3, "http://a.test/", nested_html)] * 2,
    ]
    pages_df = with_clashing_columns(
        pages(spark, records + null_url_records), "text", "host", "blocks"
    )
    assert Counter(map(tuple, extract_text(pages_df).drop("url").collect())) == {
        (1, "", 0): 1,
        (None, "", 0): 1,
        (3, "😀", 1): 2,
        **{(n, f"Same\n{n}", 6): 1 for n in (5, 6, 7)},
    }
    assert extract_text(pages_df.limit(0)).collect() == []


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    actual = dict(queries.page_texts(spark, sample_dir)["page_id", "text"].collect())
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        parts = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        blocks = [" ".join(html.unescape(part).split()) for part in parts]
        assert actual[page.page_id] == "\n".join(filter(None, blocks))
