"""Tests for sum-product against brute force, and main text extraction on unseen pages. All pages here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from reelsmith.llm import queries
from reelsmith.llm.dom import parse_pages
from reelsmith.llm.main_text import (
    extract_main_text,
    fit_content_model,
    label_pages_by_markup,
    rate_blocks,
)
from reelsmith.llm.page_layouts import generate_synthetic_pages
from reelsmith.llm.tree_model import Trees
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, rows, table

LONG_PARAGRAPH = (
    "The river rose all night, and by morning the lower fields were gone. " * 3
    + "Nobody was hurt."
)
READER_COMMENT = (
    "I have lived here for forty years and I have never seen anything like it, believe me. "
    * 8
)
ARTICLE_LINES = [
    "Flood & aftermath",
    LONG_PARAGRAPH,
    "Yes.",
    "The mayor spoke at noon about what the repairs would cost.",
]
ARTICLE_HTML = (
    f"<h1>Flood &amp; aftermath</h1><p>{LONG_PARAGRAPH}<p><b>Yes.<br>"
    "<p>The <a href=/m>mayor</a>\n spoke at noon about what the re<i>pairs</i>&nbsp;would cost.</p>"
)
NAV_LINKS_HTML = "<ul><li><a href=/1>Home</a><li><a href=/2>Local news</a><li><a href=/3>Contact us</a></ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h2>Comments</h2><article><p>{READER_COMMENT}</p></article></section></main>"
    f"<aside><p>{LONG_PARAGRAPH} More.</p></aside><footer>&copy; Daily</footer>",
    "named": f"<div id=cookieBanner>We use cookies to make this site work.</div><div class=top-menu>{NAV_LINKS_HTML}</div>"
    f"<div class='col post-body'>{ARTICLE_HTML}</div><div class=comments><div><p>{READER_COMMENT}</p></div></div>",
    "bare": f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>Printed on recycled pixels.</div>",
    "inserts": f"<article>{ARTICLE_HTML.replace('<p><b>', '<div class=ad>Buy new boots at half the price.</div><p><b>')}"
    f"<div>{NAV_LINKS_HTML}</div><form><p>Get our letter.</p><input></form><div class=comments><p>{READER_COMMENT}</div></article>",
    "framed": f"<body class=has-sidebar><form id=page><div>{NAV_LINKS_HTML}</div><div class=content>{ARTICLE_HTML}</div></form>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2><a href=/>Imprint</a></table>",
    "custom": f"<cookie-banner><p>{READER_COMMENT}</p></cookie-banner><article>{ARTICLE_HTML}<ad-slot><p>{LONG_PARAGRAPH} Buy boots.</p></ad-slot>"
    f"<comment-thread><p>{READER_COMMENT}</p></comment-thread></article><site-footer>Printed on recycled pixels.</site-footer>",
    "fragment": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model():
    return fit_content_model(generate_synthetic_pages())


def test_node_and_edge_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parent = np.array([-1, 0, 1, 1, 0, -1, -1, 6])
    depth = np.array([0, 1, 2, 2, 1, 0, 0, 1])
    node_scores = rng.normal(size=(8, 3))
    edge_scores = rng.normal(size=(2, 3, 3))
    edge_types = np.arange(8) % 2
    states = np.array(list(product(range(3), repeat=8)))
    children = np.flatnonzero(parent >= 0)
    state_pairs = states[:, parent[children]], states[:, children]
    weights = np.exp(
        node_scores[np.arange(8), states].sum(axis=1)
        + edge_scores[(edge_types[children], *state_pairs)].sum(axis=1)
    )
    node_marginals = np.zeros((8, 3))
    edge_marginals = np.zeros((8, 3, 3))
    np.add.at(
        node_marginals, (np.arange(8), states), (weights / weights.sum())[:, None]
    )
    np.add.at(
        edge_marginals, (children, *state_pairs), (weights / weights.sum())[:, None]
    )
    actual = Trees(parent, depth).infer(node_scores, edge_scores, edge_types)
    assert actual == (pytest.approx(node_marginals), pytest.approx(edge_marginals))


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c --><P>a<BR>b",
            ["a", "b"],
        ),
        (
            '<p title="a > b">1 < 2 &lt;b&gt; &#233;&#x41; &amp;amp; &unknown;',
            ["1 < 2 <b> éA &amp; &unknown;"],
        ),
        (
            "<p>a <span hidden>b <span>c</span> d</span> e<div style='display: none'><p>f</div>g",
            ["a e", "g"],
        ),
        (
            "<p>a <svg><path/><text>b</text></svg><button>c</button>d</b></div></p></p>e<p",
            ["a d", "e"],
        ),
        ("a<script>never closed <p>b", ["a"]),
        ("a&#" + "9" * 5000 + ";", ["a\ufffd"]),
        (
            "<x-card>a</x-card><x-card>b</x-card><p>c <x-time>d</x-time> e<ad-slot>f</ad-slot>",
            ["a", "b", "c d e", "f"],
        ),
        ("<p>a<!-->b<!--->c<!-- d --!>e</p><p>f", ["abce", "f"]),
        (
            "<script src=/js/>a()</script><p>b</p><div hidden data-to=/c/>c</div><svg /><iframe id='d'/>e",
            ["b", "e"],
        ),
    ],
    ids="no_text references hidden stray_tags open_script huge_reference custom odd_comments closing_slash".split(),
)
def test_parses_visible_blocks_from_malformed_html(page, blocks):
    assert parse_pages([page]).leaf_texts == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_page(model, layout):
    assert model.extract(pa.array([LAYOUTS[layout]]))[0][0].split("\n") == ARTICLE_LINES


def test_most_unseen_layouts_are_extracted_exactly(model):
    unseen_pages = generate_synthetic_pages(300, seed=1)
    (texts,) = model.extract(pa.array([page.html for page in unseen_pages]))
    assert (
        np.mean([text == page.text for text, page in zip(texts, unseen_pages)]) >= 0.9
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir, sample_rows):
    expected = []
    for page in sample_rows("pages"):
        blocks = re.split(
            "<p>|</h1>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_main_texts(spark, sample_dir), expected)


def test_handles_null_empty_duplicate_long_and_deeply_nested_pages(spark, model):
    article_text = "\n".join(ARTICLE_LINES)
    nested_html = "<div>" * 3000 + f"<article>{ARTICLE_HTML}"
    cases = [
        (None, ""),
        ("", ""),
        ("<p> </p>", ""),
        (ARTICLE_HTML, article_text),
        (ARTICLE_HTML, article_text),
        (nested_html, article_text),
    ]
    cases.append(
        (
            f"<nav>{NAV_LINKS_HTML}</nav><article>" + f"<p>{LONG_PARAGRAPH}" * 20_000,
            "\n".join([LONG_PARAGRAPH] * 20_000),
        )
    )
    pages = with_conflicting_columns(
        table(spark, "html string, wanted string", cases).selectExpr("*", "1 AS text")
    )
    assert rows(extract_main_text(pages, model).selectExpr("text = wanted")) == [
        (True,)
    ] * len(cases)


def test_rate_blocks_returns_content_probabilities(spark, model):
    pages = table(spark, "html string", [(LAYOUTS["semantic"],), (None,)])
    null_page_blocks, blocks = (
        row[0] for row in rows(rate_blocks(pages, model).select("blocks"))
    )
    assert null_page_blocks == [] and len(blocks) == 12
    assert [block.text for block in blocks if block.content > 0.5] == ARTICLE_LINES


def test_empty_input_returns_no_rows_or_labels(spark, model):
    pages = table(spark, "html string", [])
    assert (label_pages_by_markup(pages), rows(extract_main_text(pages, model))) == (
        [],
        [],
    )
