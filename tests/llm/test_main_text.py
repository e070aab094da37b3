"""Tests for HTML parsing, sum-product inference on DOM trees, and main text extraction from held-out pages."""

import random
from itertools import product

import numpy as np
import pytest

from carbontally.llm.dom import ParsedPage
from carbontally.llm.main_text import (
    NUM_STATES,
    extract_main_text,
    fit_content_model,
    sum_product,
)
from carbontally.llm.page_features import DomForest
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text

LABELLED_SCHEMA = "html string, text string"


def made_up_page(seed):
    """Generate a synthetic HTML page and its main text. Comments and ads use the same text distribution as the article."""
    rng = random.Random(seed)

    def random_text():
        return generate_text(rng.random(), rng.choice([2, 12, 36, 60]))

    blocks = [
        generate_text(seed, 5),
        *(random_text() for _ in range(rng.randint(1, 6))),
    ]
    body = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>"
        + f'<div class="ad">{random_text()}</div>' * (rng.random() < 0.2)
        for block in blocks[1:]
    )
    sections = [
        rng.choice(["<article>{}</article>", '<div class="post-body">{}</div>']).format(
            body
        ),
        f'<nav><a href="/">{blocks[0]}</a> <a href="/b">{generate_text(seed, 1)}</a></nav>',
        f'<section id="comments"><div><p>{random_text()}</p></div><div><p>{random_text()}</p></div></section>',
        f"<aside><p>{random_text()}</p></aside><footer>{random_text()}</footer>",
    ]
    return f"<html><body>{''.join(rng.sample(sections, 4))}</body></html>", " ".join(
        blocks
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*map(made_up_page, range(80)), (None, "x"), ("<p>x", None)],
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>c<br>d\n\t e<p>f", ["abc d e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600; &bogus; 1 < 2",
            ["<p> &amp; é\U0001f600 &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p {}</style><!-- <p>c</p> -->seen',
            ["seen"],
        ),
        (
            '<p><span class="cap">T</span>he <ins class="ad">buy</ins> end',
            ["The", "buy", "end"],
        ),
        pytest.param(f"&#{'9' * 5000};", ["\ufffd"], id="endless reference"),
        (
            "</div></p><div>a<ul><li>b<li>c</ul>d</span></div>e",
            ["a", "b", "c", "d", "e"],
        ),
        ('<![odd[x]]><svg><title>t</title><text>u</text></svg><p title="a>b">v', ["v"]),
    ],
)
def test_parses_text_blocks_from_arbitrary_markup(html, blocks):
    assert list(filter(None, ParsedPage(html).texts)) == blocks


def test_sum_product_marginals_match_exhaustive_enumeration():
    forest = DomForest([ParsedPage("<div>a<p>b</p></div>"), ParsedPage("c")])
    rng = np.random.default_rng(0)
    nodes = np.arange(len(forest.tags))
    children = np.setdiff1d(nodes, forest.roots)
    scores = rng.normal(size=(len(nodes), NUM_STATES))
    transitions = rng.normal(size=(NUM_STATES, NUM_STATES))
    marginals = np.zeros_like(scores)
    pair_marginals = np.zeros_like(transitions)
    normaliser = 0.0
    for states in map(np.array, product(range(NUM_STATES), repeat=len(nodes))):
        edge_states = states[forest.parent[children]], states[children]
        weight = np.exp(scores[nodes, states].sum() + transitions[edge_states].sum())
        marginals[nodes, states] += weight
        np.add.at(pair_marginals, edge_states, weight)
        normaliser += weight

    enumerated = marginals / normaliser, pair_marginals / normaliser, np.log(normaliser)
    for actual, expected in zip(sum_product(forest, scores, transitions), enumerated):
        assert actual == pytest.approx(expected)


def test_extracts_exact_main_text_from_held_out_pages(spark, model):
    pages = [made_up_page(seed) for seed in range(100, 160)]
    extracted_df = extract_main_text(
        make_df(spark, "html string, truth string", pages), model
    )
    assert_same_rows(
        extracted_df.select("truth", "text", "n_chars"),
        [(text, text, len(text)) for _, text in pages],
    )


def test_handles_edge_case_pages_and_conflicting_columns(spark, model):
    long_text = generate_text("long", 60_000)
    nested_html = (
        f"<article><h1>Deep</h1><p>{generate_text(1, 60)}</p>{'<div>' * 3000}</article>"
    )
    cases = [
        (None, ""),
        (None, ""),
        ("", ""),
        ("<script>", ""),
        (f"<article><p>{long_text}", long_text),
        (nested_html, f"Deep {generate_text(1, 60)}"),
    ]
    pages_df = make_df(
        spark,
        "page_id bigint, html string, Text string, n_chars string",
        [(None, html, "?", "?") for html, _ in cases],
    )

    assert_same_rows(
        extract_main_text(pages_df, model),
        [(None, html, text, len(text)) for html, text in cases],
    )
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_training_requires_a_labelled_page(spark):
    with pytest.raises(ValueError, match="labelled page"):
        fit_content_model(make_df(spark, LABELLED_SCHEMA, []))
