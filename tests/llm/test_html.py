"""Test main-text extraction on synthetic pages with different layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm.html_text import find_max_subarray, fit_token_weights, with_main_text
from tests.llm.corpus import collect_by_doc_id, generate_text
from tests.tables import create_df

MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
HEAD = '<!DOCTYPE html><html><head><title>Site</title><script>var p = "</p>";</script><style>p{}</style></head><body>'
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><main><article>{article}</article>
        <section><h2>Readers say</h2><p>{long}</p></section></main><aside>{short}</aside><footer>{short}</footer>""",
    "classes": """<div id="nav">{menu}</div><div class="cookie-notice">{short}</div><div class="has-sidebar">
        <div class="post">{article}</div></div><div class="comments"><p>{short}</p></div><form>{short}</form>""",
    "bare": """<div><div>Site</div></div><div>{menu}</div><div><div>{article}</div></div>
        <div>{menu}</div><div>{short}</div>""",
    "table": "<table><tr><td>{short}{menu}<td>{article}<td>{menu}</table><center>{short}</center>",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    title = generate_text(seed, 1 + seed % 5)
    first = generate_text(seed + 100, 60)
    second = generate_text(seed + 200, 40)
    article = f"""<h1>{title}</h1><p><b>{first}<br>
        <p>Fish &amp; <a href="/c" title="a > b">chi</a>ps&#33;\n {second}</p>
        <div class="ad">Buy now</div><!-- <p>hidden</p> --><p>{second}</p><ul><li>one<li>two</ul>
        <div class="share"><div><a href="/s">Share</a></div></div><p>End.</p>"""
    body = LAYOUTS[layout].format(
        menu=MENU,
        article=article,
        short=generate_text(seed + 300, 12),
        long=generate_text(seed + 400, 300),
    )
    return HEAD + body, "\n\n".join(
        [title, first, f"Fish & chips! {second}", second, "one", "two", "End."]
    )


def make_pages_df(spark, rows):
    return create_df(
        spark,
        "doc_id long, html string, truth string",
        ((doc_id, *row) for doc_id, row in enumerate(rows)),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for start in range(len(scores) + 1)
        for stop in range(start, len(scores) + 1)
    ]
    assert sum(scores[i] for i in find_max_subarray(scores)) == max(sums)


@pytest.mark.parametrize(
    ("layout", "labels"), [("semantic", None), ("bare", "truth"), ("bare", None)]
)
def test_weights_fitted_on_one_layout_generalize_to_others(spark, layout, labels):
    weights = fit_token_weights(
        make_pages_df(
            spark, [make_page(layout, seed) for seed in range(30)] + [(None, None)]
        ),
        labels,
    )
    assert bool(weights) == (layout == "semantic" or labels is not None)
    assert all(
        (weight > 0) == (kind == "word") for (_, _, kind), weight in weights.items()
    )
    held_out_pages = [
        make_page(name, seed) for name in LAYOUTS for seed in range(50, 55)
    ]
    result_df = with_main_text(make_pages_df(spark, held_out_pages), weights)
    assert collect_by_doc_id(result_df, "text", "n_chars") == [
        (expected, len(expected)) for _, expected in held_out_pages
    ]


def test_labels_determine_content_boundary(spark):
    html = "<p>" + generate_text(1, 30) + "</p>" + "<blockquote>Quote</blockquote>"
    for expected in (generate_text(1, 30), generate_text(1, 30) + "\n\nQuote"):
        labelled_df = make_pages_df(spark, [(MENU + html, expected)] * 50)
        assert (
            with_main_text(labelled_df, fit_token_weights(labelled_df, "truth"))
            .first()
            .text
            == expected
        )


def test_handles_malformed_and_very_long_pages(spark):
    paragraphs = [generate_text(seed, 30) for seed in range(5_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<header><h1>The name of the site</h1></header><nav>a menu</nav>", ""),
        ("plain 1 < 2 &lt;b&gt;", "plain 1 < 2 <b>"),
        (
            "<P>one<BR>line<br> <br>next</x></p></p><script>never closed",
            "one line\n\nnext",
        ),
        ("<p>cut off<a href='x", "cut off"),
        ("<p hidden>no</p><p>&#" + "9" * 5_000 + ";</p><!-- never closed", "\ufffd"),
        (
            "<p>a<span class=ad>x</span> b<p>c</p>d<aside>x</aside>e<footer>open",
            "a b\n\nc\n\nd\n\ne",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    assert collect_by_doc_id(
        with_main_text(make_pages_df(spark, cases), {}), "text"
    ) == [expected for _, expected in cases]
