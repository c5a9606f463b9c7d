"""Test the min cut against brute force, and main-text extraction on held-out layouts.

All pages and reader comments here are synthetic test data.
"""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spinledger.llm.block_features import extract_block_features
from spinledger.llm.extraction import (
    DEFAULT_WEIGHTS,
    extract_page_text,
    fit_block_classifier,
    label_blocks,
    extract_main_text,
    get_ground_truth_labels,
)
from spinledger.llm.min_cut import find_source_side
from spinledger.llm.page_blocks import parse_page
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.llm.layouts import BODY_LAYOUTS, PAGE_LAYOUTS, random_page
from tests.support import make_df

HEADLINE = "Fish & chips"
PARAGRAPHS = [
    f"{random_text(1, 60)}.",
    "Yes",
    f"{random_text(2, 45)}.",
    f"{random_text(3, 30)}.",
    "The end.",
]
ARTICLE = "\n\n".join([HEADLINE, *PARAGRAPHS])


def wrapped(tag: str, texts: list[str]) -> str:
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>\n" for text in texts)


TEMPLATE_PARTS = {
    "h1": "<h1>Fish &amp;\n chips</h1>",
    "body": wrapped("p", PARAGRAPHS),
    "first": wrapped("p", PARAGRAPHS[:2]),
    "rest": wrapped("p", PARAGRAPHS[2:]),
    "lead": wrapped("p", PARAGRAPHS[:1]),
    "later": wrapped("p", PARAGRAPHS[1:]),
    "divs": wrapped("div", PARAGRAPHS),
    "unclosed": "".join(f"<P><b>{text}<br>" for text in PARAGRAPHS),
    "menu": wrapped(
        "li",
        [f'<a href="/{n}" title="a > b">{random_text(n, 2)}</a>' for n in range(6)],
    ),
    "blurb": f"{random_text(4, 25)}.",
    "comments": wrapped("p", [f"{random_text(seed, 90)}." for seed in range(5, 11)]),
    "cards": wrapped(
        "div", [f"<h4>Ann</h4><p>{random_text(seed, 50)}.</p>" for seed in range(5, 8)]
    ),
    "boxed": wrapped("div", [f"<p>{text}</p>" for text in PARAGRAPHS]),
    "broken": "<br>\n<br />".join(text.replace(" ", "<br>", 1) for text in PARAGRAPHS),
    "legal": "&copy; 2020 Example. All rights reserved.",
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header><main><article>
        <header>{h1}<p>By Ann</p></header>{first}<aside><p>{blurb}</p></aside>{rest}
        <form><label>{blurb}</label><button>Send</button></form><footer>{blurb}</footer></article>
        <section id="comments"><article>{comments}</article></section></main>
        <footer>{legal}</footer>""",
    "class names": """<div class="page has-sidebar"><div class="cookieNotice">{blurb}</div>
        <div class="post">{h1}<div class="post-body">{first}<div class="ad-slot">{blurb}</div>
        <p style="display: none">{blurb}</p>{rest}</div></div>
        <div id="sidebar">{blurb}</div></div>""",
    "no hints": """<div><ul>{menu}</ul></div><div><p>{blurb}</p></div><div><div>{h1}{body}</div>
        <div><h3>Your say</h3>{comments}</div></div><div>{legal}</div>""",
    "divs as paragraphs": "<div><ul>{menu}</ul></div><div>{h1}{divs}</div><div>{legal}</div>",
    "table": """<form><table><tr><td><ul>{menu}</ul><td>{h1}{unclosed}<td>{blurb}
        <tr><td>{legal}</table></form>""",
    "sections": """<ul>{menu}</ul><div>{h1}<section>{first}</section><section>{rest}</section></div>
        <div>{legal}</div>""",
    "nameless comments inside": "<div><p>Back home</p>{h1}{body}<div>{cards}</div></div>",
    "wrapped paragraphs": "<div><p>{blurb}</p></div><div>{h1}{boxed}</div><div>{legal}</div>",
    "blank lines": "<div>{blurb}</div>{h1}<div>{broken}</div><div>{legal}</div>",
    "flat": "<ul>{menu}</ul>{h1}{body}<ul>{menu}</ul><footer>{legal}",
    "marked layout below the site's name": """<header><h1>Site</h1></header>
        <div class="layout sidebar-left"><div id="sidebar">{blurb}</div>
        <div>{h1}{body}</div></div>""",
    "marked article with longer comments": """<article class="post comments-open">{h1}{body}
        </article><section id="comments"><h1>Comments</h1>{comments}</section>""",
    "headline repeated in a teaser": """<aside><h4><a href="/">Fish &amp; chips</a></h4>{comments}
        </aside><div>{h1}{body}</div>""",
    "lead apart from the body": """<nav>{menu}</nav><main><div>{h1}{lead}</div><div>{later}</div>
        </main><footer>{legal}</footer>""",
    "players and icons": """<article>{h1}{first}<video>{blurb}</video><audio>{blurb}</audio><svg/>
        {rest}</article>""",
}
EXTRA_PARAGRAPHS = [f"{random_text(seed, 40)}." for seed in range(20, 26)]
# Article continuations that resemble boilerplate, as (markup, expected text blocks).
CONTINUATION_CASES = {
    "like boxes": (
        wrapped(
            'div class="section"',
            [wrapped("p", EXTRA_PARAGRAPHS[:3]), wrapped("p", EXTRA_PARAGRAPHS[3:])],
        ),
        EXTRA_PARAGRAPHS,
    ),
    "a discussion": (
        wrapped('section id="discussion"', [wrapped("p", EXTRA_PARAGRAPHS[:2])]),
        EXTRA_PARAGRAPHS[:2],
    ),
    "related work": (
        wrapped(
            'section id="related-work"',
            ["<h2>Related work</h2>" + wrapped("p", EXTRA_PARAGRAPHS[:2])],
        ),
        ["Related work", *EXTRA_PARAGRAPHS[:2]],
    ),
    "side effects": (
        wrapped(
            'div id="side-effects"',
            ["<h2>Side effects</h2>" + wrapped("p", EXTRA_PARAGRAPHS[:2])],
        ),
        ["Side effects", *EXTRA_PARAGRAPHS[:2]],
    ),
    "a marked link": (
        '<p>The mayor <a class="popup">Ann Lee</a> did not agree.</p>',
        ["The mayor Ann Lee did not agree."],
    ),
    "a recipe": (
        f"<ul>{wrapped('li', ['2 eggs', '12 cookies'])}</ul>",
        ["2 eggs", "12 cookies"],
    ),
    "code": (
        '<pre><span class="comment"># add one</span> x += 1</pre>',
        ["# add one x += 1"],
    ),
}
MALFORMED_HTML_FRAGMENTS = (
    "<p> </p> <a </div> <li> <!-- > < = \" ' &#x &#1; x <script>".split()
)
HEAD = """<!DOCTYPE html><html><head><title>Fish &amp; chips | Site</title><style>p{}</style>
    <script>if (a < b) write("</p><p>no")</script></head><body><!-- <p>no</p> -->"""
PAGES = {
    name: HEAD + layout.format(**TEMPLATE_PARTS) for name, layout in LAYOUTS.items()
}


@pytest.fixture(scope="module")
def trained(spark):
    rows = [
        (1, PAGES["semantic"]),
        (1, PAGES["semantic"]),
        (2, None),
        (None, "<p>no id"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, rows, "page_id long, html string"), "features", "row"
    )
    return fit_block_classifier(pages)


def test_min_cut_matches_brute_force_labelling():
    rng = random.Random(1)
    for _ in range(300):
        preferences = [rng.randint(-6, 6) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 4))
            for _ in range(rng.randint(0, 12))
        ]

        def labelling_cost(labels):
            unary_cost = sum(
                max(-p if label else p, 0) for p, label in zip(preferences, labels)
            )
            return unary_cost + sum(
                c for a, b, c in edges if labels[a] != labels[b]
            ), sum(labels)

        expected = min(product([False, True], repeat=7), key=labelling_cost)
        assert tuple(find_source_side(preferences, edges)) == expected


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(trained, layout):
    assert trained != DEFAULT_WEIGHTS
    assert extract_page_text(PAGES[layout]) == ARTICLE
    assert extract_page_text(PAGES[layout], trained) == ARTICLE


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize("sequel", CONTINUATION_CASES)
def test_boilerplate_hints_do_not_truncate_article(trained, sequel, box):
    markup, blocks = CONTINUATION_CASES[sequel]
    page = f"{HEAD}<{box}>{TEMPLATE_PARTS['h1']}{TEMPLATE_PARTS['body']}{markup}</{box}><footer>{TEMPLATE_PARTS['legal']}"
    assert extract_page_text(page, trained).split("\n\n") == [
        HEADLINE,
        *PARAGRAPHS,
        *blocks,
    ]


def fit_classifier_on_examples(
    spark, examples: list[tuple[str, str]]
) -> tuple[float, ...]:
    rows = [(page_id, *example) for page_id, example in enumerate(examples)]
    pages = make_df(spark, rows, "page_id long, html string, text string")
    return fit_block_classifier(pages, len(rows), articles=pages)


def test_default_weights_match_fit_on_labelled_pages(spark):
    weights = fit_classifier_on_examples(
        spark, [random_page(seed) for seed in range(3000)]
    )
    assert weights == pytest.approx(DEFAULT_WEIGHTS, abs=0.006)


def test_fitted_weights_generalise_to_held_out_layouts(spark):
    weights = fit_classifier_on_examples(
        spark,
        [random_page(n, PAGE_LAYOUTS[:-1], BODY_LAYOUTS[:-1]) for n in range(600)],
    )
    held_out = [random_page(n, PAGE_LAYOUTS[-1:]) for n in range(600, 900)]
    held_out += [random_page(n, bodies=BODY_LAYOUTS[-1:]) for n in range(900, 1200)]
    true_labels = []
    min_cut_labels = []
    baseline_labels = []
    for page, article in ((parse_page(html), article) for html, article in held_out):
        true_labels.append(get_ground_truth_labels(page, article))
        min_cut_labels.append(label_blocks(page, weights))
        baseline_labels.append(
            list(np.array(extract_block_features(page)) @ weights > 0)
        )
    is_content = np.concatenate(true_labels)
    is_extracted = np.concatenate(min_cut_labels)
    assert (
        is_content[is_extracted].mean() > 0.94
        and is_extracted[is_content].mean() > 0.96
    )
    assert (
        is_extracted[is_content].mean()
        > np.concatenate(baseline_labels)[is_content].mean()
    )


def test_ambiguous_block_takes_label_of_neighbours():
    ambiguous_block = '<p><a href="/more">bade fi go hu</a></p>'
    text_in_context = extract_page_text(
        f"<div>{TEMPLATE_PARTS['first']}{ambiguous_block}{TEMPLATE_PARTS['rest']}</div>"
    )
    assert (
        "bade fi go hu" in text_in_context
        and extract_page_text(f"<div>{ambiguous_block}</div>") == ""
    )


def test_subheading_anchor_id_is_not_a_boilerplate_hint():
    anchored_heading = '<h2 id="side-effects">Side effects</h2>'
    boilerplate_heading = '<h3 id="reply-title">Reply</h3>'
    page = f"<article>{TEMPLATE_PARTS['first']}{anchored_heading}{TEMPLATE_PARTS['rest']}{boilerplate_heading}</article>"
    assert extract_page_text(page).split("\n\n") == [
        *PARAGRAPHS[:2],
        "Side effects",
        *PARAGRAPHS[2:],
    ]


def test_page_without_article_returns_empty_text():
    page = """<title>Site</title><div id="masthead"><h1>Site</h1><p>{blurb}</p></div>
        <div id="comments">{comments}</div>"""
    assert extract_page_text(page.format(**TEMPLATE_PARTS)) == ""


@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_and_very_long_pages(spark):
    paragraphs = [f"{random_text(seed, 8)}." for seed in range(20_000)]
    expected = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "bare &lt;text&gt;,  1 < 2": "bare <text>, 1 < 2",
        "<p>&#" + "9" * 5000 + ";": "�",
        "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
        f"<article>{wrapped('p', paragraphs)}": "\n\n".join(paragraphs),
    }
    pages = make_df(spark, [(html,) for html in expected], "html string")
    assert dict(pages.select("html", extract_main_text("html")).collect()) == expected


def test_empty_input_returns_default_weights(spark):
    pages = make_df(spark, [], "page_id long, html string")
    assert fit_block_classifier(pages) == DEFAULT_WEIGHTS
    assert pages.select(extract_main_text("html")).collect() == []
