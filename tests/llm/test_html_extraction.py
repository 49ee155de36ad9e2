"""Test marginals against brute-force enumeration, and extraction on synthetic held-out pages."""

import math
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcast.llm import html_extraction
from loadcast.llm.html_extraction import (
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from loadcast.llm.html_tree import TEXT, parse_page
from loadcast.llm.page_layouts import generate_synthetic_pages
from loadcast.llm.tree_model import TreeModel
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, create_df

FIRST, SECOND, OTHER, LONG = (
    " ".join(generate_text(seed, count).split())
    for seed, count in enumerate((70, 45, 25, 200))
)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
BODY = f"<h1>The title</h1><p>{FIRST}<h2>A part</h2><p>Yes.</p><p>{SECOND}</p>"
MAIN_TEXT = f"The title\n{FIRST}\nA part\nYes.\n{SECOND}"
COMMENTS_HTML = f'<div class="comment"><b>A reader</b><p>{LONG}</p></div>' * 6

LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Site</a></h1><p>{OTHER}</header>
        <nav><ul>{LINKS}</ul></nav><main><article>{BODY}</article></main>
        <aside><p>{LONG}</aside><footer>{OTHER}</footer>""",
    "named": f"""<div id="topNav"><ul>{LINKS}</ul></div><div class="cookie_notice">{OTHER}</div>
        <div class="wrap has-sidebar"><div class="post">{BODY}</div>
        <div class="sidebar"><h3>About</h3><p>{LONG}</p></div></div><div id="foot">{OTHER}</div>""",
    "unnamed": f"""<div class="c1"><ul>{LINKS}</ul></div><div class="c2">{OTHER}</div>
        <div class="c3"><div class="c4">{BODY}</div><div class="c5"><h3>More</h3><ul>{LINKS}</ul>
        </div></div><div class="c6">{OTHER}</div>""",
    "long comments": f'<div class="story">{BODY}</div><div id="comments">{COMMENTS_HTML}</div>',
    "unnamed comments": f"""<div>{BODY}</div>
        <div><h3>Yours</h3>{COMMENTS_HTML.replace("comment", "k")}</div>""",
    "furniture inside": f"""<article>{BODY.replace("<h2>", f'<div class="ad">{OTHER}</div><h2>')}
        <aside>{OTHER}</aside><form><label>{OTHER}</label><input></form><footer>{OTHER}</footer>
        <section class="comments">{COMMENTS_HTML}</section></article>""",
    "teaser": f"<div>{BODY}</div><aside><article><h2>Next</h2><p>{LONG}</article></aside>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td colspan=2>{OTHER}</table>",
    "one form": f"<form><ul>{LINKS}</ul><div>{BODY}</div><div class=footer>{OTHER}</div></form>",
    "flat": f"<nav>{LINKS}</nav>{BODY}<footer>{OTHER}</footer>",
    "bare": BODY,
}
TAGS = "p a b h1 h2 li ul td tr table div br svg script button article body".split()
TAG_SOUP = [
    *(
        template.format(tag)
        for tag in TAGS
        for template in ("<{}>", "</{}>", "<{} hidden>", "<{}/>")
    ),
    *["text "] * 20,
    *"< > </ <! <![ <!-- --> <? & &# ' \" =".split(),
]


@pytest.fixture(scope="module")
def model():
    return train_extractor()


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp; b&nbsp;&#x41;&eacute;\n\t<b>c</b>d</p>", ["a & b Aé cd"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>x -->y",
            ["y"],
        ),
        (
            "<p><b>one<br><p>two<br>more<br> <br>three</div></b>",
            ["one", "two more", "three"],
        ),
        ("<div>a<p>b</p>c<hr>d<ul><li>e<li>f</ul></div>", list("abcdef")),
        (
            "<p hidden>x<p>y<span style='display: none'>z</span><svg><text>w</svg>",
            ["y"],
        ),
        ("<b><div>one</b> block</div>1 < 2 <![odd[ x ]]>", ["one block", "1 < 2"]),
        ("<p>&#" + "9" * 5000 + ";&#xD800;", ["\N{REPLACEMENT CHARACTER}" * 2]),
        ("<p>cut off <a href='x", ["cut off"]),
        ("<p>cut off <!-- in a comment", ["cut off"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_visible_text_blocks(html, blocks):
    assert [node.text for node in parse_page(html) if node.tag == TEXT] == blocks


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TAG_SOUP), max_size=25).map("".join))
def test_parses_malformed_html_into_valid_tree(html):
    nodes = parse_page(html)
    assert all(0 <= node.parent < index for index, node in enumerate(nodes) if index)
    assert nodes[0].chars == sum(len(node.text) for node in nodes)


def test_message_passing_marginals_match_brute_force():
    nodes = parse_page("<div><p>a</p>b</div><h1>c</h1>")
    rng = np.random.default_rng(0)
    names = sorted({name for node in nodes for name in node.features})
    weights = rng.normal(0, 0.5, (len(names), 3))
    couplings = rng.normal(0, 1, (3, 3))
    model = TreeModel(
        {name: index for index, name in enumerate(names)}, weights, couplings
    )

    totals = np.zeros((len(nodes), 3))
    for states in product(range(3), repeat=len(nodes)):
        score = 0
        for node, state in zip(nodes, states):
            score += sum(weights[names.index(name), state] for name in node.features)
            score += couplings[states[node.parent], state] if node.depth else 0
        totals[range(len(nodes)), states] += math.exp(score)
    expected = np.vstack([totals / totals[0].sum()] * 2)
    assert model.marginals([nodes, nodes]) == pytest.approx(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layout(model, layout):
    assert predict_main_texts(model, [LAYOUTS[layout]]) == [MAIN_TEXT]


def test_held_out_layouts_are_extracted_accurately(model):
    htmls, labels = zip(*generate_synthetic_pages(300, seed=1))
    overlap_chars = total_chars = 0
    for predicted, expected in zip(predict_main_texts(model, htmls), labels):
        predicted = set(predicted.split("\n"))
        expected = set(expected.split("\n"))
        overlap_chars += sum(map(len, predicted & expected))
        total_chars += sum(map(len, [*predicted, *expected]))
    assert 2 * overlap_chars / total_chars > 0.97


def test_learns_main_content_from_labels(spark):
    rows = [
        (f"<nav>menu {n}</nav><article>{FIRST}</article>", f"menu {n}")
        for n in range(9)
    ]
    labelled_df = create_df(
        spark, [*rows, (None, "x"), ("x", None)], "html STRING, main_text STRING"
    )
    nav_model = train_extractor(labelled_df, drawn=0)
    assert predict_main_texts(
        nav_model, [f"<nav>unseen</nav><article>{SECOND}</article>"]
    ) == ["unseen"]


def test_labels_single_article_pages_from_markup(spark):
    pages_df = create_df(
        spark, [(html,) for html in [*LAYOUTS.values(), None]], "html STRING"
    )
    labelled_rows = html_extraction.label_by_markup(pages_df).collect()
    assert [row.main_text for row in labelled_rows] == [MAIN_TEXT] * 2


def test_extracts_text_from_edge_case_pages(spark, model):
    cases = [
        *(
            (1, None, None, ""),
            (2, "u", "", ""),
            (3, "u", f"<nav><ul>{LINKS}</ul></nav>", ""),
        ),
        *[(None, "u", LAYOUTS["semantic"], MAIN_TEXT)] * 2,
        (4, "u", "<div>" * 3000 + f"<article>{BODY}", MAIN_TEXT),
        (5, "u", "<article>" + f"<p>{FIRST}" * 5000, "\n".join([FIRST] * 5000)),
    ]
    pages_df = create_df(
        spark, cases, "page_id BIGINT, url STRING, html STRING, text STRING"
    )
    extracted_df = extract_main_text(pages_df, model)
    assert_same_rows(
        extracted_df.collect(),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )
    assert extract_main_text(pages_df.limit(0), model).collect() == []
