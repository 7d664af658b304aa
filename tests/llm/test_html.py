"""Test HTML block parsing and main-text extraction on templates unseen in training. All pages are synthetic."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose
from tests.support.compare import as_dicts
from tillhouse.llm.html.blocks import parse_page
from tillhouse.llm.html.extraction import extract_main_text, fit_block_labeller
from tillhouse.llm.html.vectors import vectorise_blocks
from tillhouse.session import create_local_df

MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/b">Shop</a></ul>'
MALFORMED_HTML_FRAGMENTS = "< </ > <p> </p> <li> <a> </a> <nav> </nav> <![ <!-- <h1> <td> &# x <span class=ad>".split()

# Each template surrounds the main content, {title} and {body}, with boilerplate containing {other}.
TEMPLATES = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><div class="cookie-banner"><p>{{other}}</p>
        <button>OK</button></div><main><article><header><h1>{{title}}</h1></header>
        {{body}}<div class="ad">{{other}}</div>
        <section id="comments"><h2>Replies</h2><article><p>{{other}}</p></article></section></article>
        <aside><p>{{other}}</p></aside></main><form><label>Mail</label><input></form><footer>{{other}}</footer>""",
    "named divisions": f"""<div id="top-nav">{MENU}</div><div class="layout with-sidebar"><div class="postBody">
        <h1>{{title}}</h1>{{body}}</div><div class="sidebar"><p>{{other}}</p></div></div>
        <div class="comment-list"><p>{{other}}</p><p>{{other}}</p></div><div id="footer">{{other}}</div>""",
    "roles in a form": f"""<form><div role="navigation">{MENU}</div><div role="main"><h1>{{title}}</h1>{{body}}</div>
        <div role="contentinfo">{{other}}</div></form>""",
    "bare divisions": f"""<div>{MENU}</div><div><h1>{{title}}</h1>{{body}}</div>
        <div>{MENU}&copy; All rights reserved</div>""",
    "unmarked around an article": f"<div>{MENU}</div><article><h1>{{title}}</h1>{{body}}</article><div>{{other}}</div>",
    "table": f"<table><tr><td>{MENU}<td><h1>{{title}}</h1>{{body}}</table><center>&copy; Privacy | Terms</center>",
}


def pages(spark, htmls):
    return create_local_df(spark, enumerate(htmls), "page_id bigint, html string")


def filled(template, rng):
    """Fill the template with random text and return the HTML and its expected main text."""
    word_counts = [5, 60, *(rng.randint(10, 120) for _ in range(rng.randint(1, 8)))]
    title, *paragraphs = blocks = [
        " ".join(prose(rng, word_count).split()) for word_count in word_counts
    ]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return template.format(title=title, body=body, other=prose(rng, 25)), "\n\n".join(
        blocks
    )


@pytest.fixture(scope="module")
def labeller(spark):
    rng = Random(0)
    template = f"<nav>{MENU}</nav><article><h1>{{title}}</h1>{{body}}</article><footer>{{other}}</footer>"
    return fit_block_labeller(
        pages(spark, [filled(template, rng)[0] for _ in range(40)])
    )


def extract_texts(spark, labeller, htmls):
    return [
        row["text"]
        for row in as_dicts(extract_main_text(pages(spark, htmls), labeller))
    ]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a <b>b</b>c<br>d<p> e\n&amp;&nbsp;&#233;&lt;i&gt; ",
            ["a bc d", "e & é<i>"],
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- c --><p title="a>b">x',
            ["x"],
        ),
        ("<div>a<p>b</p>c</div></p></span>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            '<p>a<span hidden>b</span>c</p><div style="display: none"><p>d</p></div><svg><text>e</text></svg>',
            ["ac"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        ("a < b <![odd]> c", ["a < b c"]),
    ],
)
def test_splits_page_into_visible_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_parses_and_vectorises_malformed_html(fragments):
    page = parse_page(" ".join(fragments))
    assert len(vectorise_blocks([page])) == len(page.blocks)


@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_article_from_unseen_template(spark, labeller, name):
    rng = Random(1)
    htmls, texts = zip(
        *(
            filled(f"<html><body>{TEMPLATES[name]}</body></html>", rng)
            for _ in range(40)
        )
    )
    assert (
        sum(
            actual == expected
            for actual, expected in zip(extract_texts(spark, labeller, htmls), texts)
        )
        >= 38
    )


def test_extracts_expected_text_from_edge_case_pages(spark, labeller):
    paragraphs = [
        f"Paragraph {number} of a very long page." for number in range(30_000)
    ]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>End</footer>"
    nested_page = f"<article>{'<div>' * 5000}<p>Deep down, but an article all the same."
    htmls = [
        None,
        "",
        " \n",
        f"<nav>{MENU}</nav>",
        "<script>",
        long_page,
        nested_page,
        nested_page,
    ]
    expected = [
        *[""] * 5,
        "\n\n".join(paragraphs),
        *["Deep down, but an article all the same."] * 2,
    ]
    edge_case_df = pages(spark, htmls).selectExpr(
        "bigint(NULL) AS page_id", "html", "1 AS text", "'mine' AS doc_id"
    )
    assert [
        row["text"] for row in as_dicts(extract_main_text(edge_case_df, labeller))
    ] == expected


def test_labeller_can_be_trained_on_empty_input(spark):
    labeller = fit_block_labeller(pages(spark, []))
    html, text = filled(TEMPLATES["semantic"], Random(0))
    assert extract_texts(spark, labeller, [html]) == [text]
    assert extract_texts(spark, labeller, []) == []
