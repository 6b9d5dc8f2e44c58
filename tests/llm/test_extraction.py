"""Test main-text extraction on synthetic HTML pages with different layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelearn.llm.extraction import extract_main_text, fit_weights, self_labelled
from tablelearn.llm.extraction.scoring import (
    INITIAL_WEIGHTS,
    find_max_subarray,
    extract_page_text,
)
from tablelearn.llm.extraction.tokens import TokenKind, tokenize
from tablelearn.llm.queries import PAGES, page_main_texts
from tablelearn.operators.frames import create_local_df
from tests.llm.corpora import generate_text, with_conflicting_columns

LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{generate_text(n, 90)}</p></div>" for n in range(20, 25)
)
HTML_FRAGMENTS = """< > / p div ' " = <!-- &# x <nav> </nav> <article> </article> <a> <li> <p> </p>"""
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS_HTML}</nav></header><main><article><header>
        <h1>TITLE</h1></header>FIRST<aside>{generate_text(9, 40)}</aside>REST<footer>tags</footer></article>
        <section id="comments">{COMMENTS_HTML}</section></main><footer>{generate_text(8, 30)}</footer>""",
    "classes": f"""<div class="cookieNotice">{generate_text(7, 35)}</div><div class="page has-sidebar">
        <div class="post"><h1>TITLE</h1>FIRST<div class="ad">{generate_text(6, 25)}</div>REST</div>
        <div id="sidebar"><p>{generate_text(5, 50)}</div></div><form><label>{generate_text(4, 20)}</form>""",
    "anonymous": f"""<div><div>{LINKS_HTML}</div><div>{generate_text(7, 8)}</div></div>
        <div><h1>TITLE</h1>FIRSTREST</div><div><div>{LINKS_HTML}</div><p>{generate_text(6, 12)}</p></div>""",
    "unmarked remarks": f"<div><div><h1>TITLE</h1>FIRSTREST</div><div>{COMMENTS_HTML}</div></div>",
    "title apart": f"<div><h1>TITLE</h1><div>FIRSTREST</div></div><div>{LINKS_HTML}</div>",
    "table": f"""<table><tr><td>{LINKS_HTML}</td><td><h1>TITLE</h1>FIRSTREST</td></tr>
        <tr><td>{generate_text(3, 6)}</td></tr></table>""",
}


def make_page(template, seed):
    """Return a synthetic HTML page and its expected main text."""
    title, *blocks = [
        generate_text(seed * 10 + n, size) for n, size in enumerate((5, 60, 80, 40, 2))
    ]
    first, *rest = (
        f"<p>{block.replace(' ', ' <a href=/x>', 1)}</p>" for block in blocks
    )
    first, *rest = (re.sub(r"(/x>\w+)", r"\1</a>", block) for block in (first, *rest))
    body = (
        template.replace("TITLE", title)
        .replace("FIRST", first)
        .replace("REST", "".join(rest))
    )
    return f"<html><head><title>x y</title></head><body>{body}</body>", "\n".join(
        [title, *blocks]
    )


def extract_text(markup, weights=INITIAL_WEIGHTS):
    return extract_page_text(
        tokenize(markup), np.array([weights[kind] for kind in TokenKind])
    )


@pytest.fixture(scope="module")
def learned(spark, small_tables):
    return fit_weights(self_labelled(PAGES.load(spark, small_tables)))


@given(st.lists(st.integers(-5, 5), max_size=12))
@settings(database=None, deadline=None)
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(np.array(scores, float))
    bounds = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_learned_weights_generalise_to_other_layouts(learned, layout):
    markup, text = make_page(LAYOUTS[layout], 1)
    assert extract_text(markup, learned) == text


def test_learned_weights_are_positive_for_words_and_negative_for_tags(learned):
    assert learned != INITIAL_WEIGHTS
    assert [weight > 0 for weight in learned.values()] == [
        kind < TokenKind.INLINE_TAG for kind in TokenKind
    ]


def test_training_on_labelled_pages_corrects_initial_weights(spark):
    template = (
        f"<div><h2>TITLE</h2>FIRSTREST</div><div><p>{generate_text(2, 45)}</p></div>"
    )
    labelled_df = create_local_df(
        spark, [make_page(template, n) for n in range(20)], "html string, text string"
    )
    markup, text = make_page(template, 99)
    assert extract_text(markup) != text
    assert extract_text(markup, fit_weights(labelled_df)) == text


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a &amp; b&#33; &lt;p&gt; &am", "a & b! <p> &am"),
        (
            "<p> un<b>broken</b>\n\t <i> words </i><p>next<br>line",
            "unbroken words\nnext\nline",
        ),
        (
            '<script>x="</p>";y</script><!-- <p>no --><style>p{}</style><P TITLE="a>b">yes',
            "yes",
        ),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("<p>shown here <span hidden>not this</span> too</div></b>", "shown here too"),
        ("<p>cut short <script>never closed", "cut short"),
        ("<article>first one</article><article>other one</article>", "first one"),
        (
            "<form><h1>All</h1><p>of the page is in a form</form>",
            "All\nof the page is in a form",
        ),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_html_parsing_matches_browser_behaviour(markup, text):
    assert extract_text(markup) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split())))
@settings(database=None, deadline=None)
def test_parser_handles_malformed_html(fragments):
    assert "\n\n" not in extract_text("".join(fragments))


def test_extraction_handles_edge_case_rows(spark, learned):
    large_html = "<div>" * 5_000 + "<p>many words" * 20_000
    rows = [(None, None), (1, ""), (2, "<p>a b"), (2, "<p>a b"), (3, large_html)]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "text long, html string")
    )
    actual = [row.text for row in extract_main_text(pages_df, learned).collect()]
    assert actual == ["", "", "a b", "a b", "\n".join(["many words"] * 20_000)]
    assert fit_weights(self_labelled(pages_df.limit(0))) == INITIAL_WEIGHTS
    assert extract_main_text(pages_df.limit(0), learned).isEmpty()


def test_full_table_extraction_matches_article_text(spark, usual_tables):
    def get_article_text(markup):
        inner_html = re.search(
            "<article>(.*)</article>", markup or "<article></article>", re.S
        )[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = {
        row.page_id: get_article_text(row.html)
        for row in PAGES.load(spark, usual_tables).collect()
    }
    actual = page_main_texts(spark, usual_tables).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
