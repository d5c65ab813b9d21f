"""Tests for main-text extraction on synthetic HTML pages and the sample dataset."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podium.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
    extract_page_text,
)
from podium.llm.queries import extract_corpus_page_texts, read_corpus_table
from tests.helpers import assert_same_rows, fetch_sql_rows, physical_plan
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    prose,
    table,
)

PAGES_SCHEMA = "doc_id long, html string"
FIRST = prose(1, 40)
SECOND = prose(2, 40)
CHATTER = prose(3, 200)
LINKS = "<ul>" + '<li><a href="/?a>b">Some page</a>' * 8 + "</ul>"
BODY = f"<h1>A title here</h1>\n<p>{FIRST}</p>\n<p>{SECOND}"
ARTICLE = f"A title here\n\n{FIRST}\n\n{SECOND}"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article>{BODY}</article>
        <section id="comments"><article><p>{CHATTER}</article></section></main>
        <aside>{CHATTER}</aside><footer>Imprint</footer>""",
    "named": f"""<body class="has-sidebar"><div class="cookie-notice">{CHATTER}</div>
        <div class="post-content">{BODY}</div><div class=sidebar>{CHATTER}</div>""",
    "unnamed": f"<div>{LINKS}</div><div>{BODY}</div><div><div>All rights kept</div>{LINKS}</div>",
    "unnamed chatter": f"""<div><p>{prose(4, 15)}</div><div>{BODY}</div>
        <div>{f"<div><div>Someone</div><p>{prose(5, 25)}</div>" * 5}</div><div>{prose(6, 15)}""",
    "sections": f"<div><h1>A title here</h1><p>{FIRST}</div><div><p>{SECOND}</div>{LINKS}",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}</table>",
    "interrupted": f"""<article><header><h1>A title here</h1><span>By someone</span></header>
        <div class="share">{LINKS}</div><p>{FIRST}<div class="ad slot">{CHATTER}</div>
        <script>if (a<b) write("</p><p>x")</script><!-- <p>old --><p hidden>x<p>{SECOND}
        <form><label>Mail <input></label></form></article>""",
    "in a form": f"<FORM><nav>{LINKS}</nav><ARTICLE>{BODY}</ARTICLE><p>Search this site</FORM>",
}
EDGE_CASE_PAGES = {
    None: "",
    "": "",
    "<nav>Only a menu</nav><footer>and a footer</footer>": "",
    "no markup, 1 < 2 &amp; 3 > 2": "no markup, 1 < 2 & 3 > 2",
    "<p>un<b>bro</b>ken&nbsp;\n &eacute;&#x41;<br>&lt;i&gt;</b></div>": "unbroken éA <i>",
    "<article><p>see <a href=x>this</a></p><ul><li>one<li>two</ul>": "see this\n\none\n\ntwo",
    "<main>one<br>line<br> <br/>and another": "one line\n\nand another",
    "<div>tied one</div><div>tied two</div>": "tied one",
    '<article><p>kept</p><form action="/find/">Find</form><svg x="1"/><p>too': "kept\n\ntoo",
    f"<p>a &#{'1' * 5_000}; &#{'0' * 5_000}66;": "a \ufffd B",
    f"<div>{'山川' * 9}</div><div>{'日月' * 9}</div>": f"{'山川' * 9}\n\n{'日月' * 9}",
    "<p>cut off<script>var a": "cut off",
    "<p>cut off <a href='" + "<a " * 20_000: "cut off",
    "<article>" + "<p><b>word" * 20_000: "\n\n".join(["word"] * 20_000),
}


@pytest.fixture(scope="module")
def weights(spark, small_dir):
    return fit_weights(label_by_markup(read_corpus_table(spark, small_dir, "pages")))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    max_sum = max(sum(scores[start:end]) for start in bounds for end in bounds)
    assert sum(scores[i] for i in find_max_subarray(scores)) == max_sum


def test_only_word_weights_are_positive(weights):
    assert all(
        (weight > 0) == kind.endswith("word") for (_, kind), weight in weights.items()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(weights, layout):
    assert extract_page_text(LAYOUTS[layout], weights) == ARTICLE


def test_long_unmarked_boilerplate_is_treated_as_content(weights):
    page = f"<div><p>{prose(4, 18)}</div><div>{BODY}</div>"
    assert extract_page_text(page, weights) == f"{prose(4, 18)}\n\n{ARTICLE}"


def test_handles_edge_case_pages(spark, weights):
    rows = [*enumerate(EDGE_CASE_PAGES), (0, None)]
    result_df = extract_main_text(table(spark, rows, PAGES_SCHEMA), weights)
    assert collect_by_doc_id(result_df, "text") == ["", *EDGE_CASE_PAGES.values()]
    assert_extra_columns_preserved(result_df)
    assert "Exchange" not in physical_plan(result_df)
    empty_df = table(spark, [], PAGES_SCHEMA)
    untrained_weights = fit_weights(label_by_markup(empty_df, "doc_id"))
    assert extract_main_text(empty_df, untrained_weights).collect() == []


def test_training_on_custom_labels_changes_extracted_region(spark, weights):
    def make_page(text: str) -> str:
        return f"<div>Short head</div><div>{text}</div><hr><p>Fine print</p>"

    labelled_rows = [
        (make_page(prose(n)), f"Short head\n\n{prose(n)}") for n in range(50)
    ]
    labelled_rows += [(None, None), (make_page("x"), "not on the page")]
    custom_weights = fit_weights(
        table(spark, labelled_rows, "html string, content string")
    )
    assert extract_page_text(make_page(FIRST), weights) == FIRST
    assert (
        extract_page_text(make_page(FIRST), custom_weights) == f"Short head\n\n{FIRST}"
    )


def test_page_text_query_extracts_article_from_each_sample_page(spark, medium_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    articles = [
        (page_id, url, extract_article(page))
        for page_id, url, page in fetch_sql_rows(medium_dir, "FROM pages")
    ]
    assert_same_rows(
        extract_corpus_page_texts(spark, medium_dir),
        [(*row, len(row[2])) for row in articles],
    )
