"""Tests for HTML main text extraction. All pages and user comments in this file are synthetic."""

import html
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.html.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    html_to_main_text,
)
from tablewright.llm.html.min_cut import find_source_side
from tablewright.storage import create_local_table
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    read_sample_rows,
    with_colliding_columns,
)

TITLE = "A title"
FIRST = generate_text(1, 110) + "."
SHORT = "Yes."
LAST = generate_text(2, 45) + "."
ARTICLE = "\n\n".join([TITLE, FIRST, SHORT, LAST])
PARAGRAPHS = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
BODY = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 3)}</a>" for n in range(6))
    + "</ul>"
)
USER_COMMENTS = "".join(
    f"<div><b>someone</b><p>{generate_text(10 + n, 70)}.</p></div>" for n in range(3)
)
BLURB = f"<p>{generate_text(3, 30)}.</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<section id=comments>{USER_COMMENTS}</section></main><aside>{BLURB}</aside><footer>{BLURB}",
    "classes": f"<div class='cookie-bar'>{BLURB}</div><div class='page has-sidebar'>"
    f"<div id=mainContent>{BODY}</div><div class=sidebar>{BLURB}</div></div>",
    "anonymous": f"<div>{LINKS}</div><div><div>{BODY}</div><div>{BLURB}{LINKS}</div></div>"
    "<div>© 2020 Someone. All rights reserved.</div>",
    "unmarked comments": f"<div class=x1>{BODY}</div><div class=x2>{USER_COMMENTS}</div>",
    "comments heading": f"<div>{BODY}<h3>3 Comments</h3>{USER_COMMENTS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{BLURB}<tr><td>Privacy policy</table>",
    "form around all": f"<form><div class=menu>{LINKS}</div><div>{BODY}</div></form>",
    "unclosed menu": f"<nav>{LINKS}<article>{BODY}</article><footer>{BLURB}</footer>",
    "inserts": f"<article><header><h1>{TITLE}</h1><p class=byline>By someone</p></header>"
    f"<p>{FIRST}<div class=ad>{BLURB}</div><p>{SHORT}<form><label>Mail</label>{BLURB}</form>"
    f"<p>{LAST}<span class='sponsored'>Buy</span></p><p hidden>secret</p>{LINKS}</article>",
    "line breaks": f"<div>{LINKS}</div><div><h1>{TITLE}</h1>{FIRST}<br><br>{SHORT}<br> <br>{LAST}",
    "sections": f"<div>{LINKS}</div><div><h1>{TITLE}</h1><div><p>{FIRST}</p><p>{SHORT}</p></div>"
    f"<div><p>{LAST}</p></div></div>",
    "uneven sections": f"<div>{LINKS}</div><div><h1>{TITLE}</h1><section><div>{FIRST}</div>"
    f"<div>{SHORT}</div></section><section><div>{LAST}</div></section></div>",
    "misnamed wrapper": f"<div class='content-sidebar-wrap'><div class=entry><h2>{TITLE}</h2>"
    f"{PARAGRAPHS}</div><div class=sidebar>{BLURB}</div></div>",
    "comments in main": f"<main><article>{BODY}</article><div class=x9>{USER_COMMENTS}</div></main>",
    "teasers": f"<article>{BODY}</article><div><article><h2><a href=/x>More</a></h2>{BLURB}",
}


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_cost_matches_brute_force(seed):
    rng = random.Random(seed)
    terminals = [rng.randint(-9, 9) for _ in range(8)]
    edges = [(*rng.sample(range(8), 2), rng.randint(0, 6)) for _ in range(14)]

    def compute_cut_cost(labels) -> int:
        terminal_cost = sum(
            abs(value)
            for value, label in zip(terminals, labels)
            if (value > 0) != label
        )
        return terminal_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )

    assert compute_cut_cost(find_source_side(terminals, edges)) == min(
        map(compute_cut_cost, product([False, True], repeat=8))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        html_to_main_text(f"<html><head><title>T</title></head><body>{LAYOUTS[layout]}")
        == ARTICLE
    )


def test_keeps_link_block_only_between_content_blocks():
    link = "<p><a href='/x'>the report</a></p>"
    assert "the report" in html_to_main_text(
        f"<article><p>{FIRST}</p>{link}<p>{LAST}</p></article>"
    )
    assert "the report" not in html_to_main_text(
        f"<article>{PARAGRAPHS}<div>{link}</div></article>"
    )


def test_strips_markup_and_decodes_entities_once():
    page = (
        "<script>s = '</p><p>no'</script><style>p {}</style><article><!-- <p>no</p> -->"
        "<P title='a > b'>Caf&eacute; <b>un</b>broken\n\t&amp;lt; 1 < 2<br>&#x1F600;&#65;&nbsp;</P>"
    )
    assert html_to_main_text(page) == "Café unbroken &lt; 1 < 2 😀A"


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>", "".join(LAYOUTS.values())) + [*"<>&'= a"]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(parts):
    text = html_to_main_text("".join(parts))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_main_text_job_extracts_article_from_sample_pages(spark, sample_dir):
    rows_by_page_id = {
        row.page_id: row for row in jobs.main_text(spark, sample_dir).collect()
    }
    for page in read_sample_rows(sample_dir, "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        ]
        text = "\n\n".join(filter(None, blocks))
        assert rows_by_page_id[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_block_classifier_learns_from_markup(spark):
    main_html = f"<p>{FIRST}</p>" + "<p>They asked us to subscribe.</p>" * 20
    pages = create_local_table(
        spark, [(1, f"<main>{main_html}</main>")], "page_id long, html string"
    )
    assert (
        fit_block_classifier(pages).reads_like_notice > PRIOR_WEIGHTS.reads_like_notice
    )
    assert fit_block_classifier(pages.limit(0)) == PRIOR_WEIGHTS


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = "\n\n".join(f"Paragraph {n}." for n in range(20_000))
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("Just text.", "Just text."),
        ("Just text.", "Just text."),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 20_000 + BODY + "</span>" * 20_000, ARTICLE),
        ("<p>" + long_text.replace("\n\n", "<p>"), long_text),
    ]
    pages = create_local_table(
        spark, [(None, page) for page, _ in cases], "page_id long, html string"
    )
    rows = extract_main_text(
        with_colliding_columns(pages, "text"), fit_block_classifier(pages)
    ).collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for _, text in cases
    ]
    assert_colliding_columns_preserved(rows)
    assert extract_main_text(pages.limit(0)).collect() == []
