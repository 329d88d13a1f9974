"""Tests for main text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.extraction import (
    TokenWeights,
    find_max_score_region,
    extract_main_text,
    fit_weights,
    build_pseudo_labels,
)
from tests.llm.corpora import (
    row_multiset,
    generate_text,
    sample,
    with_conflicting_columns,
)
from tests.support import make_df

A = generate_text(1, 40)
B = generate_text(2, 30)
NOISE = generate_text(3, 25)
MENU = "<ul>" + "<li><a href='/x'>Some section</a>" * 6 + "</ul>"

LAYOUTS = [
    (
        f"<p>a&nbsp;&amp;lt; &#x1F600;\n w<b>or</b>d<br>1 < 2<p>{A}",
        f"a &lt; 😀 word 1 < 2 {A}",
    ),
    (
        f"<title>x</title><SCRIPT>a='</p><p>no'</SCRIPT><!-- <p>no --><p title='a>b'>{A}<!-- no",
        A,
    ),
    (
        f"<header>{NOISE}</header><article><header><h1>Title</h1></header><p>{A}"
        f"<div class='ad-slot'><div>{NOISE}</div></div><p class=share>Share"
        f"<p>{B}<ul><li>x<li>y</ul>"
        f"<section id=userComments><article><p>{NOISE}</article></section></article><p>{NOISE}",
        f"Title {A} {B} x y",
    ),
    (
        f"<div class='has-sidebar'><div>{MENU}</div><div><h2>Title</h2><p>{A}</p><p>{B} "
        f"<a href=/>link</a></p></div><div>{MENU}</div><div>All rights reserved</div></div>",
        f"Title {A} {B} link",
    ),
    (f"<form><main><p>{A}<form>{NOISE}</form><p hidden>no</p></main>{NOISE}</form>", A),
    (f"<div><p>{A}<p>{B}</div><div><article>A teaser</article></div>", f"{A} {B}"),
    (f"<article><p>{A}<table><tr><td>1<td>2<tr><td>3</table></article>", f"{A} 1 2 3"),
    (
        f"<div><p>{NOISE}</div><div id=mainContent>{MENU}<p>{A}{MENU}</div><div>{NOISE}</div>",
        A,
    ),
    (f"<nav>{NOISE}</nav><footer>{NOISE}", ""),
    (
        "<div>" * 20_000 + f"<p>{A}</p>" * 3000 + "</span>" * 20_000,
        " ".join([A] * 3000),
    ),
    ("just words", "just words"),
    ("<p> </p><", "<"),
    ("", ""),
    (None, ""),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, page_id="bigint", url="string", html="string")
    )


@pytest.fixture(scope="module")
def learned(spark, sample_tables):
    return fit_weights(
        build_pseudo_labels(queries.read(spark, str(sample_tables / "sf0.01"), "pages"))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_score_region_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_max_score_region(scores)]) == max(sums)


def test_learned_weights_are_negative_only_for_tags(learned):
    assert learned.learned
    for (_, token_type), weight in learned.learned.items():
        assert (weight < 0) == token_type.startswith("<")


@pytest.mark.parametrize("is_trained", [False, True])
def test_handles_varied_layouts_and_malformed_html(spark, learned, is_trained):
    pages_df = make_pages_df(
        spark, [(n, None, page) for n, (page, _) in enumerate(LAYOUTS)]
    )
    extracted_df = extract_main_text(
        pages_df, learned if is_trained else TokenWeights()
    ).orderBy("page_id")
    assert [row[2:] for row in extracted_df.collect()] == [
        (text, len(text)) for _, text in LAYOUTS
    ]


def test_learns_layout_without_semantic_markup_from_labels(spark):
    def make_labeled_page(seed):
        rng = random.Random(seed)
        lines = [
            generate_text(10 * seed + line, rng.randint(2, 12)) for line in range(5)
        ]
        body = "".join(f"<div>{line}</div>" for line in lines)
        return (
            seed,
            f"{MENU}<p>{generate_text(-seed, 9)}</p>{body}<p>{NOISE}</p>",
            " ".join(lines),
        )

    schema = {
        "page_id": "bigint",
        "html": "string",
        "main_text": "string",
        "url": "string",
    }
    pages_df = make_df(
        spark, [*map(make_labeled_page, range(1, 121)), (0, None, None)], **schema
    )
    holdout_df = pages_df.filter("page_id > 80")

    def count_correct(weights):
        actual = row_multiset(extract_main_text(holdout_df, weights), "page_id", "text")
        return (actual & row_multiset(holdout_df, "page_id", "main_text")).total()

    assert count_correct(TokenWeights()) < 5
    assert count_correct(fit_weights(pages_df.filter("page_id <= 80"))) == 40


def test_query_extracts_each_sample_article(spark, sample_tables):
    expected = Counter()
    for page_id, url, page in sample(
        sample_tables / "sf0.01", "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0]
        )
        text = " ".join(html.unescape(article).split())
        expected[page_id, url, text, len(text)] += 1
    assert (
        row_multiset(queries.main_texts(spark, str(sample_tables / "sf0.01")))
        == expected
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_nulls_duplicates_and_empty_input(spark, copies):
    pages_df = make_pages_df(spark, [(None, None, None)] * copies)
    extracted_df = extract_main_text(
        pages_df, fit_weights(build_pseudo_labels(pages_df))
    )
    assert extracted_df.collect() == [(None, None, "", 0)] * copies
