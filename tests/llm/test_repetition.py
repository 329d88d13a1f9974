"""Tests for suffix arrays, the repetition signals derived from them, and repetition filtering."""

from __future__ import annotations

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.repetition import (
    RepetitionLimits,
    score_repetition,
    drop_repetitive,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_documents,
    passthrough_multiset,
    generate_text,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, -1]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(os.path.commonprefix(p)) for p in zip([[], *suffixes], suffixes)
    ]


def test_repetition_signals_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "é ", "#\n", "b\t", "\n"], k=k)) for k in range(120)
    ]
    texts = [
        *random_texts,
        *random_texts[50:53],
        "x " * 70,
        *[text for _, text in edge_case_documents()],
    ]
    scores_df = score_repetition(
        documents(spark, enumerate(texts)), RepetitionLimits(min_repeat=5)
    )
    for row, text in zip(scores_df.orderBy("doc_id").collect(), texts, strict=True):
        words = brute_force.split_words(text)
        lines = [
            line for line in (text or "").split("\n") if brute_force.split_words(line)
        ]
        repeated_positions = brute_force.repeated_window_positions(words, 5)
        assert row[1:8] == (
            len(words),
            len("".join(words)),
            (text or "").count("#"),
            len(lines) - len(set(lines)),
            len(brute_force.repeated_window_positions(words, 3)),
            sum(len(words[i]) for i in repeated_positions),
            brute_force.longest_repeat_length(words),
        )
        assert {
            start + n for start, length in row.repeat_spans for n in range(length)
        } == repeated_positions


def test_each_threshold_rejects_independently(spark):
    def make_text_with_repeat(repeat_len, filler_len):
        return f"{generate_text(1, repeat_len)} {generate_text(2, filler_len)} {generate_text(1, repeat_len)}"

    cases = [
        (generate_text(1, 49), True, False),
        (generate_text(1, 50), False, True),
        (make_text_with_repeat(30, 20), True, False),
        (make_text_with_repeat(20, 60), False, False),
        (make_text_with_repeat(14, 40), False, True),
        (make_text_with_repeat(250, 1500), False, False),
        (make_text_with_repeat(250, 5000), False, True),
        ("ha " * 200_000, True, False),
    ]
    scores_df = score_repetition(
        documents(spark, enumerate(text for text, *_ in cases))
    )
    actual = scores_df.orderBy("doc_id").select("base_failed", "kept").collect()
    assert actual == [tuple(expected) for _, *expected in cases]


def test_filter_preserves_all_input_columns(spark):
    rows = edge_case_documents()
    expected = [row for row in rows if len(brute_force.split_words(row[1])) >= 50]
    assert row_multiset(
        drop_repetitive(documents(spark, rows))
    ) == passthrough_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert not score_repetition(documents(spark, [])).collect()
