"""Tests for line-window deduplication against a sequential reference implementation."""

from __future__ import annotations

import random

import pytest

from orderloom.llm.lines import remove_repeated_lines, deduplicate_document_lines
from tests.llm.brute_force import deduplicate_lines
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_documents,
    passthrough_multiset,
    generate_text,
)


@pytest.mark.parametrize("window", [1, 3])
def test_line_deduplication_matches_sequential_reference(
    spark, without_broadcasts, window
):
    rng = random.Random(window)
    footer = "\nhome\nabout\ncontact"
    lines = ["a", "b", " b\r", "c", "d", "e", "f", "g", "", " \t"]
    texts = [
        "\n".join(rng.choices(lines, k=k % 15)) + footer * (k % 2) for k in range(200)
    ]
    documents_df = documents(spark, reversed(list(enumerate(texts))))
    actual = remove_repeated_lines(documents_df, window).orderBy("doc_id").collect()
    assert [row.text for row in actual] == deduplicate_lines(texts, window)


def test_merges_overlapping_windows_and_keeps_two_line_matches(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\n\nb\nc\nd\ny"), (3, "a\nb\nz\nc\nd")]
    actual = remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert actual == [
        (*rows[0], 4, 0, []),
        (2, "x\ny", 6, 4, [1, 2, 3, 4, 5]),
        (*rows[2], 5, 0, []),
    ]


def test_deduplicates_document_with_many_lines(spark):
    text = "\n".join(map(str, range(60_000)))
    actual = remove_repeated_lines(documents(spark, [(1, f"{text}\n{text}")])).first()
    assert actual.text == text


def test_preserves_edge_case_columns_and_drops_emptied_documents(spark):
    rows = edge_case_documents()
    trimmed_rows = [(2**62, generate_text(903, 60)), (None, generate_text(904, 55))]
    expected = [*rows[:5], *rows[7:9], *trimmed_rows, *rows[11:]]
    assert row_multiset(
        deduplicate_document_lines(documents(spark, rows))
    ) == passthrough_multiset(expected)


def test_treats_identical_rows_as_one_document(spark):
    rows = [(1, "a\nb\nc")] * 2
    assert row_multiset(
        deduplicate_document_lines(documents(spark, rows))
    ) == passthrough_multiset(rows)


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_lines(documents(spark, [])).collect()
