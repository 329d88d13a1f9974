"""Tests for benchmark decontamination. All questions are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from orderloom.llm import decontamination, queries
from orderloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_documents,
    passthrough_multiset,
    generate_text,
    sample,
    with_conflicting_columns,
)
from tests.support import make_df

PROBLEM_TEMPLATE = "{} walks {} to school and {} walks {}, so how much farther does {} walk than {} walks?"
QUESTION = PROBLEM_TEMPLATE.format("Alice", "3 km", "Bob", "2 km", "Alice", "Bob")
LONG_QUESTION = generate_text(7, 40)
SHORT_QUESTION = "why is the night sky dark?"


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, item_id="bigint", text="string")
    )


@pytest.fixture
def benchmark(spark):
    items = [(1, QUESTION), (1, QUESTION), (2, LONG_QUESTION), (None, SHORT_QUESTION)]
    return make_benchmark_df(
        spark, [*items, (4, None), (5, ""), (6, "Solo"), (7, "1 2 3 4 5 6 7 8 9")]
    )


@pytest.mark.parametrize("filter_bits", [64, decontamination.MAX_FILTER_BITS])
def test_detects_contamination_regardless_of_filter_size(
    spark, benchmark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    words = LONG_QUESTION.split()
    cases = [
        (QUESTION, (1, False)),
        (QUESTION.upper().replace(" ", "!!\n"), (1, False)),
        (
            PROBLEM_TEMPLATE.format(
                "Mary Ann", "1.5 miles", "Zoë", "ten miles", "Mary", "Zoë"
            ),
            (1, True),
        ),
        (
            PROBLEM_TEMPLATE.format("Mary", "4 miles", "Zoë", "9 hours", "Paul", "Ivo"),
            None,
        ),
        (
            PROBLEM_TEMPLATE.format("Zoë", "4 miles", "Zoë", "4 miles", "Zoë", "Zoë"),
            None,
        ),
        (" ".join(words[10:23]), (2, False)),
        (" ".join(words[10:22]), None),
        (
            " um ".join(" ".join(words[i : i + 10]) for i in range(0, 40, 10)),
            (2, False),
        ),
        (SHORT_QUESTION.capitalize(), (None, False)),
        ("9 8 7 6 5 4 3 2 1", None),
    ]
    texts = [
        f"{generate_text(n, 30)} {text} {generate_text(-n, 5)}"
        for n, (text, _) in enumerate(cases, 100)
    ]
    matches_df = find_contamination(documents(spark, enumerate(texts)), benchmark)
    expected = Counter(
        (doc_id, *match) for doc_id, (_, match) in enumerate(cases) if match
    )
    assert row_multiset(matches_df, "doc_id", "item_id", "reparameterised") == expected


def test_drops_only_contaminated_rows(spark, benchmark, without_broadcasts):
    partial_matches = [(8, QUESTION[:40]), (9, QUESTION[40:])]
    contaminated = [
        (None, QUESTION),
        *[(6, QUESTION)] * 2,
        (10, f"{generate_text(1, 200_000)} {QUESTION}"),
    ]
    clean_df = drop_contaminated(
        documents(spark, [*edge_case_documents(), *partial_matches, *contaminated]),
        benchmark,
    )
    assert row_multiset(clean_df) == passthrough_multiset(
        [*edge_case_documents(), *partial_matches]
    )


def test_query_finds_exactly_the_injected_questions(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"

    def read_normalized_texts(table, id_column):
        rows = sample(data_dir, table, id_column, "text")
        return [
            (row_id, "".join(filter(str.isalpha, text.casefold())))
            for row_id, text in rows
        ]

    texts = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = Counter(
        (d, i) for d, text in texts for i, question in items if question in text
    )
    assert (
        row_multiset(queries.benchmark_leaks(spark, str(data_dir)), "doc_id", "item_id")
        == expected
        != {}
    )


def test_empty_inputs_have_no_contamination(spark, benchmark):
    assert not find_contamination(documents(spark, []), benchmark).collect()
    assert not find_contamination(documents(spark, [(1, None)]), benchmark).collect()
    assert not find_contamination(
        documents(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    ).collect()
