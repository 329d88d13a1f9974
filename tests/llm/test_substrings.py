"""Test repeated passage removal against a brute-force index of all sliding windows."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from orderloom.llm import queries
from orderloom.llm.substrings import remove_repeated_passages
from tests.llm.brute_force import deduplicate_words, split_words
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_documents,
    generate_text,
    sample,
)
from tests.support import setting


def assert_exact(spark, rows, width, **options):
    actual = remove_repeated_passages(
        documents(spark, rows), width, **options
    ).collect()
    expected = Counter(
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(retained_words),
            *retained_words,
        )
        for (doc_id, text), retained_words in zip(rows, deduplicate_words(rows, width))
    )
    assert (
        Counter(
            (r.doc_id, r.n_words, r.n_removed, *split_words(r.text)) for r in actual
        )
        == expected
    )
    assert all(
        row.n_removed == sum(span.length for span in row.removed_spans)
        for row in actual
    )


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(1, 500), (7, 500), (8, 500), (10, 10**6)]
)
def test_removes_dense_repeats_regardless_of_sharding(spark, width, shard_bytes):
    rng = random.Random(width)
    rows = [(rng.randrange(90), " ".join(rng.choices("abc", k=k))) for k in range(110)]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert_exact(spark, rows, width, shard_bytes=shard_bytes)


def test_applies_minimum_passage_length_at_every_offset(spark):
    rows = []
    for offset in range(26):
        for length in (49, 50):
            seed = 1000 * length + 10 * offset
            passage = generate_text(seed, length)
            rows.append(
                (
                    seed,
                    f"{generate_text(seed + 1, offset)} {passage} {generate_text(seed + 2, 9)}",
                )
            )
            rows.append((seed + 1, f"{generate_text(seed + 3, 7)} {passage}"))
    assert_exact(spark, rows, 50)


def test_first_block_occurrence_does_not_mask_longer_match(spark):
    passage = generate_text(1, 60).split()
    rows = [(1, passage[:40]), (2, passage[25:55]), (3, passage), (4, passage[3:57])]
    assert_exact(spark, [(doc_id, " ".join(words)) for doc_id, words in rows], 50)


def test_handles_edge_cases_and_large_duplicate_group(spark):
    duplicates = [(100 + i, generate_text(5, 80)) for i in range(500)]
    assert_exact(spark, [*edge_case_documents(), *duplicates], 50, shard_bytes=50_000)


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, "c d e"), (2, " a\tb\nc  d e\n\nf\r\ng ")]
    second_doc = (
        remove_repeated_passages(documents(spark, rows), 3).filter("doc_id = 2").first()
    )
    assert (second_doc.text, second_doc.removed_spans) == (" a\tb\nf\r\ng ", [(2, 3)])


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_or_null_input(spark, rows):
    assert_exact(spark, rows, 50)


def test_substring_dedup_query_hashes_retained_words(spark, sample_tables):
    rows = sample(sample_tables / "sf0.01", "documents", "doc_id", "text")
    expected = Counter(
        (
            doc_id,
            len(split_words(text)) - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for (doc_id, text), retained_words in zip(rows, deduplicate_words(rows, 50))
    )
    result_df = queries.substring_dedup(spark, str(sample_tables / "sf0.01"))
    assert row_multiset(result_df, "doc_id", "n_removed", "kept_sha256") == expected
