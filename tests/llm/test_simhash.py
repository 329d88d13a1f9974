"""Test SimHash fingerprints, edges and duplicate groups against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from orderloom.llm import queries
from orderloom.llm.components import connected_components
from orderloom.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from tests.llm.brute_force import simhash, smallest_reachable
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_documents,
    passthrough_multiset,
    generate_text,
    sample,
)
from tests.support import get_physical_plan, make_df


def signed(value):
    return value - (value >> 63 << 64)


def pairs_within_hamming_distance(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_hamming_edges_yield_same_components_as_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = {0, 2**63, 2**64 - 1}
    while len(fingerprints) < 150:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in bits_to_flip)
        )
    fingerprints = sorted(map(signed, fingerprints))
    fingerprints_df = make_df(spark, zip(fingerprints * 2), fingerprint="bigint")
    edges = row_multiset(find_hamming_edges(fingerprints_df, radius))
    assert edges <= Counter(pairs_within_hamming_distance(fingerprints, radius))
    assert smallest_reachable(fingerprints, edges) == smallest_reachable(
        fingerprints, pairs_within_hamming_distance(fingerprints, radius)
    )


def test_finds_components_spanning_multiple_tasks(spark):
    nodes = random.Random(3).sample(range(-500, 500), 160)
    path_edges = pairwise(nodes[:40])
    star_edges = [(nodes[40], node) for node in nodes[41:120]]
    edges = [
        *path_edges,
        *star_edges,
        *zip(nodes[120:140], nodes[140:]),
        (nodes[0], nodes[0]),
    ]
    edges_df = make_df(spark, [*edges, *edges[:9], (None, 1)], a="bigint", b="bigint")
    expected = {
        pair for pair in smallest_reachable(nodes, edges).items() if pair[0] != pair[1]
    }
    assert row_multiset(connected_components(edges_df, links_per_task=40)) == Counter(
        expected
    )


def test_near_duplicates_query_matches_brute_force(
    spark, sample_tables, tmp_path, without_broadcasts
):
    rows = sample(sample_tables / "sf0.01", "documents", "doc_id", "text")
    rows += [(-1 - doc_id, f"{text} edited") for doc_id, text in rows[:200]]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    groups = smallest_reachable(list(fingerprints), edges)
    expected = Counter(
        (i, f"{value:016x}", groups[i]) for i, value in fingerprints.items()
    )
    assert row_multiset(queries.near_duplicates(spark, str(tmp_path))) == expected


def test_returns_one_row_per_edge_case_document(spark):
    rows = edge_case_documents()
    groups = [1, 1, 1, 4, 5, 6, 6, 6, -7, 2**62, None, None, 1]
    expected = Counter(
        (i, signed(simhash(text)), group) for (i, text), group in zip(rows, groups)
    )
    assert row_multiset(find_near_duplicate_groups(documents(spark, rows))) == expected


def test_keeps_one_row_per_duplicate_group(spark, without_broadcasts):
    rows = edge_case_documents()
    text = generate_text(1, 5000)
    duplicates = [
        (10, text),
        (11, text.upper()),
        (12, f"{text} more"),
        *[(None, text)] * 20,
    ]
    expected = [rows[0], *rows[3:6], *rows[7:12], duplicates[0]]
    deduplicated_df = drop_near_duplicates(documents(spark, rows + duplicates))
    assert get_physical_plan(deduplicated_df).count(") Exchange") == 2
    assert row_multiset(deduplicated_df) == passthrough_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert not find_near_duplicate_groups(documents(spark, [])).collect()
