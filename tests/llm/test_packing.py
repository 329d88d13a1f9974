"""Tests for token encoding against the tokenizer, and packing against a brute-force reference."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.errors import InvalidArgument
from orderloom.llm import packing, queries
from orderloom.llm.tokens import TOKEN_ID_DTYPE, Encoder, resolve_tokenizer_path
from tests.llm.brute_force import best_fit_fills
from tests.llm.corpora import row_multiset, documents, edge_case_documents, sample
from tests.support import setting, make_df

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0'sAé1.-@[`{",
    "\N{EM SPACE}",
    "'ll",
    "the",
    "<|endoftext|>",
    "語",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_per_word_encoding_matches_tokenizer(tokenizer, texts):
    ids, offsets = Encoder(tokenizer).encode(pa.array(["skipped", *texts])[1:])
    actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


def test_falls_back_to_full_text_encoding_for_other_tokenizers():
    other_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    text = "It's  a\nTest, twice."
    assert Encoder(other_tokenizer).encode(pa.array([text]))[
        0
    ].tolist() == encode_token_ids(other_tokenizer, text)


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)), st.integers(24, 33))
def test_histogram_packing_matches_per_chunk_packing(counts, capacity):
    sequence_sizes = Counter()
    placed_counts = Counter()
    for placement in packing.best_fit_decreasing(counts, capacity):
        assert placement.first_rank == placed_counts[placement.length]
        placed_counts[placement.length] += placement.sequences * placement.per_sequence
        for sequence_id in range(
            placement.first_sequence, placement.first_sequence + placement.sequences
        ):
            assert sequence_sizes[sequence_id] == placement.first_offset
            sequence_sizes[sequence_id] += placement.per_sequence * placement.length
    assert placed_counts == counts and sorted(sequence_sizes) == list(
        range(len(sequence_sizes))
    )
    assert sorted(sequence_sizes.values()) == best_fit_fills(
        list(Counter(counts).elements()), capacity
    )


def test_packing_plan_stays_small_for_trillions_of_chunks():
    counts = {length: 10**12 // length + length for length in range(1, 1025)}
    assert len(list(packing.best_fit_decreasing(counts, 1024))) < 10_000


def test_edge_case_documents_round_trip_through_sequences(spark, tokenizer):
    rows = edge_case_documents()
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER)
    chunks_df = packing.chunk_documents(
        documents(spark, rows), tokenizer_path, 100, end_id=0
    )
    actual = Counter()
    for row in packing.assemble_sequences(
        packing.pack_chunks(chunks_df, 100), 100, 7
    ).collect():
        ids = np.frombuffer(row.token_ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 100)
        assert set(ids[row.n_tokens :]) <= {7}
        actual.update(
            (p.doc_id, p.start, *ids[p.offset : p.offset + p.length])
            for p in row.pieces
        )
    tokenized_docs = [
        (doc_id, [*encode_token_ids(tokenizer, text), 0]) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, i, *ids[i : i + 100])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 100)
    )


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = make_df(
        spark, [(n, 1 + n * n % 7) for n in range(300)], n="bigint", length="bigint"
    )
    with setting(spark, "spark.sql.shuffle.partitions", "19"):
        repartitioned_result = row_multiset(
            packing.pack_chunks(chunks_df.repartition(5), 16)
        )
    assert row_multiset(packing.pack_chunks(chunks_df, 16)) == repartitioned_result


def test_query_packs_sequences_without_gaps(spark, sample_tables, tokenizer):
    rows = sample(sample_tables / "sf0.001", "documents", "doc_id", "text")
    tokenized_docs = {
        i: np.array([*encode_token_ids(tokenizer, text), 0], TOKEN_ID_DTYPE)
        for i, text in rows
    }
    packed_df = queries.packed_pieces(spark, str(sample_tables / "sf0.001"))
    chunks = packed_df.orderBy("offset").collect()
    sequence_sizes = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in chunks:
        assert checksum == zlib.crc32(tokenized_docs[doc_id][start : start + length])
        assert (doc_tokens, offset) == (
            len(tokenized_docs[doc_id]),
            sequence_sizes[sequence_id],
        )
        sequence_sizes[sequence_id] += length
    assert sum(sequence_sizes.values()) == sum(map(len, tokenized_docs.values()))
    assert sorted(sequence_sizes.values()) == best_fit_fills(
        [chunk.length for chunk in chunks], 1024
    )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(InvalidArgument):
        packing.pack_chunks(make_df(spark, [(length,)], length="bigint"), 16)


def test_empty_input_returns_no_rows(spark):
    assert not queries.build_packing_index(documents(spark, [])).collect()
