"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

A document is split only if it is longer than a sequence (Ding et al., "Fewer Truncations Improve
Language Modeling"). Chunks of equal length are interchangeable, so the packing is solved once on
the length histogram, which has at most ``capacity`` entries. Spark then ranks the chunks within
each length and joins them to their placements. The packing is global and does not depend on how
the corpus is partitioned.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.errors import InvalidArgument
from orderloom.llm.rows import select_texts
from orderloom.llm.tokens import TOKEN_ID_DTYPE, Encoder, worker_encoder
from orderloom.llm.words import segment_ids, prefix_sums
from orderloom.llm.workers import (
    SUB_BATCH_BYTES,
    kept_in_worker,
    iter_sub_batches,
    ship_package,
)
from orderloom.operators.ordered import count_before, with_running_aggregates_by_slice
from orderloom.operators.skew import SLICES_PER_TASK
from orderloom.runtime import create_literal_df, get_parallelism
from orderloom.sources.parquet import materialize


class Placement(NamedTuple):
    """Assignment of equal-length chunks, starting at ``first_rank``, to a range of sequences."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Ranges of sequence ids, indexed by remaining capacity with a max segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: list[deque[range]] = [deque() for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits a chunk of this length, or None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def add(self, free_space: int, sequence_ids: range) -> None:
        """Add a range of sequences that each have ``free_space`` tokens of capacity left."""
        if free_space and sequence_ids:
            self._runs[free_space].append(sequence_ids)
            self._refresh(free_space)

    def take(self, free_space: int) -> range:
        """Remove and return a range of sequences with the given remaining capacity."""
        sequence_ids = self._runs[free_space].popleft()
        self._refresh(free_space)
        return sequence_ids

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield chunk placements, given the number of chunks of each length.

    Each length adds at most three sequence ranges, and a sequence holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so ``capacity`` alone bounds the number of placements.
    """
    if not all(0 < length <= capacity for length in counts):
        raise InvalidArgument(f"a piece must hold 1 to {capacity} tokens")
    open_sequences = OpenSequences(capacity)
    n_opened = 0
    for length in sorted(counts, reverse=True):
        n_placed = 0
        while n_pending := counts[length] - n_placed:
            best_fit = open_sequences.tightest(length)
            free_space = best_fit or capacity
            # A sequence that receives a chunk remains the best fit as long as another one fits.
            per_sequence = min(free_space // length, n_pending)
            if best_fit:
                ids = open_sequences.take(free_space)
            else:
                ids = range(n_opened, n_opened := n_opened + n_pending // per_sequence)
            used = ids[: n_pending // per_sequence]
            unused = ids[n_pending // per_sequence :]
            yield Placement(
                length,
                n_placed,
                used.start,
                len(used),
                per_sequence,
                capacity - free_space,
            )
            open_sequences.add(free_space, unused)
            open_sequences.add(free_space - per_sequence * length, used)
            n_placed += per_sequence * len(used)


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into full-size chunks and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids`` (little-endian
    unsigned 32-bit). A null or empty text yields only ``end_id``. Every row is a document, even if
    its id is null or duplicated; other columns are ignored. The tokenizer is broadcast, so
    executors do not need its file.
    """
    if capacity < 1:
        raise InvalidArgument("a sequence holds at least one token")
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(worker_encoder, tokenizer_json.value)
        for batch in batches:
            for row_slice in iter_sub_batches(batch["text"], 2 * SUB_BATCH_BYTES):
                yield _chunk_batch(batch[row_slice], encoder, capacity, end_id)

    return select_texts(documents).mapInArrow(
        chunk_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks that have a ``length`` of 1 to ``capacity``.

    Sequence ids and offsets start at 0 and leave no gaps. Chunks of equal length are ordered by a
    hash of all their columns, which also randomizes the corpus order.
    """
    spark = chunks.sparkSession
    materialized = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    counts = dict(materialized.groupBy(length_or_zero).count().collect())
    placements = create_literal_df(
        spark,
        ", ".join(f"{field} bigint" for field in Placement._fields),
        (placement._asdict() for placement in best_fit_decreasing(counts, capacity)),
    )
    # Chunk lengths can be heavily skewed, so rank each length in slices of the hash range.
    slice_id = shiftright(
        "draw", 64 - (SLICES_PER_TASK * get_parallelism(spark)).bit_length()
    )
    hashed = materialized.select(
        "length", xxhash64("*").alias("draw"), struct("*").alias("piece")
    )
    ranked = with_running_aggregates_by_slice(
        hashed, "draw", slice_id, ["length"], rank=count_before()
    )
    return (
        ranked.join(broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < first_rank + sequences * per_sequence")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence: ``token_ids``, ``n_tokens`` before padding, and ``pieces``.

    Sequences are padded to ``capacity``, except those whose length is a power of two, which batch
    well without padding. ``pieces`` gives the chunk boundaries for attention masking.
    """
    chunk_struct = struct("offset", "length", "doc_id", "start", "token_ids")
    sorted_chunks = sort_array(collect_list(chunk_struct))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding).alias(
            "token_ids"
        ),
        "n_tokens",
        transform("parts", lambda chunk: chunk.dropFields("token_ids")).alias("pieces"),
    )


def _chunk_batch(
    batch: pa.RecordBatch, encoder: Encoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    first_chunk = prefix_sums(-(-doc_tokens // capacity))
    doc_indices = segment_ids(first_chunk)
    starts = (np.arange(len(doc_indices)) - first_chunk[doc_indices]) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    buffers = [
        None,
        pa.py_buffer(prefix_sums(lengths) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "token_ids": token_ids.cast(pa.binary()),
        }
    )
