"""Cross-document substring deduplication using fixed-size blocks as anchors.

A duplicate passage of ``min_words`` words always contains a full block of half that length,
regardless of block alignment in the earlier document, so only non-overlapping blocks are indexed:

1. *Probe.* Look up every block-sized rolling window in the index.
2. *Extend.* Expand both sides of a hit to every ``min_words`` window that contains it. Compare
   these by digest against the earliest document containing them, and merge the matches into maximal
   spans. Document pairs are never generated, so the cost of a passage is linear in the number of
   documents that contain it.
3. *Cut.* Remove the duplicate spans from the later documents.

Texts are shuffled once, into shards of bounded size. Each shard sends the hash-partitioned index
packets with one four-byte fingerprint per distinct window, deduplicating before the shuffle.
Each step depends only on a shard's contents, not on row order, so it is safe to retry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from orderloom.errors import InvalidArgument
from orderloom.llm.rows import text_or_empty
from orderloom.llm.words import (
    SPANS,
    WordBatch,
    as_bytes,
    span_mask,
    run_start_mask,
    prefix_sums,
    window_hashes,
    within_same_segment,
)
from orderloom.llm.workers import ship_package
from orderloom.runtime import get_parallelism, union_all

# Each index task holds this many shards' worth of blocks in memory and streams probes against them.
# It also resolves that many shards' worth of candidate windows, one shard's worth at a time.
SHARDS_PER_INDEX_BUCKET = 32

_MAX_ID = np.iinfo(np.int64).max
_PACKET_SCHEMA = "bucket int, shard int, first_slot int, fingerprints array<int>"
_RESULT_SCHEMA = f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed_spans {SPANS}"


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, shard_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with whitespace preserved,
    ``n_words``, ``n_removed`` and ``removed_spans`` (word offsets into the input). Runs are matched
    on the original input using digests of more than 96 bits. A task needs memory of about 25 times
    ``shard_bytes`` or its longest text, whichever is larger; shard size does not affect the result.

    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    sort last and are not deduplicated against each other. Rows with the same id and text go to the
    same shard. Null text is treated as empty; other columns are ignored.
    """
    if min_words < 1 or shard_bytes < 1:
        raise InvalidArgument("min_words and shard_bytes must be positive")
    spark = documents.sparkSession
    ship_package(spark)
    texts_df = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    total_bytes = texts_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    num_shards = max(get_parallelism(spark), math.ceil(total_bytes / shard_bytes))
    index_buckets = max(get_parallelism(spark), num_shards // SHARDS_PER_INDEX_BUCKET)
    layout = _IndexLayout(min_words, index_buckets, window_buckets=num_shards)
    sharded_df = texts_df.withColumn(
        "shard", pmod(xxhash64("doc_id", "text"), num_shards).cast("int")
    )

    hits_df = (
        sharded_df.groupBy("shard")
        .applyInArrow(
            lambda rows: _Shard(rows, layout).anchors(),
            f"{_PACKET_SCHEMA}, is_probe boolean",
        )
        .repartitionById(layout.index_buckets, "bucket")
        .sortWithinPartitions("is_probe")
        .mapInArrow(_probe_index, "shard int, hits array<bigint>")
    )
    duplicates_df = (
        sharded_df.groupBy("shard")
        .cogroup(hits_df.groupBy("shard"))
        .applyInArrow(
            lambda rows, replies: _Shard(rows, layout).claims(replies),
            f"{_PACKET_SCHEMA}, digests array<bigint>, holders array<bigint>",
        )
        .repartitionById(layout.index_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_resolve_duplicate_windows, "shard int, preceded array<int>")
    )
    return (
        sharded_df.groupBy("shard")
        .cogroup(union_all([hits_df, duplicates_df]).groupBy("shard"))
        .applyInArrow(
            lambda rows, replies: _Shard(rows, layout).cut(replies), _RESULT_SCHEMA
        )
    )


@dataclass(frozen=True)
class _IndexLayout:
    window: int
    index_buckets: int
    window_buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2


@dataclass(frozen=True)
class _CandidateWindows:
    """Full-length windows around a shard's hits.

    Identical windows share a slot, which indexes ``addresses``, ``digests`` and ``holders``.
    """

    starts: np.ndarray
    slots: np.ndarray
    addresses: np.ndarray
    digests: np.ndarray
    holders: np.ndarray


class _Shard:
    """A size-bounded partition of the documents, with the shard-local logic for each step."""

    def __init__(self, rows: pa.Table, layout: _IndexLayout) -> None:
        self.rows = rows
        self.layout = layout
        self.number = rows["shard"][0].as_py()
        self.texts = rows["text"].combine_chunks()
        self.ids = rows["doc_id"].fill_null(_MAX_ID).to_numpy()
        self.words = WordBatch(self.texts)

    def anchors(self) -> pa.Table:
        """Build index packets for the distinct blocks and probe packets for all other windows."""
        starts, addresses = self._rolling_windows()
        blocks = _distinct(addresses[self._is_block(starts)])
        windows = _distinct(addresses)
        probes = np.delete(windows, np.searchsorted(windows, blocks))
        packets = [self._packets(blocks), self._packets(probes)]
        is_probe = np.repeat([False, True], [len(table) for table in packets])
        return pa.concat_tables(packets).append_column("is_probe", pa.array(is_probe))

    def claims(self, replies: pa.Table) -> pa.Table:
        """Build packets of distinct candidate windows, each with its lowest doc id in this shard."""
        candidates = self._extend(_flatten_to_numpy(replies["hits"]))
        return self._packets(
            candidates.addresses, digests=candidates.digests, holders=candidates.holders
        )

    def cut(self, replies: pa.Table) -> pa.Table:
        """Remove the windows that also occur in a document with a smaller id, in any shard."""
        words = self.words
        candidates = self._extend(_flatten_to_numpy(replies["hits"]))
        is_remote_duplicate = np.zeros(len(candidates.holders), bool)
        is_remote_duplicate[_flatten_to_numpy(replies["preceded"])] = True
        is_local_duplicate = (
            self.ids[words.owner[candidates.starts]]
            > candidates.holders[candidates.slots]
        )
        starts = candidates.starts[
            is_local_duplicate | is_remote_duplicate[candidates.slots]
        ]
        is_removed = span_mask(len(words.codes), starts, starts + self.layout.window)
        spans = words.spans(is_removed)
        deduped_texts = pa.array(
            map(_remove_spans, as_bytes(self.texts), spans.to_pylist()), pa.binary()
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "text": deduped_texts.view(pa.string()).cast(self.texts.type),
                "n_words": np.diff(words.bounds),
                "n_removed": words.total(is_removed),
                "removed_spans": spans,
            }
        )

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        """Two independent 64-bit hashes of each distinct word."""
        digests = b"".join(
            map(xxhash.xxh3_128_digest, as_bytes(self.words.encoded.dictionary))
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T

    def _rolling_windows(self) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(
            within_same_segment(self.words.owner, self.layout.block)
        )
        hashes = window_hashes(
            self._word_hashes[0][self.words.codes], self.layout.block
        )
        return starts, _hashes_to_addresses(hashes[starts], self.layout.index_buckets)

    def _is_block(self, starts: np.ndarray) -> np.ndarray:
        return (
            starts - self.words.bounds[self.words.owner[starts]]
        ) % self.layout.block == 0

    def _hit_positions(self, remote_hits: np.ndarray) -> np.ndarray:
        """Return the positions where a block matches a window of another document, in any shard."""
        starts, addresses = self._rolling_windows()
        index = _distinct(
            np.concatenate([addresses[self._is_block(starts)], remote_hits])
        )
        entries = pc.index_in(addresses, pa.array(index)).fill_null(-1).to_numpy()
        starts = starts[entries >= 0]
        entries = entries[entries >= 0]
        doc_indices = self.words.owner[starts]
        representative_docs = np.zeros(len(index), np.int32)
        representative_docs[entries] = doc_indices
        is_hit = np.zeros(len(index), bool)
        is_hit[np.searchsorted(index, remote_hits)] = True
        is_hit[entries[doc_indices != representative_docs[entries]]] = True
        return starts[is_hit[entries]]

    def _extend(self, remote_hits: np.ndarray) -> _CandidateWindows:
        """Expand each hit to every full-length window that contains it."""
        words, width = self.words, self.layout.window
        cumulative_hits = prefix_sums(
            np.bincount(self._hit_positions(remote_hits), minlength=len(words.codes))
        )
        starts = np.flatnonzero(within_same_segment(words.owner, width))
        starts = starts[
            cumulative_hits[starts + width - self.layout.block + 1]
            > cumulative_hits[starts]
        ]

        covered_positions = np.flatnonzero(
            span_mask(len(words.codes), starts, starts + width)
        )
        codes = words.codes[covered_positions]
        offsets = np.searchsorted(covered_positions, starts)
        routing_hashes, digests = (
            window_hashes(lane[codes], width)[offsets] for lane in self._word_hashes
        )
        addresses = _hashes_to_addresses(routing_hashes, self.layout.window_buckets)
        order = np.lexsort((digests, addresses))
        starts = starts[order]
        addresses = addresses[order]
        digests = digests[order].view(np.int64)
        is_first = run_start_mask(addresses, digests)
        min_ids = np.minimum.reduceat(
            self.ids[words.owner[starts]], np.flatnonzero(is_first)
        )
        return _CandidateWindows(
            starts,
            np.cumsum(is_first) - 1,
            addresses[is_first],
            digests[is_first],
            min_ids,
        )

    def _packets(self, addresses: np.ndarray, **payload: np.ndarray) -> pa.Table:
        """Pack sorted addresses and their payload into one row per bucket."""
        buckets = (addresses >> 32).astype(np.int32)
        offsets, lists = _group_into_lists(
            buckets, fingerprints=addresses.astype(np.int32), **payload
        )
        shard_ids = np.full(len(offsets), self.number, np.int32)
        return pa.table(
            {
                "bucket": buckets[offsets],
                "shard": shard_ids,
                "first_slot": offsets,
                **lists,
            }
        )


def _probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index one bucket's blocks, probe them, and emit each hit's address to both sides' shards.

    Block packets must precede probe packets in the input.
    """
    blocks, index = [], None
    for batch in batches:
        if index is None:
            blocks.append(_unpack_packets(batch.filter(pc.invert(batch["is_probe"]))))
        shard_ids, probes = _unpack_packets(batch.filter(batch["is_probe"]))
        if probes.size:
            index = index or _BlockIndex(blocks)
            is_hit = index.probe(probes)
            yield _build_shard_replies(shard_ids[is_hit], hits=probes[is_hit])
    if blocks:
        yield (index or _BlockIndex(blocks)).hit_blocks()


class _BlockIndex:
    """Index of one bucket's blocks that tracks which ones also occur in another shard."""

    def __init__(self, blocks: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.shards, self.addresses = map(np.concatenate, zip(*blocks))
        # The sentinel is greater than any address, so searchsorted always stays in bounds.
        self.entries, shard_counts = np.unique(
            np.append(self.addresses, _MAX_ID), return_counts=True
        )
        self.is_hit = shard_counts > 1

    def probe(self, addresses: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self.entries, addresses)
        is_found = self.entries[positions] == addresses
        self.is_hit[positions[is_found]] = True
        return is_found

    def hit_blocks(self) -> pa.RecordBatch:
        is_hit = self.is_hit[np.searchsorted(self.entries, self.addresses)]
        return _build_shard_replies(self.shards[is_hit], hits=self.addresses[is_hit])


def _resolve_duplicate_windows(packets: pa.Table) -> pa.Table:
    """For one bucket, return each shard's window slots that have a smaller doc id in another shard."""
    shard_ids, addresses = _unpack_packets(packets)
    digests = _flatten_to_numpy(packets["digests"])
    doc_ids = _flatten_to_numpy(packets["holders"])
    sizes = pc.list_value_length(packets["holders"]).to_numpy()
    slot_offsets = packets["first_slot"].to_numpy() - prefix_sums(sizes)[:-1]
    slots = (np.repeat(slot_offsets, sizes) + np.arange(len(doc_ids))).astype(np.int32)

    order = np.lexsort((digests, addresses))
    is_first = run_start_mask(addresses[order], digests[order])
    min_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_first))[
        np.cumsum(is_first) - 1
    ]
    duplicate_indices = np.sort(order[doc_ids[order] > min_ids])
    return pa.table(
        _build_shard_replies(
            shard_ids[duplicate_indices], preceded=slots[duplicate_indices]
        )
    )


def _hashes_to_addresses(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack a bucket id into the high 32 bits and an independent fingerprint into the low 32."""
    bucket = (hashes >> 32) * np.uint64(num_buckets) >> 32
    return (bucket << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def _group_into_lists(
    keys: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the start offset of each run of equal keys, and the columns as one list per run."""
    offsets = np.append(np.flatnonzero(run_start_mask(keys)), len(keys)).astype(
        np.int32
    )
    return offsets[:-1], {
        name: pa.ListArray.from_arrays(offsets, col) for name, col in columns.items()
    }


def _build_shard_replies(
    shard_ids: np.ndarray, **payload: np.ndarray
) -> pa.RecordBatch:
    offsets, lists = _group_into_lists(shard_ids, **payload)
    return pa.record_batch({"shard": shard_ids[offsets], **lists})


def _unpack_packets(
    packets: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard id and address of every window in the packets."""
    sizes = pc.list_value_length(packets["fingerprints"]).to_numpy()
    buckets = np.repeat(packets["bucket"].to_numpy().astype(np.int64) << 32, sizes)
    addresses = buckets | _flatten_to_numpy(packets["fingerprints"]).view(np.uint32)
    return np.repeat(packets["shard"].to_numpy(), sizes), addresses


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _remove_spans(content: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove the given word spans and their trailing whitespace from a text."""
    if not spans:
        return content
    codes = np.frombuffer(content, np.uint8)
    in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    offsets = np.append(np.flatnonzero(in_word & run_start_mask(in_word)), len(content))
    chunks, cursor = [], 0
    for span in spans:
        chunks.append(content[cursor : offsets[span["start"]]])
        cursor = offsets[span["start"] + span["length"]]
    return b"".join([*chunks, content[cursor:]])
