"""Vectorised word, window and span operations on batches of texts stored as flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS = "array<struct<start: bigint, length: bigint>>"

# The odd multipliers of the SplitMix64 finaliser.
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


class WordBatch:
    """A batch of texts split on ASCII whitespace into one flat array of words.

    Text ``i`` occupies positions ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array) -> None:
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        self.bounds = prefix_sums(is_word)[parts.offsets.to_numpy()]
        self.encoded = parts.values.filter(is_word).dictionary_encode()
        self.codes = self.encoded.indices.to_numpy()

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return segment_ids(self.bounds)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(prefix_sums(values)[self.bounds])

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Convert runs of true values in ``mask`` to ``SPANS`` relative to each text's first word."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        stops = np.flatnonzero(mask & ~continues_run[1:]) + 1
        runs = pa.StructArray.from_arrays(
            [starts - self.bounds[self.owner[starts]], stops - starts],
            ["start", "length"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, self.bounds).astype(np.int32), runs
        )


class WordCache:
    """Bounded cache of word-to-bytes conversions.

    Once full it accepts no new entries. Frequent words tend to appear early, so they get cached.
    """

    CAPACITY = 400_000
    LONGEST_WORD = 48

    def __init__(self, convert: Callable[[list[str]], Iterable[bytes]]) -> None:
        self._convert = convert
        self._known: dict[bytes, bytes] = {}

    def expand(
        self, words: pa.DictionaryArray, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the converted words as one flat array of ``dtype``, and each word's offset in it."""
        vocab = as_bytes(words.dictionary)
        values = list(map(self._known.get, vocab))
        cache_misses = [index for index, value in enumerate(values) if value is None]
        converted = self._convert(
            [vocab[index].decode(errors="replace") for index in cache_misses]
        )
        for index, value in zip(cache_misses, converted):
            values[index] = value
            if (
                len(self._known) < self.CAPACITY
                and len(vocab[index]) <= self.LONGEST_WORD
            ):
                self._known[vocab[index]] = value
        content, offsets = buffers(
            pa.array(values, pa.large_binary()).take(words.indices)
        )
        return content.view(dtype), offsets // dtype.itemsize


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets, including the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the grand total."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each position, given the segment boundaries."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``width`` hashes, by repeated doubling."""
    hashes, current_width = values, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        mixed = hashes[:-step] * _MIX_A
        mixed ^= mixed >> np.uint64(31)
        mixed *= _MIX_B
        mixed += hashes[step:]
        hashes = mixed
        current_width = current_width + step
    return hashes


def within_same_segment(segments: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the sliding windows of ``width`` positions that lie within one segment."""
    end_segments = segments[width - 1 :]
    return segments[: len(end_segments)] == end_segments


def span_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of ``size`` positions, true where any span covers. ``starts`` must be unique."""
    span_ends = np.zeros(size, np.int64)
    span_ends[starts] = stops
    return np.maximum.accumulate(span_ends) > np.arange(size)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_first = np.ones(len(columns[0]), bool)
    is_first[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_first
