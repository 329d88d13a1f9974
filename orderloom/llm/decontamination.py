"""Detect benchmark contamination in a corpus, including altered numbers, names and units.

Documents and questions are normalized to templates, and their token windows are joined by hash. A
match counts only if its slots are consistent: where the question repeats a value the document must
repeat one too, and distinct values must stay distinct.

A Bloom filter of the benchmark's windows prunes nearly all of the corpus before the join. Its size
is capped; a very large benchmark only raises the false positive rate and never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    every,
    expr,
    flatten,
    least,
    size,
    struct,
    xxhash64,
    zip_with,
)

from orderloom.errors import InvalidArgument
from orderloom.llm.rows import (
    ROW_KEY,
    with_row_key,
    row_key,
    text_or_empty,
    select_texts,
)
from orderloom.llm.templates import UNIT, TokenizedTexts, tokenize_literal_and_template
from orderloom.llm.words import prefix_sums, window_hashes, within_same_segment
from orderloom.llm.workers import iter_sub_batches, ship_package
from orderloom.sources.files import create_scratch_folder
from orderloom.sources.parquet import WriteResult, materialize, write_table

MAX_FILTER_BITS = 1 << 27
_FILTER_BITS_PER_WINDOW = 256
# Each window sets two Bloom filter bits, derived from its hash at these bit offsets.
_FILTER_SHIFTS = (0, 32)

_WINDOWS = f"""
    key {ROW_KEY}, is_template boolean, hash bigint, start bigint, width bigint, tokens bigint,
    slots array<bigint>
"""


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding that a document contains a benchmark question.

    Windows have ``window`` tokens, of which at least ``min_literal`` are not slots. A shorter
    question forms a single window, unless it has fewer than ``min_question`` tokens and so is
    indistinguishable from ordinary prose. Windows at the same relative offset form an alignment,
    which is dropped if less than ``min_consistency`` of its slot values map one to one. A document
    is contaminated if one alignment has at least ``min_aligned`` tokens, or if its alignments
    together cover at least ``min_coverage`` of the question.
    """

    window: int = 8
    min_literal: int = 3
    min_question: int = 5
    min_consistency: float = 0.8
    min_aligned: int = 13
    min_coverage: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_literal <= self.min_question <= self.window:
            raise InvalidArgument("expected 0 < min_literal <= min_question <= window")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per document and benchmark question (``item_id``, ``text``) it contains.

    The columns are ``doc_id``, ``item_id``, ``matched_tokens``, ``coverage`` of the question, and
    ``reparameterised``, which is true if more of the question matches with different slot values
    than verbatim. Null and empty texts match nothing. Ids may be null; both inputs are deduplicated
    by id and text. Other columns are ignored.
    """
    return _match_questions(documents, benchmark, rules).selectExpr(
        "key.id AS doc_id",
        "item.id AS item_id",
        "best.matched_tokens",
        "best.coverage",
        "NOT best.is_verbatim AS reparameterised",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, with all columns unchanged."""
    contaminated_keys = materialize(
        _match_questions(documents, benchmark, rules).select("key").distinct(), "leaks"
    )
    return (
        with_row_key(documents)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _match_questions(
    documents: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    ship_package(documents.sparkSession)
    index = _write_question_windows(benchmark, rules)
    question_windows = index.rows.selectExpr(
        "is_template", "hash", "key AS item", "start AS at", "tokens", "slots AS asked"
    )
    candidates = _candidate_document_windows(documents, index, rules).drop("tokens")
    slot_pairs = zip_with(
        "asked",
        "slots",
        lambda question_slot, doc_slot: xxhash64(question_slot, doc_slot),
    )
    alignments = (
        candidates.join(question_windows, ["is_template", "hash"])
        .groupBy("key", "item", "is_template", "tokens", expr("start - at"))
        .agg(
            _collect_array_union(expr("sequence(at, at + width - 1)")).alias("covered"),
            least(
                size(_collect_array_union("asked")), size(_collect_array_union("slots"))
            ).alias("values"),
            size(_collect_array_union(slot_pairs)).alias("pairings"),
            every(expr("asked = slots")).alias("is_verbatim"),
        )
        .filter(col("values") >= rules.min_consistency * col("pairings"))
    )
    is_contaminated = (col("longest") >= rules.min_aligned) | (
        col("coverage") >= rules.min_coverage
    )
    return (
        alignments.groupBy("key", "item", "is_template", "tokens")
        .agg(
            size(_collect_array_union("covered")).cast("long").alias("matched_tokens"),
            F.max(size("covered")).alias("longest"),
            every("is_verbatim").alias("is_verbatim"),
        )
        .withColumn("coverage", expr("matched_tokens / tokens"))
        .filter(is_contaminated)
        .groupBy("key", "item")
        .agg(F.max(struct("coverage", "is_verbatim", "matched_tokens")).alias("best"))
    )


def _collect_array_union(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _write_question_windows(
    benchmark: DataFrame, rules: ContaminationRules
) -> WriteResult:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths = range(rules.min_question, rules.window + 1)
        for hashed in _iter_window_hashes(batches, widths):
            matches_width = np.minimum(hashed.tokens, rules.window) == hashed.width
            starts = np.flatnonzero(
                within_same_segment(hashed.reading.owner, hashed.width)
            )
            yield hashed.windows(
                starts[matches_width[hashed.reading.owner[starts]]], rules.min_literal
            )

    questions = benchmark.select(
        row_key("item_id").alias("key"), text_or_empty().alias("text")
    )
    return write_table(
        questions.distinct().mapInArrow(generate_windows, _WINDOWS),
        create_scratch_folder(benchmark.sparkSession, "question-windows"),
        collect_set("width").alias("widths"),
    )


def _candidate_document_windows(
    documents: DataFrame, index: WriteResult, rules: ContaminationRules
) -> DataFrame:
    """Return the document windows that pass the index's Bloom filter."""
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index)
    )
    widths = list(index.metrics["widths"])

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitset = bloom_filter.value
        for hashed in _iter_window_hashes(batches, widths):
            starts = np.flatnonzero(
                within_same_segment(hashed.reading.owner, hashed.width)
            )
            for shift in _FILTER_SHIFTS:
                bit_indices = hashed.hashes[starts] >> shift & 64 * len(bitset) - 1
                starts = starts[bitset[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1]
            yield hashed.windows(starts, rules.min_literal)

    return (
        select_texts(documents)
        .select(row_key().alias("key"), "text")
        .mapInArrow(generate_windows, _WINDOWS)
    )


def _build_bloom_filter(index: WriteResult) -> np.ndarray:
    n_bits = min(
        1 << (_FILTER_BITS_PER_WINDOW * (index.count + 1)).bit_length(), MAX_FILTER_BITS
    )
    bit_exprs = ", ".join(
        f"shiftright(hash, {shift}) & {n_bits - 1}" for shift in _FILTER_SHIFTS
    )
    nonzero_cells = (
        index.rows.selectExpr(f"explode(array({bit_exprs})) AS bit")
        .groupBy(expr("bit div 64 AS cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset


@dataclass(frozen=True)
class _WindowHashes:
    """Hashes of all windows of one width, for one tokenization of a batch of texts."""

    keys: pa.Array
    reading: TokenizedTexts
    is_template: bool
    width: int
    hashes: np.ndarray

    @property
    def tokens(self) -> np.ndarray:
        text_indices = np.arange(len(self.keys) + 1, dtype=np.int32)
        return np.diff(np.searchsorted(self.reading.owner, text_indices))

    def windows(self, starts: np.ndarray, min_literal: int) -> pa.RecordBatch:
        """Return rows for windows at ``starts`` with at least ``min_literal`` non-slot tokens."""
        positions = starts[:, None] + np.arange(self.width)
        is_slot = self.reading.symbols[positions] <= UNIT
        is_eligible = self.width - is_slot.sum(axis=1) >= min_literal
        starts = starts[is_eligible]
        positions = positions[is_eligible]
        is_slot = is_slot[is_eligible]
        text_indices = self.reading.owner[starts]
        token_counts = self.tokens
        slots = pa.ListArray.from_arrays(
            prefix_sums(is_slot.sum(axis=1)).astype(np.int32),
            self.reading.values[positions[is_slot]].view(np.int64),
        )
        return pa.record_batch(
            {
                "key": self.keys.take(text_indices),
                "is_template": np.full(len(starts), self.is_template),
                "hash": self.hashes[starts],
                "start": starts - prefix_sums(token_counts)[text_indices],
                "width": np.full(len(starts), self.width),
                "tokens": token_counts[text_indices],
                "slots": slots,
            }
        )


def _iter_window_hashes(
    batches: Iterator[pa.RecordBatch], widths: Sequence[int]
) -> Iterator[_WindowHashes]:
    for sub_batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_sub_batches(batch["text"])
    ):
        for is_template, tokenized in zip(
            (False, True), tokenize_literal_and_template(sub_batch["text"])
        ):
            for width in widths:
                hashes = window_hashes(tokenized.symbols, width).view(np.int64)
                yield _WindowHashes(
                    sub_batch["key"], tokenized, is_template, width, hashes
                )
