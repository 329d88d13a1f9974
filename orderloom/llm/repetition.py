"""Filter out highly repetitive documents.

A word-level suffix array is built for each text. Suffixes that share a prefix are adjacent in it,
so the longest-common-prefix (LCP) intervals give every maximal repeat, regardless of length or
period. Rows are processed independently, so scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from orderloom.errors import InvalidArgument
from orderloom.llm.rows import text_or_empty, select_texts
from orderloom.llm.words import SPANS, WordBatch, as_bytes, span_mask, run_start_mask
from orderloom.llm.workers import make_text_udf
from orderloom.runtime import repartition_small_input

# Characters that are rare in prose and frequent in menus, tables and spam.
SYMBOLS = b"#*$%&|<>"
SHORT_WINDOW = 3

_SIGNALS = f"""
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    covered_chars bigint, longest_repeat bigint, repeat_spans {SPANS}
"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a document must meet to pass the repetition filter.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` of them
    in repeated three-word windows. In addition, maximal repeats of ``min_repeat`` words or more may
    cover at most ``max_covered`` of the word characters, and none may exceed both ``max_longest``
    words and ``max_longest_share`` of the text, which allows longer repeats in long documents.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat: int = 15
    max_covered: float = 0.3
    max_longest: int = 200
    max_longest_share: float = 0.1

    def __post_init__(self) -> None:
        if self.min_repeat < 1:
            raise InvalidArgument("a repeat has at least one word")


def score_repetition(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return one row per document with its repetition signals, ``base_failed`` and ``kept``.

    ``repeat_spans`` is the union of the maximal repeats, in words; first occurrences count and
    occurrences may overlap. A null or empty text has all counts 0 and is not kept. Rows are scored
    independently, so null ids and duplicates need no special handling. Other columns are ignored.
    """
    signals = _signals_column(documents.sparkSession, limits)
    return (
        select_texts(documents)
        .select("doc_id", signals.alias("signals"))
        .select("doc_id", "signals.*", *_evaluate_limits(col("signals"), limits))
    )


def drop_repetitive(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return the rows that ``score_repetition`` marks as ``kept``, with all columns unchanged."""
    _, passes_filter = _evaluate_limits(
        _signals_column(documents.sparkSession, limits), limits
    )
    return repartition_small_input(documents).filter(passes_filter)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with its predecessor.

    The last symbol must be unique. Prefix doubling re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank, ranks = np.zeros(size, np.int32), []
    while tied.size:
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[sort_order]]
        is_run_start = run_start_mask(keys[sort_order])
        rank = rank.copy()
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_run_start, tied, 0)
        )
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        suffixes = suffix_array[tied]
        keys = (
            rank[suffixes].astype(np.int64) * size + rank[suffixes + (1 << len(ranks))]
        )
        ranks.append(rank)

    # Equal ranks at level k mean 2**k equal symbols, so LCP lengths are computed bit by bit.
    has_lcp = np.flatnonzero(~run_start_mask(symbols[suffix_array]))
    left = suffix_array[has_lcp - 1]
    right = suffix_array[has_lcp]
    length = np.zeros(len(has_lcp), np.int64)
    for level in reversed(range(len(ranks) - 1)):
        length[ranks[level][left + length] == ranks[level][right + length]] += (
            1 << level
        )
    lcp = np.zeros(size, np.int64)
    lcp[has_lcp] = length
    return suffix_array, lcp


def find_maximal_repeats(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each within-text repeat not contained in a longer one."""
    text_indices = np.arange(len(words.bounds) - 1)
    # Texts use disjoint symbols and each ends with a unique sentinel, so one sort covers them all.
    symbols = words.owner.astype(np.int64) << 32 | words.codes
    suffix_array, lcp = build_suffix_array(
        np.insert(symbols, words.bounds[1:], -1 - text_indices)
    )
    # The depth of a suffix's innermost LCP interval is its maximum LCP with an adjacent suffix.
    depth = np.empty_like(lcp)
    depth[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    depth = np.delete(depth, words.bounds[1:] + text_indices)
    starts = np.flatnonzero((depth > 0) & (np.diff(depth, prepend=0) >= 0))
    return starts, depth[starts]


def _signals_column(spark: SparkSession, limits: RepetitionLimits) -> Column:
    batch_fn = partial(_compute_signals, min_repeat=limits.min_repeat)
    return make_text_udf(spark, batch_fn, _SIGNALS)(text_or_empty())


def _evaluate_limits(
    signals: Column, limits: RepetitionLimits
) -> tuple[Column, Column]:
    n_words = signals["n_words"]
    base_failed = (n_words < limits.min_words) | (
        100 * signals["n_repeat_words"] > limits.max_window_percent * n_words
    )
    longest_allowed = greatest(
        lit(limits.max_longest), limits.max_longest_share * n_words
    )
    within_limits = (
        signals["covered_chars"] <= limits.max_covered * signals["word_chars"]
    ) & (signals["longest_repeat"] <= longest_allowed)
    return base_failed.alias("base_failed"), (~base_failed & within_limits).alias(
        "kept"
    )


def _compute_signals(texts: pa.Array, min_repeat: int) -> pa.StructArray:
    words = WordBatch(texts)
    contents = as_bytes(texts)
    word_lengths = pc.utf8_length(words.encoded.dictionary).to_numpy()[words.codes]
    starts, lengths = find_maximal_repeats(words)

    def build_repeat_mask(min_length: int) -> np.ndarray:
        selected = lengths >= min_length
        return span_mask(
            len(word_lengths), starts[selected], (starts + lengths)[selected]
        )

    repeat_mask = build_repeat_mask(min_repeat)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owner[starts], lengths)
    symbol_counts = [
        len(content) - len(content.translate(None, SYMBOLS)) for content in contents
    ]
    signals = {
        "n_words": np.diff(words.bounds),
        "word_chars": words.total(word_lengths),
        "n_symbols": np.array(symbol_counts, np.int64),
        "n_dup_lines": np.fromiter(map(_count_duplicate_lines, contents), np.int64),
        "n_repeat_words": words.total(build_repeat_mask(SHORT_WINDOW)),
        "covered_chars": words.total(word_lengths * repeat_mask),
        "longest_repeat": longest_repeat,
        "repeat_spans": words.spans(repeat_mask),
    }
    return pa.record_batch(signals).to_struct_array()


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
