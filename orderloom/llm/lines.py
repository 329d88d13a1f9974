"""Deduplicate sequences of lines across a corpus, such as footers and licence blocks.

A single repeated line is often legitimate, so lines are compared in sliding windows. Only window
hashes are shuffled to find duplicates, and partial aggregation reduces even a window found in a
third of all documents to its first occurrence before that shuffle. Only built-in expressions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    regexp_like,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.errors import InvalidArgument
from orderloom.llm.rows import row_key, text_or_empty, select_texts, join_edits
from orderloom.operators.skew import lookup_join
from orderloom.runtime import with_columns_evaluated_once
from orderloom.sources.files import temporary_folder
from orderloom.sources.parquet import materialize, write_table

_WHITESPACE = " \t\r\x0b\x0c"


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove every line of each window that duplicates an earlier window.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` (non-blank lines
    only), ``n_removed`` and ``removed_lines`` (zero-based line numbers, including blank lines).

    Occurrences are ordered by id (nulls last), then text hash, then line number, so duplicates
    within a document are removed too. Lines are trimmed before comparison. Blank lines belong to no
    window and are removed only if they lie inside a removed one. A text with fewer lines than a
    window is unchanged, and null stays null. Rows with the same id and text count as one document
    and get the same result. Other columns are ignored.
    """
    return _rewrite_documents(documents.select("doc_id", "text"), window_size).select(
        "row.doc_id", "text", "n_lines", "n_removed", "removed_lines"
    )


def deduplicate_document_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Deduplicate lines, keeping all columns and dropping documents that lose every line."""
    return (
        _rewrite_documents(documents, window_size)
        .filter("n_removed = 0 OR n_removed < n_lines")
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _rewrite_documents(documents: DataFrame, window_size: int) -> DataFrame:
    if window_size < 1:
        raise InvalidArgument("a window holds at least one line")
    joined = join_edits(documents, _find_duplicate_lines(documents, window_size))
    lines = col("lines")
    removed_indices = coalesce("covered", array().cast("array<int>"))
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    remaining_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    return with_columns_evaluated_once(
        joined, {"lines": split(text_or_empty("row.text"), "\n")}
    ).select(
        "row",
        when(isnull("covered"), col("row.text"))
        .otherwise(remaining_text)
        .alias("text"),
        size(F.filter(lines, _is_non_blank)).cast("long").alias("n_lines"),
        size(F.filter(removed_indices, lambda i: _is_non_blank(lines[i])))
        .cast("long")
        .alias("n_removed"),
        removed_indices.alias("removed_lines"),
    )


def _find_duplicate_lines(documents: DataFrame, window_size: int) -> DataFrame:
    """Return the merged line numbers of the duplicate windows in each affected document."""
    with temporary_folder(documents.sparkSession, "line-windows") as folder:
        windows = write_table(
            _hash_line_windows(documents, window_size), folder / "all"
        ).rows
        position = struct("key", "first_line")
        repeated_hashes = (
            windows.groupBy("high", "low")
            .agg(F.min(position).alias("earliest"), count("*").alias("places"))
            .filter("places > 1")
            .drop("places")
        )
        repeated_hashes = write_table(repeated_hashes, folder / "repeated").rows
        occurrences = lookup_join(
            windows, repeated_hashes, ["high", "low"], "inner", ["key", "first_line"]
        )
        line_numbers = flatten(collect_set(sequence("first_line", "last_line")))
        duplicates_by_doc = occurrences.filter(position > col("earliest")).groupBy(
            "key"
        )
        duplicate_lines = duplicates_by_doc.agg(
            sort_array(array_distinct(line_numbers)).alias("covered")
        )
        return materialize(duplicate_lines, "covered-lines")


def _hash_line_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return each window's first and last line and its 128-bit hash as ``high`` and ``low``."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(_WHITESPACE))
        hash_halves = [
            xxhash64(lit(half), trimmed).alias(half) for half in ("high", "low")
        ]
        return when(
            _is_non_blank(line), struct(line_number.alias("number"), *hash_halves)
        )

    def build_window(_line: Column, start: Column) -> Column:
        window_lines = [lines[start + offset] for offset in range(window_size)]
        return struct(
            window_lines[0]["number"].alias("first_line"),
            window_lines[-1]["number"].alias("last_line"),
            *[
                xxhash64(*[entry[half] for entry in window_lines]).alias(half)
                for half in ("high", "low")
            ],
        )

    lines = col("lines")
    hashed_lines = array_compact(transform(split("text", "\n"), hash_line))
    start_lines = F.slice(lines, 1, greatest(size(lines) - window_size + 1, lit(0)))
    hashed_docs = with_columns_evaluated_once(
        select_texts(documents), {"key": row_key(), "lines": hashed_lines}
    )
    return hashed_docs.select("key", inline(transform(start_lines, build_window)))


def _is_non_blank(line: Column) -> Column:
    return regexp_like(line, lit(r"\S"))
