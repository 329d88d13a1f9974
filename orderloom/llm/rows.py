"""Helpers for building document row keys and joining edits back to the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from orderloom.runtime import repartition_small_input

# The fields are nullable to match keys read from Parquet. Joining computed and stored keys then
# needs no cast, which would cost a shuffle.
ROW_KEY = "struct<has_no_id: boolean, id: bigint, text_hash: bigint>"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_key(id_column: str = "doc_id") -> Column:
    """Build a non-null key that orders rows by id, null ids last.

    It includes a hash of the text, to distinguish rows that share an id.
    """
    identifier = col(id_column).cast("long")
    return struct(
        identifier.isNull().alias("has_no_id"),
        identifier.alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).cast(ROW_KEY)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, repartitioning small inputs for parallelism."""
    return repartition_small_input(
        documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def with_row_key(documents: DataFrame) -> DataFrame:
    """Return each row's ``key``, with its columns in a ``row`` struct to avoid name collisions."""
    return documents.select(row_key().alias("key"), struct("*").alias("row"))


def join_edits(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Left-join ``with_row_key(documents)`` to ``edits``, which has at most one row per key.

    Edits grow with the corpus, so they are never broadcast. They are far smaller than the texts,
    though, so a shuffle hash join that builds on them avoids sorting the texts.
    """
    return with_row_key(documents).join(edits.hint("shuffle_hash"), "key", "left")
