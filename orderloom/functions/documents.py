"""Strict JSON parsing and canonical JSON serialization using Spark's variant type."""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType

from orderloom.runtime import with_columns_evaluated_once

# Serialization options that produce identical bytes for equal content.
CANONICAL_JSON_OPTIONS = {
    "sort_keys": True,
    "separators": (",", ":"),
    "ensure_ascii": False,
    "allow_nan": False,
}


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, is_trusted: bool = False
) -> DataFrame:
    """Parse ``json_col`` into a variant column, or null unless it is exactly one JSON object.

    Spark's parsers ignore trailing content after the first value. To detect it, the input is
    wrapped in an array with an unguessable sentinel as the second element. The sentinel only
    parses in that position if there is no trailing content.

    For duplicate keys, the last value is kept. Spark rejects such objects, so only rejected
    inputs are reparsed in Python. ``is_trusted`` skips this for JSON written by this library.
    """
    sentinel = secrets.token_hex(8)
    wrapped = try_parse_json(concat(lit("["), json_col, lit(f',"{sentinel}"]')))
    is_complete = try_variant_get("_wrapped", "$[1]", "string") == sentinel
    is_object = col(json_col).rlike(r"\A\s*+\{")
    document = when(is_complete & is_object, extract_variant("_wrapped", "$[0]"))
    if not is_trusted:
        rejected_json = when(isnull("_wrapped") & is_object, col(json_col))
        document = coalesce(
            document, try_parse_json(extract_sorted_json(rejected_json))
        )
    parsed_df = with_columns_evaluated_once(df, {"_wrapped": wrapped})
    return parsed_df.withColumn(output_col, document).drop("_wrapped")


def extract_sorted_json(json_col: Column, *path: str) -> Column:
    """Extract the value at a key path as compact JSON with sorted keys, or null on failure.

    Signatures cover these exact bytes. Spark's JSON writer would reformat numbers such as ``30.0``.
    """

    def canonicalize(document: bytes) -> bytes | None:
        try:
            value = json.loads(document.decode())
            for key in path:
                value = value[key]
            return json.dumps(value, **CANONICAL_JSON_OPTIONS).encode()
        except (ValueError, LookupError, TypeError, RecursionError):
            return None

    # Nested so the UDF is pickled by value and executors don't need to import this package.
    @arrow_udf(StringType())
    def canonicalize_batch(batch: pa.Array) -> pa.Array:
        documents = batch.to_numpy(zero_copy_only=False)
        return pa.array(
            [document and canonicalize(document) for document in documents], pa.string()
        )

    return canonicalize_batch(json_col.cast("binary"))


def extract_variant(document: str, path: str) -> Column:
    """Extract the variant at a JSON path of a variant column, or null if the path is missing."""
    return try_variant_get(document, path, "variant")


def text_at(document: str, path: str) -> Column:
    """Extract the string at a JSON path, or null if it is missing or not a string."""
    # Any JSON value can be cast to string, but only JSON strings can be cast to binary.
    return try_variant_get(document, path, "binary").cast("string")


def number_at(document: str, path: str, kind: str = "double") -> Column:
    """Extract the number at a JSON path. Numeric strings and booleans return null."""
    return to_json(extract_variant(document, path)).try_cast(kind)


def length_at(document: str, path: str) -> Column:
    """Return the array length at a JSON path, or null if it is missing or not an array."""
    return array_size(try_variant_get(document, path, "array<variant>"))


def to_canonical_json(value: Column) -> Column:
    """Serialize a struct as compact, minimally escaped JSON, keeping nulls and non-ASCII text."""
    json_text = to_json(value, {"ignoreNullFields": "false"})
    # Spark escapes control characters with uppercase hex digits; RFC 8785 requires lowercase.
    normalized = json_text
    for digit in "ABCDEF":
        escape_pattern = rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}"
        normalized = regexp_replace(normalized, escape_pattern, f"$1{digit.lower()}")
    return when(json_text.contains("\\u00"), normalized).otherwise(json_text)


def row_to_json(columns: Iterable[str]) -> Column:
    """Serialize the given columns as a canonical JSON object with sorted keys."""
    return to_canonical_json(struct(*sorted(columns)))
