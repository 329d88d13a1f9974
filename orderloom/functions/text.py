"""String trimming, matching and normalization."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, btrim, lit, lower, ltrim, regexp_like
from pyspark.sql.types import StringType

# Code points with the Unicode White_Space property. Spark's default trim only removes U+0020.
_WHITESPACE_RANGES = [
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
]
WHITESPACE = "".join(
    chr(c) for low, high in _WHITESPACE_RANGES for c in range(low, high + 1)
)


def is_blank(column: Column | str) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return ltrim(column, lit(WHITESPACE)) == ""


def trim_and_lower(column: Column | str) -> Column:
    """Trim whitespace and convert to lowercase, preserving accents."""
    return lower(btrim(column, lit(WHITESPACE)))


def is_full_match(column: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``^...$``, reject a trailing newline."""
    return regexp_like(column, lit(rf"\A(?:{pattern})\z"))


def normalize_text(column: Column | str) -> Column:
    """Apply NFKD, remove combining marks, trim and lowercase. Empty results become null.

    Spark has no built-in Unicode normalization, so this uses an Arrow UDF. Python only processes
    the distinct values in each batch, which is cheap for low-cardinality categorical columns.
    """

    def normalize_value(value: str) -> str | None:
        decomposed = unicodedata.normalize("NFKD", value)
        combining_marks = dict.fromkeys(
            map(ord, filter(unicodedata.combining, decomposed))
        )
        return decomposed.translate(combining_marks).strip(WHITESPACE).lower() or None

    # Nested so the UDF is pickled by value and executors don't need to import this package.
    @arrow_udf(StringType())
    def normalize_batch(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        normalized = [
            normalize_value(value) for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, pa.string()).take(encoded.indices)

    return normalize_batch(column)
