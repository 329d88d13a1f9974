"""Numeric parsing for untrusted strings, and safe arithmetic helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nanvl, when

from orderloom.functions.text import is_full_match

# Spark's cast alone would also accept hexadecimal floats and type suffixes such as "1d".
_NUMBER = (
    r"(?i) *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity) *+"
)


def is_missing_number(column: str) -> Column:
    """Check for a null, empty or ``NaN`` string, ignoring case and surrounding spaces."""
    return coalesce(is_full_match(column, "(?i) *+(?:nan)? *+"), lit(True))


def parse_number(column: str) -> Column:
    """Parse a decimal or infinity string as a double, returning null if it is invalid."""
    return when(is_full_match(column, _NUMBER), col(column).try_cast("double"))


def parse_count(column: str, parsed_col: str) -> Column:
    """Parse a string such as ``3`` or ``3.0`` as a positive bigint, or null if it is invalid.

    ``parsed_col`` holds the result of ``parse_number`` for ``column``. A double only preserves
    15 digits, so longer values are reparsed as decimals.
    """
    decimal_value = f"try_cast({column} AS decimal(38, 19))"
    return expr(f"""
        CASE WHEN {parsed_col} IS NULL OR {parsed_col} NOT BETWEEN 1 AND 1e19 THEN NULL
             WHEN {parsed_col} < 1e15 AND octet_length({column}) <= 15
                 THEN if({parsed_col} = floor({parsed_col}), floor({parsed_col}), NULL)
             WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS bigint)
        END
    """)


def is_finite(column: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return coalesce(F.abs(column) < math.inf, lit(False))


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return nanvl(column, lit(None).cast("double"))


def clip(column: Column, lower: float, upper: float) -> Column:
    """Clip values to the range ``[lower, upper]``, preserving nulls."""
    return when(column < lower, lower).when(column > upper, upper).otherwise(column)


def rounded_ratio(numerator: str, denominator: str, factor: str) -> Column:
    """Scale the ratio of two integer columns by ``factor`` and round half to even to two places.

    Returns null if the denominator is 0. Uses decimals because doubles would misround exact ties.
    """
    scaled = f"CAST(CAST({numerator} AS decimal(19, 0)) * {factor} AS decimal(23, 2))"
    return expr(f"double(bround(try_divide({scaled}, {denominator}), 2))")
