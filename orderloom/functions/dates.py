"""Strict ISO date and timestamp handling, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, unix_micros, when

from orderloom.functions.text import is_full_match

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ZONED_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})"


def parse_iso_date(column: str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string as a date, returning null if it is invalid."""
    return when(
        is_full_match(column, _DATE_PATTERN), expr(f"try_cast({column} AS date)")
    )


def is_zoned_timestamp(column: str) -> Column:
    """Check for a valid date, ``T`` or space, valid time, then ``Z``, ``+HH:MM`` or ``-HH:MM``."""
    is_valid_date = expr(f"try_cast(substr({column}, 1, 10) AS date) IS NOT NULL")
    return is_full_match(column, _ZONED_TIMESTAMP_PATTERN) & is_valid_date


def to_epoch_micros(column: str) -> Column:
    """Convert a string that passes ``is_zoned_timestamp`` to microseconds since the Unix epoch.

    Spark only parses UTC offsets up to 18 hours, so larger offsets are applied manually.
    """
    local_timestamp = (
        f"try_cast(left({column}, length({column}) - 6) || 'Z' AS timestamp)"
    )
    sign = f"if(substr({column}, -6, 1) = '-', -1, 1)"
    hours = f"try_cast(substr({column}, -5, 2) AS bigint)"
    minutes = f"try_cast(substr({column}, -2) AS bigint)"
    offset_minutes = f"{sign} * ({hours} * 60 + {minutes})"
    fallback_micros = expr(
        f"unix_micros({local_timestamp}) - {offset_minutes} * 60000000"
    )
    return coalesce(unix_micros(col(column).try_cast("timestamp")), fallback_micros)


def format_year_month(column: str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return expr(f"substring_index(CAST({column} AS string), '-', 2)")


def to_utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"CAST({_utc_timestamp_ntz_sql(column)} AS date)")


def format_utc_timestamp(column: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``."""
    seconds = f"replace(substring_index(CAST({_utc_timestamp_ntz_sql(column)} AS string), '.', 1), ' ', 'T')"
    fraction = f"lpad(CAST(pmod(unix_micros({column}), 1000000) AS string), 6, '0')"
    return expr(f"concat({seconds}, '.', {fraction}, '+00:00')")


def _utc_timestamp_ntz_sql(column: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
