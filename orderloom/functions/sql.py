"""DuckDB SQL helpers for strings, dates and digests, shared by the reference queries."""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_date(expr: str) -> str:
    """Build SQL that checks for a valid date in strict ``YYYY-MM-DD`` format."""
    return (
        f"(regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {expr} >= '0001' AND try_cast({expr} AS date) IS NOT NULL)"
    )


def hmac(expr: str, key: str) -> str:
    """Build SQL for the hex HMAC-SHA256 of a string. The key must be at most 64 bytes."""
    block = key.encode().ljust(64, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in block).hex() for pad in (0x36, 0x5C)
    )
    return f"sha256(unhex('{outer_key}') || unhex(sha256(unhex('{inner_key}') || encode({expr}))))"


def build_reconciliation_sql(table_name: str, query: str) -> str:
    """Build SQL for the reconciliation row of a table that exactly matches the query result."""
    return f"""
        SELECT '{table_name}' AS tabela, count(*) AS iguais, 0::bigint AS ausentes, 0::bigint AS extras,
            0::bigint AS diferentes
        FROM ({query})
    """
