"""URL parsing and matching against manual allow/block rules."""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from orderloom.errors import InvalidArgument

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes; any top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = tuple("""
    ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr
    edu.au gov.br gov.uk net.au org.au org.br org.uk blogspot.com github.io
    """.split())


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, scoped to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise InvalidArgument(
                f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    @property
    def name(self) -> str:
        """Host and path, as in ``example.net/en/``."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path without query or fragment, or an empty string if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def normalize_host(host: Column) -> Column:
    """Strip the credentials, port and trailing dot, which do not identify a different site."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def extract_domain_and_suffix(
    host: Column, suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Return the registered domain and public suffix. An IP address returns itself and ''."""
    suffix_labels = lit(1)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        candidates = [
            suffix for suffix in suffixes if suffix.count(".") + 1 == num_labels
        ]
        suffix_labels = when(
            substring_index(host, ".", -num_labels).isin(candidates), num_labels
        ).otherwise(suffix_labels)

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", host, lit("."), -count)

    is_ip_address = host.rlike(r"\A(\[.*|[\d.]+)\z")
    return (
        when(is_ip_address, host).otherwise(get_last_labels(suffix_labels + 1)),
        when(is_ip_address, "").otherwise(get_last_labels(suffix_labels)),
    )


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Block rules win ties."""
    candidates = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.name), r.verdict == ALLOW, r.name)
        )
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )
