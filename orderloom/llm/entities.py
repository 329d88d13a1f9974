"""Finding personal data and credentials in text, with built-in regular expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    call_function,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    right,
    size,
    sort_array,
    split,
    transform,
    when,
)

from orderloom.llm.names import (
    INTRODUCTIONS,
    STREET_ENDINGS,
    STREET_PARTICLES,
    STREETS_AFTER_NAME,
    STREETS_BEFORE_NAME,
    TITLES,
)

EMAIL = "email"
IP_ADDRESS = "ip_address"
IBAN = "iban"
CARD = "card"
NATIONAL_ID = "national_id"
PHONE = "phone"
SECRET = "secret"
IPV6_ADDRESS = "ipv6_address"
MAC_ADDRESS = "mac_address"
STREET = "street_address"
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

# Prefixes by which well-known kinds of access key can be told.
KEY_PREFIX = "(?:AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-)"


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


# No entity starts inside a word or with a plain lower-case word. The cheap tests come first.
_START_BOUNDARY = (
    r"(?<![a-z])(?!\p{Ll}*+[.,]?\s)(?<![\p{IsLatin}\p{IsCyrillic}\p{IsGreek}\d])"
)
_END_BOUNDARY = r"(?![\p{Ll}\p{Lu}\d])"
_NAME_WORD = (
    r"(?:\p{Lu}['’]|Ma?c(?=\p{Lu}))?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
)
_TITLE = rf"{_regex_alternation(TITLES)}\.? "
_FULL_NAME = rf"(?!{_TITLE}){_NAME_WORD}(?: (?!{_TITLE}){_NAME_WORD}){{0,2}}"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_HEXTETS = rf"{_HEXTET}(?::{_HEXTET}){{0,5}}"
_NOT_ALL_ZERO = r"(?=[0:-]{0,38}+\p{XDigit})"
_NAMED_STREET = (
    rf"{_regex_alternation(STREETS_BEFORE_NAME)}(?: {_regex_alternation(STREET_PARTICLES)}){{0,2}}"
    rf"(?: {_NAME_WORD}){{1,3}}"
)
# Tried in this order. Groups repeat a bounded number of times, so long texts need no deep stack.
_ENTITY_PATTERNS = {
    EMAIL: r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    IP_ADDRESS: rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    # A shortened address must be global or local, which tells it from a scope in source code.
    IPV6_ADDRESS: rf"(?={_HEXTET}:){_NOT_ALL_ZERO}(?:(?:{_HEXTET}:){{7}}{_HEXTET}"
    rf"|(?=(?i:[23]\w|f[cd])\w\w:|(?i:fe80):){_HEXTETS}::(?:{_HEXTETS})?)(?![:.]\p{{XDigit}})",
    MAC_ADDRESS: rf"(?=..[:-]){_NOT_ALL_ZERO}"
    r"(?:\p{XDigit}{2}[:-]){5}\p{XDigit}{2}(?![:-]\p{XDigit})",
    IBAN: r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    CARD: r"(?<!\d\.)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    NATIONAL_ID: r"\d{3}-\d\d-\d{4}|\d{3}\.\d{3}\.\d{3}-\d\d",
    PHONE: r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?\d{3,5}[ .-]?|\d{3}[.-]\d{3}[.-])\d{4}"
    r"|\+\d(?:[ .-]?\d){7,14}",
    STREET: rf"(?<!\d[.,])\d{{1,5}}+,? "
    rf"(?:(?:{_NAME_WORD} ){{1,3}}{_regex_alternation(STREETS_AFTER_NAME)}|{_NAMED_STREET})"
    rf"|(?=\p{{Lu}})(?:{_NAMED_STREET}|{_NAME_WORD}(?<={_regex_alternation(STREET_ENDINGS)}))"
    r",? \d{1,5}+(?![.-]\d| \d{4}\b)",
}
_SECRET_LABELS = (
    "(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key|secret[_-]?key)"
)
_SECRET = (
    rf"{KEY_PREFIX}[\w-]{{16,}}+"
    rf"""|(?<=[:="']|[:=] )(?<={_SECRET_LABELS}["']? ?[:=] ?["']?)(?=[\w+/-]{{0,64}}\d)[\w+/-]{{8,}}+"""
)


def extract_names(text: Column, given: list[str]) -> Column:
    """The distinct words of the names after a title or introduction, or with a ``given`` name."""
    person = (
        rf"(?=\p{{Lu}}){_START_BOUNDARY}"
        rf"(?:(?=.\p{{Ll}}++\.? \p{{Lu}})(?:{_TITLE}|(?={_regex_alternation(given)} {_NAME_WORD}))"
        rf"|(?<=\p{{L}} )(?<=(?iu:{_regex_alternation(INTRODUCTIONS)}) ))({_FULL_NAME}){_END_BOUNDARY}"
    )
    people = regexp_extract_all(text, lit(person), 1)
    return array_distinct(flatten(transform(people, lambda name: split(name, " "))))


def build_mention_pattern(names: Column) -> Column:
    """A pattern for every entity of a text, given the ``names_in`` it.

    Each word of a name is a mention wherever it stands, so a later "Silva said" is found too.
    """
    formats = lit(
        f"{_START_BOUNDARY}(?:{'|'.join([*_ENTITY_PATTERNS.values(), _SECRET])}"
    )
    return concat(
        concat_ws("|", formats, sort_array(names, asc=False)), lit(f"){_END_BOUNDARY}")
    )


def extract_mentions(text: Column, names: Column) -> Column:
    """The mentions in order. A text that has no name and nothing that a format needs is skipped."""
    has_bare_key = text.contains("AKIA") | text.contains("ASIA")
    may_have_any = (size(names) > 0) | text.rlike("[0-9@:_-]") | has_bare_key
    return when(may_have_any, regexp_extract_all(text, build_mention_pattern(names), 0))


def classify_mention(mention: Column, given: list[str]) -> Column:
    """The type of entity that a mention is."""
    kind = when(mention.isin(given), GIVEN_NAME)
    for name, pattern in {**_ENTITY_PATTERNS, FAMILY_NAME: _NAME_WORD}.items():
        kind = kind.when(mention.rlike(rf"\A(?:{pattern})\z"), name)
    return kind.otherwise(SECRET)


def normalize_mention(mention: Column, kind: Column) -> Column:
    """What all spellings of one entity share: no case, separators or country code."""
    national = regexp_replace(mention, r"\A\+\d{1,3}(?=\D)|\D", "")
    return (
        when(kind == PHONE, right(national, lit(10)))
        .when(kind.isin(CARD, NATIONAL_ID, IBAN), regexp_replace(mention, r"\W", ""))
        .when(kind == EMAIL, lower(mention))
        .when(kind == MAC_ADDRESS, lower(regexp_replace(mention, r"\W", "")))
        .when(kind == IPV6_ADDRESS, _expand_ipv6(lower(mention)))
        .otherwise(mention)
    )


def _expand_ipv6(address: Column) -> Column:
    """The 32 digits of an IPv6 address, with the zeros that its spelling leaves out."""

    def digits(part: Column) -> Column:
        groups = regexp_extract_all(part, lit(_HEXTET), 0)
        return array_join(transform(groups, lambda group: lpad(group, 4, "0")), "")

    zeros = repeat(lit("0000"), 8 - regexp_count(address, lit(_HEXTET)))
    return call_function("array_join", transform(split(address, "::"), digits), zeros)
