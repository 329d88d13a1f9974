"""Column expressions that generate format-preserving surrogate values from a secret seed."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    left,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    split,
    struct,
    substr,
    translate,
    upper,
    when,
    xxhash64,
)

from orderloom.llm import entities, names

# After this many collisions the format is considered exhausted, and retries generate longer values.
DRAWS_PER_LENGTH = 16

_ENDING = rf"(?<=..)(?:{'|'.join(names.GENDERED_ENDINGS)})\z"
_STREET_ENDING = rf"(?<=.)(?:{'|'.join(names.STREET_ENDINGS)}),?\z"
_STREET_WORDS = [
    *names.STREETS_AFTER_NAME,
    *names.STREETS_BEFORE_NAME,
    *names.STREET_PARTICLES,
]
_HEX_LETTERS = "abcdef"


def stem(entity_type: Column, canonical: Column) -> Column:
    """Return the seed's input. Gendered forms of a family name share it, so they stay related."""
    without_suffix = regexp_replace(canonical, _ENDING, "")
    return when(entity_type == entities.FAMILY_NAME, without_suffix).otherwise(
        canonical
    )


def model(entity_type: Column, canonical: Column, attempt: Column) -> Column:
    """Return the format template: the canonical value, lengthened after repeated collisions."""
    extra_length = (attempt / DRAWS_PER_LENGTH).cast("int")
    padded_word = overlay(canonical, repeat(lit("x"), extra_length), 2, 0)
    padded_code = concat(canonical, repeat(lit("1"), extra_length))
    is_word = entity_type.isin(entities.FAMILY_NAME, entities.EMAIL)
    padded_address = regexp_replace(
        canonical, lit(r"(?<=\d)(?!\d)"), repeat(lit("1"), extra_length)
    )
    return (
        when(is_word, padded_word)
        .when(entity_type == entities.STREET, padded_address)
        .otherwise(padded_code)
    )


def generate_surrogate(entity_type: Column, template: Column, seed: Column) -> Column:
    """Generate a surrogate of the given entity type in the format of ``template``."""
    generators = {
        entities.FAMILY_NAME: _generate_family_name,
        entities.EMAIL: _generate_email,
        entities.IP_ADDRESS: _generate_ip_address,
        entities.IPV6_ADDRESS: _generate_hex_address,
        entities.MAC_ADDRESS: _generate_hex_address,
        entities.STREET: _generate_street_address,
        entities.CARD: _generate_card_number,
        entities.IBAN: _generate_iban,
        entities.SECRET: _generate_secret,
    }
    branches = [
        when(entity_type == name, generate(template, seed))
        for name, generate in generators.items()
    ]
    return coalesce(*branches, _generate_code(template, seed))


def match_mention_format(
    mention: Column, entity_type: Column, canonical: Column, surrogate: Column
) -> Column:
    """Format the surrogate with the case, separators and country code of the mention."""

    def substitute_char(char: Column, index: Column) -> Column:
        n_following = regexp_count(substr(mention, index + 2), lit(r"\w"))
        position = length(canonical) - n_following
        replacement = substr(surrogate, position, lit(1))
        return when(char.rlike(r"\w") & (position > 0), replacement).otherwise(char)

    def restore_case(char: Column, index: Column) -> Column:
        return _match_case(substr(mention, index + 1, lit(1)), char)

    def substitute_nonzero_digit(char: Column, index: Column) -> Column:
        position = regexp_count(left(mention, index + 1), lit(r"[^0\W]"))
        replacement = substr(replace(surrogate, lit("0")), position, lit(1))
        return when(char.rlike(r"[^0\W]"), _match_case(char, replacement)).otherwise(
            char
        )

    overflow = substr(surrogate, length(canonical) + 1)
    is_hex = entity_type.isin(entities.IPV6_ADDRESS, entities.MAC_ADDRESS)
    return (
        when(entity_type == entities.EMAIL, _map_characters(surrogate, restore_case))
        .when(mention == canonical, surrogate)
        .when(
            is_hex, concat(_map_characters(mention, substitute_nonzero_digit), overflow)
        )
        .otherwise(concat(_map_characters(mention, substitute_char), overflow))
    )


def _generate_family_name(template: Column, seed: Column) -> Column:
    return _transform_preserving_suffix(
        template, _ENDING, lambda base: _generate_word(base, seed)
    )


def _generate_email(template: Column, seed: Column) -> Column:
    return _transform_preserving_suffix(
        template, r"\.[^.]+\z", lambda base: _generate_word(base, seed)
    )


def _generate_street_address(template: Column, seed: Column) -> Column:
    """Generate a new street name and house number, preserving the street type."""

    def replace_word(word: Column, index: Column) -> Column:
        replacement = _transform_preserving_suffix(
            word, _STREET_ENDING, lambda base: _generate_word(base, struct(seed, index))
        )
        return when(word.isin(_STREET_WORDS), word).otherwise(
            regexp_replace(replacement, r"\A0", "1")
        )

    return array_join(F.transform(split(template, " "), replace_word), " ")


def _generate_hex_address(template: Column, seed: Column) -> Column:
    """Randomize only non-zero digits, so every compressed notation also fits the surrogate."""
    return _randomize_characters(
        template, seed, lambda _letter, _index: lit(_HEX_LETTERS), digits="123456789"
    )


def _generate_ip_address(template: Column, seed: Column) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        digits = length(original)
        low = when(digits == 1, 1).otherwise(F.pow(10, digits - 1)).cast("long")
        high = when(digits == 3, 255).otherwise(F.pow(10, digits)).cast("long")
        return (low + pmod(xxhash64(seed, index), high - low)).cast("string")

    return array_join(F.transform(split(template, r"\."), generate_octet), ".")


def _generate_card_number(template: Column, seed: Column) -> Column:
    """Generate a card number with the same network digit and a valid Luhn check digit."""
    payload = concat(
        left(template, lit(1)), _generate_code(substr(template, lit(3)), seed)
    )

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = F.transform(split(reverse(payload), ""), compute_luhn_term)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(payload, pmod(-total, 10).cast("string"))


def _generate_iban(template: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid ISO 7064 mod-97 check digits."""
    country = left(template, lit(2))
    account = _generate_code(substr(template, lit(5)), seed)

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rearranged = split(concat(account, country, lit("00")), "")
    check_digits = 98 - aggregate(rearranged, lit(0), update_remainder)
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_secret(template: Column, seed: Column) -> Column:
    prefix = regexp_extract(template, rf"\A{entities.KEY_PREFIX}", 0)
    generic_secret = concat(
        prefix, _generate_code(substr(template, length(prefix) + 1), seed)
    )
    is_hex = template.rlike(r"\A\p{XDigit}+\z")
    return when(is_hex, _generate_code(template, seed, _HEX_LETTERS)).otherwise(
        generic_secret
    )


def _generate_word(template: Column, seed: Column) -> Column:
    """Generate alternating consonants and vowels in each letter's script, defaulting to Latin."""

    def get_alphabet(letter: Column, index: Column) -> Column:
        script_branches = [
            when(letter.rlike(rf"\p{{Is{script}}}"), lit(list(alphabets)))
            for script, alphabets in names.LETTERS.items()
        ]
        return coalesce(*script_branches, lit(list(names.LETTERS["Latin"])))[index % 2]

    return _randomize_characters(template, seed, get_alphabet)


def _generate_code(
    template: Column, seed: Column, letters: str = string.ascii_lowercase
) -> Column:
    return _randomize_characters(template, seed, lambda _letter, _index: lit(letters))


def _randomize_characters(
    template: Column,
    seed: Column,
    get_alphabet: Callable[[Column, Column], Column],
    digits: str = string.digits,
) -> Column:
    """Randomize characters in ``digits`` within that set, and letters while preserving case."""

    def randomize_char(char: Column, index: Column) -> Column:
        def sample_from(alphabet: Column) -> Column:
            offset = pmod(xxhash64(seed, index), length(alphabet)).cast("int")
            return substr(alphabet, offset + 1, lit(1))

        letter = sample_from(get_alphabet(char, index))
        return (
            when(char.rlike(f"[{digits}]"), sample_from(lit(digits)))
            .when(char.rlike(r"\p{L}"), _match_case(char, letter))
            .otherwise(char)
        )

    return _map_characters(template, randomize_char)


def _transform_preserving_suffix(
    text: Column, suffix_pattern: str, transform: Callable[[Column], Column]
) -> Column:
    return concat(
        transform(regexp_replace(text, suffix_pattern, "")),
        regexp_extract(text, suffix_pattern, 0),
    )


def _match_case(original: Column, char: Column) -> Column:
    return when(original.rlike(r"\p{Lu}"), upper(char)).otherwise(char)


def _map_characters(
    text: Column, transform: Callable[[Column, Column], Column]
) -> Column:
    return array_join(F.transform(split(text, ""), transform), "")
