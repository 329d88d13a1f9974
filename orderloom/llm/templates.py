"""Text normalisation into templates, with typed placeholders for numbers, names and units."""

from __future__ import annotations

import re
import struct
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from orderloom.llm.words import WordCache, WordBatch, segment_ids, run_start_mask
from orderloom.llm.workers import kept_in_worker

# Placeholder symbols. Every other template symbol is the hash of a word.
NUMBER, NAME, UNIT = 1, 2, 3

NUMBER_WORDS = frozenset("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
    """.split())

# Units of length, mass, volume, time, money and proportion; a trailing "s" is ignored.
UNITS = frozenset("""
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch
    inches foot feet ft yard mile mph kph mg g kg gram kilogram ounce oz pound lb ton tonne ml l
    liter litre gallon cup second minute min hour hr day week month year $ € £ ¥ cent dollar euro
    yen rupee % percent degree
    """.split())

# Common sentence-initial words, which are not treated as names when capitalised.
SENTENCE_OPENERS = frozenset("""
    a after all an and as at before but by calculate compute each every find for from given he her
    his how i if in is it its let of on she so solve suppose that the their then there these they
    this to we what when where which while who why with you
    """.split())

# Kana and Han are written without spaces, so each character is a token.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
# Matches a number, a currency or percent sign adjacent to a number, or a word.
_TOKEN = re.compile(
    rf"\d+(?:[.,]\d+)*|[$€£¥](?=\d)|(?<=\d)[%€]|[{_CJK_RANGES}]|[^\W\d_{_CJK_RANGES}]+"
)
_PAIR = np.dtype([("symbol", "<u8"), ("value", "<u8")])


@dataclass(frozen=True)
class TokenizedTexts:
    """Flat arrays holding each token's comparison symbol, literal value hash and text index."""

    symbols: np.ndarray
    values: np.ndarray
    owner: np.ndarray


def tokenize_literal_and_template(
    texts: pa.Array,
) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the literal and template tokens of the texts, case-folded and without punctuation.

    Capitalised words count as names, and consecutive names collapse into one placeholder. As name
    detection is case-sensitive, the literal tokens are needed to match upper- or lowercase copies.
    """
    words = WordBatch(texts)
    pairs, offsets = kept_in_worker(_memo).expand(words.encoded, _PAIR)
    symbols = pairs["symbol"]
    values = pairs["value"].copy()
    text_ids = segment_ids(offsets[words.bounds])
    mask = (symbols != NAME) | run_start_mask(symbols, text_ids)
    return TokenizedTexts(values, values, text_ids), TokenizedTexts(
        symbols[mask], values[mask], text_ids[mask]
    )


def slot_type(token: str) -> int | None:
    """Return the placeholder type for a token, or None if it has none."""
    word = token.casefold()
    if word[0].isdigit() or word in NUMBER_WORDS:
        return NUMBER
    if word in UNITS or word.removesuffix("s") in UNITS:
        return UNIT
    if token[0].isupper() and not token.isupper() and word not in SENTENCE_OPENERS:
        return NAME
    return None


def _memo() -> WordCache:
    return WordCache(lambda words: map(_canonicalize_word, words))


def _canonicalize_word(word: str) -> bytes:
    pairs = []
    for token in _TOKEN.findall(unicodedata.normalize("NFKC", word)):
        token_hash = xxhash.xxh3_64_intdigest(token.casefold())
        pairs.append(struct.pack("<QQ", slot_type(token) or token_hash, token_hash))
    return b"".join(pairs)
