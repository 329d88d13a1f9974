"""Tests comparing column expressions with the standard library on synthetic edge cases."""

from __future__ import annotations

import math
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, struct

from orderloom.functions import dates, documents, money, numbers, text
from orderloom.functions.crypto import SecretKey
from tests.support import compact, hmac_sha256, get_physical_plan, setting, make_df

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EDGE_CASE_STRINGS = [
    "",
    'a"b\\c/',
    "ação 😀",
    "\x00\x0b\x1f\x7f\n\t",
    "\\" + "u001F",
    "\\\x1a",
]


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate the expression on each value as column ``x`` and return a value-to-result dict."""
    rows = (
        make_df(spark, [(value,) for value in values], x=data_type)
        .select(expression)
        .collect()
    )
    return dict(zip(values, [result for (result,) in rows]))


def test_trim_handles_unicode_whitespace_and_preserves_accents(spark):
    expected = {
        f"\t{NO_BREAK_SPACE}Móveis\N{IDEOGRAPHIC SPACE}\n": "móveis",
        "A b": "a b",
        " ": "",
    }
    assert evaluate_expression(spark, text.trim_and_lower("x"), expected) == expected
    expected_blank = {
        "": True,
        text.WHITESPACE: True,
        " . ": False,
        "\x1f": False,
        None: None,
    }
    assert (
        evaluate_expression(spark, text.is_blank("x"), expected_blank) == expected_blank
    )


def test_normalizes_case_accents_width_and_whitespace(spark):
    expected = {
        " BALCÃO ": "balcao",
        "balca\N{COMBINING TILDE}o": "balcao",
        "\N{FULLWIDTH LATIN CAPITAL LETTER S}erra": "serra",
        f"vale{NO_BREAK_SPACE}do \N{LATIN SMALL LIGATURE FI}m": "vale do fim",
        "\N{ACUTE ACCENT}": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, text.normalize_text("x"), expected) == expected


def test_pattern_must_match_entire_string(spark):
    expected = {"a1": True, "b": True, "a1\n": False, "xb": False}
    assert (
        evaluate_expression(spark, text.is_full_match("x", "a[0-9]|b"), expected)
        == expected
    )


def test_parses_only_valid_iso_dates(spark):
    invalid_dates = [
        "2025-02-29",
        "2026-1-1",
        "2026-01-01 ",
        "2026-01-01T",
        "0000-01-01",
        "2026",
        "",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys([*invalid_dates, None])
    assert evaluate_expression(spark, dates.parse_iso_date("x"), expected) == expected


def test_zoned_timestamps_are_validated_and_parsed_to_epoch_micros(spark):
    valid = [
        "2026-01-01T00:00:00Z",
        "2026-01-01 23:59:59.5-03:00",
        "1969-12-31T01:02:03.1234567+23:59",
    ]
    invalid = [
        "2026-01-01T00:00:00",
        "2026-02-30T00:00:00Z",
        "2026-01-01T24:00:00Z",
        "2026-01-01",
    ]
    expected_validity = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert (
        evaluate_expression(spark, dates.is_zoned_timestamp("x"), expected_validity)
        == expected_validity
    )
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    expected_micros = {
        ts: (datetime.fromisoformat(ts) - epoch) // microsecond for ts in valid
    }
    assert (
        evaluate_expression(spark, dates.to_epoch_micros("x"), valid) == expected_micros
    )


def test_utc_values_ignore_the_session_time_zone(spark):
    timestamp = datetime(2026, 1, 1, 1, 2, 3, tzinfo=UTC)
    utc_struct = struct(dates.to_utc_date("x"), dates.format_utc_timestamp("x"))
    with setting(spark, "spark.sql.session.timeZone", "America/Sao_Paulo"):
        actual = evaluate_expression(spark, utc_struct, [timestamp], "timestamp")[
            timestamp
        ]
    assert actual == (date(2026, 1, 1), "2026-01-01T01:02:03.000000+00:00")


def test_parse_number_accepts_only_decimals_and_infinities(spark):
    finite = {" +8.5 ": 8.5, "1.2E+02": 120, ".5": 0.5, "3.": 3}
    infinite = {"-INF": -math.inf, "1e999": math.inf}
    invalid = ["1d", "0x1p3", "1.249,90", "1_0", "\t1", "٣", "nan", "", None]
    expected = finite | infinite | dict.fromkeys(invalid)
    assert evaluate_expression(spark, numbers.parse_number("x"), expected) == expected
    expected_missing = {
        None: True,
        "": True,
        " nAn ": True,
        "  ": True,
        "n/a": False,
        "0": False,
    }
    assert (
        evaluate_expression(spark, numbers.is_missing_number("x"), expected_missing)
        == expected_missing
    )


def test_parse_count_preserves_64_bit_precision(spark):
    valid = {"3": 3, "3.0": 3, "1.2e2": 120, "1e18": 10**18, str(2**63 - 1): 2**63 - 1}
    invalid = ["0", "-1", "2.5", str(2**63), f"{2**60}.5", "inf", "1d", None]
    expected = valid | dict.fromkeys(invalid)
    df = make_df(spark, [(value,) for value in expected], x="string")
    parsed_df = df.withColumn("n", numbers.parse_number("x"))
    counts_df = parsed_df.select("x", numbers.parse_count("x", "n"))
    assert dict(counts_df.collect()) == expected


def test_ratios_round_half_to_even(spark):
    pairs = [(5, 2), (7, 2), (-5, 2), (2015, 2), (10**18 + 1, 10**6), (1, 0)]
    ratios_df = make_df(spark, pairs, a="bigint", b="bigint").select(
        numbers.rounded_ratio("a", "b", factor="0.01")
    )
    expected = [round(Fraction(a, b)) / 100 if b else None for a, b in pairs]
    assert [ratio for (ratio,) in ratios_df.collect()] == expected


def test_clip_preserves_null_and_is_finite_rejects_null(spark):
    expected_clipped = {-1.0: 0.0, 0.5: 0.5, math.inf: 1.0, None: None}
    assert (
        evaluate_expression(
            spark, numbers.clip(col("x"), 0.0, 1.0), expected_clipped, "double"
        )
        == expected_clipped
    )
    expected_finite = {1.0: True, math.nan: False, -math.inf: False, None: False}
    assert (
        evaluate_expression(spark, numbers.is_finite("x"), expected_finite, "double")
        == expected_finite
    )


def test_discount_rule_avoids_64_bit_overflow(spark):
    rows = [
        (2**62, 4, 2**63 - 1),
        (2**62, -4, -(2**63)),
        (2**31, 2**31, 2**62 + 1),
        (2, 5, 10),
    ]
    sales_df = make_df(
        spark,
        rows,
        quantidade="bigint",
        preco_centavos="bigint",
        desconto_centavos="bigint",
    )
    actual = [
        is_violation
        for (is_violation,) in sales_df.selectExpr(money.DISCOUNT_ABOVE_GROSS).collect()
    ]
    assert actual == [discount > quantity * price for quantity, price, discount in rows]


def test_cents_to_decimal_preserves_precision(spark):
    expected = {2**63 - 1: Decimal("92233720368547758.07"), -5: Decimal("-0.05")}
    assert (
        evaluate_expression(spark, money.cents_to_decimal("x"), expected, "bigint")
        == expected
    )


def test_json_parsing_requires_single_complete_object(spark):
    invalid = [
        '{"a":"x"} x',
        '{"a":"x"}{}',
        '{"a":"x"},"y"]',
        '{"a":"x"',
        "{'a':'x'}",
        '["x"]',
        "",
    ]
    expected = {' {\n"a": "x"\n}\n': "x", '{"a":1}': None} | dict.fromkeys(
        [*invalid, None]
    )
    parsed_df = documents.with_json_object(
        make_df(spark, zip(expected), x="string"), "document", "x"
    )
    assert (
        dict(parsed_df.select("x", documents.text_at("document", "$.a")).collect())
        == expected
    )


def test_duplicate_json_keys_keep_last_value(spark):
    expected = {
        '{"a":"x","a":"y"}': "y",
        '{"a":"é","b":[{"c":1,"c":2}]}': "é",
        '{"a":"x","a":"y"} x': None,
        '{"a":"x","a":"y","b":NaN}': None,
    }
    parsed_df = documents.with_json_object(
        make_df(spark, zip(expected), x="string"), "document", "x"
    )
    assert (
        dict(parsed_df.select("x", documents.text_at("document", "$.a")).collect())
        == expected
    )


def test_json_extractors_return_null_on_type_mismatch(spark):
    expected = {
        "12.5": (None, 12.5, None),
        "7": (None, 7.0, None),
        '"3é"': ("3é", None, None),
        '"3"': ("3", None, None),
        "[1,[2],null]": (None, None, 3),
    } | dict.fromkeys(["true", "null", '{"b":"x"}'], (None, None, None))
    df = make_df(
        spark, [(v, f'{{"a":{v}}}') for v in expected], value="string", x="string"
    )
    extractors = (documents.text_at, documents.number_at, documents.length_at)
    values_struct = struct(*[extract("document", "$.a") for extract in extractors])
    actual_df = documents.with_json_object(df, "document", "x").select(
        "value", values_struct
    )
    assert dict(actual_df.collect()) == expected


def test_serializes_rows_to_canonical_json(spark):
    rows = [{"b": value, "a": None, "c": -3} for value in EDGE_CASE_STRINGS]
    df = make_df(spark, rows, b="string", a="string", c="bigint")
    json_df = df.select(documents.row_to_json(df.columns))
    assert [document for (document,) in json_df.collect()] == [
        compact(row) for row in rows
    ]


@pytest.mark.parametrize("material", [b"k", b"k" * 64, b"k" * 65])
def test_hmac_matches_standard_library(spark, material):
    actual = evaluate_expression(
        spark, SecretKey(spark, material).hmac(col("x")), EDGE_CASE_STRINGS
    )
    assert actual == {
        value: hmac_sha256(material, value) for value in EDGE_CASE_STRINGS
    }


def test_secret_keys_do_not_leak_into_query_plans(spark):
    key = SecretKey(spark, b"made-up secret")
    df = spark.range(3).selectExpr("string(id) AS x")
    debug_output = get_physical_plan(
        df.select(key.hmac(col("x")), key.encrypt(col("x")))
    ) + repr(key)
    assert "made-up secret" not in debug_output
    assert not re.search("0x[0-9A-F]", debug_output.replace(hex(id(spark)), ""))
