import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from careframe.functions.dates import Span, calendar_month_diff, parse_iso_date
from careframe.functions.identifiers import is_valid_npi, get_npi_error
from careframe.functions.numbers import mean_money, percent
from careframe.functions.text import strip_accents
from careframe.plans.matching.classification import match_type
from tests.support import day


def evaluate(spark, schema, cases, expression):
    """Evaluate the expression on each input tuple and return an ``{inputs: result}`` dict."""
    rows = spark.createDataFrame(list(cases), schema).select("*", expression).collect()
    return {row[:-1]: row[-1] for row in rows}


def test_percent_rounds_halves_away_from_zero(spark):
    pairs = [(part, total) for total in (3, 16, 80, 2000) for part in range(-41, 42)]
    pairs += [(10**15 // 2000 - 1, 10**15), (10**15 // 2000, 10**15)]
    expected = {
        (part, total): float(
            (Decimal(100 * part) / total).quantize(Decimal("0.1"), ROUND_HALF_UP)
        )
        for part, total in pairs
    }
    expected |= {(1, 0): None, (None, 5): None}
    assert (
        evaluate(spark, "part long, whole long", expected, percent("part", "whole"))
        == expected
    )


def test_mean_money_avoids_double_rounding(spark):
    expected = {
        (Decimal("2.01"), 2): Decimal("1.01"),
        (Decimal("-2.01"), 2): Decimal("-1.01"),
        (Decimal("49999.99"), 10_000_000): Decimal("0.00"),
        (None, 0): None,
    }
    mean = mean_money("total", "n")
    assert evaluate(spark, "total decimal(28,2), n long", expected, mean) == expected


def test_npi_check_digit_matches_luhn_algorithm(spark):
    def passes_luhn(digits):
        products = (
            int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
        )
        return sum(sum(divmod(product, 10)) for product in products) % 10 == 0

    npis = [f"{number:010}" for number in random.Random(0).sample(range(10**10), 500)]
    expected = {(npi,): passes_luhn("80840" + npi) for npi in npis}
    assert any(expected.values())
    assert evaluate(spark, "npi string", expected, is_valid_npi("npi")) == expected


def test_classifies_npi_errors(spark):
    # A synthetic NPI and deliberately invalid variants.
    expected = {
        ("9048150673",): None,
        (None,): "missing",
        ("  ",): "missing",
        (" 9048150673",): "padded",
        ("9048150674",): "bad_check_digit",
        (" 9048150674",): "bad_format",
        ("9048150673\n",): "bad_format",
        ("９０４８１５０６７３",): "bad_format",
    }
    assert evaluate(spark, "npi string", expected, get_npi_error("npi")) == expected


def test_parses_only_valid_dates_in_strict_iso_format(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-09",
        "2024-02-09T10",
        "2024-02-09\n",
        "0000-01-01",
        "",
        None,
    ]
    expected = {(text,): None for text in invalid_dates} | {
        ("2024-02-29",): dt.date(2024, 2, 29)
    }
    assert evaluate(spark, "text string", expected, parse_iso_date("text")) == expected


def test_strips_composed_and_decomposed_accents(spark):
    expected = {
        ("Zo\u00eb",): "Zoe",
        ("Zoe\u0308",): "Zoe",
        ("Øst",): "Øst",
        (None,): None,
    }
    assert evaluate(spark, "name string", expected, strip_accents("name")) == expected


def test_calendar_month_diff_ignores_day_of_month(spark):
    expected = {(day(32), day(31)): 1, (day(31), day(1)): 0, (day(0), day(32)): -2}
    assert (
        evaluate(spark, "a date, b date", expected, calendar_month_diff("a", "b"))
        == expected
    )


@pytest.mark.parametrize(
    ("null_end", "unended_starts"),
    [("never", set()), ("point", {12}), ("open", {5, 12})],
)
def test_span_overlap_respects_null_end_mode(spark, null_end, unended_starts):
    ranges = [(5, 10), (15, 20), (5, 9), (16, 20), (14, 11), (20, 5)]
    ranges += [(None, 20), (5, None), (12, None)]
    cases = {
        (day(10), day(15), day(start), day(end)): (start, end) for start, end in ranges
    }
    overlaps = Span("a", "b").overlaps(Span("c", "d", null_end))
    actual = evaluate(spark, "a date, b date, c date, d date", cases, overlaps)
    expected = {(5, 10), (15, 20), (14, 11)} | {
        (start, None) for start in unended_starts
    }
    assert {cases[case] for case, overlap in actual.items() if overlap} == expected


def test_span_rejects_unknown_null_end_mode():
    with pytest.raises(ValueError, match="null_end"):
        Span("a", "b", "forever")


def test_match_type_with_default_and_custom_classes(spark):
    expected = {
        (True, True, True): "full-match",
        (True, False, True): "claims-auth",
        (False, True, True): "hie-auth",
        (True, True, False): "claims-only",
        (True, False, False): "claims-only",
        (False, True, False): "hie-only",
        (False, False, True): "auth-only",
        (False, False, False): "orphan",
    }
    flags = [F.col(name) for name in ("claim", "hie", "auth")]
    schema = "claim boolean, hie boolean, auth boolean"
    assert evaluate(spark, schema, expected, match_type(*flags)) == expected

    custom_match_type = match_type(
        *flags, classes={"claims-hie": ("claim", "hie"), "other": ()}
    )
    expected_custom = {
        case: "claims-hie" if case[0] and case[1] else "other" for case in expected
    }
    assert evaluate(spark, schema, expected, custom_match_type) == expected_custom
