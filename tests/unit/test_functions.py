"""Column function tests. All names, document numbers and malformed values are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from almoner.functions.dates import date_key, month_number, month_start
from almoner.functions.geo import distance_km, is_valid_coordinate
from almoner.functions.numbers import decimal_sum, min_max_scale
from almoner.functions.parsing import parse_amount, parse_count, parse_date, parse_money
from almoner.functions.text import (
    NULL_MARKERS,
    clean_text,
    document_key,
    matches_name,
    match_key,
    words,
)
from tests.support import make_df

NAN = float("nan")


def assert_maps(spark, data_type, expression, cases: dict):
    """Assert that the expression over column ``x`` maps each key of `cases` to its value."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in cases])
    assert dict(zip(cases, df.select(expression).toArrow()[0].to_pylist())) == cases


def test_parse_money_preserves_precision(spark):
    valid = ["922337203685477.5807", "-0.0001", "007"]
    invalid = [
        "1.234,56",
        "$ 80",
        "1.2e+04",
        "0.00005",
        "1" * 16,
        "5\n",
        " 5",
        "+5",
        "5.",
        "",
    ]
    cases = {text: Decimal(text) for text in valid} | dict.fromkeys([*invalid, None])
    assert_maps(spark, "string", parse_money("x"), cases)


def test_parse_amount_rejects_signed_values(spark):
    assert_maps(
        spark, "string", parse_amount("x"), {"0": Decimal(0), "-0": None, "-1": None}
    )


def test_parse_count_accepts_only_ascii_digits(spark):
    cases = {
        "03": 3,
        "999999999": 999_999_999,
        "1000000000": None,
        "٣": None,
        "3.0": None,
    }
    assert_maps(spark, "string", parse_count("x"), cases)


def test_parse_date_rejects_invalid_and_partial_dates(spark):
    valid = {
        "29/02/2000": date(2000, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "29/02/1900",
        "0000-01-01",
        "1980-2-3",
        "1980",
        " 1980-02-03",
        "1980-02-03T00",
    ]
    assert_maps(spark, "string", parse_date("x"), valid | dict.fromkeys(invalid))


def test_clean_text_preserves_case_and_accents_and_is_idempotent(spark):
    cases = {
        "\t José \n paz ": "José paz",
        "　": None,
        " Sin  DATO": None,
        "ſ/d": "ſ/d",
    }
    assert_maps(spark, "string", clean_text("x", NULL_MARKERS), cases)
    assert_maps(
        spark, "string", clean_text(clean_text("x", NULL_MARKERS), NULL_MARKERS), cases
    )


def test_match_key_strips_vowel_accents_but_preserves_enye(spark):
    cases = {
        " Orán ": "ORAN",
        "Güemes": "GUEMES",
        "la\tcañada": "LA CAÑADA",
        None: None,
    }
    assert_maps(spark, "string", match_key("x"), cases)


def test_matches_name_requires_full_match(spark):
    cases = {
        " sALTA\n": True,
        "Nueva Salta": False,
        "Saltaria": False,
        "": False,
        None: None,
    }
    assert_maps(spark, "string", matches_name("x", "Salta"), cases)
    assert_maps(
        spark,
        "string",
        matches_name("x", "Río (Sur)"),
        {"RÍO (SUR)": True, "Río Sur": False},
    )


def test_document_key_strips_non_digits_and_leading_zeros(spark):
    cases = {
        "DOC 010.200 ": "10200",
        "0-0-7": "7",
        "000": None,
        "S/D": None,
        None: None,
    }
    assert_maps(spark, "string", document_key("x"), cases)


def test_words_normalizes_composed_and_decomposed_accents(spark):
    cases = {"Peña, José": ["PENA", "JOSE"], "Peña José": ["PENA", "JOSE"], "-": []}
    assert_maps(spark, "string", words("x"), cases)


@pytest.mark.parametrize(
    "low, high", [(0, 200), (Decimal("-14.99"), Decimal("259.58"))]
)
def test_min_max_scale_rounds_exact_quotient(spark, low, high):
    scores = [Decimal(hundredths) / 100 for hundredths in range(-2000, 27000, 25)]
    clamped = (
        min(max((score - low) / (high - low), Decimal(0)), Decimal(1))
        for score in scores
    )
    expected = (value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in clamped)
    assert_maps(
        spark,
        "decimal(7,2)",
        min_max_scale("x", low, high),
        dict(zip(scores, expected)),
    )


def test_min_max_scale_handles_invalid_scores_and_ranges(spark):
    cases = {None: None, NAN: None, float("inf"): Decimal(1), 29.0: Decimal("0.15")}
    assert_maps(spark, "double", min_max_scale("x", 0, 200), cases)
    assert_maps(
        spark, "double", min_max_scale("x", 5, 5), {5.0: Decimal(0), 9.0: Decimal(0)}
    )
    with pytest.raises(ValueError, match="below"):
        min_max_scale("x", 1, 0)


def test_decimal_sum_is_exact_and_defaults_to_zero(spark):
    max_amount = Decimal("999999999999999.9999")
    df = make_df(spark, "x decimal(19,4)", [(max_amount,), (max_amount,), (None,)])
    assert df.agg(decimal_sum("x")).first()[0] == 2 * max_amount
    assert df.where("x IS NULL").agg(decimal_sum("x")).first()[0] == 0


def test_calendar_arithmetic(spark):
    dates_df = make_df(spark, "x date", [(date(2023, 12, 31),), (date(2024, 1, 2),)])
    result_df = dates_df.withColumn("n", month_number("x")).select(
        date_key("x"), "n", month_start("n")
    )
    (key, first_month, start), (_, second_month, _) = result_df.collect()
    assert (key, second_month - first_month, start) == (20231231, 1, date(2023, 12, 1))


def test_coordinate_validation_and_distance(spark):
    assert_maps(
        spark,
        "double",
        is_valid_coordinate("x", "0"),
        {90.0: True, 90.1: False, NAN: False},
    )
    across_date_line = F.round(distance_km("0", "179.5", "0", "x"), 2)
    assert_maps(
        spark, "double", across_date_line, {-179.5: 111.19, -0.5: 20015.09, None: None}
    )
