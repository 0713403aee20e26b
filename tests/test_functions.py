"""Tests for the text, numeric and timestamp column functions."""

import re
from contextlib import suppress
from datetime import datetime

from quietdesk.functions import numbers, text, times
from quietdesk.schemas import DOUBLE
from tests.support import evaluate_column_function


def assert_maps(spark, function, cases, **options):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, **options)))
        == cases
    )


def test_strip_matches_python(spark):
    padded = [
        f"{chr(code_point)}a b{chr(code_point)}" for code_point in range(1, 0x3100)
    ]
    assert evaluate_column_function(spark, text.strip, padded) == [
        value.strip() for value in padded
    ]


def test_is_missing_matches_null_tokens_exactly(spark):
    cases = {
        None: True,
        "": True,
        "N/A": True,
        "#N/A N/A": True,
        " N/A": False,
        "none": False,
        " ": False,
    }
    assert_maps(spark, text.is_missing, cases)


def test_extract_primary_contact(spark):
    cases = {
        "A; B (primary)": "B",
        "A; B (Primary)": "B (Primary)",
        "A (PRIMARY); B (primary)": "A (PRIMARY)",
        "A; (primary)B(primary)\t; C": "B",
        " A ; B": "A",
        "A; (primary)": "",
        "; B": "",
        "": "",
    }
    assert_maps(spark, text.extract_primary_contact, cases)


def test_tokenization_and_name_normalization_preserve_unicode_letters(spark):
    assert_maps(
        spark,
        text.words,
        {"Café_Nº-5, ПРИНТЕР!": ["café", "nº", "5", "принтер"], "?!": []},
    )
    assert_maps(
        spark, text.normalize_name, {"O'Néill & Sons, 2": "onéillsons2", "--": ""}
    )


def test_parse_timestamp_ntz(spark):
    cases = {
        "2026-04-24": datetime(2026, 4, 24),
        " 2026-04-24T09:15 ": datetime(2026, 4, 24, 9, 15),
        "04/24/2026 09:15 AM": datetime(2026, 4, 24, 9, 15),
        "4/24/2026 9:15:30 PM": datetime(2026, 4, 24, 21, 15, 30),
        "4/24/2026 12:05 AM": datetime(2026, 4, 24, 0, 5),
        "4/24/2026 12:05 PM": datetime(2026, 4, 24, 12, 5),
        "4/24/2026 1:12:12 PM": datetime(2026, 4, 24, 13, 12, 12),
        "2/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
        # This time falls in a daylight saving gap in the session time zone.
        "2026-03-08 02:30": datetime(2026, 3, 8, 2, 30),
    }
    invalid = [
        "2/29/2026",
        "24/4/2026",
        "4/24/26",
        "4/24/2026 0:30 AM",
        "2026-04-24 09:15:60",
        "2026-04-24\n",
        "2026",
    ]
    assert_maps(
        spark,
        times.parse_timestamp_ntz,
        cases | dict.fromkeys([*invalid, "today", "", None]),
    )


def parse_timestamp_in_python(value):
    value = value.strip(" ")
    if re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?", value, re.ASCII):
        date_format = "%Y-%m-%d"
        value = value.replace("T", " ")
    elif re.fullmatch(
        r"\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?( [AP]M)?)?", value, re.ASCII
    ):
        date_format = "%m/%d/%Y"
    else:
        return None
    for time_format in ["", " %H:%M", " %H:%M:%S", " %I:%M %p", " %I:%M:%S %p"]:
        with suppress(ValueError):
            return datetime.strptime(value, date_format + time_format)
    return None


def test_timestamp_parsing_matches_python_for_single_character_edits(spark):
    originals = [
        "2026-03-08T02:30:59",
        "2024-02-29 23:00",
        "0001-12-31",
        "12/31/2026 12:00:01 AM",
        "2/9/2026 1:05 PM",
    ]
    texts = {
        original[:position] + char + original[position + n_replaced :]
        for original in originals
        for position in range(len(original) + 1)
        for char in ["", *"0123469-/:.T Z\t\u0663"]
        for n_replaced in (0, 1)
    }
    assert_maps(
        spark,
        times.parse_timestamp_ntz,
        {value: parse_timestamp_in_python(value) for value in texts},
    )


def test_parse_number(spark):
    cases = {"1.5": 1.5, " -2 ": -2.0, ".5": 0.5, "5.": 5.0, "+1E2": 100.0}
    invalid = ["NaN", "inf", "1e999", "1,200", "1:30", "2f", "0x10", ".", "", None]
    assert_maps(spark, numbers.parse_number, cases | dict.fromkeys(invalid))


def test_rounding_matches_python_for_ratios_rates_and_trends(spark):
    ratios = [
        numerator / denominator
        for denominator in [*range(1, 401), 2000, 4000]
        for numerator in range(1, denominator + 1)
    ]
    rates = [
        count / (age_days / 7) for age_days in range(1, 601) for count in range(2, 100)
    ]
    trends = [
        (recent - prior) / prior * 100
        for prior in [*range(1, 201), 2000]
        for recent in range(300)
    ]
    for values, digits in [(ratios, 3), (rates, 2), (trends, 1)]:
        rounded = evaluate_column_function(
            spark,
            lambda value, digits=digits: numbers.round_exactly(value, digits),
            values,
            DOUBLE,
        )
        assert rounded == [round(value, digits) for value in values]


def test_formatted_numbers_have_no_thousands_separator_or_exponent(spark):
    rates = {21.0: "21.0", 4.67: "4.67", 3.5: "3.5", 7e7: "70000000.0", None: None}
    assert_maps(spark, numbers.format_rate, rates, kind=DOUBLE)
    assert_maps(
        spark,
        numbers.format_percent,
        {0.0: "0.0%", 0.007: "0.7%", 0.6: "60.0%", 1.0: "100.0%"},
        kind=DOUBLE,
    )
