"""Test column expressions on individual values. All names and phone numbers are fictional."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from stowline.functions.contacts import clean_name, clean_phone
from stowline.functions.dates import due_date, count_invoices_due, parse_date
from stowline.functions.numbers import as_money, is_unparseable_number, parse_number
from stowline.functions.sizes import dimension, split_size
from stowline.functions.text import (
    WHITE_SPACE,
    empty_to_null,
    marker_to_null,
    matches_padded,
    strip,
)


def assert_column_results(
    spark, column_fn, cases: dict, input_type: str = "string"
) -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"given {input_type}")
    assert dict(df.select("given", column_fn(F.col("given"))).collect()) == cases


def test_empty_to_null_converts_only_empty_strings(spark):
    assert_column_results(
        spark, empty_to_null, {"": None, None: None, " ": " ", "0": "0", "NA": "NA"}
    )


def test_marker_to_null_requires_exact_match(spark):
    assert_column_results(
        spark,
        marker_to_null,
        {"": None, "N/A": None, "nan": None, "None": None, "na": "na", " NA": " NA"},
    )


def test_strip_and_matches_padded_use_same_whitespace_characters(spark):
    characters = [chr(code) for code in range(1, 0x3100)] + ["\ufeff"]
    assert_column_results(
        spark,
        strip,
        {f"{c}#{c}": "#" if c in WHITE_SPACE else f"{c}#{c}" for c in characters},
    )
    assert_column_results(
        spark,
        lambda text: matches_padded(text, "#"),
        {f"{c}#{c}": c in WHITE_SPACE for c in characters},
    )


def test_parses_and_validates_integers(spark):
    valid_cases = {
        "007": 7,
        "+5": 5,
        "-0": 0,
        "\xa012\t": 12,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "": None,
    }
    invalid_cases = dict.fromkeys(
        ["12.0", "A12", "2147483648", " ", "1e3", "1_000", "٣", "NaN", "+", "1 2"]
    )
    assert_column_results(
        spark, lambda text: parse_number(text, "int"), valid_cases | invalid_cases
    )
    expected_flags = dict.fromkeys([*valid_cases, None], False) | dict.fromkeys(
        invalid_cases, True
    )
    assert_column_results(
        spark, lambda text: is_unparseable_number(text, "int"), expected_flags
    )


def test_parses_and_validates_doubles(spark):
    valid_cases = {
        "85": 85.0,
        ".5": 0.5,
        "5.": 5.0,
        " -1.2E2\n": -120.0,
        "64.125": 64.125,
        "nAn ": None,
        "": None,
    }
    invalid_cases = dict.fromkeys(
        [
            "$85",
            "1,250.00",
            "85F",
            "85d",
            " ",
            "1e999",
            "9" * 309,
            "inf",
            "-nan",
            "0x1p3",
            ".",
        ]
    )
    assert_column_results(
        spark, lambda text: parse_number(text, "double"), valid_cases | invalid_cases
    )
    expected_flags = dict.fromkeys([*valid_cases, None], False) | dict.fromkeys(
        invalid_cases, True
    )
    assert_column_results(
        spark, lambda text: is_unparseable_number(text, "double"), expected_flags
    )


def test_parse_number_returns_null_on_float32_overflow(spark):
    assert_column_results(
        spark,
        lambda text: parse_number(text, "float"),
        {"0.5": 0.5, "1e39": None, "9" * 39: None},
    )


def test_as_money_rounds_half_away_from_zero(spark):
    rounding_cases = {
        1.005: "1.01",
        -1.005: "-1.01",
        0.125: "0.13",
        2.675: "2.68",
        99999999.994: "99999999.99",
    }
    overflow_cases = dict.fromkeys([99999999.995, -1e8, 1e300])
    assert_column_results(
        spark,
        as_money,
        {amount: Decimal(text) for amount, text in rounding_cases.items()}
        | overflow_cases,
        "double",
    )


def test_as_money_rounds_half_cents_up(spark):
    amounts_df = spark.range(0, 9_999_999_999, 49_999).select(
        (F.col("id").cast("decimal(12,0)") / 100).alias("lower")
    )
    amount = (F.col("lower") + Decimal("0.005")).cast("string").cast("double")
    assert amounts_df.where(
        ~as_money(amount).eqNullSafe(F.col("lower") + Decimal("0.01"))
    ).isEmpty()


def test_size_labels_determine_dimension_order(spark):
    null_dimensions = [None, None, None]
    cases = {
        "10x12x14 (WxLxH)": [10, 12, 14],
        "10x12x14 (HxWxL)": [12, 14, 10],
        " 10X12X14  wxlxh ft\t": [10, 12, 14],
        "10x12 (WxL)": [10, 12, None],
        "10xtenx1e1 (WxLxH)": [10, None, None],
        "10x12x14(WxLxH)": null_dimensions,
        "10x12x14   (WxLxH)": null_dimensions,
        "10 x 12 x 14 (WxLxH)": null_dimensions,
        None: null_dimensions,
    }
    assert_column_results(
        spark,
        lambda size: F.array(*(dimension(split_size(size), label) for label in "WLH")),
        cases,
    )


def test_clean_name_trims_only_surrounding_whitespace(spark):
    cases = {
        "\t Ada  May\xa0\x1f": "Ada  May",
        " ": "",
        "\N{ZERO WIDTH SPACE}Ada": "\N{ZERO WIDTH SPACE}Ada",
    }
    assert_column_results(spark, clean_name, cases | {"": None, None: None})


def test_clean_phone_removes_punctuation_and_ascii_spaces(spark):
    cases = {
        "+1 (555) 555-0155": "15555550155",
        "555.0100 ext_7": "5550100ext_7",
        "t\xe9l\t1": "t\xe9l\t1",
        "---": "",
    }
    assert_column_results(spark, clean_phone, cases | {"": None, None: None})


def test_supported_date_formats_round_trip(spark):
    rng, cases = Random(1), {}
    for _ in range(200):
        day = datetime(1976, 1, 1) + timedelta(days=rng.randrange(36_500))
        for fmt in (
            "%Y%m%d",
            "%m/%d/%y",
            "%b %d, %Y",
            "%B %d, %Y",
            "%d %b %Y",
            "%d %B %Y",
        ):
            cases[day.strftime(fmt).upper()] = day
        timestamp = day + timedelta(seconds=rng.randrange(86_400))
        for fmt in (
            "%Y-%m-%d",
            "%m/%d/%Y",
            "%m-%d-%Y",
            f"%Y/{day.month}/{day.day}",
            f"{day.month}/{day.day}/%Y",
        ):
            cases[f" {day:{fmt}}\n"] = day
            cases[f"{timestamp:{fmt}T%H:%M:%S}"] = timestamp
            cases[f"{timestamp:{fmt}} {timestamp.hour}:{timestamp:%M} "] = (
                timestamp.replace(second=0)
            )
    assert_column_results(spark, parse_date, cases)


def test_parses_ambiguous_and_partial_dates(spark):
    cases = {
        "05/01/2026": datetime(2026, 5, 1),
        "20/03/2026": datetime(2026, 3, 20),
        "13/1/75": datetime(2075, 1, 13),
        "3/20/76": datetime(1976, 3, 20),
        "2026-4": datetime(2026, 4, 1),
        "1000-01-01": datetime(1000, 1, 1),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
    }
    assert_column_results(spark, parse_date, cases)


def test_invalid_dates_and_unsupported_formats_parse_to_null(spark):
    invalid = [
        "2026-02-29",
        "13/13/2026",
        "0/5/2026",
        "20261301",
        "2026-13",
        "2026-01-01 24:00",
        "2026-01-01 1:60",
    ]
    unsupported = [
        "2026",
        "2026/04",
        "2026-04/01",
        "4-1-26",
        "4/1/26 9:00",
        "2026-04-01 9",
        "0999-01-01",
        "Sept 1, 2026",
    ]
    assert_column_results(
        spark,
        parse_date,
        dict.fromkeys(
            [*invalid, *unsupported, "2026-04-01T09:00:00Z", "today", " ", "", None]
        ),
    )


def test_parse_date_applies_day_first_and_century_pivot(spark):
    cases = {
        "05/01/2026": datetime(2026, 1, 5),
        "03/20/2026": datetime(2026, 3, 20),
        "2026-05-01": datetime(2026, 5, 1),
        "2/1/31": datetime(1931, 1, 2),
    }
    assert_column_results(
        spark, lambda text: parse_date(text, day_first=True, century_pivot=30), cases
    )


def test_first_invoice_is_due_next_month_at_the_same_time(spark):
    cases = {
        datetime(2026, 4, 1): datetime(2026, 5, 1),
        datetime(2026, 12, 31): datetime(2027, 1, 1),
        datetime(2026, 1, 31, 14, 30): datetime(2026, 2, 1, 14, 30),
        None: None,
    }
    assert_column_results(spark, due_date, cases, "timestamp_ntz")


def test_invoice_count_stops_at_end_date_or_cutoff_with_minimum_of_one(spark):
    start = F.lit("2025-01-15 08:00").cast("timestamp_ntz")
    cases = {
        None: 5,
        datetime(2024, 1, 1): 1,
        datetime(2025, 4, 1, 8): 2,
        datetime(2025, 4, 1, 8, 0, 1): 3,
    }
    assert_column_results(
        spark,
        lambda end: count_invoices_due(start, end, before=date(2025, 7, 1)),
        cases,
        "timestamp_ntz",
    )
