"""Test date parsing with custom ``DateRules``."""

from __future__ import annotations

from datetime import datetime

import pytest

from stowline.functions.dates import EXTRA_FORMATS, DateRules
from stowline.plans.quality.dates import compare_date_rules

ALL_FORMATS = tuple(EXTRA_FORMATS)

# Input strings and their expected values when parsed month-first with all extra formats enabled.
ADDED_FORMAT_CASES = {
    "3/7/2025 2:30 PM": datetime(2025, 3, 7, 14, 30),
    " 3/7/2025 12:05am ": datetime(2025, 3, 7, 0, 5),
    "2025-03-07 12:05:09 PM": datetime(2025, 3, 7, 12, 5, 9),
    "3/9/2025 2:30 AM": datetime(2025, 3, 9, 2, 30),
    "2025-03-07T14:05:00.25": datetime(2025, 3, 7, 14, 5, 0, 250_000),
    "2025-03-07T14:05:00Z": datetime(2025, 3, 7, 14, 5),
    "2025-03-07T14:05:00.1234567-05:00": datetime(2025, 3, 7, 14, 5, 0, 123_456),
    "07.03.2025": datetime(2025, 7, 3),
    "27.03.2025 8:00": datetime(2025, 3, 27, 8),
    "3/7/2025 13:30 PM": None,
    "3/7/2025 0:30 AM": None,
    "30.02.2025": None,
    "2025-03-07T14:05.5": None,
}


def collect_parsed_dates(spark, texts, **rules: DateRules) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return {
        text: tuple(parsed_dates)
        for text, *parsed_dates in compare_date_rules(df, "text", **rules).collect()
    }


def test_extra_formats_are_parsed_only_when_enabled(spark):
    actual = collect_parsed_dates(
        spark,
        ADDED_FORMAT_CASES,
        usual=DateRules(),
        added=DateRules(added_forms=ALL_FORMATS),
    )
    assert actual == {
        text: (None, timestamp) for text, timestamp in ADDED_FORMAT_CASES.items()
    }


def test_applies_day_first_century_pivot_and_custom_patterns(spark):
    rules = DateRules(
        day_first=True,
        century_pivot=99,
        added_forms=("dotted",),
        patterns=("d-MMM-yyyy H'h'mm",),
    )
    expected = {
        "07.03.2025": datetime(2025, 3, 7),
        "3/7/88": datetime(2088, 7, 3),
        "03-27-2025": datetime(2025, 3, 27),
        "2025/3/7": datetime(2025, 3, 7),
        "9-Mar-2025 2h30": datetime(2025, 3, 9, 2, 30),
        "31-Feb-2025 2h30": None,
        None: None,
    }
    assert collect_parsed_dates(spark, expected, found=rules) == {
        text: (timestamp,) for text, timestamp in expected.items()
    }


def test_rejects_unknown_format():
    with pytest.raises(ValueError, match="added forms"):
        DateRules(added_forms=("roman",))
