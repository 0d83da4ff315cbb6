"""Cleaning functions for names and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.functions.text import WHITE_SPACE, strip

# The ASCII file, group, record and unit separators, which are trimmed from names like whitespace.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def clean_name(name: Column) -> Column:
    """Trim a name. Null or empty input returns null; padding-only input returns an empty string."""
    return F.when(name != "", strip(name, WHITE_SPACE + _SEPARATORS))


def clean_phone(phone: Column) -> Column:
    """Remove punctuation and ASCII spaces from a phone number, keeping letters, underscores and other whitespace."""
    return F.when(
        phone != "", F.regexp_replace(phone, r"[^\p{L}\p{N}_\p{IsWhite_Space}]| ", "")
    )


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")
