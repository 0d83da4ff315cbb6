"""String helpers for whitespace, missing values and full-string regex matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PADDING = r"\p{IsWhite_Space}*+"

# Placeholders that spreadsheets and data tools use for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(characters))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text for comparing names and addresses. Accents are preserved."""
    return F.lower(strip(text))


def collapse_white_space(text: Column) -> Column:
    """Replace each run of Unicode whitespace with a single space."""
    return F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. A single space, ``0`` and ``NA`` are left unchanged."""
    return F.when(text != "", text)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string so that missing and empty names group together."""
    return F.coalesce(text, F.lit(""))


def marker_to_null(text: Column) -> Column:
    """Replace empty strings and common missing-value markers with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. A trailing newline counts as part of the text."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_padded(text: Column, pattern: str) -> Column:
    """Like ``matches``, but ignore surrounding whitespace. Uses one scan, since trimming first would copy the text."""
    return matches(text, f"{PADDING}(?:{pattern}){PADDING}")
