"""Strict parsers for integers and amounts, plus money arithmetic.

Spark's casts accept values that are invalid in an export (``85F``, ``Infinity``, ``0x1p3``), so each cast is
guarded by a regex. All parsers return null for unparseable input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.functions.text import PADDING, matches, matches_padded, strip
from stowline.schema import MONEY, MONEY_TOTAL

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
SCIENTIFIC = rf"{DECIMAL}(?:[eE]{INTEGER})?"

# Nearly all values match these patterns, so they need no trimming and cannot overflow their type.
_FAST_PATH_PATTERNS = {
    "int": "[0-9]{1,9}",
    "bigint": "[0-9]{1,18}",
    "float": r"-?[0-9]{1,38}+(?:\.[0-9]++)?",
    "double": r"-?[0-9]{1,308}+(?:\.[0-9]++)?",
}
NUMBER_TYPES = tuple(_FAST_PATH_PATTERNS)
FLOATING_TYPES = ("float", "double")


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities. Spark sorts NaN above infinity, so one comparison is enough."""
    return F.abs(number) < float("inf")


def positive_or_null(number: Column) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    return F.when((number > 0) & is_finite(number), number)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return F.when(~F.isnan(number), number)


def parse_number(text: Column, number_type: str) -> Column:
    """Parse text as a finite number of one of the ``NUMBER_TYPES``, ignoring surrounding whitespace."""
    is_fast_path = matches(text, _FAST_PATH_PATTERNS[number_type])
    return F.when(is_fast_path, text.cast(number_type)).otherwise(
        _parse_general_number(text, number_type)
    )


def is_unparseable_number(text: Column, number_type: str) -> Column:
    """Check whether a value is present but not a valid number. Exports use ``NaN`` for a missing amount."""
    nan_pattern = (
        f"|{PADDING}(?i:nan){PADDING}" if number_type in FLOATING_TYPES else ""
    )
    is_fast_path_or_missing = matches(
        text, f"{_FAST_PATH_PATTERNS[number_type]}|{nan_pattern}"
    )
    return (
        text.isNotNull()
        & ~is_fast_path_or_missing
        & _parse_general_number(text, number_type).isNull()
    )


def as_money(amount: Column) -> Column:
    """Round an amount to cents, half away from zero (1.005 becomes 1.01); return null at 100,000,000 or more."""
    return amount.try_cast(MONEY)


def overflows_money(amount: Column) -> Column:
    """Check whether an amount is too large for a money column."""
    return amount.isNotNull() & as_money(amount).isNull()


def money_or_zero(total: Column) -> Column:
    """Cast a total to the wider ``MONEY_TOTAL`` type, replacing null with 0."""
    return F.coalesce(total, F.lit(0)).cast(MONEY_TOTAL)


def sum_money(amount: Column | str) -> Column:
    """Aggregate a money column to its exact sum, ignoring nulls and returning 0 if there are no values."""
    return money_or_zero(F.sum(amount))


def _parse_general_number(text: Column, number_type: str) -> Column:
    number = strip(text).try_cast(number_type)
    if number_type in FLOATING_TYPES:
        return F.when(matches_padded(text, SCIENTIFIC) & is_finite(number), number)
    return F.when(matches_padded(text, INTEGER), number)
