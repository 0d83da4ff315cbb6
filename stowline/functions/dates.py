"""Mixed-format date parsing and billing calendar arithmetic.

All values are ``timestamp_ntz`` or ``date``, so results are independent of the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.functions.text import PADDING, matches, matches_padded, strip

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Two-digit years up to and including the pivot map to 20YY; later ones map to 19YY.
CENTURY_PIVOT = 75

_YEAR = "[1-9][0-9]{3}"
_NUMBER = "[0-9]{1,2}"
_MONTH = "(?:0?[1-9]|1[0-2])"
_MONTH_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]
_MONTH_NAME = f"(?i:{'|'.join([*MONTH_NAMES, *_MONTH_ABBREVIATIONS])})"
_TIME = "(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?"

# Captures the three date components, in input order, and the time of day from any supported format.
_DATE_PARTS = r"\A\W*+([0-9]{1,4}+|[A-Za-z]++)\W*+([0-9]{1,2}+|[A-Za-z]++)\W*+([0-9]*+)((?:[ T][0-9:]++)?+)\W*+"

# Opt-in formats, each with the regex and replacement that normalize it to a default format.
EXTRA_FORMATS = {
    "zone": (
        r"(:[0-9]{2}(?:\.[0-9]++)?+) ?(?:Z|[+-](?:[01][0-9]|2[0-3]):?[0-5][0-9])\z",
        "$1",
    ),
    "fraction": (r"(?<=:[0-9]{2}:[0-9]{2})\.([0-9]++)", ""),
    "twelve_hour": (r"([ T](0?[1-9]|1[0-2])(?::[0-9]{2}){1,2}) ?([AaPp])[Mm]\z", "$1"),
    "dotted": (rf"\A({_NUMBER})\.({_NUMBER})\.", "$1/$2/"),
}


def parse_date(
    text: Column, day_first: Column | bool = False, century_pivot: int = CENTURY_PIVOT
) -> Column:
    """Parse a date whose format may vary by row, returning null if it is unparseable or invalid.

    Accepts ``2025-03-07``, ``2025/3/7``, ``03/07/2025`` and ``03-07-2025``, each with an optional
    time of day, and ``3/7/25``, ``20250307``, ``2025-03``, ``Mar 7, 2025`` and ``7 March 2025``.
    Year-last dates are parsed month-first, or day-first where ``day_first`` is true. Day and month are
    swapped if the value in the month position exceeds 12.
    """
    short_year = F.regexp_extract(text, "/.*/([0-9]{2})", 1)
    century = F.when(short_year <= f"{century_pivot:02d}", "20").otherwise("19")
    month_abbr = F.lower(F.regexp_extract(text, "[A-Za-z]{3}", 0))
    month_num = F.find_in_set(month_abbr, F.lit(",".join(_MONTH_ABBREVIATIONS))).cast(
        "string"
    )
    day_group = F.when(text.contains(","), "-$2").otherwise("-$1")
    month_first = F.when(F.lit(day_first), ~text.rlike(f"[-/]{_MONTH}[-/]")).otherwise(
        text.rlike(rf"\A{PADDING}{_MONTH}[-/]")
    )
    year_last_replacement = F.when(month_first, "$3-$1-$2$4").otherwise("$3-$2-$1$4")

    # Map each supported format's regex to the replacement that reorders it as year-month-day.
    formats = {
        rf"{_NUMBER}([-/]){_NUMBER}\1{_YEAR}{_TIME}": year_last_replacement,
        rf"{_YEAR}(?:([-/]){_NUMBER}\1{_NUMBER}{_TIME}|[0-9]{{4}})": "$1-$2-$3$4",
        f"(?:{_MONTH_NAME} {_NUMBER},|{_NUMBER} {_MONTH_NAME}) {_YEAR}": F.concat(
            F.lit("$3-"), month_num, day_group
        ),
        f"{_NUMBER}/{_NUMBER}/[0-9]{{2}}": F.concat(century, year_last_replacement),
        f"{_YEAR}-{_NUMBER}": "$1-$2-1",
    }
    replacement = F.coalesce(
        *(
            F.when(matches_padded(text, pattern), repl)
            for pattern, repl in formats.items()
        )
    )
    iso = F.when(matches(text, f"{_YEAR}-{_NUMBER}-{_NUMBER}{_TIME}"), text).when(
        text != "", F.regexp_replace(text, F.lit(_DATE_PARTS), replacement)
    )
    return iso.try_cast("timestamp_ntz")


@dataclass(frozen=True)
class DateRules:
    """Date parsing options for a migration: the ``parse_date`` settings plus any extra formats.

    ``added_forms`` are keys of ``EXTRA_FORMATS``. ``patterns`` are Spark datetime patterns, such as
    ``"d-MMM-yyyy"``, tried in order as fallbacks for values that are still unparsed.
    """

    day_first: bool = False
    century_pivot: int = CENTURY_PIVOT
    added_forms: tuple[str, ...] = ()
    patterns: tuple[str, ...] = ()

    def __post_init__(self):
        if (
            not set(self.added_forms) <= set(EXTRA_FORMATS)
            or not 0 <= self.century_pivot <= 99
        ):
            raise ValueError(
                f"added forms must be among {list(EXTRA_FORMATS)}, and the pivot from 0 to 99"
            )

    def parse(self, text: Column) -> Column:
        """Parse ``text`` as a timestamp, returning null if it is unparseable or invalid."""
        normalized = strip(text) if self.added_forms else text
        adjustments = []
        for name, (pattern, replacement) in EXTRA_FORMATS.items():
            if name in self.added_forms:
                adjustments += _stripped_time_parts(name, normalized, pattern)
                normalized = F.regexp_replace(normalized, pattern, replacement)
        timestamp = parse_date(normalized, self.day_first, self.century_pivot)
        for unit, amount in adjustments:
            timestamp = F.timestamp_add(unit, amount, timestamp)
        return F.coalesce(
            timestamp, *(_parse_pattern(text, pattern) for pattern in self.patterns)
        )


DEFAULT_DATE_RULES = DateRules()


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(end.cast("date"), start.cast("date"))


def month_index(timestamp: Column) -> Column:
    """Return a timestamp's calendar month as an index that increases by one each month."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def last_month_index_before(timestamp: Column) -> Column:
    """Return the ``month_index`` of the latest month that starts strictly before ``timestamp``."""
    return month_index(F.timestamp_add("MICROSECOND", F.lit(-1), timestamp))


def first_of_month(index: Column) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return F.make_date(
        F.floor(index / 12).cast("int"),
        (F.pmod(index, F.lit(12)) + 1).cast("int"),
        F.lit(1),
    )


def due_date(start: Column, invoice_no: Column | int = 1) -> Column:
    """Return the n-th invoice's due date: the first of the n-th month after ``start``, at the same time of day."""
    month_start = F.timestamp_add("DAY", 1 - F.dayofmonth(start), start)
    return F.timestamp_add("MONTH", F.lit(invoice_no), month_start)


def count_invoices_due(start: Column, end: Column, before: date) -> Column:
    """Count the monthly invoices due before both the cutoff date and the rental's end. The first always counts."""
    cutoff = F.least(end, midnight(before))
    months = month_index(cutoff) - month_index(start)
    return F.greatest(
        F.lit(1), F.when(due_date(start, months) < cutoff, months).otherwise(months - 1)
    )


def _stripped_time_parts(
    format_name: str, text: Column, pattern: str
) -> list[tuple[str, Column]]:
    """Return the ``(unit, amount)`` pairs to add back after normalizing an extra format. Time zones are discarded."""
    if format_name == "fraction":
        return [
            (
                "MICROSECOND",
                F.rpad(F.regexp_extract(text, pattern, 1), 6, "0").cast("int"),
            )
        ]
    if format_name == "twelve_hour":
        hour, am_pm = (
            F.upper(F.regexp_extract(text, pattern, group)) for group in (2, 3)
        )
        return [
            ("HOUR", 12 * ((am_pm == "P").cast("int") - (hour == "12").cast("int")))
        ]
    return []


def _parse_pattern(text: Column, pattern: str) -> Column:
    # Only Spark's JSON and CSV datetime parsers both tolerate malformed input and ignore the session time zone.
    json_text = F.to_json(F.struct(strip(text).alias("moment")))
    return F.from_json(
        json_text, "moment timestamp_ntz", {"timestampNTZFormat": pattern}
    )["moment"]
