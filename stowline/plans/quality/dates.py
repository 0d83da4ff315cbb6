"""Checks for dates that the migration silently misparses or loads as null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.dates import DateRules, parse_date
from stowline.functions.text import PADDING, empty_to_null
from stowline.operators.joins import lookup_join
from stowline.operators.partitioning import filter_without_pushdown
from stowline.plans.migration.records import with_dates

DATE_FIELDS = ["rent_start_date", "rent_end_date"]

_YEAR_LAST_PATTERN = rf"\A{PADDING}([0-9]{{1,2}})([-/])([0-9]{{1,2}})\2[0-9]{{4}}"


def infer_date_order_by_facility(rent_roll_lines: DataFrame) -> DataFrame:
    """Infer each facility's date order by counting its year-last dates as month-first, day-first or ambiguous."""
    lines_with_facility = rent_roll_lines.where("facility_name <> ''")
    date_strings = lines_with_facility.select(
        "facility_name", F.explode(F.array(DATE_FIELDS)).alias("text")
    )
    date_parts = {
        name: empty_to_null(F.regexp_extract("text", _YEAR_LAST_PATTERN, group)).cast(
            "int"
        )
        for name, group in (("first", 1), ("second", 3))
    }
    first, second = F.col("first"), F.col("second")
    counts = (
        date_strings.withColumns(date_parts)
        .groupBy("facility_name")
        .agg(
            F.count_if(first.between(1, 12) & second.between(13, 31)).alias(
                "month_first"
            ),
            F.count_if(first.between(13, 31) & second.between(1, 12)).alias(
                "day_first"
            ),
            F.count_if(
                first.between(1, 12) & second.between(1, 12) & (first != second)
            ).alias("ambiguous"),
        )
    )
    day_first_margin = F.col("day_first") - F.col("month_first")
    likely_order = (
        F.when(day_first_margin > 0, "day_first")
        .when(day_first_margin < 0, "month_first")
        .otherwise("unknown")
    )
    return counts.withColumn("likely_order", likely_order)


def find_swapped_dates(rent_roll_lines: DataFrame) -> DataFrame:
    """Return dates from day-first facilities that are misparsed as month-first, both ``as_loaded`` and ``corrected``."""
    day_first_facilities = (
        infer_date_order_by_facility(rent_roll_lines)
        .where("likely_order = 'day_first'")
        .select("facility_name")
    )
    date_values = lookup_join(
        rent_roll_lines, day_first_facilities, ["facility_name"], "semi"
    ).unpivot(["line_no", "facility_name"], DATE_FIELDS, "column_name", "value")
    parsed_columns = {
        "as_loaded": parse_date(F.col("value")),
        "corrected": parse_date(F.col("value"), day_first=True),
    }
    return filter_without_pushdown(
        date_values.withColumns(parsed_columns),
        F.col("as_loaded") != F.col("corrected"),
    )


def compare_date_rules(df: DataFrame, column: str, **rule_sets: DateRules) -> DataFrame:
    """Parse a string column into one new column per named rule set, to help choose a migration's date rules."""
    return df.withColumns(
        {name: rules.parse(F.col(column)) for name, rules in rule_sets.items()}
    )


def find_invalid_end_dates(rent_roll_lines: DataFrame) -> DataFrame:
    """Return lines whose end date is ``unreadable`` (the rental would load as still active) or ``before_start``."""
    lines_with_end_date = with_dates(rent_roll_lines.where("rent_end_date <> ''"))
    problem = F.when(F.isnull("enddate"), "unreadable").when(
        F.col("enddate") < F.col("startdate"), "before_start"
    )
    flagged_lines = lines_with_end_date.select(
        "line_no", "facility_name", *DATE_FIELDS, problem.alias("problem")
    )
    return filter_without_pushdown(flagged_lines, F.isnotnull("problem"))
