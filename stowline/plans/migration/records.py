"""Row-level parsing and cleaning of export lines. Each step adds or replaces columns and passes the rest through."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.contacts import clean_name, clean_phone
from stowline.functions.dates import DEFAULT_DATE_RULES, DateRules
from stowline.functions.numbers import is_unparseable_number, parse_number
from stowline.functions.sizes import dimension, split_size
from stowline.functions.text import empty_to_null, null_to_empty
from stowline.model import (
    DIMENSIONS,
    RENT_ROLL,
    RENTAL_NATURAL_KEY,
    TENANT_NATURAL_KEY,
    UNIT_EXPORT,
    UNIT_NATURAL_KEY,
)
from stowline.operators.partitioning import add_codegen_barrier
from stowline.schema import Export, ExportField
from stowline.sources.scratch import materialize

# Columns required by the table builders, in addition to line_no.
UNIT_COLUMNS = (*UNIT_NATURAL_KEY, *DIMENSIONS, "unit_type")
RENTAL_COLUMNS = (
    *RENTAL_NATURAL_KEY,
    *TENANT_NATURAL_KEY,
    "rent_start_date",
    "enddate",
    "monthly_rent",
    "current_rent_owed",
)


def has_bad_number(lines: DataFrame, export: Export) -> Column:
    """Return whether any numeric field of a line is unparseable. Always false for rows that are already staged."""
    conditions = (
        is_unparseable_number(F.col(field.name), field.type)
        for field in _get_uncast_numeric_fields(lines, export)
    )
    return reduce(or_, conditions, F.lit(False))


def decode(lines: DataFrame, export: Export) -> DataFrame:
    """Convert the export's fields for staging: empty strings become null and numbers are parsed without rounding."""
    string_columns = {
        field.name: empty_to_null(F.col(field.name))
        for field in export.fields
        if field.type == "string"
    }
    numeric_columns = {
        field.name: parse_number(F.col(field.name), field.type)
        for field in _get_uncast_numeric_fields(lines, export)
    }
    return lines.withColumns(string_columns | numeric_columns)


def decode_parseable_lines(lines: DataFrame, export: Export) -> DataFrame:
    """Drop lines with unparseable numbers and decode the rest."""
    return decode(lines.where(~has_bad_number(lines, export)), export)


def decode_for_validation(lines: DataFrame, export: Export) -> DataFrame:
    """Decode every line, adding a ``bad_number`` flag and a ``received`` struct of the raw fields."""
    audit_columns = {
        "received": F.struct(*export.columns),
        "bad_number": has_bad_number(lines, export),
    }
    return add_codegen_barrier(decode(lines.withColumns(audit_columns), export))


def materialize_with_reason(
    records: DataFrame, reason: Column, columns: Sequence[str]
) -> DataFrame:
    """Materialize ``columns`` with each record's rejection ``reason``, keeping ``received`` only for rejected records."""
    raw_fields = F.when(F.isnotnull("reason"), F.col("received")).alias("received")
    return materialize(
        records.withColumn("reason", reason).select(*columns, "reason", raw_fields)
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records from ``materialize_with_reason`` that have no rejection reason."""
    return records.where("reason IS NULL").drop("reason", "received")


def facility_group_key() -> Column:
    """Return ``facility_name`` as a grouping key, with null and empty names both mapped to the empty string."""
    return null_to_empty(F.col("facility_name")).alias("facility_name")


def with_dimensions(units: DataFrame) -> DataFrame:
    """Add the three dimensions, and a ``malformed`` flag for non-empty sizes that do not parse into all three."""
    dimension_columns = {
        name: dimension(F.col("_size"), label) for name, label in DIMENSIONS.items()
    }
    has_null_dimension = reduce(or_, map(F.isnull, DIMENSIONS))
    return (
        units.withColumn("_size", split_size(F.col("unit_size")))
        .withColumns(dimension_columns)
        .withColumn(
            "malformed",
            empty_to_null(F.col("unit_size")).isNotNull() & has_null_dimension,
        )
        .drop("_size")
    )


def with_contacts(rentals: DataFrame) -> DataFrame:
    """Add ``firstname`` and ``lastname`` and clean ``phone``. Non-empty emails are left unchanged."""
    return rentals.withColumns(
        {
            "firstname": clean_name(F.col("first_name")),
            "lastname": clean_name(F.col("last_name")),
            "email": empty_to_null(F.col("email")),
            "phone": clean_phone(F.col("phone")),
        }
    )


def with_dates(rentals: DataFrame, dates: DateRules = DEFAULT_DATE_RULES) -> DataFrame:
    """Add ``startdate`` and ``enddate``, null where the source value is missing or unparseable."""
    return rentals.withColumns(
        {
            "startdate": dates.parse(F.col("rent_start_date")),
            "enddate": dates.parse(F.col("rent_end_date")),
        }
    )


def prepare_unit_records(lines: DataFrame) -> DataFrame:
    """Prepare the parseable lines of a unit export for the table builders."""
    return with_dimensions(decode_parseable_lines(lines, UNIT_EXPORT)).select(
        "line_no", *UNIT_COLUMNS
    )


def prepare_rental_records(lines: DataFrame) -> DataFrame:
    """Prepare the parseable lines of a rent roll for the table builders."""
    rentals = with_contacts(decode_parseable_lines(lines, RENT_ROLL))
    return with_dates(add_codegen_barrier(rentals)).select("line_no", *RENTAL_COLUMNS)


def _get_uncast_numeric_fields(lines: DataFrame, export: Export) -> list[ExportField]:
    column_types = dict(lines.dtypes)
    return [
        field for field in export.numeric_fields if column_types[field.name] == "string"
    ]
