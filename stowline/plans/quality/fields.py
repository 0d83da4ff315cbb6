"""Field-level and row-level data quality checks for exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.contacts import extract_digits
from stowline.functions.numbers import (
    INTEGER,
    is_unparseable_number,
    overflows_money,
    parse_number,
)
from stowline.functions.text import empty_to_null, matches_padded, strip
from stowline.model import RENT_ROLL
from stowline.operators.dedup import top_n_per_key
from stowline.operators.joins import union_by_name
from stowline.plans.migration.records import facility_group_key, decode_parseable_lines
from stowline.schema import MONEY, Export, ExportField

# Valid digit count range for a national phone number.
MIN_PHONE_DIGITS = 9
MAX_PHONE_DIGITS = 10


def find_unparseable_numbers(lines: DataFrame, export: Export) -> DataFrame:
    """Return each numeric field that would fail a strict cast during staging, with its raw ``value``."""
    failure_conditions = {
        field: is_unparseable_number(F.col(field.name), field.type)
        for field in export.numeric_fields
    }
    return _find_invalid_fields(lines, export, failure_conditions).drop("target_type")


def find_numeric_overflows(lines: DataFrame, export: Export) -> DataFrame:
    """Return each well-formed number that overflows its ``target_type``."""

    def overflows_target_type(field: ExportField) -> Column:
        number = parse_number(F.col(field.name), field.type)
        if _target_type(field) == MONEY:
            return overflows_money(number)
        return number.isNull() & matches_padded(F.col(field.name), INTEGER)

    return _find_invalid_fields(
        lines,
        export,
        {field: overflows_target_type(field) for field in export.numeric_fields},
    )


def profile_columns(lines: DataFrame, export: Export) -> DataFrame:
    """Profile every column in a single scan: missing, padded and distinct counts, max length and mode."""
    unpivoted = lines.unpivot([], export.columns, "column_name", "value")
    value_counts = unpivoted.groupBy(
        "column_name", empty_to_null(F.col("value")).alias("value")
    ).count()
    zero_counts = lines.sparkSession.range(1).select(
        F.explode(F.lit(export.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    by_column = union_by_name([value_counts, zero_counts]).groupBy(
        F.lit(export.name).alias("source"), "column_name"
    )
    return by_column.agg(
        F.sum(count).alias("lines"),
        F.sum(F.when(value.isNull(), count).otherwise(0)).alias("missing"),
        F.sum(F.when(value != strip(value), count).otherwise(0)).alias("padded"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
    )


def find_invalid_phones(rent_roll_lines: DataFrame) -> DataFrame:
    """Return lines whose phone number has too few or too many digits, which cleaning does not catch."""
    digit_count = F.col("digit_count")
    problem = F.when(digit_count < MIN_PHONE_DIGITS, "too_short").otherwise("too_long")
    valid_pattern = (
        f"\\A(?:[^0-9]*+[0-9]){{{MIN_PHONE_DIGITS},{MAX_PHONE_DIGITS}}}[^0-9]*+\\z"
    )
    invalid = rent_roll_lines.where(
        (F.col("phone") != "") & ~F.col("phone").rlike(valid_pattern)
    )
    with_digit_count = invalid.select(
        "line_no",
        "phone",
        F.length(extract_digits(F.col("phone"))).alias("digit_count"),
    )
    return with_digit_count.withColumn("problem", problem)


def deduplicate_lines(lines: DataFrame, export: Export = RENT_ROLL) -> DataFrame:
    """Deduplicate lines on their staged values, keeping the first occurrence and the number of ``copies``."""
    groups = decode_parseable_lines(lines, export).groupBy(*export.columns)
    deduplicated = groups.agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("copies")
    )
    return deduplicated.select("line_no", "copies", *export.columns)


def sample_per_facility(lines: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` random lines per facility, with the facility's total line count in ``facility_lines``.

    Lines are ranked by a hash of the line number, so the sample is independent of input order and partitioning.
    """
    keyed = lines.withColumn("facility_name", facility_group_key())
    sampled = top_n_per_key(
        keyed,
        ["facility_name"],
        [F.xxhash64(F.lit(seed), "line_no"), "line_no"],
        size,
        "draw",
    )
    line_counts = keyed.groupBy("facility_name").agg(
        F.count("*").alias("facility_lines")
    )
    return sampled.drop("draw").join(line_counts, "facility_name")


def _target_type(field: ExportField) -> str:
    return MONEY if field.type == "double" else field.type


def _find_invalid_fields(
    lines: DataFrame, export: Export, failure_conditions: Mapping[ExportField, Column]
) -> DataFrame:
    violations = (
        F.when(
            is_invalid,
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(field.name).alias("value"),
                F.lit(_target_type(field)).alias("target_type"),
            ),
        )
        for field, is_invalid in failure_conditions.items()
    )
    exploded = lines.select(
        F.lit(export.name).alias("source"), "line_no", F.inline(F.array(*violations))
    )
    return exploded.where("column_name IS NOT NULL")
