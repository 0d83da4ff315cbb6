"""Database constraint checks, implemented as Spark jobs so they can run before any data is written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.errors import ConstraintViolationError
from stowline.functions.numbers import FLOATING_TYPES, nan_to_null
from stowline.operators.joins import lookup_join, union_by_name
from stowline.operators.ranks import (
    is_integral_column,
    bitmap_duplicates,
    bitmap_difference,
)
from stowline.schema import Field, Table
from stowline.session import run_concurrently
from stowline.sources.scratch import materialize


def conform_to_schema(
    df: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the table's columns in schema order, cast to their types with NaN as null."""
    return df.select(
        *keep,
        *(
            _normalized_value(df, field).cast(field.type).alias(field.name)
            for field in table.fields
        ),
    )


def is_too_long(value: Column, field: Field) -> Column:
    """Return whether a string has more characters than the field's ``max_length``."""
    return F.length(value) > field.max_length


def null_counts(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per required column with the row count, null count and lowest key among the null rows."""
    column_stats = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(F.isnull(field.name)).alias("null_rows"),
            F.min(F.when(F.isnull(field.name), F.col(table.key))).alias("first_key"),
        )
        for field in table.fields
        if field.required
    )
    return df.agg(F.array(*column_stats).alias("counts")).select(
        _table_name_column(table), F.inline("counts")
    )


def find_overlong_values(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per value that exceeds its length limit, with the maximum length found in that column."""
    length_structs = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(table.key).alias("row_key"),
            F.col(field.name).alias("value"),
            F.length(field.name).alias("value_length"),
            F.lit(field.max_length).alias("allowed_length"),
        )
        for field in table.fields
        if field.max_length
    )
    overlong_df = df.select(
        _table_name_column(table), F.inline(F.array(*length_structs))
    ).where("value_length > allowed_length")
    max_lengths_df = overlong_df.groupBy("column_name").agg(
        F.max("value_length").alias("longest")
    )
    return lookup_join(overlong_df, F.broadcast(max_lengths_df), ["column_name"])


def find_duplicate_values(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per duplicated value in a unique column. ``distinct_rows`` is 1 for exact duplicate rows."""
    row_counts_df = df.groupBy(*table.columns).agg(F.count("*").alias("copies"))
    return union_by_name(
        row_counts_df.groupBy(field.name)
        .agg(F.sum("copies").alias("occurrences"), F.count("*").alias("distinct_rows"))
        .where("occurrences > 1")
        .select(
            _table_name_column(table),
            F.lit(field.name).alias("column_name"),
            F.col(field.name).cast("string").alias("value"),
            "occurrences",
            "distinct_rows",
        )
        for field in table.fields
        if field.unique
    )


def find_orphans(frames: Mapping[str, DataFrame], tables: Sequence[Table]) -> DataFrame:
    """Return one row per foreign key reference with no parent row. ``frames`` maps table names to DataFrames."""
    return union_by_name(
        _orphan_rows(frames, table, field).select(
            _table_name_column(table),
            F.lit(field.name).alias("column_name"),
            F.col(table.key).alias("row_key"),
            F.col(field.name).alias("missing_key"),
        )
        for table in tables
        for field in table.foreign_keys
    )


def find_violations(
    frames: Mapping[str, DataFrame], tables: Sequence[Table]
) -> DataFrame:
    """Return all constraint violations as ``table_name``, ``column_name``, ``rule``, ``row_key`` and ``value``.

    The rules are ``not_null``, ``max_length``, ``type_range``, ``unique`` and ``foreign_key``. A duplicated
    value is reported once, with its lowest row key. ``frames`` must also include the parents of ``tables``.
    """
    all_violations = []
    for table in tables:
        df = frames[table.name]
        violations = [_value_violations(df, table)]
        for field in table.fields:
            if field.unique:
                violations.append(
                    _unique_violations(df, table, field).select(
                        *_violation_columns(field, "unique", "_key")
                    )
                )
            if field.parent:
                orphans_df = _orphan_rows(frames, table, field)
                violations.append(
                    orphans_df.select(
                        *_violation_columns(field, "foreign_key", table.key)
                    )
                )
        all_violations.append(
            union_by_name(violations).select(_table_name_column(table), "*")
        )
    return union_by_name(all_violations)


def enforce_constraints(
    frames: Mapping[str, DataFrame], tables: Sequence[Table]
) -> None:
    """Raise ``ConstraintViolationError`` if any declared constraint is violated."""
    spark = frames[tables[0].name].sparkSession
    if any(
        run_concurrently(
            spark, *(partial(_has_violations, frames, table) for table in tables)
        )
    ):
        raise ConstraintViolationError(materialize(find_violations(frames, tables)))


def _has_violations(frames: Mapping[str, DataFrame], table: Table) -> bool:
    """Return whether the table violates any constraint. Integer keys are compared as bitmaps to reduce shuffle size."""
    df = frames[table.name]
    violations = [_value_violations(df, table)]
    for field in table.fields:
        is_integral = is_integral_column(df, field.name)
        if field.unique:
            violations.append(
                bitmap_duplicates(df, field.name)
                if is_integral
                else _unique_violations(df, table, field)
            )
        if (
            field.parent
            and is_integral
            and is_integral_column(frames[field.parent], field.name)
        ):
            violations.append(bitmap_difference(df, frames[field.parent], field.name))
        elif field.parent:
            violations.append(_orphan_rows(frames, table, field))
    return (
        union_by_name(
            violation_df.select(F.lit(True).alias("broken"))
            for violation_df in violations
        ).count()
        > 0
    )


def _value_violations(df: DataFrame, table: Table) -> DataFrame:
    return df.select(F.inline(F.array(*_value_checks(df, table)))).where(
        "rule IS NOT NULL"
    )


def _unique_violations(df: DataFrame, table: Table, field: Field) -> DataFrame:
    value_counts_df = df.groupBy(field.name).agg(
        F.count("*").alias("_holders"), F.min(table.key).alias("_key")
    )
    return value_counts_df.where((F.col("_holders") > 1) & F.isnotnull(field.name))


def _value_checks(df: DataFrame, table: Table) -> list[Column]:
    """Build one expression per value-level rule that returns a violation struct, or null if the check passes."""
    checks = []
    for field in table.fields:
        value = _normalized_value(df, field)
        conditions = {}
        if field.required:
            conditions["not_null"] = value.isNull()
        if field.max_length:
            conditions["max_length"] = is_too_long(value, field)
        if field.type != dict(df.dtypes)[field.name]:
            conditions["type_range"] = (
                value.isNotNull() & value.try_cast(field.type).isNull()
            )
        checks += [
            F.when(failed, F.struct(*_violation_columns(field, rule, table.key)))
            for rule, failed in conditions.items()
        ]
    return checks


def _violation_columns(field: Field, rule: str, key: str) -> list[Column]:
    return [
        F.lit(field.name).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.col(key).cast("bigint").alias("row_key"),
        F.col(field.name).cast("string").alias("value"),
    ]


def _orphan_rows(
    frames: Mapping[str, DataFrame], table: Table, field: Field
) -> DataFrame:
    child_df = frames[table.name].where(F.isnotnull(field.name))
    return lookup_join(
        child_df, frames[field.parent].select(field.name), [field.name], "anti"
    )


def _normalized_value(df: DataFrame, field: Field) -> Column:
    value = F.col(field.name)
    return (
        nan_to_null(value) if dict(df.dtypes)[field.name] in FLOATING_TYPES else value
    )


def _table_name_column(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")
