"""Lenient casting: a column is cast to the requested type only if all of its values can be converted."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.dates import parse_date
from stowline.functions.numbers import NUMBER_TYPES, SCIENTIFIC, parse_number
from stowline.functions.text import matches_padded


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks from a CSV header."""
    return F.col("`" + name.replace("`", "``") + "`")


def try_cast_text(text: Column, type_name: str) -> Column:
    """Cast a string column to a Spark SQL type, returning null where the cast fails."""
    if type_name in NUMBER_TYPES:
        return parse_number(text, type_name)
    if type_name in ("date", "timestamp_ntz"):
        return parse_date(text).cast(type_name)
    return text.try_cast(type_name)


def infer_type(text: Column) -> Column:
    """Build an aggregate expression that infers the type of a string column.

    The result is the first of ``bigint``, ``double`` and ``string`` that matches all non-null values, or ``empty``
    if there are no non-null values.
    """
    non_null_count = F.count(text)
    return (
        F.when(non_null_count == 0, "empty")
        .when(F.count(parse_number(text, "bigint")) == non_null_count, "bigint")
        .when(F.count_if(matches_padded(text, SCIENTIFIC)) == non_null_count, "double")
        .otherwise("string")
    )


def cast_leniently(
    df: DataFrame, types: Mapping[str, str]
) -> tuple[DataFrame, dict[str, int]]:
    """Cast the string columns in ``types``, skipping any with an invalid value, and infer types for unmapped columns.

    Returns the DataFrame and the number of invalid values per mapped column. All columns are profiled in one pass.
    """
    invalid_count_exprs = (
        F.count_if(
            quoted_col(name).isNotNull()
            & try_cast_text(quoted_col(name), types[name]).isNull()
        )
        for name in types
    )
    unmapped_cols = [name for name in df.columns if name not in types]
    stats = df.agg(
        *invalid_count_exprs, *(infer_type(quoted_col(name)) for name in unmapped_cols)
    ).first()
    invalid_counts = dict(zip(types, stats))
    casts = {name: dtype for name, dtype in types.items() if not invalid_counts[name]}
    casts |= {
        name: dtype
        for name, dtype in zip(unmapped_cols, stats[len(types) :])
        if dtype in NUMBER_TYPES
    }
    return (
        df.withColumns(
            {name: try_cast_text(quoted_col(name), casts[name]) for name in casts}
        ),
        invalid_counts,
    )
