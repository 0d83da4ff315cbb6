"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.ordering import OrderedGroups, remaining, total


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median, averaging the two middle values for an even count. Nulls are ignored.

    Spark's ``median`` collects a group's distinct values in one task. This instead uses two running counts to
    find the middle values: those with at least half the group at or below them and at least half at or above.
    """
    counts_df = (
        df.where(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("equal"))
    )
    groups = OrderedGroups.of(counts_df, group_cols, [value_col])
    cumulative_df = groups.with_running(
        at_most=total(F.col("equal")), at_least=remaining(F.col("equal"))
    ).rows()
    middle_df = cumulative_df.where(
        F.abs(F.col("at_most") - F.col("at_least")) <= F.col("equal")
    )
    return middle_df.groupBy(*group_cols).agg(F.avg(value_col).alias(output_col))
