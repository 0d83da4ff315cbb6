"""Deduplication by key, using aggregations instead of windows so duplicates are combined before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_occurrences(
    df: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Return each distinct combination of ``columns`` with its minimum ``position_col``. Nulls compare equal."""
    return df.groupBy(*columns).agg(F.min(position_col).alias(position_col))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row for each key when sorted by ``order``, with nulls first.

    Columns named in ``aggregates`` are instead computed by that aggregate over all rows for the key.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    grouped_df = df.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped_df.select("*", "_latest.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key when sorted by ``order``, with a 1-based rank in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit before the
    shuffle, so a hot key contributes at most ``n`` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= n)
