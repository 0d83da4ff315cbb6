"""Shared model helpers: the train/test split and smoothed group effects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.numbers import positive_or_null
from stowline.operators.joins import lookup_join

# One in this many labelled rows is held out for testing.
HOLDOUT_MODULUS = 5

IS_TRAINING_ROW = "split = 'train'"


def with_split(df: DataFrame, key: str, is_labelled: Column) -> DataFrame:
    """Add ``split``: ``train``, ``test`` or ``unlabelled``. Splitting by key keeps assignments stable across runs."""
    split = F.when(F.col(key) % HOLDOUT_MODULUS == 0, "test").otherwise("train")
    return df.withColumn("split", F.when(is_labelled, split).otherwise("unlabelled"))


def safe_log(column: str) -> Column:
    """Return the natural log of a column's finite, positive values, and null otherwise."""
    return F.log(positive_or_null(F.col(column).cast("double")))


def log_area() -> Column:
    return safe_log("unitwidth") + safe_log("unitlength")


def add_smoothed_group_effect(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    prediction_col: str,
    caution: float,
) -> DataFrame:
    """Add each group's smoothed mean training residual to ``prediction_col``.

    ``caution`` is a pseudo-count of zero-residual rows that shrinks the effects of small groups toward zero.
    Unseen groups are not adjusted. Effects are joined as a table, so this scales to any number of groups.
    """
    residual = F.col(label_col) - F.col(prediction_col)
    effect = F.sum(residual) / (F.count(residual) + caution)
    effects_df = (
        df.where(IS_TRAINING_ROW).groupBy(*group_cols).agg(effect.alias("effect"))
    )
    joined_df = lookup_join(df, effects_df, group_cols, nulls_match=True)
    return joined_df.withColumn(
        prediction_col, F.col(prediction_col) + F.coalesce("effect", F.lit(0.0))
    ).drop("effect")
