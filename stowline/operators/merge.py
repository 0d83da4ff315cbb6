"""Appends and upserts that preserve existing surrogate keys and assign new ones after the current maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.joins import lookup_join, union_by_name
from stowline.operators.ordering import number_rows
from stowline.sources.scratch import materialize_measuring


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key, or 0 for an empty table."""
    return df.agg(F.max(key)).first()[0] or 0


def new_rows_with_keys(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    match: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the source rows missing from the target, with keys assigned in ``order`` after the maximum target key.

    Rows are compared on ``match`` using null-safe equality. ``source_df`` must be unique on ``match``.
    """
    new_df = lookup_join(
        source_df, target_df.select(*match).distinct(), match, "anti", nulls_match=True
    )
    return number_rows(new_df, order, key, after=get_max_key(target_df, key))


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    match: Sequence[str],
    order: Sequence[str],
    overwrite: Sequence[str],
    overwrite_if_given: Sequence[str] = (),
) -> DataFrame:
    """Merge ``source_df`` into ``target_df`` and return the result with an ``action`` column.

    Each target row that matches a source row on ``match`` takes the source's ``overwrite`` values, including
    nulls, and its non-null ``overwrite_if_given`` values, and is marked ``updated`` or ``unchanged``.
    Unmatched target rows are marked ``kept``. Unmatched source rows are marked ``inserted`` and assigned keys
    as in ``new_rows_with_keys``.
    """
    # A single aggregation finds both the new rows and the maximum key, and tolerates skewed match keys.
    combined_df = union_by_name(
        [
            source_df.select(*match, F.struct("*").alias("_offer")),
            target_df.select(*match, key),
        ]
    )
    grouped_df = combined_df.groupBy(*match).agg(
        F.any_value("_offer", True).alias("_offer"), F.max(key).alias("_stored")
    )
    grouped_df, metrics = materialize_measuring(grouped_df, highest=F.max("_stored"))

    source_row = F.col("_offer")
    assignments = {
        name: F.when(source_row.isNull(), F.col(name)).otherwise(source_row[name])
        for name in overwrite
    }
    assignments |= {
        name: F.coalesce(source_row[name], F.col(name)) for name in overwrite_if_given
    }
    is_unchanged = F.struct(*assignments) == F.struct(
        *(value.alias(name) for name, value in assignments.items())
    )
    action = (
        F.when(source_row.isNull(), "kept")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )

    matched_df = grouped_df.dropna(subset=["_offer", "_stored"]).drop("_stored")
    existing_df = lookup_join(
        target_df, matched_df, match, nulls_match=True
    ).withColumns({**assignments, "action": action})
    new_df = grouped_df.where("_stored IS NULL").select("_offer.*")
    inserted_df = number_rows(
        new_df, order, key, after=metrics["highest"] or 0
    ).withColumn("action", F.lit("inserted"))
    return union_by_name(
        df.select(*target_df.columns, "action") for df in (existing_df, inserted_df)
    )
