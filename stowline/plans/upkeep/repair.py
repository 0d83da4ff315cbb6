"""Restore referential integrity in a copy of the target."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.errors import VerificationError
from stowline.model import TARGET_TABLES
from stowline.operators.constraints import find_orphans
from stowline.operators.joins import lookup_join, union_by_name
from stowline.schema import Table
from stowline.sources.scratch import materialize
from stowline.sources.store import Store


def prune_orphans(
    frames: Mapping[str, DataFrame],
    store: Store,
    tables: Sequence[Table] = TARGET_TABLES,
) -> DataFrame:
    """Write the tables without orphans or their dependent rows, and return the removed keys.

    ``frames`` must have one row per key, and ``tables`` must list parents first. Removed rows are saved in full to
    ``<table>_quarantine``, with a ``cause`` of ``missing_parent`` or ``removed_parent``.
    """
    validated = with_removal_causes(frames, tables)
    child_tables = [table for table in tables if table.foreign_keys]
    valid_frames = {
        name: df.where("cause IS NULL").drop("cause") for name, df in validated.items()
    }
    quarantine_frames = {
        _quarantine(table): validated[table.name].where("cause IS NOT NULL")
        for table in child_tables
    }

    with store.transaction() as txn:
        txn.replace_all(valid_frames | quarantine_frames)
        if not find_orphans(
            {name: txn.read(name) for name in valid_frames}, tables
        ).isEmpty():
            raise VerificationError("orphans remain after pruning")
    return union_by_name(
        store.read(_quarantine(table)).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_key"),
            "cause",
        )
        for table in child_tables
    )


def with_removal_causes(
    frames: Mapping[str, DataFrame], tables: Sequence[Table] = TARGET_TABLES
) -> dict[str, DataFrame]:
    """Add a ``cause`` column to each table with the reason a row must be removed, or null for valid rows."""
    validated: dict[str, DataFrame] = {}
    for table in tables:
        validated[table.name] = _with_removal_cause(
            frames[table.name], table, validated
        )
    return validated


def _with_removal_cause(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    if not table.foreign_keys:
        return df.withColumn("cause", F.lit(None).cast("string"))
    parent_valid_flags = [f"{field.parent}_stays" for field in table.foreign_keys]
    for field, flag in zip(table.foreign_keys, parent_valid_flags):
        df = lookup_join(
            df,
            parents[field.parent].select(field.name, F.isnull("cause").alias(flag)),
            [field.name],
        )
    cause = F.coalesce(
        *(F.when(F.isnull(flag), "missing_parent") for flag in parent_valid_flags),
        *(F.when(~F.col(flag), "removed_parent") for flag in parent_valid_flags),
    )
    return materialize(df.select(*table.columns, cause.alias("cause")))


def _quarantine(table: Table) -> str:
    return f"{table.name}_quarantine"
