"""Renumber a target whose surrogate keys overflow 32 bits, preserving all foreign key relationships."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.errors import StowlineError, VerificationError
from stowline.model import TARGET_TABLES, TENANT
from stowline.operators.constraints import conform_to_schema, find_orphans
from stowline.operators.joins import lookup_join, union_by_name
from stowline.operators.ordering import number_rows
from stowline.plans.upkeep.repair import with_removal_causes
from stowline.schema import Table
from stowline.session import run_concurrently
from stowline.sources.scratch import materialize, scratch_scope
from stowline.sources.store import Store, verify_count

KEY_MAP_TABLE = "key_map"
HIGHEST_KEY = 2**31 - 1


def renumber_keys(frames: Mapping[str, DataFrame], store: Store) -> DataFrame:
    """Write the five tables with sequential 32-bit keys from 1, in original key order, and return the ``key_map`` table.

    ``frames`` must have one row per key. Orphans and their dependent rows are excluded and get no new key. Nothing
    is written if a table's row count exceeds the 32-bit key range.
    """
    with scratch_scope(store.spark), store.transaction() as txn:
        validated = with_removal_causes(frames)
        numbered = run_concurrently(
            store.spark,
            *(
                partial(_assign_new_keys, validated[table.name], table)
                for table in TARGET_TABLES
            ),
        )
        valid_frames = {
            table.name: df for table, (df, _) in zip(TARGET_TABLES, numbered)
        }
        remapped = run_concurrently(
            store.spark,
            *(
                partial(_with_new_foreign_keys, valid_frames, table)
                for table in TARGET_TABLES
            ),
        )

        tables = {
            table.name: _apply_new_keys(df, table)
            for table, df in zip(TARGET_TABLES, remapped)
        }
        key_map_entries = (
            _build_key_map_entries(df, validated[table.name], table)
            for table, df in zip(TARGET_TABLES, remapped)
        )
        txn.replace_all(tables | {KEY_MAP_TABLE: union_by_name(key_map_entries)})
        for name, (_, count) in zip(tables, numbered):
            verify_count(name, count, txn.tables[name].rows)
        if not find_orphans(
            {name: txn.read(name) for name in tables}, TARGET_TABLES
        ).isEmpty():
            raise VerificationError("a renumbered reference lacks its parent")
    return store.read(KEY_MAP_TABLE)


def _new_key_name(key: str) -> str:
    return f"new_{key}"


def _assign_new_keys(judged: DataFrame, table: Table) -> tuple[DataFrame, int]:
    df = number_rows(
        judged.where("cause IS NULL").drop("cause"),
        [table.key],
        _new_key_name(table.key),
    )
    count = df.count()
    if count > HIGHEST_KEY:
        raise StowlineError(
            f"{table.name} has {count} rows, more than 32-bit keys can number"
        )
    return df, count


def _with_new_foreign_keys(sound: Mapping[str, DataFrame], table: Table) -> DataFrame:
    df = sound[table.name]
    for field in table.foreign_keys:
        df = lookup_join(
            df,
            sound[field.parent].select(field.name, _new_key_name(field.name)),
            [field.name],
        )
    return materialize(df) if table.foreign_keys else df


def _apply_new_keys(df: DataFrame, table: Table) -> DataFrame:
    return conform_to_schema(
        df.withColumns({key: F.col(_new_key_name(key)) for key in table.key_columns}),
        table.with_narrow_keys(),
    )


def _build_key_map_entries(
    remapped: DataFrame, judged: DataFrame, table: Table
) -> DataFrame:
    new_foreign_keys = {
        field.name: F.col(_new_key_name(field.name)) for field in table.foreign_keys
    }
    new_tenant_key = new_foreign_keys.pop(TENANT.key, F.lit(None))
    return union_by_name([remapped, judged.where("cause IS NOT NULL")]).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).cast("bigint").alias("old_key"),
        reduce(
            or_, (~F.col(key).between(-(2**31), 2**31 - 1) for key in table.key_columns)
        ).alias("too_wide"),
        F.col(_new_key_name(table.key)).cast("int").alias("new_key"),
        next(iter(new_foreign_keys.values()), F.lit(None))
        .cast("int")
        .alias("new_parent_key"),
        new_tenant_key.cast("int").alias("new_tenant_key"),
    )
