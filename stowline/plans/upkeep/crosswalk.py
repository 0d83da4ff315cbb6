"""Surrogate key mapping between two targets, for systems that still hold keys from before a full reload."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.model import CONTRACT, FACILITY, TENANT, TENANT_NATURAL_KEY, UNIT
from stowline.operators.joins import lookup_join, union_by_name
from stowline.plans.migration.building import with_facility_names

# Columns that identify a row in each table independently of its surrogate key.
_NATURAL_KEYS = {
    FACILITY: ("name",),
    UNIT: ("facility_name", "number"),
    TENANT: TENANT_NATURAL_KEY,
    CONTRACT: ("facility_name", "number", "startdate"),
}


def build_key_crosswalk(
    old_target: Mapping[str, DataFrame], new_target: Mapping[str, DataFrame]
) -> DataFrame:
    """Map each ``old_key`` to the lowest ``new_key`` with the same natural key, and count the matching rows.

    Zero ``matches`` means that the reload drops the row; more than one means that it splits or duplicates it.
    """
    old_tables = _with_natural_keys(old_target)
    new_tables = _with_natural_keys(new_target)
    mappings = []
    for table, natural_key in _NATURAL_KEYS.items():
        by_natural_key = new_tables[table.name].groupBy(*natural_key)
        new_keys = by_natural_key.agg(
            F.min(table.key).alias("new_key"), F.count("*").alias("matches")
        )
        mapped = lookup_join(
            old_tables[table.name], new_keys, natural_key, nulls_match=table is TENANT
        )
        source_columns = F.lit(table.name).alias("table_name"), F.col(table.key).alias(
            "old_key"
        )
        mappings.append(mapped.select(*source_columns, "new_key", "matches"))
    return union_by_name(mappings).fillna({"matches": 0})


def _with_natural_keys(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    units = with_facility_names(tables[UNIT.name], tables[FACILITY.name])
    return {
        **tables,
        UNIT.name: units,
        CONTRACT.name: lookup_join(tables[CONTRACT.name], units, [UNIT.key]),
    }
