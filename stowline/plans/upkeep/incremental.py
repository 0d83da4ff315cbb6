"""Incrementally load a new export with appends and upserts. Existing target keys are never changed or deleted."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stowline.functions.dates import DEFAULT_DATE_RULES, DateRules
from stowline.functions.numbers import as_money
from stowline.model import (
    CONTRACT,
    DIMENSIONS,
    FACILITY,
    INVOICE,
    RENTAL_NATURAL_KEY,
    TARGET_TABLES,
    TENANT,
    TENANT_NATURAL_KEY,
    UNIT,
    UNIT_NATURAL_KEY,
)
from stowline.operators.constraints import conform_to_schema
from stowline.operators.dedup import first_occurrences, latest_per_key
from stowline.operators.joins import lookup_join, union_by_name
from stowline.operators.merge import get_max_key, new_rows_with_keys, upsert
from stowline.operators.ordering import number_rows
from stowline.plans.migration import building
from stowline.plans.migration.loading import (
    create_target,
    screen_staged,
    table_measures,
)
from stowline.schema import Table
from stowline.session import run_concurrently
from stowline.sources.scratch import scratch_scope
from stowline.sources.store import Store, Transaction, verify_count

_REPORT_AMOUNT_COLUMNS = {
    UNIT.name: "monthlyrent",
    CONTRACT.name: "currentamountowed",
    INVOICE.name: "invoiceamount",
}


@dataclass(frozen=True)
class MergeResult:
    """The result of merging one table: all its ``rows``, each tagged with an ``action``, and the row counts.

    For the tenant table, ``people`` holds the rental split used to assign tenant keys.
    """

    rows: DataFrame
    rows_before: int
    inserted: int
    updated: int = 0
    people: building.RentalSplit | None = None


def merge_staged(
    staging: Store, target: Store, dates: DateRules = DEFAULT_DATE_RULES
) -> dict[str, MergeResult]:
    """Merge the staged exports into all five tables, parent tables first, and commit them as one version."""
    create_target(target)
    with scratch_scope(target.spark), target.transaction() as txn:
        validated = screen_staged(staging, dates=dates)
        units = validated.accepted_units
        rentals = validated.accepted_rentals
        results = merge_contract_parents(txn, units, rentals)
        results[CONTRACT.name] = upsert_contracts(txn, rentals, results[TENANT.name])
        results[INVOICE.name] = append_first_invoices(
            txn, results[CONTRACT.name].rows.where("action = 'inserted'")
        )
    return results


def merge_contract_parents(
    txn: Transaction, units: DataFrame, rentals: DataFrame
) -> dict[str, MergeResult]:
    """Merge facilities, then units. Tenants depend on neither, so they are merged concurrently."""
    (facility_result, unit_result), tenant_result = run_concurrently(
        units.sparkSession,
        lambda: (append_facilities(txn, units), upsert_units(txn, units, rentals)),
        lambda: append_tenants(txn, rentals),
    )
    return {
        FACILITY.name: facility_result,
        UNIT.name: unit_result,
        TENANT.name: tenant_result,
    }


def append_facilities(txn: Transaction, units: DataFrame) -> MergeResult:
    """Append facilities with no exact name match in the target, assigning surrogate keys in name order."""
    new_rows = new_rows_with_keys(
        txn.read(FACILITY.name),
        building.get_distinct_facility_names(units),
        FACILITY.key,
        ["name"],
        ["name"],
    )
    return _append(txn, FACILITY, new_rows)


def append_tenants(txn: Transaction, rentals: DataFrame) -> MergeResult:
    """Append tenants with no match on cleaned name, email and phone, assigning surrogate keys in first-seen order."""
    existing = txn.read(TENANT.name)
    rental_split = building.RentalSplit.of(rentals, existing)
    if rental_split:
        new_rows = rental_split.new_tenants()
    else:
        new_rows = new_rows_with_keys(
            existing,
            building.get_distinct_tenants(rentals),
            TENANT.key,
            TENANT_NATURAL_KEY,
            ["line_no"],
        )
    return replace(_append(txn, TENANT, new_rows), people=rental_split)


def upsert_units(txn: Transaction, units: DataFrame, rentals: DataFrame) -> MergeResult:
    """Upsert units on facility and unit number, using their latest attributes and latest non-null rent."""
    unit_attributes = units.dropna(subset=list(UNIT_NATURAL_KEY)).select(
        "line_no", *UNIT_NATURAL_KEY, *DIMENSIONS, "unit_type"
    )
    rents = (
        rentals.where("monthly_rent IS NOT NULL")
        .groupBy(*UNIT_NATURAL_KEY)
        .agg(F.max_by("monthly_rent", "line_no").alias("monthly_rent"))
    )
    units_with_rent = lookup_join(
        latest_per_key(unit_attributes, UNIT_NATURAL_KEY, ["line_no"]),
        rents,
        UNIT_NATURAL_KEY,
    )
    incoming = building.with_facility_keys(
        building.with_unit_columns(units_with_rent), _read_facility_keys(txn)
    )
    merged = upsert(
        txn.read(UNIT.name),
        incoming.select(*UNIT.columns[1:], *UNIT_NATURAL_KEY),
        UNIT.key,
        match=[FACILITY.key, "number"],
        order=UNIT_NATURAL_KEY,
        overwrite=[*DIMENSIONS, "unittype"],
        overwrite_if_given=["monthlyrent"],
    )
    return _overwrite_table(txn, UNIT, merged)


def upsert_contracts(
    txn: Transaction, rentals: DataFrame, tenant_result: MergeResult | None = None
) -> MergeResult:
    """Upsert contracts on unit and start date with the latest end date and amount owed. The tenant is never updated.

    Pass the result of ``append_tenants`` for the same rentals to skip looking up the tenant keys it already resolved.
    """
    unit_keys = first_occurrences(
        txn.read(UNIT.name), [FACILITY.key, "number"], UNIT.key
    )
    unit_lookup = building.with_facility_names(unit_keys, _read_facility_keys(txn))
    amount_owed = as_money(F.col("current_rent_owed")).alias("currentamountowed")
    dated_rentals = _with_tenant_keys(txn, rentals, tenant_result).where(
        "startdate IS NOT NULL"
    )
    terms = dated_rentals.select(
        "line_no", *RENTAL_NATURAL_KEY, TENANT.key, "enddate", amount_owed
    )
    latest = latest_per_key(terms, RENTAL_NATURAL_KEY, ["line_no"])
    with_join_key = latest.withColumn("number", F.col("unit_number").cast("string"))
    incoming = lookup_join(with_join_key, unit_lookup, ["facility_name", "number"])
    merged = upsert(
        txn.read(CONTRACT.name),
        incoming.select("line_no", *CONTRACT.columns[1:]),
        CONTRACT.key,
        match=[UNIT.key, "startdate"],
        order=["line_no"],
        overwrite=["enddate", "currentamountowed"],
    )
    return _overwrite_table(txn, CONTRACT, merged)


def append_first_invoices(txn: Transaction, new_contracts: DataFrame) -> MergeResult:
    """Append the first invoice for each new contract, at its unit's current rent."""
    invoices = building.build_invoices(
        building.with_unit_rents(new_contracts, txn.read(UNIT.name))
    )
    max_key = get_max_key(txn.read(INVOICE.name), INVOICE.key)
    new_rows = number_rows(
        invoices.select(*INVOICE.columns[1:]),
        [CONTRACT.key],
        INVOICE.key,
        after=max_key,
    )
    return _append(txn, INVOICE, new_rows)


def build_merge_report(target: Store, results: Mapping[str, MergeResult]) -> DataFrame:
    """Report each table's merge counts, plus the row count, max key and total amount read back from the target."""
    tables = target.read_all()
    reports = []
    for table in TARGET_TABLES:
        result = results[table.name]
        counts = {
            "rows_before": result.rows_before,
            "inserted": result.inserted,
            "updated": result.updated,
        }
        reports.append(
            tables[table.name].agg(
                F.lit(table.name).alias("table_name"),
                *(
                    F.lit(count).cast("bigint").alias(name)
                    for name, count in counts.items()
                ),
                *table_measures(table.key, _REPORT_AMOUNT_COLUMNS.get(table.name)),
            )
        )
    return union_by_name(reports).withColumnRenamed("row_count", "rows_after")


def _with_tenant_keys(
    txn: Transaction, rentals: DataFrame, tenant_result: MergeResult | None
) -> DataFrame:
    """Add each rental's tenant key, using the lowest key when several tenants share the natural key."""

    def join_tenant_keys(df: DataFrame, tenants: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            first_occurrences(tenants, TENANT_NATURAL_KEY, TENANT.key),
            TENANT_NATURAL_KEY,
            nulls_match=True,
        )

    if not tenant_result or not tenant_result.people:
        return join_tenant_keys(rentals, txn.read(TENANT.name))
    resolved, unresolved, additional_tenants = tenant_result.people
    return resolved.unionByName(
        join_tenant_keys(
            unresolved,
            union_by_name(
                [tenant_result.rows.where("action = 'kept'"), additional_tenants]
            ),
        )
    )


def _read_facility_keys(txn: Transaction) -> DataFrame:
    """Read the facilities deduplicated by name, keeping the lowest key."""
    return first_occurrences(txn.read(FACILITY.name), ["name"], FACILITY.key)


def _append(txn: Transaction, table: Table, new_rows: DataFrame) -> MergeResult:
    """Append the new rows without rewriting existing data files."""
    existing = txn.read(table.name)
    state_before = txn.tables[table.name]
    inserted_count = txn.append(table.name, conform_to_schema(new_rows, table))
    verify_count(
        table.name, state_before.rows + inserted_count, txn.read(table.name).count()
    )
    appended = txn.read(table.name, since=state_before)
    rows = union_by_name(
        [
            existing.withColumn("action", F.lit("kept")),
            appended.withColumn("action", F.lit("inserted")),
        ]
    )
    return MergeResult(rows, state_before.rows, inserted_count)


def _overwrite_table(txn: Transaction, table: Table, merged: DataFrame) -> MergeResult:
    """Overwrite the table in a single write that includes the ``action`` column, then read the result back."""
    rows_before = txn.tables[table.name].rows
    observation = Observation()
    action_counts = (
        F.count_if(F.col("action") == action).alias(action)
        for action in ("inserted", "updated")
    )
    rows_after = txn.replace(table.name, merged.observe(observation, *action_counts))
    verify_count(table.name, rows_before + observation.get["inserted"], rows_after)
    written = txn.read(table.name)
    txn.drop_column(table.name, "action")
    return MergeResult(written, rows_before, **observation.get)
