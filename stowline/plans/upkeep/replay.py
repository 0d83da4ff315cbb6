"""Replay a migration's rejected rent-roll lines: correct them, revalidate them and append those that now pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.errors import StowlineError
from stowline.functions.dates import DEFAULT_DATE_RULES, DateRules
from stowline.functions.numbers import as_money
from stowline.model import (
    CONTRACT,
    FACILITY,
    INVOICE,
    RENT_ROLL,
    TENANT,
    TENANT_NATURAL_KEY,
    UNIT,
    UNIT_EXPORT,
    UNIT_NATURAL_KEY,
)
from stowline.operators.constraints import conform_to_schema
from stowline.operators.dedup import first_occurrences
from stowline.operators.joins import lookup_join, union_by_name, filter_by_batch_keys
from stowline.operators.merge import get_max_key
from stowline.operators.ordering import number_rows
from stowline.operators.sieve import BloomFilter
from stowline.plans.identity.names import facility_name_suggestions
from stowline.plans.migration.building import (
    build_invoices,
    deduplicate_units,
    with_unit_natural_keys,
)
from stowline.plans.migration.loading import last_load, was_loaded_from
from stowline.plans.migration.records import filter_valid_records
from stowline.plans.migration.screening import REJECTED_LINES_TABLE, validate_rentals
from stowline.plans.migration.staging import quarantine_table
from stowline.plans.upkeep.incremental import append_tenants
from stowline.session import run_concurrently
from stowline.sources.scratch import materialize
from stowline.sources.store import Store, Transaction

# Holds the raw lines that still fail validation, with their latest rejection reason. It is kept in the target
# store so that it is committed atomically with the appended rows.
QUARANTINE_TABLE = "rent_roll_quarantine"

_QUARANTINE_LOAD_KEY = "replay.load"


def replay_rejected(
    staging: Store, target: Store, dates: DateRules = DEFAULT_DATE_RULES
) -> DataFrame:
    """Correct the quarantined lines and append a tenant, contract and invoice for each that now passes validation.

    Misspelled facility names are replaced with the suggested name, and thousands separators and dollar signs are
    stripped from amounts. Existing rows are unchanged, and a rerun processes only the lines that still fail. Returns
    each processed line with its ``old_reason``, its ``new_reason`` and the resulting target rows.
    """
    if not was_loaded_from(target, staging):
        raise StowlineError("the target was not loaded from what staging now holds")
    with target.transaction() as txn:
        already_replayed = txn.notes.get(_QUARANTINE_LOAD_KEY) == last_load(txn)
        quarantined = (
            txn.read(QUARANTINE_TABLE)
            if already_replayed
            else _read_migration_rejects(staging)
        )
        lines, units = run_concurrently(
            target.spark,
            lambda: _apply_corrections(quarantined, staging).withColumnRenamed(
                "reason", "old_reason"
            ),
            lambda: materialize(
                deduplicate_units(
                    with_unit_natural_keys(txn.read(UNIT.name), txn.read(FACILITY.name))
                )
            ),
        )
        validated = validate_rentals(lines, units, dates=dates, keep=["old_reason"])
        tenant_keys, invoices = _append(filter_valid_records(validated), units, txn)
        still_failing = validated.select("line_no", "reason").dropna()
        txn.replace(
            QUARANTINE_TABLE, still_failing.join(quarantined.drop("reason"), "line_no")
        )
        txn.notes[_QUARANTINE_LOAD_KEY] = last_load(txn)

    outcomes = validated.select(
        "line_no", "old_reason", F.col("reason").alias("new_reason")
    )
    detail_columns = (
        CONTRACT.key,
        UNIT.key,
        *CONTRACT.columns[3:],
        INVOICE.key,
        *INVOICE.columns[2:],
    )
    return outcomes.join(tenant_keys, "line_no", "left").join(
        invoices.select("line_no", *detail_columns), "line_no", "left"
    )


def _read_migration_rejects(staging: Store) -> DataFrame:
    string_columns = [F.col(name).cast("string") for name in RENT_ROLL.columns]
    return union_by_name(
        staging.read(table)
        .where(F.col("source") == RENT_ROLL.name)
        .select("line_no", "reason", *string_columns)
        for table in (quarantine_table(RENT_ROLL), REJECTED_LINES_TABLE)
    )


def _apply_corrections(lines: DataFrame, staging: Store) -> DataFrame:
    tables = UNIT_EXPORT.staging_table, quarantine_table(UNIT_EXPORT)
    unit_lines = union_by_name(
        staging.read(table).select("facility_name") for table in tables
    )
    suggestions = facility_name_suggestions(unit_lines, lines).select(
        "facility_name", "suggested_name"
    )
    cleaned_amounts = {
        name: F.regexp_replace(name, r",(?=[0-9]{3})|\$", "")
        for name in ("monthly_rent", "current_rent_owed")
    }
    with_suggestions = lookup_join(lines, suggestions, ["facility_name"])
    return with_suggestions.withColumns(
        {
            "facility_name": F.coalesce("suggested_name", "facility_name"),
            **cleaned_amounts,
        }
    )


def _append(
    rentals: DataFrame, units: DataFrame, txn: Transaction
) -> tuple[DataFrame, DataFrame]:
    """Append the rentals to the target; return each line's tenant key and each dated line's contract and invoice."""
    append_tenants(txn, rentals)
    candidate_tenants = BloomFilter.of(rentals, TENANT_NATURAL_KEY).possible(
        txn.read(TENANT.name)
    )
    matched_tenants = filter_by_batch_keys(
        candidate_tenants, rentals, TENANT_NATURAL_KEY
    )
    tenant_keys = first_occurrences(matched_tenants, TENANT_NATURAL_KEY, TENANT.key)
    keyed_rentals = materialize(
        lookup_join(rentals, tenant_keys, TENANT_NATURAL_KEY, nulls_match=True)
    )

    numbered = number_rows(
        lookup_join(
            keyed_rentals.where("startdate IS NOT NULL"), units, UNIT_NATURAL_KEY
        ),
        ["line_no"],
        "count",
    )
    tables = CONTRACT, INVOICE
    surrogate_keys = {
        table.key: F.col("count") + get_max_key(txn.read(table.name), table.key)
        for table in tables
    }
    contracts = numbered.withColumns(surrogate_keys).withColumn(
        "currentamountowed", as_money(F.col("current_rent_owed"))
    )
    invoices = build_invoices(contracts)
    txn.append_all({table.name: conform_to_schema(invoices, table) for table in tables})
    return keyed_rentals.select("line_no", TENANT.key), invoices
