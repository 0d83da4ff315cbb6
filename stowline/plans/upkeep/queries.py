"""Dry runs of the maintenance jobs. Each runs on a scratch copy of a dataset's tables and returns the result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.dates import midnight
from stowline.model import (
    CONTRACT,
    FACILITY,
    INVOICE,
    RENT_ROLL,
    TENANT,
    UNIT,
    UNIT_EXPORT,
)
from stowline.plans.migration.building import build_target, build_units_and_contracts
from stowline.plans.migration.queries import load_unvalidated_records
from stowline.plans.migration.records import filter_valid_records
from stowline.plans.migration.screening import (
    ValidatedExports,
    validate_exports,
    validate_units,
)
from stowline.plans.upkeep import (
    billing,
    crosswalk,
    feed,
    handover,
    incremental,
    renumbering,
    repair,
    replay,
)
from stowline.schema import Table
from stowline.session import run_concurrently
from stowline.sources.dataset import (
    SNAPSHOT_DATE,
    EXPORT_CUTOFF,
    Dataset,
    with_snapshot_table_names,
)
from stowline.sources.scratch import scratch_path
from stowline.sources.store import Store

# The rollback dry run reverts all feed records received on or after this date.
FAULTY_LOAD_FROM = date(2026, 8, 1)


def append_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing facilities plus the export's new ones, continuing the key sequence."""
    dataset = Dataset(spark, folder)
    target, units = run_concurrently(
        spark,
        lambda: dataset.trial_target(FACILITY),
        lambda: filter_valid_records(validate_units(dataset.lines(UNIT_EXPORT))),
    )
    with target.transaction() as txn:
        return _flag_new_rows(incremental.append_facilities(txn, units))


def append_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing tenants plus the export's new ones, continuing the key sequence."""
    target, validated = _prepare_trial_merge(Dataset(spark, folder), TENANT)
    with target.transaction() as txn:
        return _flag_new_rows(
            incremental.append_tenants(txn, validated.accepted_rentals)
        )


def upsert_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return the units after upserting the export on facility and unit number."""
    target, validated = _prepare_trial_merge(Dataset(spark, folder), FACILITY, UNIT)
    with target.transaction() as txn:
        incremental.append_facilities(txn, validated.accepted_units)
        return incremental.upsert_units(
            txn, validated.accepted_units, validated.accepted_rentals
        ).rows


def upsert_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contracts after upserting the rent roll on unit and start date."""
    target, validated = _prepare_trial_merge(
        Dataset(spark, folder), FACILITY, UNIT, TENANT, CONTRACT
    )
    with target.transaction() as txn:
        parent_results = incremental.merge_contract_parents(
            txn, validated.accepted_units, validated.accepted_rentals
        )
        return incremental.upsert_contracts(
            txn, validated.accepted_rentals, parent_results[TENANT.name]
        ).rows


def map_keys_after_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Map existing keys to those a full reload would assign, showing which rows would be lost or split."""
    dataset = Dataset(spark, folder)
    validated = validate_exports(*dataset.exports())
    return crosswalk.build_key_crosswalk(
        dataset.target(),
        build_target(validated.accepted_units, validated.accepted_rentals),
    )


def merge_rent_roll_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rental's current state after applying the feed to the rent roll."""
    dataset = Dataset(spark, folder)
    store = Store.scratch(spark)
    feed.merge_rent_roll(store, dataset.lines_on_all_cores(RENT_ROLL))
    feed.merge_feed(store, dataset.feed())
    return feed.read_current_rentals(store)


def roll_back_feed_load(
    spark: SparkSession, folder: str, faulty_from: date = FAULTY_LOAD_FROM
) -> DataFrame:
    """Load the feed in two batches, roll back the second, and return the rentals the rollback changed."""
    dataset = Dataset(spark, folder)
    store = Store.scratch(spark)
    is_faulty = F.col("received_at") >= midnight(faulty_from)
    feed.merge_rent_roll(store, dataset.lines_on_all_cores(RENT_ROLL))
    feed.merge_feed(store, dataset.feed().where(~is_faulty))
    last_good_version = store.version()
    feed.merge_feed(store, dataset.feed().where(is_faulty))
    return feed.roll_back(store, last_good_version)


def rental_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each rental's terms in the feed, with its validity period."""
    return feed.build_change_history(Dataset(spark, folder).feed())


def append_monthly_invoices(
    spark: SparkSession, folder: str, month: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the invoices appended by one month's billing run."""
    dataset = Dataset(spark, folder)
    return billing.bill_month(
        dataset.trial_target(INVOICE),
        dataset.stored_for_filtering(CONTRACT),
        dataset.stored(UNIT),
        month,
    )


def monthly_invoice_schedule(
    spark: SparkSession, folder: str, before: date = EXPORT_CUTOFF
) -> DataFrame:
    """Return every monthly invoice, not just the first, for the contracts built from the exports."""
    _, contracts = build_units_and_contracts(
        *load_unvalidated_records(Dataset(spark, folder))
    )
    return billing.build_invoice_schedule(contracts, before)


def prune_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that must be removed to restore referential integrity in the target snapshot."""
    return with_snapshot_table_names(
        repair.prune_orphans(Dataset(spark, folder).target(), Store.scratch(spark))
    )


def fit_keys_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's 32-bit primary and foreign keys after renumbering the five tables."""
    return with_snapshot_table_names(
        renumbering.renumber_keys(Dataset(spark, folder).target(), Store.scratch(spark))
    )


def rebuild_rent_roll(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize the target snapshot back into a flat rent roll."""
    return handover.export_rent_roll(
        Dataset(spark, folder).target(), scratch_path(spark, "rent-roll")
    )


def _prepare_trial_merge(
    dataset: Dataset, *tables: Table
) -> tuple[Store, ValidatedExports]:
    target, validated = run_concurrently(
        dataset.spark,
        lambda: dataset.trial_target(*tables),
        lambda: validate_exports(*dataset.exports()),
    )
    return target, validated


def _flag_new_rows(result: incremental.MergeResult) -> DataFrame:
    return result.rows.withColumn("is_new", F.col("action") == "inserted").drop(
        "action"
    )
