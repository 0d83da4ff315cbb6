"""Entry points for the data quality checks and audits. Each runs on a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stowline.model import (
    CONTRACT,
    EXPORTS,
    FACILITY,
    INVOICE,
    RENT_ROLL,
    TARGET_TABLES,
    TENANT,
    UNIT,
    UNIT_EXPORT,
)
from stowline.operators import constraints
from stowline.operators.joins import union_by_name
from stowline.plans.migration import building
from stowline.plans.migration.queries import load_unvalidated_records
from stowline.plans.migration.records import (
    decode_parseable_lines,
    prepare_unit_records,
    with_contacts,
)
from stowline.plans.migration.screening import validate_exports
from stowline.plans.quality import (
    consistency,
    dates,
    estimates,
    fields,
    files,
    reconciliation,
)
from stowline.schema import Export
from stowline.session import run_concurrently
from stowline.sources.dataset import SNAPSHOT_DATE, Dataset, with_snapshot_table_names

SAMPLE_SIZE = 5
MIN_FREQUENT_SHARE = 0.01


def check_strict_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Find export values that cannot be cast to their declared numeric type and would fail a strict run."""
    dataset = Dataset(spark, folder)
    return union_by_name(
        fields.find_unparseable_numbers(dataset.lines(export), export)
        for export in EXPORTS
    )


def check_numeric_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find well-formed export numbers that overflow their target column."""
    dataset = Dataset(spark, folder)
    return union_by_name(
        fields.find_numeric_overflows(dataset.lines(export), export)
        for export in EXPORTS
    )


def check_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that would exceed their target column's max length if validation rejected no lines."""
    dataset = Dataset(spark, folder)
    units = prepare_unit_records(dataset.lines(UNIT_EXPORT))
    rentals = with_contacts(_load_decoded_lines(dataset, RENT_ROLL))
    target_dfs = run_concurrently(
        spark,
        lambda: building.build_facilities(units),
        lambda: building.build_units(units, rentals),
        lambda: building.build_tenants(rentals),
    )
    return union_by_name(
        constraints.find_overlong_values(df, table)
        for df, table in zip(target_dfs, (FACILITY, UNIT, TENANT))
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls that each NOT NULL target column would receive if validation rejected no lines."""
    target_dfs = building.build_target(
        *load_unvalidated_records(Dataset(spark, folder))
    )
    return union_by_name(
        constraints.null_counts(target_dfs[table.name], table)
        for table in TARGET_TABLES
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys and facility names in the stored target."""
    dataset = Dataset(spark, folder)
    duplicates = (
        constraints.find_duplicate_values(dataset.stored_with_copies(table), table)
        for table in TARGET_TABLES
    )
    return with_snapshot_table_names(union_by_name(duplicates))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned rows in the stored target across all four foreign keys."""
    dataset = Dataset(spark, folder)
    stored_dfs = {
        table.name: dataset.stored_with_copies(table) for table in TARGET_TABLES
    }
    return with_snapshot_table_names(
        constraints.find_orphans(stored_dfs, TARGET_TABLES).distinct()
    )


def profile_export_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of both exports: missing, padded and distinct counts, max length and mode."""
    dataset = Dataset(spark, folder)
    return union_by_name(
        fields.profile_columns(dataset.lines(export), export) for export in EXPORTS
    )


def dedup_rent_roll(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the staged rent roll, dropping lines that would create duplicate contracts."""
    return fields.deduplicate_lines(Dataset(spark, folder).lines(RENT_ROLL))


def audit_phone_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Find phone numbers with too few or too many digits."""
    return fields.find_invalid_phones(Dataset(spark, folder).lines(RENT_ROLL))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of each facility's rent-roll lines for manual review."""
    sampled = fields.sample_per_facility(
        Dataset(spark, folder).lines(RENT_ROLL), SAMPLE_SIZE
    )
    return sampled.select(
        "line_no",
        "facility_name",
        "facility_lines",
        "unit_number",
        "rent_start_date",
        "current_rent_owed",
    )


def audit_ambiguous_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Infer which facilities use a day-first date format."""
    return dates.infer_date_order_by_facility(Dataset(spark, folder).lines(RENT_ROLL))


def correct_day_first_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates at day-first facilities whose day and month the migration would swap, with corrected values."""
    return dates.find_swapped_dates(Dataset(spark, folder).lines(RENT_ROLL))


def audit_end_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find end dates that load without error but are unparseable or precede the start date."""
    return dates.find_invalid_end_dates(Dataset(spark, folder).lines(RENT_ROLL))


def audit_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each received file for emptiness, header drift, ragged records and duplication."""
    return files.audit_files(Dataset(spark, folder).files())


def infer_file_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each received file from its values."""
    return files.infer_types(Dataset(spark, folder).files())


def migration_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many lines would be rejected per facility, and why."""
    return consistency.assess_readiness(
        validate_exports(*Dataset(spark, folder).exports())
    )


def rentals_without_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged rent-roll rows with no matching unit in the unit export."""
    dataset = Dataset(spark, folder)
    rentals = _load_decoded_lines(dataset, RENT_ROLL).select(
        "line_no", "facility_name", "unit_number"
    )
    return consistency.find_unmatched_rentals(
        rentals, _load_decoded_lines(dataset, UNIT_EXPORT)
    )


def unify_unit_list(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the units from both exports, flagging those that are unlisted, never rented or inconsistent."""
    dataset = Dataset(spark, folder)
    return consistency.unify_units(
        _load_decoded_lines(dataset, UNIT_EXPORT),
        _load_decoded_lines(dataset, RENT_ROLL),
    )


def unit_rent_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find units that the migration splits because they have conflicting rents in the rent roll."""
    return consistency.find_rent_conflicts(
        _load_decoded_lines(Dataset(spark, folder), RENT_ROLL)
    )


def tenant_phone_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find people whose contracts fan out in the migration because they have multiple phone numbers."""
    return consistency.find_phone_conflicts(
        with_contacts(_load_decoded_lines(Dataset(spark, folder), RENT_ROLL))
    )


def reconcile_source_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rows and amounts dropped or duplicated when building contracts, per facility."""
    return reconciliation.reconcile_totals(
        *load_unvalidated_records(Dataset(spark, folder))
    )


def trace_rent_roll_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each rent-roll line to the contracts it produces, or the reason it produces none."""
    validation = validate_exports(*Dataset(spark, folder).exports())
    _, contracts = building.build_units_and_contracts(
        validation.accepted_units, validation.accepted_rentals
    )
    return reconciliation.trace_line_outcomes(validation.rentals, contracts)


def invoice_match_by_number(spark: SparkSession, folder: str) -> DataFrame:
    """Report the billing errors per contract that joining invoices on unit number alone would cause."""
    units, rentals = load_unvalidated_records(Dataset(spark, folder))
    return reconciliation.simulate_unit_number_matching(
        rentals, *building.build_units_and_contracts(units, rentals)
    )


def reconcile_contract_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each stored contract's amount owed against its outstanding invoice balances."""
    dataset = Dataset(spark, folder)
    return reconciliation.reconcile_balances(
        dataset.stored(CONTRACT), dataset.stored(INVOICE)
    )


def audit_invoice_months(
    spark: SparkSession, folder: str, billed_before: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find months in which a stored contract has a missing, duplicate or unexpected invoice."""
    dataset = Dataset(spark, folder)
    return reconciliation.find_misbilled_months(
        dataset.stored(CONTRACT), dataset.stored(INVOICE), billed_before
    )


def overlapping_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored contracts for the same unit whose date ranges overlap."""
    return reconciliation.find_overlapping_contracts(
        Dataset(spark, folder).stored(CONTRACT)
    )


def approx_distinct_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct tenant count per facility and for the whole export."""
    return estimates.estimate_distinct_tenants(Dataset(spark, folder).lines(RENT_ROLL))


def approx_rent_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate rent quantiles per facility to spot outliers before loading."""
    return estimates.estimate_rent_quantiles(
        _load_decoded_lines(Dataset(spark, folder), RENT_ROLL)
    )


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent facilities, unit numbers, phones and emails to detect placeholders and skewed join keys."""
    columns = ["facility_name", "unit_number", "phone", "email"]
    return estimates.find_frequent_values(
        Dataset(spark, folder).lines(RENT_ROLL), columns, MIN_FREQUENT_SHARE
    )


def _load_decoded_lines(dataset: Dataset, export: Export) -> DataFrame:
    return decode_parseable_lines(dataset.lines(export), export)
