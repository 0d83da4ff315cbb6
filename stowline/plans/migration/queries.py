"""Entry points that run each migration step on a dataset folder. All writes go to scratch storage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.dates import due_date
from stowline.model import (
    CONTRACT,
    DIMENSIONS,
    EXPORTS,
    FACILITY,
    INVOICE,
    RENT_ROLL,
    TENANT_NATURAL_KEY,
    UNIT,
    UNIT_EXPORT,
)
from stowline.operators.constraints import conform_to_schema, find_overlong_values
from stowline.plans.migration import building, deliveries, records, screening
from stowline.session import run_concurrently
from stowline.sources.dataset import Dataset
from stowline.sources.scratch import materialize
from stowline.sources.store import Store

log = logging.getLogger(__name__)


def parse_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each unit line's width, length and height, in the order given by its size legend."""
    units = records.with_dimensions(Dataset(spark, folder).lines(UNIT_EXPORT))
    return units.select("line_no", *DIMENSIONS, "malformed")


def parse_rental_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each rent-roll line's start and end dates in any supported format, and derive its first invoice due date."""
    rentals = records.with_dates(Dataset(spark, folder).lines(RENT_ROLL))
    return rentals.select(
        "line_no",
        "startdate",
        "enddate",
        due_date(F.col("startdate")).alias("first_due_date"),
    )


def clean_tenant_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Trim the names and strip punctuation from the phone number on each rent-roll line."""
    return records.with_contacts(Dataset(spark, folder).lines(RENT_ROLL)).select(
        "line_no", *TENANT_NATURAL_KEY
    )


def build_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Build the facility table from all parseable lines. Overlong names are kept, with a report and a logged warning."""
    facilities = building.build_facilities(
        records.decode_parseable_lines(
            Dataset(spark, folder).lines(UNIT_EXPORT), UNIT_EXPORT
        )
    )
    report_store = Store.scratch(spark)
    overlong_count = report_store.write(
        "overlong_facility_names", find_overlong_values(facilities, FACILITY)
    )
    if overlong_count:
        log.warning(
            "%d facility names are too long for the target; they are listed in %s",
            overlong_count,
            report_store.root,
        )
    return facilities


def build_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Build the unit table from all parseable lines, with dimensions, rent and facility key."""
    return conform_to_schema(
        _build_units_with_facility_keys(Dataset(spark, folder), merge_repeats=True),
        UNIT,
    )


def build_unit_keep_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Build the unit table without deduplicating lines, for comparison with loads that kept duplicates."""
    return _build_units_with_facility_keys(
        Dataset(spark, folder), merge_repeats=False
    ).select(*UNIT.columns, "line_no")


def build_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tenant table from all parseable lines."""
    rentals = records.decode_parseable_lines(
        Dataset(spark, folder).lines(RENT_ROLL), RENT_ROLL
    )
    return building.build_tenants(records.with_contacts(rentals))


def build_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Build the contract table from all parseable lines."""
    _, contracts = building.build_units_and_contracts(
        *load_unvalidated_records(Dataset(spark, folder))
    )
    return conform_to_schema(contracts, CONTRACT)


def build_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Build the invoice table from all parseable lines."""
    _, contracts = building.build_units_and_contracts(
        *load_unvalidated_records(Dataset(spark, folder))
    )
    return conform_to_schema(building.build_invoices(contracts), INVOICE)


def reject_source_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every export line that fails validation, with the first rejection reason that applies."""
    audit_store = Store.scratch(spark)
    screening.write_valid_and_rejected_lines(
        audit_store, *Dataset(spark, folder).exports()
    )
    return audit_store.read(screening.REJECTED_LINES_TABLE).select(
        "source", "line_no", "reason"
    )


def combine_unit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all received unit files into one table, parsing each with its own header."""
    return deliveries.combine_files(
        Dataset(spark, folder).files(), UNIT_EXPORT, Store.scratch(spark)
    )


def combine_rent_roll_files(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all received rent-roll files into one table, parsing each with its own header."""
    return deliveries.combine_files(
        Dataset(spark, folder).files(), RENT_ROLL, Store.scratch(spark)
    )


def migrate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate each operator's delivery independently and report the outcomes."""
    target = Store.scratch(spark)
    deliveries.migrate_deliveries(Dataset(spark, folder).files(), target)
    return deliveries.build_delivery_report(target)


def load_unvalidated_records(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    """Clean and materialize all parseable unit and rental records, including those that validation would reject."""
    units, rentals = run_concurrently(
        dataset.spark,
        lambda: materialize(records.prepare_unit_records(dataset.lines(UNIT_EXPORT))),
        lambda: materialize(
            records.prepare_rental_records(dataset.lines_on_all_cores(RENT_ROLL))
        ),
    )
    return units, rentals


def _build_units_with_facility_keys(dataset: Dataset, merge_repeats: bool) -> DataFrame:
    units = records.prepare_unit_records(dataset.lines(UNIT_EXPORT))
    rentals = records.decode_parseable_lines(dataset.lines(RENT_ROLL), RENT_ROLL)
    keyed_units, facilities = run_concurrently(
        dataset.spark,
        lambda: building.build_units(units, rentals, merge_repeats=merge_repeats),
        lambda: building.build_facilities(units),
    )
    return building.with_facility_keys(keyed_units, facilities)
