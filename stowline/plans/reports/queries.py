"""Entry points for the reports. Each runs on a dataset's target snapshot; dates default to the snapshot date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stowline.model import CONTRACT, FACILITY, INVOICE, TENANT, UNIT
from stowline.plans.reports import occupancy, pricing, receivables
from stowline.schema import Table
from stowline.sources.dataset import SNAPSHOT_DATE, Dataset

FIRST_MONTH = date(2023, 1, 1)
LAST_CLOSED_DAY = SNAPSHOT_DATE - timedelta(days=1)
DEBTORS_PER_FACILITY = 10


def facility_occupancy_monthly(
    spark: SparkSession,
    folder: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_CLOSED_DAY,
) -> DataFrame:
    """Report occupancy, move-ins and move-outs per facility and month."""
    return occupancy.compute_monthly_occupancy(
        *_stored(spark, folder, UNIT, CONTRACT), first_month, last_month
    )


def vacant_units(
    spark: SparkSession, folder: str, day: date = SNAPSHOT_DATE
) -> DataFrame:
    """List vacant units with their facility, size, rent and vacancy duration."""
    return occupancy.find_vacant_units(
        *_stored(spark, folder, FACILITY, UNIT, CONTRACT), day
    )


def unit_vacancy_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List each vacancy period between consecutive rentals of a unit."""
    return occupancy.find_vacancy_gaps(*_stored(spark, folder, CONTRACT))


def rental_retention_cohorts(
    spark: SparkSession, folder: str, through_month: date = SNAPSHOT_DATE
) -> DataFrame:
    """Report how many rentals in each start-month cohort are still active in each later month."""
    return occupancy.compute_retention_cohorts(
        *_stored(spark, folder, CONTRACT), through_month
    )


def receivables_aging(
    spark: SparkSession, folder: str, month: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Report each facility's unpaid balances by aging bucket."""
    invoices = Dataset(spark, folder).stored_for_filtering(INVOICE)
    return receivables.compute_receivables_aging(
        *_stored(spark, folder, UNIT, CONTRACT), invoices, month
    )


def top_debtors(
    spark: SparkSession, folder: str, count: int = DEBTORS_PER_FACILITY
) -> DataFrame:
    """List the tenants who owe the most at each facility, with their contact details."""
    return receivables.get_top_debtors(
        *_stored(spark, folder, UNIT, TENANT, CONTRACT), count
    )


def billing_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report billed and outstanding amounts by facility, year and month, with subtotals and a grand total."""
    return receivables.compute_billing_rollup(
        *_stored(spark, folder, UNIT, CONTRACT, INVOICE)
    )


def tenant_statements(spark: SparkSession, folder: str) -> DataFrame:
    """List each tenant's invoices by due date, with running totals."""
    return receivables.tenant_statements(*_stored(spark, folder, CONTRACT, INVOICE))


def rent_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Report rent per square foot by facility and unit type."""
    return pricing.rent_per_area(Dataset(spark, folder).stored_for_filtering(UNIT))


def _stored(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [Dataset(spark, folder).stored(table) for table in tables]
