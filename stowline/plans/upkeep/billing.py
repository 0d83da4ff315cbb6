"""Recurring invoices after the initial one: a single monthly billing run, or the full schedule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.dates import due_date, count_invoices_due, midnight, month_index
from stowline.model import CONTRACT, INVOICE
from stowline.operators.joins import lookup_join
from stowline.operators.merge import get_max_key
from stowline.operators.ordering import number_rows
from stowline.plans.migration.building import with_unit_rents
from stowline.sources.store import Store, verify_count


def bill_month(
    target: Store, contracts: DataFrame, units: DataFrame, month: date
) -> DataFrame:
    """Append an invoice for each contract continuing into ``month`` and not yet billed for it; return the new rows."""
    month_start = midnight(month.replace(day=1))
    invoice_due_date = due_date(
        F.col("startdate"), month_index(month_start) - month_index(F.col("startdate"))
    )
    active = contracts.where(
        (F.col("startdate") < month_start)
        & (F.isnull("enddate") | (F.col("enddate") > invoice_due_date))
    )
    is_due_in_month = (F.col("invoiceduedate") >= month_start) & (
        F.col("invoiceduedate") < due_date(month_start)
    )

    with target.transaction() as txn:
        existing = txn.read(INVOICE.name)
        count_before = txn.tables[INVOICE.name].rows
        unbilled = lookup_join(
            active,
            existing.where(is_due_in_month).select(CONTRACT.key).distinct(),
            [CONTRACT.key],
            "anti",
        )
        invoices = with_unit_rents(unbilled, units).select(
            CONTRACT.key,
            invoice_due_date.alias("invoiceduedate"),
            F.col("monthlyrent").alias("invoiceamount"),
            F.col("monthlyrent").alias("invoicebalance"),
        )
        new_invoices = number_rows(
            invoices,
            [CONTRACT.key],
            INVOICE.key,
            after=get_max_key(existing, INVOICE.key),
        )
        appended_count = txn.append(INVOICE.name, new_invoices)
        verify_count(
            INVOICE.name, count_before + appended_count, txn.read(INVOICE.name).count()
        )
    return new_invoices


def build_invoice_schedule(contracts: DataFrame, cutoff_date: date) -> DataFrame:
    """Build all monthly invoices due before ``cutoff_date``, without proration. Contracts need ``monthlyrent``."""
    due_count = count_invoices_due(F.col("startdate"), F.col("enddate"), cutoff_date)
    schedule = contracts.where("startdate IS NOT NULL").withColumn(
        "invoice_no", F.explode(F.sequence(F.lit(1), due_count))
    )
    return schedule.select(
        CONTRACT.key,
        "invoice_no",
        due_date(F.col("startdate"), F.col("invoice_no")).alias("invoiceduedate"),
        F.col("monthlyrent").alias("invoiceamount"),
    )
