"""Accounts receivable reports: aging, top debtors, billing totals and tenant statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.dates import month_index
from stowline.functions.numbers import sum_money
from stowline.model import CONTRACT, FACILITY, INVOICE, TENANT, TENANT_NATURAL_KEY
from stowline.operators.dedup import top_n_per_key
from stowline.operators.joins import lookup_join
from stowline.operators.ordering import OrderedGroups, total
from stowline.plans.migration.views import (
    contracts_at_facilities,
    invoices_at_facilities,
)
from stowline.schema import MONEY_TOTAL


def compute_receivables_aging(
    units: DataFrame, contracts: DataFrame, invoices: DataFrame, month: date
) -> DataFrame:
    """Bucket each facility's unpaid balances by calendar months past due as of ``month``."""
    unpaid = invoices_at_facilities(
        invoices.where("invoicebalance > 0"), contracts, units
    )
    months_past_due = month_index(F.lit(month)) - month_index(F.col("invoiceduedate"))
    buckets = {
        "not_due": months_past_due < 0,
        "due_this_month": months_past_due == 0,
        "one_month": months_past_due == 1,
        "two_months": months_past_due == 2,
        "older": months_past_due > 2,
    }
    return unpaid.groupBy(FACILITY.key).agg(
        F.count("*").alias("open_invoices"),
        *(
            sum_money(F.when(condition, F.col("invoicebalance"))).alias(name)
            for name, condition in buckets.items()
        ),
        sum_money("invoicebalance").alias("total_open"),
    )


def get_top_debtors(
    units: DataFrame, tenants: DataFrame, contracts: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` tenants by amount owed at each facility. Contact details are joined only to those rows."""
    debts = (
        contracts_at_facilities(contracts, units)
        .groupBy(FACILITY.key, TENANT.key)
        .agg(
            sum_money("currentamountowed").alias("total_owed"),
            F.count("*").alias("contracts"),
        )
        .where("total_owed > 0")
    )
    top_debtors = top_n_per_key(
        debts, [FACILITY.key], [F.desc("total_owed"), TENANT.key], top_n, "debt_rank"
    )
    return lookup_join(top_debtors, tenants, [TENANT.key]).select(
        FACILITY.key,
        "debt_rank",
        TENANT.key,
        "total_owed",
        "contracts",
        *TENANT_NATURAL_KEY,
    )


def compute_billing_rollup(
    units: DataFrame, contracts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Roll up billed and outstanding amounts by facility, year and month. Unmatched invoices have a null facility."""
    due_date = F.col("invoiceduedate")
    monthly_totals = (
        invoices_at_facilities(invoices, contracts, units, "left")
        .groupBy(
            FACILITY.key,
            F.year(due_date).alias("due_year"),
            F.month(due_date).alias("due_month"),
        )
        .agg(
            F.count("*").alias("invoices"),
            F.sum("invoiceamount").alias("billed"),
            F.sum("invoicebalance").alias("open"),
        )
    )
    # A rollup replicates its input once per grouping level, so run it on monthly totals instead of raw invoices.
    group_keys = [FACILITY.key, "due_year", "due_month"]
    level = F.get(
        F.lit(["month", "year", "facility", "total"]), F.bit_count(F.grouping_id())
    )
    totals = monthly_totals.rollup(*group_keys).agg(
        level.alias("level"),
        F.sum("invoices").alias("invoices"),
        sum_money("billed").alias("billed"),
        sum_money("open").alias("outstanding"),
    )
    return totals.select("level", *group_keys, "invoices", "billed", "outstanding")


def tenant_statements(contracts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each tenant's invoices across all contracts, numbered by due date, with running totals."""
    tenant_invoices = lookup_join(
        invoices, contracts.select(CONTRACT.key, TENANT.key), [CONTRACT.key], "inner"
    )
    statements = OrderedGroups.of(
        tenant_invoices, [TENANT.key], ["invoiceduedate", INVOICE.key]
    ).with_running(
        entry_no=total(F.lit(1)),
        running_billed=total(F.col("invoiceamount")),
        running_balance=total(F.col("invoicebalance")),
    )
    return statements.rows().select(
        INVOICE.key,
        TENANT.key,
        "entry_no",
        *INVOICE.columns[1:],
        F.col("running_billed").cast(MONEY_TOTAL),
        F.col("running_balance").cast(MONEY_TOTAL),
    )
