"""Reconciliation of row counts and amounts: source to target, and contracts to invoices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.dates import (
    due_date,
    first_of_month,
    count_invoices_due,
    month_index,
)
from stowline.functions.numbers import as_money, money_or_zero, sum_money
from stowline.model import CONTRACT, PERSON_NATURAL_KEY, TENANT, UNIT, UNIT_NATURAL_KEY
from stowline.operators.intervals import find_overlapping_pairs
from stowline.operators.joins import lookup_join, union_by_name
from stowline.operators.partitioning import estimate_partition_count
from stowline.plans.migration.building import get_distinct_tenants, join_unit_rents
from stowline.plans.migration.records import facility_group_key
from stowline.schema import MONEY_TOTAL
from stowline.sources.scratch import materialize_measuring


def reconcile_totals(units: DataFrame, rentals: DataFrame) -> DataFrame:
    """Reconcile rent-roll row counts and amounts owed against the resulting contracts, per facility.

    A line with a start date yields one contract per matching tenant and unit, so multiplying those two counts
    gives the totals without generating the contracts, regardless of join fan-out.
    """
    tenant_counts = (
        get_distinct_tenants(rentals)
        .groupBy(*PERSON_NATURAL_KEY)
        .agg(F.count("*").alias("tenants"))
    )
    unit_counts = (
        join_unit_rents(units, rentals)
        .groupBy(*UNIT_NATURAL_KEY)
        .agg(F.count("*").alias("units"))
    )
    joined = lookup_join(
        lookup_join(rentals, tenant_counts, PERSON_NATURAL_KEY, nulls_match=True),
        unit_counts,
        UNIT_NATURAL_KEY,
    )
    has_start_date = F.isnotnull("rent_start_date")
    amount_owed = as_money(F.col("current_rent_owed"))
    contract_count = F.when(
        has_start_date, F.col("tenants") * F.coalesce("units", F.lit(1))
    ).otherwise(0)
    totals = joined.groupBy(facility_group_key()).agg(
        F.count("*").alias("roll_rows"),
        F.count_if(~has_start_date).alias("undated_rows"),
        F.sum(contract_count).alias("contracts"),
        (F.sum(contract_count) - F.count_if(has_start_date)).alias("surplus_contracts"),
        sum_money(amount_owed).alias("source_owed"),
        sum_money(amount_owed * contract_count).alias("contract_owed"),
    )
    return totals.withColumn(
        "difference", (F.col("contract_owed") - F.col("source_owed")).cast(MONEY_TOTAL)
    )


def trace_line_outcomes(
    validated_rentals: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return each rent-roll line's outcome: ``loaded`` with a contract key range, ``undated`` or a rejection reason."""
    key_ranges = contracts.groupBy("line_no").agg(
        F.min(CONTRACT.key).alias("first_contractid"),
        F.max(CONTRACT.key).alias("last_contractid"),
    )
    outcome = F.coalesce(
        "reason", F.when(F.isnull("first_contractid"), "undated").otherwise("loaded")
    )
    lineage = validated_rentals.join(key_ranges, "line_no", "left")
    return lineage.select(
        "line_no", outcome.alias("outcome"), "first_contractid", "last_contractid"
    )


def simulate_unit_number_matching(
    rentals: DataFrame, units: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Summarize the invoices each contract would get if a load joined lines to contracts on unit number alone.

    Unit numbers repeat across facilities, so that join grows quadratically. Contracts with the same unit
    number all match the same lines, so the lines are pre-aggregated by unit number to avoid the fan-out.
    """
    invoice_due_date = due_date(F.col("startdate"))
    unit_totals = rentals.groupBy(*UNIT_NATURAL_KEY).agg(
        F.count("*").alias("own_invoices"),
        F.count_if(F.isnull("startdate")).alias("undated"),
        F.min(invoice_due_date).alias("first_due"),
        F.max(invoice_due_date).alias("last_due"),
        F.sum(as_money(F.col("current_rent_owed"))).alias("balance"),
    )
    unit_number_totals = unit_totals.groupBy("unit_number").agg(
        F.sum("own_invoices").alias("invoices"),
        F.sum("undated").alias("undated_invoices"),
        F.min("first_due").alias("first_due"),
        F.max("last_due").alias("last_due"),
        sum_money("balance").alias("total_balance"),
    )
    units_with_counts = lookup_join(
        units,
        unit_totals.select(*UNIT_NATURAL_KEY, "own_invoices"),
        UNIT_NATURAL_KEY,
        "inner",
    )
    billed_units = lookup_join(
        units_with_counts, unit_number_totals, ["unit_number"], "inner"
    )
    return lookup_join(
        contracts.select(CONTRACT.key, UNIT.key), billed_units, [UNIT.key], "inner"
    ).select(
        CONTRACT.key,
        "number",
        F.col("monthlyrent").alias("invoiceamount"),
        "invoices",
        (F.col("invoices") - F.col("own_invoices")).alias("foreign_invoices"),
        "undated_invoices",
        "first_due",
        "last_due",
        "total_balance",
    )


def reconcile_balances(contracts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Check whether each contract's amount owed equals the sum of its invoice balances."""
    invoice_totals = invoices.groupBy(CONTRACT.key).agg(
        F.count("*").alias("invoices"), F.sum("invoicebalance").alias("open")
    )
    balance = money_or_zero(F.col("open"))
    difference = (F.col("currentamountowed") - balance).cast(MONEY_TOTAL)
    status = (
        F.when(F.isnull("currentamountowed"), "no_amount")
        .when(F.isnull("invoices"), "no_invoices")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return contracts.join(invoice_totals, CONTRACT.key, "left").select(
        CONTRACT.key,
        "currentamountowed",
        F.coalesce("invoices", F.lit(0)).alias("invoices"),
        balance.alias("invoice_balance"),
        difference.alias("difference"),
        status.alias("status"),
    )


def find_misbilled_months(
    contracts: DataFrame, invoices: DataFrame, billed_before: date
) -> DataFrame:
    """Find contract months that are ``missing`` an invoice, were ``billed_twice`` or have an ``unexpected`` one."""
    due_count = count_invoices_due(
        F.col("startdate"), F.col("enddate"), billed_before
    ).alias("due")
    periods, metrics = materialize_measuring(
        contracts.select(
            CONTRACT.key, month_index(F.col("startdate")).alias("start"), due_count
        ),
        months=F.sum("due"),
    )
    # Size partitions by the row count after exploding contracts into months, not by the much smaller input.
    repartitioned = periods.repartition(
        estimate_partition_count(periods, metrics["months"] or 0),
        F.xxhash64(CONTRACT.key),
    )
    due_months = F.sequence(F.col("start") + 1, F.col("start") + F.col("due"))
    expected = repartitioned.select(
        CONTRACT.key,
        F.explode(due_months).alias("month"),
        F.lit(True).alias("expected"),
    )
    actual = invoices.select(
        CONTRACT.key,
        month_index(F.col("invoiceduedate")).alias("month"),
        F.lit(False).alias("expected"),
    )
    monthly_counts = (
        union_by_name([expected, actual])
        .groupBy(CONTRACT.key, "month")
        .agg(
            F.count_if("expected").alias("expected"),
            F.count_if(~F.col("expected")).alias("invoices"),
        )
    )
    mismatches = lookup_join(
        monthly_counts.where("invoices <> expected"),
        periods.select(CONTRACT.key),
        [CONTRACT.key],
        "semi",
    )
    problem = F.when(F.col("expected") == 0, "unexpected").when(
        F.col("invoices") == 0, "missing"
    )
    return mismatches.select(
        CONTRACT.key,
        first_of_month(F.col("month")).alias("due_month"),
        "invoices",
        problem.otherwise("billed_twice").alias("problem"),
    )


def find_overlapping_contracts(contracts: DataFrame) -> DataFrame:
    """Return each pair of overlapping contracts for the same unit, with the overlap interval."""
    periods = contracts.select(
        CONTRACT.key, UNIT.key, TENANT.key, "startdate", "enddate"
    )
    pairs = find_overlapping_pairs(
        periods, [UNIT.key], CONTRACT.key, "startdate", "enddate"
    )
    earlier, later = F.col("earlier"), F.col("later")
    return pairs.select(
        F.least(earlier[CONTRACT.key], later[CONTRACT.key]).alias("first_contractid"),
        F.greatest(earlier[CONTRACT.key], later[CONTRACT.key]).alias(
            "second_contractid"
        ),
        UNIT.key,
        later["startdate"].alias("overlap_start"),
        F.least(earlier["enddate"], later["enddate"]).alias("overlap_end"),
        (earlier[TENANT.key] == later[TENANT.key]).alias("same_tenant"),
    )
