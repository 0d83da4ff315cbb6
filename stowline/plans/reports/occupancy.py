"""Unit occupancy, vacancy and retention reports.

A contract covers the half-open interval [start, end), which is empty if the end is not after the start.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.dates import (
    days_between,
    first_of_month,
    last_month_index_before,
    midnight,
    month_index,
)
from stowline.model import FACILITY, UNIT
from stowline.operators.intervals import has_positive_duration, find_gaps
from stowline.operators.joins import union_by_name
from stowline.plans.migration.building import with_facility_names
from stowline.plans.migration.views import contracts_at_facilities


def compute_monthly_occupancy(
    units: DataFrame, contracts: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute start-of-month occupancy and move-in and move-out counts per facility and month."""
    first_index = month_index(F.lit(first_month))
    last_index = month_index(F.lit(last_month))
    facility_contracts = contracts_at_facilities(
        _filter_positive_duration(contracts), units
    )

    occupied_from = F.greatest(
        last_month_index_before(F.col("startdate")) + 1, first_index
    )
    occupied_to = F.least(last_month_index_before(F.col("enddate")), last_index)
    occupied_months = (
        facility_contracts.where(occupied_from <= occupied_to)
        .select(
            FACILITY.key,
            UNIT.key,
            F.explode(F.sequence(occupied_from, occupied_to)).alias("month"),
        )
        .distinct()
    )
    move_dates = F.create_map(F.lit("in"), "startdate", F.lit("out"), "enddate")
    move_events = facility_contracts.select(
        FACILITY.key, F.explode(move_dates).alias("move", "moment")
    ).select(FACILITY.key, "move", month_index(F.col("moment")).alias("month"))
    month_spine = (
        units.groupBy(FACILITY.key)
        .agg(F.count("*").alias("units"))
        .withColumn("month", F.explode(F.sequence(first_index, last_index)))
    )

    facts = union_by_name(
        [
            month_spine,
            occupied_months,
            move_events.where(F.col("month").between(first_index, last_index)),
        ]
    )
    return facts.groupBy(
        FACILITY.key, first_of_month(F.col("month")).alias("month_start")
    ).agg(
        F.max("units").alias("units"),
        F.count(UNIT.key).alias("occupied_units"),
        (F.count(UNIT.key) / F.max("units")).alias("occupancy"),
        F.count_if(F.col("move") == "in").alias("move_ins"),
        F.count_if(F.col("move") == "out").alias("move_outs"),
    )


def find_vacant_units(
    facilities: DataFrame, units: DataFrame, contracts: DataFrame, as_of_date: date
) -> DataFrame:
    """Return units with no active contract at the start of ``as_of_date``, and when each became vacant."""
    as_of_ts = midnight(as_of_date)
    has_ended = F.col("enddate") <= as_of_ts
    unit_status = (
        _filter_positive_duration(contracts)
        .where(F.col("startdate") <= as_of_ts)
        .groupBy(UNIT.key)
        .agg(
            F.bool_or(F.isnull("enddate") | ~has_ended).alias("let"),
            F.max("enddate").alias("vacant_since"),
        )
    )
    vacant = units.join(unit_status, UNIT.key, "left").where("let IS NOT TRUE")
    return with_facility_names(vacant, facilities).select(
        UNIT.key,
        "facility_name",
        "number",
        "unittype",
        "unitwidth",
        "unitlength",
        "monthlyrent",
        "vacant_since",
        days_between(F.col("vacant_since"), as_of_ts).alias("days_vacant"),
    )


def find_vacancy_gaps(contracts: DataFrame) -> DataFrame:
    """Return each vacancy period between consecutive rentals of a unit."""
    gaps = find_gaps(contracts, [UNIT.key], "startdate", "enddate")
    return gaps.withColumn(
        "gap_days", days_between(F.col("gap_start"), F.col("gap_end"))
    )


def compute_retention_cohorts(contracts: DataFrame, through_month: date) -> DataFrame:
    """Group rentals into cohorts by start month and count those still active at the start of each later month."""
    last_index = month_index(F.lit(through_month))
    lifespans = (
        _filter_positive_duration(contracts)
        .groupBy(
            month_index(F.col("startdate")).alias("cohort"),
            F.least(last_month_index_before(F.col("enddate")), last_index).alias(
                "last_running"
            ),
        )
        .count()
        .where(F.col("cohort") < last_index)
    )
    cohort_periods = lifespans.withColumn(
        "months_later", F.explode(F.sequence(F.lit(1), last_index - F.col("cohort")))
    )
    active_count = F.sum(
        F.when(
            F.expr("cohort + months_later <= last_running"), F.col("count")
        ).otherwise(0)
    )
    return cohort_periods.groupBy(
        first_of_month(F.col("cohort")).alias("cohort_month"), "months_later"
    ).agg(
        F.sum("count").alias("cohort_size"),
        active_count.alias("still_running"),
        (active_count / F.sum("count")).alias("retention"),
    )


def _filter_positive_duration(contracts: DataFrame) -> DataFrame:
    return contracts.where(has_positive_duration("startdate", "enddate"))
