"""Denormalize the target tables into a flat rent roll for handover or reconciliation with the legacy system."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.model import CONTRACT, RENT_ROLL
from stowline.plans.migration.views import contract_details
from stowline.sources.csv_files import read_export, write_export
from stowline.sources.scratch import materialize
from stowline.sources.store import verify_count


def export_rent_roll(tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write one rent-roll line per contract as CSV to a new folder, verify the row count, and return the lines.

    The contract key is written as ``line_no``, so a migration that uses it for ``numbered_by`` preserves the order.
    """
    lines = contract_details(tables).select(
        CONTRACT.key,
        "facility_name",
        F.col("number").alias("unit_number"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "phone",
        "email",
        F.col("startdate").cast("date").cast("string").alias("rent_start_date"),
        F.col("enddate").cast("date").cast("string").alias("rent_end_date"),
        F.col("monthlyrent").alias("monthly_rent"),
        F.col("currentamountowed").alias("current_rent_owed"),
    )
    materialized = materialize(lines)
    write_export(
        materialized.withColumnRenamed(CONTRACT.key, "line_no"), path, RENT_ROLL
    )
    verify_count(
        path,
        materialized.count(),
        read_export(lines.sparkSession, path, RENT_ROLL).count(),
    )
    return materialized
