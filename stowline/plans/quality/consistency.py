"""Consistency checks within and between the two exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.model import PERSON_NATURAL_KEY, TENANT_NATURAL_KEY, UNIT_NATURAL_KEY
from stowline.operators.joins import lookup_join, union_by_name
from stowline.plans.migration.records import facility_group_key
from stowline.plans.migration.screening import REJECTION_REASONS, ValidatedExports


def assess_readiness(validated: ValidatedExports) -> DataFrame:
    """Report each facility's line counts, rejection counts by reason, and whether it is ``ready`` to migrate."""
    lines = union_by_name(
        df.select(facility_group_key(), "reason", F.lit(is_unit).alias("is_unit"))
        for df, is_unit in ((validated.units, True), (validated.rentals, False))
    )
    return lines.groupBy("facility_name").agg(
        F.count_if("is_unit").alias("unit_lines"),
        F.count_if(~F.col("is_unit")).alias("roll_lines"),
        *(
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ),
        (F.count("reason") == 0).alias("ready"),
    )


def find_unmatched_rentals(rentals: DataFrame, units: DataFrame) -> DataFrame:
    """Return the staged rentals, batch or streaming, that match no staged unit, each with the ``cause``."""
    unmatched = lookup_join(
        rentals, units.select(*UNIT_NATURAL_KEY).distinct(), UNIT_NATURAL_KEY, "anti"
    )
    facilities = (
        units.select("facility_name")
        .distinct()
        .withColumn("facility_known", F.lit(True))
    )
    cause = (
        F.when(F.isnull("facility_name") | F.isnull("unit_number"), "missing_key")
        .when(F.isnull("facility_known"), "unknown_facility")
        .otherwise("unknown_number")
    )
    return (
        lookup_join(unmatched, facilities, ["facility_name"])
        .withColumn("cause", cause)
        .drop("facility_known")
    )


def unify_units(units: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return every unit in either staged export, with its first size and type and its number of size/type variants."""
    unit_references = union_by_name(
        [
            units.select(*UNIT_NATURAL_KEY, "unit_size", "unit_type", "line_no"),
            rentals.select(*UNIT_NATURAL_KEY),
        ]
    ).dropna(subset=list(UNIT_NATURAL_KEY))
    variants = unit_references.groupBy(*UNIT_NATURAL_KEY, "unit_size", "unit_type").agg(
        F.count("line_no").alias("unit_lines"),
        F.count_if(F.isnull("line_no")).alias("roll_lines"),
        F.min("line_no").alias("first_line"),
    )
    unified = variants.groupBy(*UNIT_NATURAL_KEY).agg(
        F.sum("unit_lines").alias("unit_lines"),
        F.sum("roll_lines").alias("roll_lines"),
        F.count("first_line").alias("descriptions"),
        F.min_by("unit_size", "first_line").alias("unit_size"),
        F.min_by("unit_type", "first_line").alias("unit_type"),
    )
    status = F.when(F.col("unit_lines") == 0, "unlisted").when(
        F.col("roll_lines") == 0, "never_rented"
    )
    return unified.withColumn("status", status.otherwise("both"))


def find_rent_conflicts(rentals: DataFrame) -> DataFrame:
    """Return units with several distinct rents, counting null as one. Each rent becomes a separate target unit."""
    rents = (
        rentals.dropna(subset=list(UNIT_NATURAL_KEY))
        .groupBy(*UNIT_NATURAL_KEY, "monthly_rent")
        .agg(F.count("*").alias("lines"), F.max("line_no").alias("last_line"))
    )
    per_unit = rents.groupBy(*UNIT_NATURAL_KEY).agg(
        F.sum("lines").alias("roll_lines"),
        F.count("*").alias("rents"),
        F.min("monthly_rent").alias("min_rent"),
        F.max("monthly_rent").alias("max_rent"),
        F.max_by(
            "monthly_rent", F.when(F.isnotnull("monthly_rent"), F.col("last_line"))
        ).alias("last_rent"),
    )
    return per_unit.where("rents > 1")


def find_phone_conflicts(rentals: DataFrame) -> DataFrame:
    """Return people with several cleaned phone numbers, and the ``surplus_matches`` caused by tenant join fan-out."""
    tenants = rentals.groupBy(*TENANT_NATURAL_KEY).agg(
        F.min("line_no").alias("line_no"),
        F.count("rent_start_date").alias("dated_lines"),
    )
    people = tenants.groupBy(*PERSON_NATURAL_KEY).agg(
        F.min("line_no").alias("first_line_no"),
        F.count("*").alias("phones"),
        F.sum("dated_lines").alias("dated_lines"),
    )
    surplus_matches = (F.col("dated_lines") * (F.col("phones") - 1)).alias(
        "surplus_matches"
    )
    return people.where("phones > 1").select(
        "first_line_no", *PERSON_NATURAL_KEY, "phones", "dated_lines", surplus_matches
    )
