"""Fuzzy name matching by edit distance to detect typos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.text import collapse_white_space, empty_to_null, normalize_text
from stowline.operators.joins import lookup_join
from stowline.operators.similarity import near_matches, near_pairs
from stowline.session import run_concurrently
from stowline.sources.scratch import materialize


def facility_name_suggestions(
    unit_lines_df: DataFrame, rent_roll_df: DataFrame, max_distance: int = 1
) -> DataFrame:
    """Suggest the closest name within ``max_distance`` edits for each rent roll facility missing from the unit export.

    Case and whitespace differences do not count as edits. Ties go to the name with the most unit lines.
    """
    known_df = _name_counts(unit_lines_df)
    unmatched_df = _name_counts(rent_roll_df).join(
        known_df.select("facility_name"), "facility_name", "anti"
    )
    tiebreaker = F.struct(
        (-F.col("lines")).alias("rarity"), F.col("facility_name").alias("name")
    )
    unmatched_df, spellings_df = run_concurrently(
        unit_lines_df.sparkSession,
        lambda: materialize(unmatched_df),
        lambda: materialize(
            known_df.groupBy("text").agg(F.min(tiebreaker).alias("spelling"))
        ),
    )
    matches_df = near_matches(
        unmatched_df.select("text").distinct(),
        spellings_df.select("text"),
        max_distance,
    )
    best_matches_df = (
        lookup_join(
            matches_df, spellings_df.withColumnRenamed("text", "known"), ["known"]
        )
        .groupBy(F.col("sought").alias("text"))
        .agg(F.min(F.struct("distance", "spelling")).alias("nearest"))
    )
    return lookup_join(unmatched_df, best_matches_df, ["text"]).select(
        "facility_name",
        F.col("lines").alias("roll_lines"),
        F.col("nearest.spelling.name").alias("suggested_name"),
        "nearest.distance",
    )


def similar_tenant_names(tenants_df: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return all pairs of distinct full names within ``max_distance`` edits, with the tenant count for each name."""
    first_name, last_name = (
        empty_to_null(normalize_text(F.col(name))) for name in ("firstname", "lastname")
    )
    full_name = F.concat(first_name, F.lit(" "), last_name).alias("text")
    name_counts_df = materialize(
        tenants_df.groupBy(full_name).count().where("text IS NOT NULL")
    )
    pairs_df = near_pairs(name_counts_df.select("text"), max_distance).toDF(
        "name_a", "name_b", "distance"
    )
    for side in "ab":
        pairs_df = lookup_join(
            pairs_df,
            name_counts_df.toDF(f"name_{side}", f"tenants_{side}"),
            [f"name_{side}"],
        )
    return pairs_df


def _name_counts(lines_df: DataFrame) -> DataFrame:
    counts_df = (
        lines_df.where("facility_name <> ''")
        .groupBy("facility_name")
        .agg(F.count("*").alias("lines"))
    )
    return counts_df.withColumn(
        "text", collapse_white_space(normalize_text(F.col("facility_name")))
    )
