"""Identify and deduplicate tenants linked transitively by shared phone numbers or emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.errors import VerificationError
from stowline.functions.numbers import sum_money
from stowline.functions.text import normalize_text
from stowline.model import CONTRACT, TENANT, TENANT_NATURAL_KEY
from stowline.operators.graph import connected_components
from stowline.operators.joins import lookup_join
from stowline.session import run_concurrently
from stowline.sources.scratch import materialize
from stowline.sources.store import Store

# A phone or email shared by more tenants than this is treated as a placeholder (e.g. 0000000000) and ignored.
MAX_TENANTS_PER_CONTACT = 20


def with_person_ids(tenants_df: DataFrame) -> DataFrame:
    """Add ``person_id``, the lowest tenant key in each connected component. Names are not used for matching."""
    channels = F.create_map(
        F.lit("phone"), "phone", F.lit("email"), normalize_text(F.col("email"))
    )
    contacts_df = tenants_df.select(
        TENANT.key, F.explode(channels).alias("channel", "value")
    ).where("value <> ''")
    shared_contacts_df = (
        contacts_df.groupBy("channel", "value")
        .agg(F.count("*").alias("holders"), F.min(TENANT.key).alias("first_holder"))
        .where(F.col("holders").between(2, MAX_TENANTS_PER_CONTACT))
    )
    # Linking each tenant to the lowest key sharing the contact needs one edge per tenant instead of one per pair.
    edges_df = (
        lookup_join(contacts_df, shared_contacts_df, ["channel", "value"], "inner")
        .select(TENANT.key, "first_holder")
        .toDF("a", "b")
    )
    components_df = connected_components(edges_df).toDF(TENANT.key, "person_id")
    return tenants_df.join(components_df, TENANT.key, "left").withColumn(
        "person_id", F.coalesce("person_id", TENANT.key)
    )


def resolve_identities(tenants_df: DataFrame) -> DataFrame:
    """Return each tenant's ``person_id`` and the number of tenant records that share it."""
    resolved_df = with_person_ids(tenants_df).select(TENANT.key, "person_id")
    sizes_df = resolved_df.groupBy("person_id").agg(F.count("*").alias("person_size"))
    return lookup_join(resolved_df, sizes_df, ["person_id"])


def merge_duplicates(
    tenants_df: DataFrame, contracts_df: DataFrame, target: Store
) -> DataFrame:
    """Write one tenant per person, remap their contracts, and return the merged records with merge statistics.

    Each merged record keeps the lowest tenant key and the latest non-empty value of each field.
    """
    resolved_df = materialize(with_person_ids(tenants_df))
    balances_df = contracts_df.groupBy(TENANT.key).agg(
        F.count("*").alias("held"), F.sum("currentamountowed").alias("owed")
    )
    merged_df = materialize(
        resolved_df.join(balances_df, TENANT.key, "left")
        .groupBy("person_id")
        .agg(
            *(_latest_non_empty(name).alias(name) for name in TENANT_NATURAL_KEY),
            F.count("*").alias("merged_tenants"),
            F.coalesce(F.sum("held"), F.lit(0)).alias("contracts"),
            sum_money("owed").alias("total_owed"),
        )
        .withColumnRenamed("person_id", TENANT.key)
    )
    joined_df = lookup_join(
        contracts_df, resolved_df.select(TENANT.key, "person_id"), [TENANT.key]
    )
    remapped_df = joined_df.withColumn(
        TENANT.key, F.coalesce("person_id", TENANT.key)
    ).drop("person_id")

    with target.transaction() as txn:
        txn.replace_all(
            {TENANT.name: merged_df.select(*TENANT.columns), CONTRACT.name: remapped_df}
        )
        counts_before, counts_after = run_concurrently(
            target.spark,
            lambda: _count_contracts_and_orphans(contracts_df, tenants_df),
            lambda: _count_contracts_and_orphans(
                txn.read(CONTRACT.name), txn.read(TENANT.name)
            ),
        )
        if counts_before != counts_after:
            raise VerificationError(
                f"merging tenants changed (contracts, orphans) from {counts_before} to {counts_after}"
            )
    return merged_df


def _latest_non_empty(column: str) -> Column:
    return F.max_by(column, F.when(F.col(column) != "", F.col(TENANT.key)))


def _count_contracts_and_orphans(
    contracts_df: DataFrame, tenants_df: DataFrame
) -> tuple[int, int]:
    joined_df = lookup_join(
        contracts_df,
        tenants_df.select(TENANT.key, F.lit(True).alias("found")),
        [TENANT.key],
    )
    return tuple(joined_df.agg(F.count("*"), F.count_if(F.isnull("found"))).first())
