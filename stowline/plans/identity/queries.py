"""Entry points that run the entity resolution jobs on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.model import CONTRACT, TENANT
from stowline.plans.identity import names, people, transfers
from stowline.plans.migration.queries import build_tenant
from stowline.sources.dataset import Dataset
from stowline.sources.store import Store


def suggest_facility_names(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a known facility for each misspelled facility name in the rent roll."""
    return names.facility_name_suggestions(*Dataset(spark, folder).exports())


def similar_tenant_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of similar stored tenant names that may be typos."""
    return names.similar_tenant_names(Dataset(spark, folder).stored(TENANT))


def resolve_tenant_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Identify which tenant records built from the rent roll refer to the same person."""
    return people.resolve_identities(build_tenant(spark, folder))


def merge_duplicate_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Merge stored tenants into one record per person and remap their contracts, writing to a scratch store."""
    dataset = Dataset(spark, folder)
    return people.merge_duplicates(
        dataset.stored(TENANT), dataset.stored(CONTRACT), Store.scratch(spark)
    )


def trace_unit_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each stored contract back through unit transfers to the first contract of the tenancy."""
    return transfers.trace_transfers(Dataset(spark, folder).stored(CONTRACT))
