"""Tests for tenant identity resolution. All names and contact details in this file are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from stowline.model import CONTRACT, TENANT
from stowline.plans.identity import queries
from stowline.plans.identity.people import (
    MAX_TENANTS_PER_CONTACT,
    merge_duplicates,
    resolve_identities,
    with_person_ids,
)
from stowline.plans.migration.building import build_tenants
from stowline.plans.migration.records import prepare_rental_records
from stowline.sources.dataset import Dataset
from tests.support import assert_same_rows, data_folder, edit_distance, collect_tuples


def test_shared_contact_links_tenants_up_to_placeholder_threshold(spark):
    phones = ["111"] * MAX_TENANTS_PER_CONTACT + ["000"] * (MAX_TENANTS_PER_CONTACT + 1)
    tenants = spark.createDataFrame(
        [(key, None, None, "", phone) for key, phone in enumerate(phones)], TENANT.ddl
    )
    expected = [
        (key, 0, MAX_TENANTS_PER_CONTACT) if phone == "111" else (key, key, 1)
        for key, phone in enumerate(phones)
    ]
    assert collect_tuples(resolve_identities(tenants), TENANT.key) == expected


def test_merge_remaps_contracts_to_person_id_and_preserves_orphans(
    spark, awkward, store
):
    tenants, contracts = (
        Dataset(spark, awkward).stored(table) for table in (TENANT, CONTRACT)
    )
    people = merge_duplicates(tenants, contracts, store)
    person_ids = dict(
        with_person_ids(tenants).select(TENANT.key, "person_id").collect()
    )
    remapped = [
        (*row[:2], person_ids.get(row.tenantid, row.tenantid), *row[3:])
        for row in contracts.collect()
    ]
    assert_same_rows(store.read(CONTRACT.name).collect(), remapped)
    assert_same_rows(
        store.read(TENANT.name).collect(), people.select(*TENANT.columns).collect()
    )


def test_similar_names_match_brute_force(spark):
    folder = data_folder("sf0.01")
    tenants = Dataset(spark, folder).stored(TENANT).collect()
    name_parts = (
        [(name or "").strip().lower() for name in (row.firstname, row.lastname)]
        for row in tenants
    )
    name_counts = Counter(" ".join(names) for names in name_parts if all(names))
    candidate_pairs = (
        (a, b)
        for a, b in combinations(sorted(name_counts), 2)
        if len(set(a) ^ set(b)) <= 4
    )
    pairs = (
        (a, b, edit_distance(a, b, 2), name_counts[a], name_counts[b])
        for a, b in candidate_pairs
    )
    assert_same_rows(
        queries.similar_tenant_names(spark, folder).collect(),
        (pair for pair in pairs if pair[2] <= 2),
    )


@pytest.mark.parametrize("query", [queries.similar_tenant_names])
def test_empty_tenant_table_returns_no_rows(spark, empty, query):
    assert query(spark, empty).isEmpty()
