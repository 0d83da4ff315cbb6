"""Test that new tenants are assigned surrogate keys without shuffling their names."""

from __future__ import annotations

from stowline.model import TENANT, TENANT_NATURAL_KEY
from stowline.plans.migration.screening import validate_exports
from stowline.plans.upkeep.incremental import append_tenants
from tests.support import (
    EMAIL_BYTES,
    make_large_exports,
    collect_tuples,
    measure_action,
)


def test_new_tenant_keys_continue_from_existing_keys_without_sorting(spark, store):
    rentals_df = validate_exports(*make_large_exports(spark)).accepted_rentals
    expected_df = rentals_df.selectExpr("line_no AS tenantid", *TENANT_NATURAL_KEY)
    store.write(TENANT.name, expected_df.where("tenantid < 50"))
    with store.transaction() as txn:
        metrics = measure_action(spark, lambda: append_tenants(txn, rentals_df))
    assert metrics.result.inserted == 3952 and metrics.shuffled_bytes < EMAIL_BYTES
    assert collect_tuples(store.read(TENANT.name), TENANT.key) == collect_tuples(
        expected_df, TENANT.key
    )
