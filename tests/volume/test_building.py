"""Test that building tenants and contracts does not shuffle the names of tenants who appear only once."""

from __future__ import annotations

from pyspark.sql import functions as F

from stowline.model import CONTRACT, TENANT
from stowline.operators.constraints import conform_to_schema
from stowline.plans.migration import building
from stowline.plans.migration.screening import validate_exports
from tests.support import (
    EMAIL_BYTES,
    assert_same_rows,
    make_large_exports,
    measure_action,
)


def test_shuffles_only_duplicate_tenants_and_matches_sort_based_keys(spark):
    unit_lines_df, rent_roll_df = make_large_exports(spark)
    duplicate_tenant_cols = {
        "email": F.expr("if(line_no % 200 = 0, '', email)"),
        "phone": F.expr("string(line_no % 3)"),
    }
    validation = validate_exports(
        unit_lines_df, rent_roll_df.withColumns(duplicate_tenant_cols)
    )
    units_df = validation.accepted_units
    rentals_df = validation.accepted_rentals
    metrics = measure_action(spark, lambda: building.build_target(units_df, rentals_df))
    assert metrics.shuffled_bytes < 2 * EMAIL_BYTES

    tenants_df = building.build_tenants(rentals_df)
    contracts_df = building.build_contracts(
        rentals_df, building.build_units(units_df, rentals_df), tenants_df
    )
    for table, expected_df in ((TENANT, tenants_df), (CONTRACT, contracts_df)):
        assert_same_rows(
            metrics.result[table.name].collect(),
            conform_to_schema(expected_df, table).collect(),
        )
