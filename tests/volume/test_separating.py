"""Test that accepted lines are split from rejected lines without being shuffled."""

from __future__ import annotations

from stowline.plans.migration.screening import write_valid_and_rejected_lines
from tests.support import (
    EMAIL_BYTES,
    assert_same_rows,
    make_large_exports,
    measure_action,
)


def test_accepted_lines_are_written_without_being_shuffled(spark, store):
    units_df, rentals_df = make_large_exports(spark)
    metrics = measure_action(
        spark,
        lambda: write_valid_and_rejected_lines(
            store, units_df.where("unit_number <> '4'"), rentals_df
        ),
    )
    assert metrics.shuffled_bytes < EMAIL_BYTES / 2
    assert_same_rows(
        store.read("accepted_rent_roll").collect(),
        rentals_df.where("unit_number <> '4'").collect(),
    )
