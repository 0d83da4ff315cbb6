"""Tests for the output and idempotency of maintenance jobs that modify a populated target."""

from __future__ import annotations

from datetime import date

import pytest

from stowline.model import CONTRACT, INVOICE, RENT_ROLL, TARGET_TABLES, UNIT
from stowline.operators.constraints import find_violations
from stowline.plans.migration.building import build_target
from stowline.plans.migration.records import (
    prepare_rental_records,
    prepare_unit_records,
)
from stowline.plans.upkeep import feed
from stowline.plans.upkeep.billing import bill_month
from stowline.plans.upkeep.handover import export_rent_roll
from stowline.plans.upkeep.repair import prune_orphans
from stowline.sources.dataset import Dataset
from tests.support import assert_same_rows

# Synthetic lines from a later export: Ben has moved out and paid, and Cy rents at a new facility.
LATER_UNITS = "Dock,1,1x2x3 (WxLxH),Locker"
LATER_RENTALS = "Harbor West,202,Ben,Rook,303-555-0112,,2025-02-17,2026-01-31,99,0\nDock,1,Cy,Vane,,,2026-03-05,,20,5"


def test_feed_merge_is_order_independent_and_idempotent(spark, awkward, staging, store):
    dataset = Dataset(spark, awkward)
    feed.merge_rent_roll(store, dataset.lines(RENT_ROLL))
    feed.merge_feed(store, dataset.feed())

    feed.merge_feed(staging, dataset.feed().where("feed_id % 2 = 0"))
    feed.merge_feed(staging, dataset.feed())
    feed.merge_rent_roll(staging, dataset.lines(RENT_ROLL))
    for table in (feed.RENTALS_TABLE, feed.QUARANTINE_TABLE):
        assert_same_rows(staging.read(table).collect(), store.read(table).collect())
    assert {row.reason for row in store.read(feed.QUARANTINE_TABLE).collect()} == {
        "bad_number",
        "missing_key",
    }


def test_rollback_restores_every_row_and_column(spark, awkward, store):
    dataset = Dataset(spark, awkward)
    feed.merge_rent_roll(store, dataset.lines(RENT_ROLL))
    version = store.version()
    original_rows = store.read(feed.RENTALS_TABLE).collect()
    feed.merge_feed(store, dataset.feed())
    assert {row.action for row in feed.roll_back(store, version).collect()} == {
        "removed",
        "restored",
    }
    assert_same_rows(store.read(feed.RENTALS_TABLE).collect(), original_rows)


def test_monthly_billing_is_idempotent(spark, awkward):
    dataset = Dataset(spark, awkward)
    target = dataset.trial_target(INVOICE)
    first_run_df, second_run_df = (
        bill_month(
            target, dataset.stored(CONTRACT), dataset.stored(UNIT), date(2026, 2, 14)
        )
        for _ in range(2)
    )
    assert first_run_df.count() > 0 and second_run_df.count() == 0
    assert_same_rows(
        target.read(INVOICE.name).collect(),
        dataset.stored(INVOICE).collect() + first_run_df.collect(),
    )


def test_prune_orphans_leaves_valid_keys_and_quarantines_removed_rows(
    spark, awkward, store
):
    tables = Dataset(spark, awkward).target()
    prune_orphans(tables, store)
    assert (
        find_violations(store.read_all(), TARGET_TABLES)
        .where("column_name LIKE '%id'")
        .isEmpty()
    )
    for name in (UNIT.name, CONTRACT.name, INVOICE.name):
        quarantined_rows = store.read(f"{name}_quarantine").drop("cause").collect()
        assert quarantined_rows
        assert_same_rows(
            store.read(name).collect() + quarantined_rows, tables[name].collect()
        )
