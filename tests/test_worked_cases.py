"""Test jobs on the sample exports against hand-computed results. All added lines are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from stowline.errors import CheckpointMismatchError, StowlineError
from stowline.model import CONTRACT, TARGET_TABLES
from stowline.operators.constraints import find_violations
from stowline.plans.migration.building import build_units_and_contracts
from stowline.plans.migration.screening import validate_exports
from stowline.plans.quality import dates, reconciliation
from stowline.plans.reports import receivables
from stowline.plans.upkeep import crosswalk, renumbering
from stowline.sources.dataset import FEED_TABLE
from stowline.streaming import target
from stowline.streaming.sources import read_feed_stream
from tests.awkward_data import write_table
from tests.sample_exports import (
    TARGET_ROWS,
    collect_tables,
    make_export_lines,
    make_target_dfs,
)
from tests.support import assert_same_rows, collect_tuples


def roll_lines(spark, *extra_lines: str):
    return make_export_lines(spark, more_rentals="\n".join(extra_lines))[1]


def test_corrects_only_ambiguous_dates_in_day_first_facilities(spark):
    lines_df = roll_lines(
        spark,
        "Dock,1,,,,,25/3/2025,04/05/2025,,",
        "Dock,2,,,,,6/6/2025,,,",
        "Pier,1,,,,,4/5/2025,,,",
    )
    expected = (
        3,
        "Dock",
        "rent_end_date",
        "04/05/2025",
        datetime(2025, 4, 5),
        datetime(2025, 5, 4),
    )
    assert collect_tuples(dates.find_swapped_dates(lines_df)) == [expected]


def test_reports_end_dates_that_are_unparseable_or_before_start(spark):
    end_dates = ("soon", "2025-02-28", "2025-03-01")
    invalid_df = dates.find_invalid_end_dates(
        roll_lines(
            spark, *(f"Dock,1,,,,,2025-03-01,{end_date},," for end_date in end_dates)
        )
    )
    assert collect_tuples(invalid_df.select("line_no", "problem"), "line_no") == [
        (3, "unreadable"),
        (4, "before_start"),
    ]


def test_traces_each_line_to_its_outcome_and_contracts(spark):
    extra_rentals = "Harbor East,201,Cy,Vane,,,2026-01-01,,175,0\nHarbor East,200,,,,,,,,\nDock,1,,,,,2026-01-01,,,"
    validation = validate_exports(*make_export_lines(spark, more_rentals=extra_rentals))
    _, contracts_df = build_units_and_contracts(
        validation.accepted_units, validation.accepted_rentals
    )
    assert collect_tuples(
        reconciliation.trace_line_outcomes(validation.rentals, contracts_df), "line_no"
    ) == [
        (1, "loaded", 1, 2),
        (2, "loaded", 3, 3),
        (3, "loaded", 4, 5),
        (4, "undated", None, None),
        (5, "unknown_unit", None, None),
    ]


def test_crosswalk_reports_dropped_facility_and_split_unit(spark):
    old_dfs = make_target_dfs(spark, facility=[(9, "Closed")])
    new_dfs = make_target_dfs(spark, unit=[(0, 1, "201", None, None, None, None, None)])
    changed_df = crosswalk.build_key_crosswalk(old_dfs, new_dfs).where(
        "NOT (old_key <=> new_key AND matches = 1)"
    )
    assert_same_rows(
        changed_df.collect(), [("facility", 9, None, 0), ("unit", 2, 0, 2)]
    )


def test_groups_unpaid_balances_into_aging_buckets(spark):
    credit_invoice = (3, 1, datetime(2025, 8, 1), None, Decimal(-5))
    future_invoice = (4, 1, datetime(2025, 9, 1), None, Decimal(7))
    target_dfs = make_target_dfs(spark, rental_invoice=[credit_invoice, future_invoice])
    aging_df = receivables.compute_receivables_aging(
        target_dfs["unit"],
        target_dfs["rental_contract"],
        target_dfs["rental_invoice"],
        date(2025, 8, 31),
    )
    assert collect_tuples(aging_df, "facilityid") == [
        (1, 2, 7, 0, 300, 0, 0, 307),
        (2, 1, 0, 0, 0, 0, 2, 2),
    ]


def test_renumbers_bigint_primary_and_foreign_keys_and_excludes_orphans(
    spark, store, staging, monkeypatch
):
    unit_values = (2**40, "1", None, None, None, None, None)
    target_dfs = make_target_dfs(
        spark,
        facility=[(2**40, "Dock")],
        unit=[(7, 99, *unit_values[1:]), (8, *unit_values)],
    )
    key_map_df = renumbering.renumber_keys(target_dfs, store).where("old_key > 5")
    assert collect_tuples(key_map_df, "old_key") == [
        ("unit", 7, False, None, None, None),
        ("unit", 8, True, 6, 3, None),
        ("facility", 2**40, True, 3, None, None),
    ]
    expected_changed_tables = {
        "facility": [*TARGET_ROWS["facility"], (3, "Dock")],
        "unit": [*TARGET_ROWS["unit"], (6, 3, *unit_values[1:])],
    }
    assert (
        collect_tables(store) == TARGET_ROWS | expected_changed_tables
        and dict(store.read("unit").dtypes)["facilityid"] == "int"
    )

    monkeypatch.setattr(renumbering, "HIGHEST_KEY", 5)
    with pytest.raises(StowlineError, match="unit has 6 rows"):
        renumbering.renumber_keys(target_dfs, staging)
    assert staging.version() == 0


def test_feed_upserts_contracts_with_late_arriving_records(spark, store, tmp_path):
    def ingest_batch(*lines: tuple[int, int, str]) -> None:
        rows = [
            (
                feed_id,
                datetime(2026, 9, 1),
                datetime(2026, 7, day),
                *csv_line.split(","),
            )
            for feed_id, day, csv_line in lines
        ]
        write_table(tmp_path / "landing" / f"{lines[0][0]}.parquet", FEED_TABLE, rows)
        target.upsert_feed_into_target(
            read_feed_stream(spark, str(tmp_path / "landing")), store
        ).awaitTermination()

    store.replace_all(make_target_dfs(spark))
    ingest_batch(
        (1, 5, "Harbor West,202,Someone,Else,,,2025-02-17,2026-07-31,1,40"),
        (2, 5, "Harbor East,200,Cy,Vane,,,2026-07-02,,80,10"),
        (3, 5, "Harbor East,200,Cy,Vane,,,,,80,10"),
    )
    ingest_batch(
        (4, 1, "Harbor West,202,Ben,Rook,,,02/17/2025,,1,99"),
        (5, 9, "Harbor East,200,Ben,Rook,303-555-0112,,7/2/2026,,80,"),
        (6, 9, "Dock,1,Di,Marsh,,,2026-07-02,,80,0"),
    )
    expected_tenant = ("Ben", "Rook", None, "3035550112")
    assert [
        row[3:]
        for row in collect_tuples(target.get_feed_outcomes(store), "unit_number")
    ] == [
        (
            "inserted",
            1,
            3,
            1,
            *expected_tenant,
            None,
            None,
            datetime(2026, 8, 1),
            None,
            None,
        ),
        (
            "updated",
            1,
            2,
            5,
            *expected_tenant,
            datetime(2026, 7, 31),
            40,
            datetime(2025, 3, 1),
            Decimal("95.5"),
            40,
        ),
    ]
    rejected_df = store.read(target.FEED_REJECTS_TABLE).select("feed_id", "reason")
    assert collect_tuples(rejected_df, "feed_id") == [
        (3, "no_start"),
        (6, "unknown_unit"),
    ]

    current_tables = collect_tables(target.read_current_target(store))
    target.compact_target(store)
    assert (
        collect_tables(store) == current_tables
        and current_tables[CONTRACT.name][0] == TARGET_ROWS[CONTRACT.name][0]
    )
    assert find_violations(store.read_all(), TARGET_TABLES).isEmpty()

    store.replace_all(make_target_dfs(spark))
    assert collect_tables(target.read_current_target(store)) == TARGET_ROWS
    with pytest.raises(CheckpointMismatchError):
        ingest_batch((7, 9, "Dock,1,,,,,,,,"))
