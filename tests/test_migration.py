"""End-to-end migration tests, including the state left after a failure. All added lines are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from stowline.plans.migration import building
from stowline.plans.migration.deliveries import (
    REJECTED_RECORDS_TABLE,
    build_delivery_report,
    migrate_deliveries,
)
from stowline.plans.migration.records import (
    prepare_rental_records,
    prepare_unit_records,
)
from stowline.plans.migration.screening import (
    REJECTED_LINES_TABLE,
    write_valid_and_rejected_lines,
)
from stowline.sources.dataset import FILES_DDL
from tests.sample_exports import RENT_ROLL_CSV, TARGET_ROWS, UNIT_CSV, make_export_lines
from tests.support import assert_same_rows, collect_tuples

UNPARSEABLE_RENTAL = "Harbor East,200,Cy,Vane,,,2025-01-01,,$85,0\n"
UNKNOWN_UNIT_RENTAL = "Harbor East,999,Cy,Vane,,,2025-01-01,,085,0\n"


@pytest.mark.parametrize(
    ("more_units", "more_rentals", "counts"),
    [
        pytest.param(
            "Harbor East,201,9x10x15 (HxWxL),Standard",
            "",
            [2, 5, 2, 2, 2],
            id="unit described twice",
        ),
        pytest.param(
            "Dock,,,",
            "Harbor East,200,,,,,,,,",
            [3, 5, 3, 2, 2],
            id="no number, nobody and no start",
        ),
        pytest.param(
            "",
            "Harbor East,201,Cy,Vane,,,2026-01-01,,175,0",
            [2, 6, 3, 5, 5],
            id="second rent",
        ),
        pytest.param(
            "",
            "Harbor East,200,Ada,Quill,1,ada@example.com,2026-01,,9,0",
            [2, 5, 3, 5, 5],
            id="new phone",
        ),
        pytest.param(
            "",
            "Harbor West,201,Cy,Vane,,,2026-01-01,,80,0",
            [2, 5, 3, 3, 3],
            id="same number elsewhere",
        ),
    ],
)
def test_target_row_counts_reflect_expected_join_fanout(
    spark, more_units, more_rentals, counts
):
    unit_lines, rent_roll_lines = make_export_lines(spark, more_units, more_rentals)
    target_tables = building.build_target(
        prepare_unit_records(unit_lines), prepare_rental_records(rent_roll_lines)
    )
    assert [df.count() for df in target_tables.values()] == counts


def test_accepted_and_rejected_lines_are_stored_separately_and_unmodified(spark, store):
    unit_lines, rent_roll_lines = make_export_lines(
        spark, more_rentals=UNPARSEABLE_RENTAL + UNKNOWN_UNIT_RENTAL
    )
    write_valid_and_rejected_lines(store, unit_lines, rent_roll_lines)
    rejected = (
        store.read(REJECTED_LINES_TABLE).select(*rent_roll_lines.columns).collect()
    )
    assert [row.line_no for row in sorted(rejected)] == [3, 4]
    assert_same_rows(
        rejected + store.read("accepted_rent_roll").collect(), rent_roll_lines.collect()
    )


def test_each_delivery_is_validated_and_keyed_independently(spark, store):
    header, first, second = RENT_ROLL_CSV.splitlines(keepends=True)
    deliveries = {
        1: [("unit", UNIT_CSV), ("rent_roll", RENT_ROLL_CSV)],
        2: [
            ("rent_roll", header + first),
            ("unit", UNIT_CSV),
            ("rent_roll", header + second),
        ],
        3: [
            ("unit", UNIT_CSV + "Harbor East,999,,\n"),
            ("rent_roll", RENT_ROLL_CSV + UNPARSEABLE_RENTAL),
        ],
        4: [("unit", UNIT_CSV), ("rent_roll", RENT_ROLL_CSV + UNKNOWN_UNIT_RENTAL)],
        5: [("unit", UNIT_CSV), ("rent_roll", header)],
        6: [("unit", UNIT_CSV)],
    }
    file_rows = [
        (delivery, kind, "x.csv", datetime(2026, 7, 1), text)
        for delivery, files in deliveries.items()
        for kind, text in files
    ]
    migrate_deliveries(
        spark.createDataFrame(
            [(n, *file) for n, file in enumerate(file_rows)], FILES_DDL
        ),
        store,
    )

    outcomes = [
        "loaded",
        "loaded",
        "staging_failed",
        "invalid",
        "empty",
        "staging_failed",
    ]
    assert [
        row[1] for row in collect_tuples(build_delivery_report(store), "delivery_id")
    ] == outcomes
    for name, rows in TARGET_ROWS.items():
        assert_same_rows(
            store.read(name).collect(),
            [(delivery, *row) for delivery in (1, 2) for row in rows],
        )
    assert collect_tuples(
        store.read(REJECTED_RECORDS_TABLE).select("line_no.*", "reason"), "file_id"
    ) == [
        (6, 3, "bad_number"),
        (8, 3, "unknown_unit"),
    ]
