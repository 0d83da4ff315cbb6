"""Two small sample exports and their expected target tables. All people and places are fictional."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stowline.model import EXPORTS, TARGET_TABLES
from stowline.sources.store import Store
from tests.support import SCHEMAS, arrow_table, collect_tuples

UNIT_CSV = """\
facilityName,unitNumber,unitSize,unitType
Harbor East,200,10x15x9 (WxLxH),Standard
Harbor East,201,10x15x9 (WxLxH),Standard
Harbor West,200,5x10x8 (WxLxH),Standard
Harbor West,201,5x6x8 (WxLxH),Standard
Harbor West,202,5x6x8 (WxLxH),Heated
"""

RENT_ROLL_CSV = """\
facilityName,unitNumber,firstName,lastName,phone,email,rentStartDate,rentEndDate,monthlyRent,currentRentOwed
Harbor East,201,Ada ,Quill,303-555-0111,ada@example.com,2025-06-01,2025-07-01,150,300
Harbor West,202,Ben,Rook,303-555-0112,,02/17/2025,,95.5,2
"""

TARGET_ROWS = {
    "facility": [(1, "Harbor East"), (2, "Harbor West")],
    "unit": [
        (1, 1, "200", 10.0, 15.0, 9.0, "Standard", None),
        (2, 1, "201", 10.0, 15.0, 9.0, "Standard", Decimal("150.00")),
        (3, 2, "200", 5.0, 10.0, 8.0, "Standard", None),
        (4, 2, "201", 5.0, 6.0, 8.0, "Standard", None),
        (5, 2, "202", 5.0, 6.0, 8.0, "Heated", Decimal("95.50")),
    ],
    "tenant": [
        (1, "Ada", "Quill", "ada@example.com", "3035550111"),
        (2, "Ben", "Rook", None, "3035550112"),
    ],
    "rental_contract": [
        (1, 2, 1, datetime(2025, 6, 1), datetime(2025, 7, 1), Decimal("300.00")),
        (2, 5, 2, datetime(2025, 2, 17), None, Decimal("2.00")),
    ],
    "rental_invoice": [
        (1, 1, datetime(2025, 7, 1), Decimal("150.00"), Decimal("300.00")),
        (2, 2, datetime(2025, 3, 1), Decimal("95.50"), Decimal("2.00")),
    ],
}


def make_export_lines(
    spark: SparkSession, more_units: str = "", more_rentals: str = ""
) -> list[DataFrame]:
    """Return a DataFrame of numbered lines for each export, appending any extra unquoted CSV lines."""
    dfs = []
    for export, text in zip(
        EXPORTS, (UNIT_CSV + more_units, RENT_ROLL_CSV + more_rentals)
    ):
        lines = [
            (line_no, *line.split(","))
            for line_no, line in enumerate(text.splitlines())
            if line_no
        ]
        dfs.append(spark.createDataFrame(arrow_table(lines, SCHEMAS[export.name])))
    return dfs


def make_target_dfs(
    spark: SparkSession, **more_rows: list[tuple]
) -> dict[str, DataFrame]:
    rows_by_table = {
        name: base_rows + more_rows.get(name, [])
        for name, base_rows in TARGET_ROWS.items()
    }
    return {
        table.name: spark.createDataFrame(
            arrow_table(rows_by_table[table.name], table.ddl), table.ddl
        )
        for table in TARGET_TABLES
    }


def collect_tables(tables: Store | dict[str, DataFrame]) -> dict[str, list[tuple]]:
    dfs = tables.read_all() if isinstance(tables, Store) else tables
    return {
        table.name: collect_tuples(dfs[table.name], table.key)
        for table in TARGET_TABLES
    }
