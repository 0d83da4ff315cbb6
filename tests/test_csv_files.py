"""Test CSV handling in files and columns against Python's ``csv`` module. The edge-case strings are synthetic."""

from __future__ import annotations

import csv
import io
from pathlib import Path
from random import Random

import pytest

from stowline.errors import IngestError
from stowline.plans.migration.ingest import (
    has_row_count,
    ingest_csv,
    build_ingest_report,
)
from stowline.session import override_settings
from tests.support import assert_same_rows, collect_tuples

CSV_FRAGMENTS = [
    *"ab \t,\"\n\\#'\xe9\U0001f4e6\N{LINE SEPARATOR}\N{BYTE ORDER MARK}",
    '""',
    "\r\n",
    "null",
]


def make_random_records(
    seed: int, num_records: int, num_fields: int
) -> list[list[str]]:
    rng = Random(seed)
    return [
        [
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 4)))
            for _ in range(num_fields)
        ]
        for _ in range(num_records)
    ]


def to_csv(records: list[list[str]], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def collect_ordered_fields(lines_df) -> list[tuple]:
    rows = collect_tuples(lines_df, "line_no")
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    return [row[1:] for row in rows]


def test_ingest_casts_leniently_and_overwrites_table(store, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text("No.,rent,note\n007,1.5,NA\nN/A,$2,x\n,,\n")
    for _ in range(2):
        result = ingest_csv(
            str(path),
            store,
            "any",
            {"no": "bigint", "rent": "float"},
            rename={"No.": "no"},
        )
    assert (result.rows, result.verified) == (3, True)
    assert_same_rows(
        store.read("any").collect(),
        [(7, "1.5", None), (None, "$2", "x"), (None, None, None)],
    )
    report_df = build_ingest_report(store, result)
    assert collect_tuples(report_df) == [
        ("any", "no", "bigint", 3, 2, 0),
        ("any", "rent", "string", 3, 1, 1),
    ]
    assert not has_row_count(store, "any", 4) and not has_row_count(store, "absent", 0)


def test_ingest_error_reports_failed_step(store, tmp_path):
    path = tmp_path / "any.csv"
    with pytest.raises(IngestError, match="read step"):
        ingest_csv(str(path), store, "any", {})
    path.write_text("a\n1\n")
    with pytest.raises(IngestError, match="type step"):
        ingest_csv(str(path), store, "any", {"absent": "bigint"})
    assert not store.has("any")
