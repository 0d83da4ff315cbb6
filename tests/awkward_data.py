"""Generate a small dataset dominated by edge-case values, ties, duplicates and skewed keys.

All names, contact details and corrupted values are synthetic.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from stowline.model import RENT_ROLL, UNIT_EXPORT
from stowline.schema import Export
from tests.support import SCHEMAS, arrow_table

# Value pools for each field type: (valid values, edge-case values).
FACILITIES = (
    [
        "Harbor",
        "Harbor",
        "Harbor",
        "harbor",
        "Harbor ",
        'Dock "9", East',
        "Ｚed",
        "\U0001f4e6" * 100,
        "Two\nLines",
    ],
    [
        *(None, "", " ", "NA", "Harbr", "Harbor\xa0", "Two \t lines"),
        *("x" * 101, "\U0001f4e6" * 99, "#1", "a\\", "cr\rlf\r\nend"),
    ],
)
NUMBERS = (
    ["1", "1", "1", "2", "9", "10", "007", "+7", " 2\xa0", "-3", "0", "2147483647"],
    [
        None,
        "",
        " ",
        "B7",
        "7.0",
        "1e1",
        "2147483648",
        "-2147483648",
        "9" * 30,
        "0" * 30 + "1",
        "٧",
        "7\x1c",
        "NaN",
    ],
)
SIZES = (
    [
        "5x10x8 (WxLxH)",
        "8X5X10  (HxWxL)",
        " 10x5x8 lxwxh\t",
        ".5x5.x+8 (WxLxH) ft",
        "1x2x3x4 (WxWxLxH)",
        "",
        None,
    ],
    [
        *("5x10 (WxL)", "5x10x8(WxLxH)", "5x10x8   (WxLxH)", "5 x 10 x 8 (WxLxH)"),
        *(" ", "1e1x5x8 (WxLxH)", "5x5x8\n (WxLxH)"),
    ],
)
TYPES = (
    ["Standard", "Standard", "Heated", "y" * 20, "", None],
    ["y" * 21, " ", "null"],
)
NAMES = (
    ["Ada", "Ada", "Ada ", " Ada\x1f", "ada", "Ben", 'O"Neil, Jr', "", None, " "],
    ["z" * 51, " " + "z" * 50],
)
PHONES = (
    [
        "303-555-0111",
        "(303) 555 0111",
        "3035550112",
        "---",
        "",
        None,
        "t\xe9l 1_2\t½",
        "é1",
    ],
    ["1" * 21, "+1 303 555 0111", "123456789", "12345678"],
)
EMAILS = (
    ["a@example.com", "a@example.com", " A@example.com", "b@example.com", "", None],
    ["e" * 101, " "],
)
DATES = (
    [
        *(
            "2025-03-09",
            "2025-03-09",
            "03/09/2025",
            "2025-03-09 2:30",
            "2025/3/9T02:30:00",
            "13/1/2025",
            "14-1-2025",
        ),
        *(
            "3/9/25",
            "20/3/99",
            "20250309",
            "2025-3",
            "mAR 9, 2025",
            "9 March 2025",
            "\xa02026-06-01 ",
            "1/1/75",
        ),
        *(
            "2026-07-01",
            "2025-12-31 23:59:59",
            "2025-05-01",
            "2024-02-29",
            "15/2/2025",
            "",
            None,
        ),
    ],
    [
        *(
            "2025-02-30",
            "13/13/2025",
            "2025-03/09",
            "3/9/25 1:00",
            "2025-03-09 24:00",
            "2025-03-09 1:5",
            "0999-01-01",
        ),
        *(
            "Sept 9, 2025",
            "Mar 9 2025",
            "2025",
            "n/a",
            " ",
            "0/1/2025",
            "2025-03-09Z",
            "2025/03",
            "1/31/2025 x",
        ),
    ],
)
AMOUNTS = (
    [
        *("85", "85", "85.00", "0", "0", "-0", "1.005", "-1.005", "1.2e2", ".5", "5."),
        *(" nAn ", "", None, "99999999.994", "1e-9"),
    ],
    [
        *("$85", "1,250.00", "85F", " ", "1e999", "Infinity", "-nan"),
        *("99999999.995", "-1e8", "1e300", "0x1p3", ".", "1_000"),
    ],
)

_VALUE_POOLS = {
    UNIT_EXPORT: (FACILITIES, NUMBERS, SIZES, TYPES),
    RENT_ROLL: (
        FACILITIES,
        NUMBERS,
        NAMES,
        NAMES,
        PHONES,
        EMAILS,
        DATES,
        DATES,
        AMOUNTS,
        AMOUNTS,
    ),
}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, SCHEMAS[name]), path)


def write_dataset(folder: Path, **tables: list[tuple]) -> str:
    """Write a dataset, using empty tables for any that are not provided."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "unit_export": _with_line_numbers(
            rng, [_random_line(rng, UNIT_EXPORT, 0.12) for _ in range(150)]
        ),
        "rent_roll": _with_line_numbers(
            rng, [_random_line(rng, RENT_ROLL, 0.06) for _ in range(400)]
        ),
        "rent_roll_feed": _generate_feed(rng),
        "export_files": _generate_files(rng),
        **_generate_stored_tables(rng),
    }


def _random_line(
    rng: Random,
    export: Export,
    edge_case_rate: float,
    valid_pool_size: int | None = None,
) -> tuple:
    return tuple(
        rng.choice(
            edge_cases if rng.random() < edge_case_rate else valid[:valid_pool_size]
        )
        for valid, edge_cases in _VALUE_POOLS[export]
    )


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 8)
    return rng.sample(rows, len(rows))


def _with_line_numbers(rng: Random, lines: list[tuple]) -> list[tuple]:
    lines = _with_duplicates(rng, lines)
    line_numbers = [-5, 2**40, *rng.sample(range(10 * len(lines)), len(lines) - 2)]
    return [(line_no, *line) for line_no, line in zip(line_numbers, lines)]


def _random_arrival_time(rng: Random) -> datetime:
    return datetime(2026, 8, 1) + timedelta(
        hours=rng.randint(-3, 3), microseconds=rng.choice([0, 0, 1])
    )


def _generate_feed(rng: Random) -> list[tuple]:
    lines = [
        (
            None if rng.random() < 0.1 else _random_arrival_time(rng),
            *_random_line(rng, RENT_ROLL, 0.04, rng.choice([4, None])),
        )
        for _ in range(300)
    ]
    return [
        (feed_id, _random_arrival_time(rng), *line)
        for feed_id, *line in _with_line_numbers(rng, lines)
    ]


def _generate_csv_text(rng: Random, export: Export, lines: list[tuple]) -> str:
    column_order = rng.sample(range(len(export.headers)), len(export.headers))
    header = [export.headers[i] for i in column_order]
    if rng.random() < 0.2:
        header[-1] = header[-1].upper()
    records = [[line[i] for i in column_order] for line in lines]
    ragged_records = [
        rng.choice([record] * 12 + [record[:-1], [*record, "surplus"], []])
        for record in records
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    ).writerows([header, *ragged_records])
    return rng.choice(["", "", "\ufeff", "\n"]) + buffer.getvalue().rstrip(
        rng.choice(["", "\r\n"])
    )


def _generate_files(rng: Random) -> list[tuple]:
    files = [
        (90, "unit", ""),
        (90, "rent_roll", "\ufeff"),
        (91, "notes", "a,b\n1,2.5\n"),
        (92, "unit", "unitNumber\n"),
    ]
    for delivery in range(24):
        edge_case_rate = rng.choice([0, 0, 0.02])
        units = [
            _random_line(rng, UNIT_EXPORT, edge_case_rate)
            for _ in range(rng.randint(1, 6))
        ]
        rentals = [
            rng.choice(units)[:2] + _random_line(rng, RENT_ROLL, edge_case_rate)[2:]
            for _ in range(rng.randint(0, 7))
        ]
        files.append((delivery, "unit", _generate_csv_text(rng, UNIT_EXPORT, units)))
        files += [
            (delivery, "rent_roll", _generate_csv_text(rng, RENT_ROLL, part))
            for part in (rentals[:4], rentals[4:])
        ]
    return [
        (file_id, delivery, kind, f"{kind}.csv", _random_arrival_time(rng), text)
        for file_id, delivery, kind, text in _with_line_numbers(rng, files)
    ]


def _generate_stored_tables(rng: Random) -> dict[str, list[tuple]]:
    def random_amount() -> Decimal | None:
        return rng.choice(
            [
                None,
                *map(
                    Decimal, ["0.00", "85.00", "85.00", "1.01", "-20.00", "99999999.99"]
                ),
            ]
        )

    def random_dimension() -> float | None:
        return rng.choice(
            [
                5.0,
                5.0,
                8.0,
                10.0,
                10.0,
                12.5,
                0.0,
                -1.0,
                None,
                float("nan"),
                float("inf"),
            ]
        )

    def random_timestamp() -> datetime:
        year, month = rng.choice(
            [
                (2022, 12),
                (2026, 1),
                (2026, 2),
                *((2025, month) for month in range(1, 13)),
            ]
        )
        offset = rng.choice(
            [timedelta(0)] * 4
            + [timedelta(microseconds=1), timedelta(hours=2, minutes=30)]
        )
        return datetime(year, month, rng.choice([1, 1, 2, 8, 9])) + offset

    def skewed_key(max_key: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_key)

    def random_contact(prefix: str) -> str | None:
        contact = f"{prefix}{rng.randint(1, 45)}"
        return rng.choice(
            [
                None,
                "",
                " ",
                "000",
                "000",
                "000",
                contact,
                contact,
                contact,
                contact,
                f" {contact.upper()}",
            ]
        )

    facilities = list(
        enumerate(["Harbor", "Harbor", "Harbor ", "Old Town", "Unused"], start=1)
    )
    units = [
        (
            key,
            skewed_key(7),
            rng.choice(["1", "2", "7", "007", "B7"]),
            random_dimension(),
            random_dimension(),
            random_dimension(),
            unit_type,
            random_amount(),
        )
        for key, unit_type in enumerate(rng.choices(TYPES[0], k=70), start=1)
    ]
    tenants = [
        (key, *rng.choices(NAMES[0], k=2), random_contact("m"), random_contact("p"))
        for key in range(1, 110)
    ]
    tenants += [
        (key, "Ada", "Ada", "a@example.com", "3035550111") for key in (120, 121)
    ] + [(122, *[None] * 4)]
    contracts = [
        (
            key,
            skewed_key(75),
            skewed_key(115),
            random_timestamp(),
            None if rng.random() < 0.1 else random_timestamp(),
            random_amount(),
        )
        for key in range(1, 400, 2)
    ]
    invoices = [
        (key, skewed_key(410), random_timestamp(), random_amount(), random_amount())
        for key in range(1, 1500, 3)
    ]
    names = (
        "stored_facility",
        "stored_unit",
        "stored_tenant",
        "stored_contract",
        "stored_invoice",
    )
    tables = (facilities, units, tenants, contracts, invoices)
    return {name: _with_duplicates(rng, rows) for name, rows in zip(names, tables)}
