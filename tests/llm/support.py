"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.expected import ExpectedResults
from tests.support import assert_same_rows, data_folder

DOCUMENTS_DDL = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 345 !",
    "É é İ ß ẞ",
    "漢字 😀 \xa0 ok",
    "nul\x00inside",
    "a" * 30_000,
]

# Names that collide with the operators' internal columns, ignoring case.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "digest",
    "COUNT",
    "first",
    "order",
    "text_hash",
    "node",
    "tile",
    "Shard",
    "score",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def frame(
    spark: SparkSession, rows: list[tuple], ddl: str = DOCUMENTS_DDL
) -> DataFrame:
    """Create a DataFrame from the rows, with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    return spark.createDataFrame(rows, ddl).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{name}.parquet").to_pylist()


def assert_matches_relation(
    result: DataFrame, relation: str, table: str, scale: str = "sf0.01"
) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_folder(scale)}/{table}.parquet'"
        )
        expected = connection.execute(ExpectedResults().sql(relation))
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(result.collect(), expected.fetchall())
