"""Helpers for building small test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stowline.model import EXPORTS, TARGET_TABLES
from stowline.session import override_settings
from stowline.sources.dataset import (
    SNAPSHOT_TABLE_NAMES,
    FEED_TABLE,
    FEED_DDL,
    FILES_TABLE,
    FILES_DDL,
)

SCHEMAS = {
    **{export.name: f"line_no bigint, {export.text_ddl}" for export in EXPORTS},
    **{SNAPSHOT_TABLE_NAMES[table.name]: table.ddl for table in TARGET_TABLES},
    FEED_TABLE: FEED_DDL,
    FILES_TABLE: FILES_DDL,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(rows: list[tuple], ddl: str) -> pa.Table:
    columns = dict(column.split(" ") for column in ddl.split(", "))
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def collect_tuples(df: DataFrame, *sort_columns: str) -> list[tuple]:
    rows = df.collect()
    return [
        tuple(row)
        for row in sorted(rows, key=lambda row: [row[name] for name in sort_columns])
    ]


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement on a dataset's tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats to 11 significant digits."""
    actual_counts, expected_counts = (
        Counter(
            tuple(
                f"{value + 0.0:.10e}" if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        )
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    columns, rows = run_sql(folder, statement)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by file scans. The DataFrame must already have been collected."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


class ActionMetrics(NamedTuple):
    """The result of a Spark action, with its shuffle write and output metrics."""

    result: object
    shuffled_bytes: int
    shuffled_rows: int
    written_bytes: int


def measure_action(spark: SparkSession, action: Callable[[], object]) -> ActionMetrics:
    """Run an action with automatic broadcast joins disabled and sum the metrics of its stages."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages_newest_first = (
            context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    baseline_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = action()
    totals = [0, 0, 0]
    for stage in iter_stages():
        if stage.stageId() <= baseline_stage_id:
            break
        stage_metrics = (
            stage.shuffleWriteBytes(),
            stage.shuffleWriteRecords(),
            stage.outputBytes(),
        )
        totals = [total + value for total, value in zip(totals, stage_metrics)]
    return ActionMetrics(result, *totals)


# Lower bound on the shuffle size of the emails from ``make_large_exports``, used to detect full-row shuffles.
EMAIL_BYTES = 4000 * 80


def make_large_exports(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build exports with 10 units and 4000 rentals. Tenants are synthetic and have long pseudorandom emails."""
    units_df = spark.range(10, numPartitions=1).selectExpr(
        "id + 2 AS line_no",
        "'North' AS facility_name",
        "string(id) AS unit_number",
        "'5x5x8 (WxLxH)' AS unit_size",
        "'Standard' AS unit_type",
    )
    rentals_df = spark.range(4000, numPartitions=2).selectExpr(
        "id + 2 AS line_no",
        "'North' AS facility_name",
        "string(id % 10) AS unit_number",
        "'Ann' AS first_name",
        "'Lee' AS last_name",
        "'555' AS phone",
        "left(sha2(string(id), 512), 88) || '@a.example' AS email",
        "string(date_add('2024-01-01', int(id / 10))) AS rent_start_date",
        "'' AS rent_end_date",
        "'50' AS monthly_rent",
        "'0' AS current_rent_owed",
    )
    return units_df, rentals_df


def edit_distance(a: str, b: str, limit: int) -> int:
    """Compute the Levenshtein distance by brute force, or return some value above ``limit`` if it is exceeded."""
    prefix_length = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    if not a or not b or limit == 0:
        return len(a) + len(b)
    return 1 + min(
        edit_distance(*suffixes, limit - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )
