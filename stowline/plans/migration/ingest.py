"""Ingest CSV files that have no declared schema, using a caller-supplied type mapping."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.errors import IngestError
from stowline.functions.text import marker_to_null
from stowline.operators.casting import cast_leniently, quoted_col
from stowline.sources.csv_files import read_csv
from stowline.sources.scratch import scratch_scope
from stowline.sources.store import Store


@dataclass(frozen=True)
class IngestResult:
    """Summary of an ingest. ``unfit`` counts, per mapped column, the values that prevented it from being cast."""

    table: str
    rows: int
    unfit: dict[str, int]
    verified: bool


def ingest_csv(
    path: str,
    store: Store,
    table: str,
    column_types: Mapping[str, str],
    rename: Mapping[str, str] | None = None,
    separator: str = ",",
) -> IngestResult:
    """Read a CSV with a header row, cast its columns leniently, overwrite ``table`` and verify the row count.

    ``rename`` maps headers to column names, and ``column_types`` maps column names to Spark SQL types; the
    other columns' types are inferred. No rows are dropped. A failure raises ``IngestError``, naming the step.
    """
    with scratch_scope(store.spark):
        with _wrap_step_errors(table, "read"):
            raw_df = read_csv(store.spark, path, separator).withColumnsRenamed(
                dict(rename or {})
            )
            normalized_df = raw_df.select(
                *(
                    marker_to_null(quoted_col(name)).alias(name)
                    for name in raw_df.columns
                )
            )
            row_count = normalized_df.count()
        with _wrap_step_errors(table, "type"):
            typed_df, cast_failure_counts = cast_leniently(normalized_df, column_types)
        with _wrap_step_errors(table, "write"):
            store.write(table, typed_df, "overwrite")
    with _wrap_step_errors(table, "verify"):
        return IngestResult(
            table,
            row_count,
            cast_failure_counts,
            has_row_count(store, table, row_count),
        )


def has_row_count(store: Store, table: str, expected: int) -> bool:
    """Return whether the table exists and has exactly ``expected`` rows."""
    return store.has(table) and store.read(table).count() == expected


def build_ingest_report(store: Store, result: IngestResult) -> DataFrame:
    """Report each mapped column's type, row count and null count in the stored table, plus its cast failure count."""
    stored_df = store.read(result.table)
    column_types = dict(stored_df.dtypes)
    column_stats = (
        F.struct(
            F.lit(result.table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(column_types[name]).alias("stored_type"),
            F.count("*").alias("row_count"),
            F.count_if(quoted_col(name).isNull()).alias("null_count"),
            F.lit(failure_count).cast("bigint").alias("unfit_count"),
        )
        for name, failure_count in result.unfit.items()
    )
    return stored_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


@contextmanager
def _wrap_step_errors(table: str, step: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise IngestError(table, step, error) from error
