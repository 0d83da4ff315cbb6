"""Read a dataset: a folder of Parquet tables holding the exports, the feed, the received files and a target snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stowline.model import (
    CONTRACT,
    EXPORTS,
    FACILITY,
    INVOICE,
    RENT_ROLL,
    TARGET_TABLES,
    TENANT,
    UNIT,
)
from stowline.operators.partitioning import ensure_min_parallelism
from stowline.schema import Export, Table
from stowline.sources.store import Store

# Defaults for jobs that take a date. The target snapshot reflects the state at the start of this date.
SNAPSHOT_DATE = date(2026, 1, 1)
# The exports were written the day before this date.
EXPORT_CUTOFF = date(2026, 7, 1)

FEED_TABLE = "rent_roll_feed"
FEED_DDL = f"feed_id bigint, received_at timestamp_ntz, exported_at timestamp_ntz, {RENT_ROLL.text_ddl}"

FILES_TABLE = "export_files"
FILES_DDL = "file_id bigint, delivery_id bigint, kind string, file_name string, received_at timestamp_ntz, csv_text string"

# Maps each target table name to its snapshot table name in a dataset.
SNAPSHOT_TABLE_NAMES = {
    FACILITY.name: "stored_facility",
    UNIT.name: "stored_unit",
    TENANT.name: "stored_tenant",
    CONTRACT.name: "stored_contract",
    INVOICE.name: "stored_invoice",
}


def with_snapshot_table_names(df: DataFrame) -> DataFrame:
    """Replace the target table names in ``table_name`` with their snapshot table names."""
    return df.replace(SNAPSHOT_TABLE_NAMES, subset=["table_name"])


class Dataset:
    """Reads ``<folder>/<name>.parquet`` with explicit schemas to avoid running schema inference jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def lines(self, export: Export) -> DataFrame:
        """Read an export's raw lines: ``line_no`` and its fields as strings."""
        return self._read(export.name, f"line_no bigint, {export.text_ddl}")

    def lines_on_all_cores(self, export: Export) -> DataFrame:
        """Read ``lines`` partitioned across all cores. Shuffling a small file pays off when every field is cleaned."""
        return ensure_min_parallelism(self.lines(export), "line_no")

    def exports(self) -> list[DataFrame]:
        """Read the unit export and the rent roll using ``lines_on_all_cores``."""
        return [self.lines_on_all_cores(export) for export in EXPORTS]

    def feed(self) -> DataFrame:
        """Read the change feed of new and updated rent-roll lines sent after the export."""
        return self._read(FEED_TABLE, FEED_DDL)

    def files(self) -> DataFrame:
        """Read the raw CSV files received from operators, one file per row."""
        return self._read(FILES_TABLE, FILES_DDL)

    def stored_with_copies(self, table: Table) -> DataFrame:
        """Read a target table's raw snapshot, which may contain duplicate rows."""
        return self._read(SNAPSHOT_TABLE_NAMES[table.name], table.ddl)

    def stored(self, table: Table) -> DataFrame:
        """Read a target table's snapshot deduplicated by primary key. Rows that share a key are exact duplicates."""
        return self.stored_with_copies(table).dropDuplicates([table.key])

    def stored_for_filtering(self, table: Table) -> DataFrame:
        """Read the same rows as ``stored``, allowing predicate pushdown on any column at the cost of column pruning."""
        return self.stored_with_copies(table).distinct()

    def target(self) -> dict[str, DataFrame]:
        """Read all five deduplicated snapshot tables, keyed by target table name."""
        return {table.name: self.stored(table) for table in TARGET_TABLES}

    def trial_target(self, *tables: Table) -> Store:
        """Copy the given target tables (all five by default) to a scratch store for a job that modifies them."""
        store = Store.scratch(self.spark)
        store.replace_all(
            {table.name: self.stored(table) for table in tables or TARGET_TABLES}
        )
        return store

    def _read(self, name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(f"{self.folder}/{name}.parquet")
