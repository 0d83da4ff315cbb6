"""A versioned store of named Parquet tables with atomic multi-table commits.

Spark has no multi-table transactions, and its overwrite mode deletes before it writes. Every write
therefore goes to a new folder, and a small versioned manifest lists the folders that make up each table:

    <root>/tables/<table>/<random name>/part-*.parquet
    <root>/versions/<n>.json

Readers use the latest manifest. A failed job commits no manifest and leaves the tables unchanged.
Nothing is deleted, so any earlier version can be read or restored. A store assumes a single writer
at a time; a commit fails if its version number already exists.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowline.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    TableExistsError,
    TableNotFoundError,
    VerificationError,
)
from stowline.operators.joins import union_by_name
from stowline.session import run_concurrently
from stowline.sources.folders import Folder
from stowline.sources.scratch import parquet_options, scratch_path

log = logging.getLogger(__name__)

WRITE_MODES = ("overwrite", "append", "ignore", "errorifexists")

# Compaction threshold. Every append adds a folder, so a stream would otherwise accumulate them indefinitely.
MAX_FOLDERS = 64
# Keep row groups small so that filters on a clustered table can skip more data.
CLUSTERED_ROW_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and the row count of each of its folders, keyed by path relative to the store root.

    Within each folder, rows with the same value in the ``clustered_by`` column are co-located.
    """

    schema: dict
    folders: dict[str, int]
    clustered_by: str | None = None

    @property
    def rows(self) -> int:
        return sum(self.folders.values())


@dataclass(frozen=True)
class Manifest:
    """One version of a store. ``notes`` holds job metadata committed with the data, such as streaming progress."""

    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)


class Store:
    """A versioned set of tables under ``root``, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = Folder(spark, f"{self.root}/versions")
        self._newest_seen = 0

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the scratch folder, for a dry run."""
        return cls(spark, scratch_path(spark, "store"))

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been committed."""
        latest, step = self._newest_seen, 1
        # Versions are contiguous, so an exponential search finds the latest without listing them all.
        while step:
            if self._versions.has(f"{latest + step}.json"):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._newest_seen = latest
        return latest

    def manifest(self, version: int | None = None) -> Manifest:
        """Load the manifest for ``version``, defaulting to the current version."""
        version = self.version() if version is None else version
        if version == 0:
            return Manifest()
        if not self._versions.has(f"{version}.json"):
            raise TableNotFoundError(f"{self.root} has no version {version}")
        content = json.loads(self._versions.read_text(f"{version}.json"))
        tables = {
            name: StoredTable(**entry) for name, entry in content["tables"].items()
        }
        return Manifest(version, tables, content["notes"])

    def has(self, table: str) -> bool:
        return table in self.manifest().tables

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read a snapshot of a table at the current or given version. Later writes do not affect the result."""
        tables = self.manifest(version).tables
        if table not in tables:
            raise TableNotFoundError(f"{self.root} has no table {table}")
        return self.scan(tables[table])

    def read_all(self, version: int | None = None) -> dict[str, DataFrame]:
        """Read all tables at the same version."""
        return {
            name: self.scan(entry)
            for name, entry in self.manifest(version).tables.items()
        }

    def scan(self, entry: StoredTable) -> DataFrame:
        """Read the data referenced by a manifest entry."""
        paths = [f"{self.root}/{folder}" for folder in entry.folders]
        return self.spark.read.schema(StructType.fromJson(entry.schema)).parquet(*paths)

    def write(self, table: str, df: DataFrame, mode: str = "errorifexists") -> int:
        """Write a table using one of Spark's four save modes and return the number of rows written."""
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        with self.transaction() as txn:
            if txn.has(table) and mode == "errorifexists":
                raise TableExistsError(f"{self.root} already has a table {table}")
            if txn.has(table) and mode == "ignore":
                return 0
            return txn.append(table, df) if mode == "append" else txn.replace(table, df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently and commit them as one version."""
        with self.transaction() as txn:
            txn.replace_all(tables)

    def create(self, schemas: Mapping[str, str | StructType]) -> None:
        """Create an empty table for each entry in ``schemas``, skipping tables that already exist."""
        with self.transaction() as txn:
            for table, schema in schemas.items():
                txn.create(table, schema)

    def restore(self, version: int) -> None:
        """Roll back to an earlier version. No data is copied, and the rolled-back versions remain readable."""
        snapshot = self.manifest(version)
        self._publish(Manifest(self.version() + 1, snapshot.tables, snapshot.notes))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage writes and commit them as one version if the block exits without an error."""
        base = self.manifest()
        txn = Transaction(self, base)
        yield txn
        txn.finish()
        if (txn.tables, txn.notes) != (base.tables, base.notes):
            self._publish(Manifest(base.version + 1, txn.tables, txn.notes))

    def _publish(self, manifest: Manifest) -> None:
        if not self._versions.publish_text(
            f"{manifest.version}.json", json.dumps(asdict(manifest))
        ):
            raise ConcurrentWriteError(
                f"version {manifest.version} of {self.root} was published by another writer"
            )
        log.info("published version %d of %s", manifest.version, self.root)


class Transaction:
    """A set of uncommitted writes. Row counts are recorded on write and verified by reading the data back."""

    def __init__(self, store: Store, base: Manifest):
        self._store = store
        self.tables = dict(base.tables)
        self.notes = dict(base.notes)
        self._unverified: list[tuple[str, StoredTable]] = []

    def has(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, since: StoredTable | None = None) -> DataFrame:
        """Read a table including this transaction's writes, or only the folders added ``since`` an earlier entry."""
        entry = self.tables[table]
        folders = {
            name: count
            for name, count in entry.folders.items()
            if not since or name not in since.folders
        }
        return self._store.scan(replace(entry, folders=folders))

    def create(
        self, table: str, schema: str | StructType, clustered_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.tables.setdefault(
            table, StoredTable(struct_type.jsonValue(), {}, clustered_by)
        )

    def drop_column(self, table: str, column: str) -> None:
        """Drop a column from a table's schema without rewriting its files."""
        self.tables[table] = replace(
            self.tables[table], schema=self.read(table).drop(column).schema.jsonValue()
        )

    def replace(self, table: str, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        self.tables[table] = self._write(table, df)
        return self.tables[table].rows

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self._store.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def append(self, table: str, df: DataFrame) -> int:
        """Append ``df`` to the table, creating it if needed, and return the number of rows written."""
        self.create(table, df.schema)
        entry = self.tables[table]
        expected_types = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(entry.schema)
        }
        if dict(df.dtypes) != expected_types:
            raise SchemaMismatchError(
                f"cannot append {dict(df.dtypes)} to {table}, which holds {expected_types}"
            )
        new_entry = self._write(table, df)
        if new_entry.rows:
            self.tables[table] = replace(
                entry, folders=entry.folders | new_entry.folders
            )
        return new_entry.rows

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self._store.spark,
            *(partial(self.append, name, df) for name, df in tables.items()),
        )

    def limit_folders(self, table: str) -> None:
        """Compact the smaller half of the folders once over ``MAX_FOLDERS``, so large ones are rarely rewritten."""
        entry = self.tables[table]
        if len(entry.folders) > MAX_FOLDERS:
            sorted_folders = sorted(
                entry.folders.items(), key=lambda item: item[1], reverse=True
            )
            large = dict(sorted_folders[: MAX_FOLDERS // 2])
            small = dict(sorted_folders[MAX_FOLDERS // 2 :])
            compacted = self._write(
                table, self._store.scan(replace(entry, folders=small))
            )
            self.tables[table] = replace(entry, folders=large | compacted.folders)

    def finish(self) -> None:
        """Compact tables as needed and verify all written row counts in one job. Called by the store before commit."""
        for table in self.tables:
            self.limit_folders(table)
        if self._unverified:
            scans = (self._store.scan(entry) for _, entry in self._unverified)
            tagged_df = union_by_name(
                df.select(F.lit(write_id).alias("write"))
                for write_id, df in enumerate(scans)
            )
            actual_counts = dict(tagged_df.groupBy("write").count().collect())
            for write_id, (table, entry) in enumerate(self._unverified):
                verify_count(table, entry.rows, actual_counts.get(write_id, 0))
                log.info("wrote and verified %d rows for %s", entry.rows, table)

    def _write(self, table: str, df: DataFrame) -> StoredTable:
        folder = f"tables/{table}/{uuid4().hex}"
        observation = Observation()
        options = parquet_options(df.sparkSession)
        cluster_col = self.tables[table].clustered_by if self.has(table) else None
        if cluster_col:
            df = df.hint("rebalance", cluster_col).sortWithinPartitions(cluster_col)
            options["parquet.block.size"] = CLUSTERED_ROW_GROUP_BYTES
            options[f"parquet.bloom.filter.enabled#{cluster_col}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{cluster_col}"] = (
                CLUSTERED_ROW_GROUP_BYTES // 64
            )
        df.observe(observation, F.count("*").alias("rows")).write.options(
            **options
        ).parquet(f"{self._store.root}/{folder}")
        entry = StoredTable(
            df.schema.jsonValue(), {folder: observation.get["rows"]}, cluster_col
        )
        self._unverified.append((table, entry))
        return entry


def verify_count(table: str, expected: int, actual: int) -> None:
    """Raise ``VerificationError`` if a table's actual and expected row counts differ."""
    if actual != expected:
        raise VerificationError(
            f"{table} should hold {expected} rows but holds {actual}"
        )
