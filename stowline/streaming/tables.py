"""Stored tables for per-batch lookups and updates, at a cost that scales with batch size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.dedup import latest_per_key
from stowline.operators.joins import filter_by_batch_keys
from stowline.operators.sieve import BloomFilter
from stowline.sources.store import Store, Transaction

# An upserted table is compacted once it has doubled since the last compaction and has at least this many rows.
MIN_ROWS_TO_COMPACT = 1_000_000

_NUM_BUCKETS = 1 << 20
# Above this many buckets, an IN filter would read most row groups anyway, so a Bloom filter is used instead.
_MOST_BUCKETS_NAMED = 1 << 15
_BUCKET_COLUMN = "_bucket"
_REVISION_COLUMN = "_revision"


@dataclass(frozen=True)
class HistoryTable:
    """An append-oriented table clustered by a hash of ``key``, so selective lookups skip nearly all row groups."""

    name: str
    key: tuple[str, ...]

    def create(self, store: Store, like: DataFrame) -> None:
        with store.transaction() as txn:
            self._bucketed(like, txn)

    def append(self, df: DataFrame, txn: Transaction) -> int:
        return txn.append(self.name, self._bucketed(df, txn))

    def replace(self, df: DataFrame, txn: Transaction) -> int:
        return txn.replace(self.name, self._bucketed(df, txn))

    def read(
        self, source: Store | Transaction, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to the keys present in ``only``."""
        df = source.read(self.name)
        if only is not None:
            buckets = (
                only.select(self._bucket()).distinct().take(_MOST_BUCKETS_NAMED + 1)
            )
            if len(buckets) <= _MOST_BUCKETS_NAMED:
                df = df.where(
                    f"{_BUCKET_COLUMN} IN ({', '.join(str(bucket) for (bucket,) in buckets) or 'NULL'})"
                )
            else:
                df = BloomFilter.of(only, self.key).possible(df)
            df = filter_by_batch_keys(df, only, self.key)
        return df.drop(_BUCKET_COLUMN)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(_NUM_BUCKETS)).cast("int")

    def _bucketed(self, df: DataFrame, txn: Transaction) -> DataFrame:
        """Add the bucket column and create the table if needed. Tables without a key are not bucketed or clustered."""
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket()) if self.key else df
        txn.create(
            self.name,
            bucketed_df.schema,
            clustered_by=_BUCKET_COLUMN if self.key else None,
        )
        return bucketed_df


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose current row per key is the last by ``order``, with ties going to the latest upsert.

    Upserts only append. Reads resolve the current row for each key, and periodic compaction removes superseded
    rows. ``sought_by`` is the optional subset of key columns used for per-batch lookups.
    """

    name: str
    key: tuple[str, ...]
    order: tuple[str, ...] = ()
    sought_by: tuple[str, ...] = ()

    def create(self, store: Store, like: DataFrame) -> None:
        self._revisions.create(store, _with_revision(like, 0))

    def upsert(self, df: DataFrame, txn: Transaction) -> None:
        """Append ``df`` as a new revision and compact the table if needed. Keys in ``df`` must be unique."""
        revision_key = f"{self.name}.revision"
        compacted_rows_key = f"{self.name}.compacted_rows"
        txn.notes[revision_key] = txn.notes.get(revision_key, 0) + 1
        appended_count = self._revisions.append(
            _with_revision(df, txn.notes[revision_key]), txn
        )
        compacted_count = txn.notes.setdefault(compacted_rows_key, appended_count)
        if txn.tables[self.name].rows >= max(2 * compacted_count, MIN_ROWS_TO_COMPACT):
            txn.notes[compacted_rows_key] = self._revisions.replace(
                self._current(txn), txn
            )

    def read(
        self, source: Store | Transaction, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to those matching ``only`` on the ``sought_by`` columns."""
        return self._current(source, only).drop(_REVISION_COLUMN)

    def read_where(self, source: Store | Transaction, predicate: Column) -> DataFrame:
        """Read the current rows matching ``predicate``. Once true for a key, it must stay true for all later rows."""
        revisions_df = self._revisions.read(source).where(predicate)
        return latest_per_key(
            revisions_df, self.key, [*self.order, _REVISION_COLUMN]
        ).drop(_REVISION_COLUMN)

    @property
    def _revisions(self) -> HistoryTable:
        return HistoryTable(self.name, self.sought_by)

    def _current(
        self, source: Store | Transaction, only: DataFrame | None = None
    ) -> DataFrame:
        return latest_per_key(
            self._revisions.read(source, only),
            self.key,
            [*self.order, _REVISION_COLUMN],
        )


def _with_revision(df: DataFrame, revision: int) -> DataFrame:
    return df.withColumn(_REVISION_COLUMN, F.lit(revision).cast("bigint"))
