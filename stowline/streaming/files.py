"""Streaming ingestion and delivery tracking for files sent by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.model import EXPORTS, RENT_ROLL, UNIT_EXPORT
from stowline.operators.dedup import first_occurrences
from stowline.operators.joins import lookup_join, union_by_name
from stowline.plans.migration.deliveries import DELIVERY_KEY
from stowline.plans.quality.files import FILE_IDENTITY, with_digest
from stowline.sources.csv_files import export_records
from stowline.sources.scratch import materialize
from stowline.sources.store import Store, Transaction
from stowline.streaming.sinks import start_writing
from stowline.streaming.tables import HistoryTable, KeyedTable

FILE_LEDGER = HistoryTable("file_ledger", tuple(FILE_IDENTITY))
DELIVERY_STATES = KeyedTable("delivery_states", (DELIVERY_KEY,))

_FILE_ARRIVALS = HistoryTable("file_arrivals", (DELIVERY_KEY,))


def ingest_files(
    files: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each file's records to the table for its kind, skipping duplicate files. Log every file in the ledger."""

    def parse_records(files_df: DataFrame) -> dict[str, DataFrame]:
        return {
            export.name: export_records(
                files_df, export, keep=["file_id", DELIVERY_KEY]
            )
            for export in EXPORTS
        }

    def ingest_batch(batch_df: DataFrame, txn: Transaction) -> None:
        loaded_df = (
            FILE_LEDGER.read(txn, only=batch_df).where("loaded").select(*FILE_IDENTITY)
        )
        new_df = lookup_join(
            first_occurrences(batch_df, FILE_IDENTITY, "file_id"),
            loaded_df,
            FILE_IDENTITY,
            "anti",
        )
        to_load_df = materialize(new_df.select("file_id", F.lit(True).alias("loaded")))
        flagged_df = batch_df.join(to_load_df, "file_id", "left").fillna(
            {"loaded": False}
        )
        txn.append_all(parse_records(flagged_df.where("loaded")))
        FILE_LEDGER.append(flagged_df.select("file_id", *FILE_IDENTITY, "loaded"), txn)

    export_files_df = with_digest(
        files.where(F.col("kind").isin([export.file_kind for export in EXPORTS]))
    )
    empty_df = store.spark.createDataFrame([], export_files_df.schema)
    store.create({name: df.schema for name, df in parse_records(empty_df).items()})
    FILE_LEDGER.create(
        store,
        like=empty_df.select("file_id", *FILE_IDENTITY, F.lit(False).alias("loaded")),
    )
    return start_writing(export_files_df, store, "ingest_files", ingest_batch, every)


def build_ingest_report(store: Store) -> DataFrame:
    """Count loaded files, skipped files, stored records and distinct unit numbers per delivery and file kind."""
    tables = store.read_all()
    record_dfs = (
        tables[export.name].withColumn("kind", F.lit(export.file_kind))
        for export in EXPORTS
    )
    combined_df = union_by_name([tables[FILE_LEDGER.name], *record_dfs])
    return combined_df.groupBy(DELIVERY_KEY, "kind").agg(
        F.count_if("loaded").alias("files_loaded"),
        F.count_if(~F.col("loaded")).alias("files_skipped"),
        F.count("record_no").alias("records"),
        F.count_distinct("unit_number").alias("distinct_unit_numbers"),
    )


def track_deliveries(
    files: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep the ``delivery_states`` table up to date.

    A late-arriving file can move ``ready_at`` earlier, which changes which files came after it. All arrivals
    are therefore logged, and each batch recomputes the affected deliveries.
    """

    def update_delivery_states(batch_df: DataFrame, txn: Transaction) -> None:
        _FILE_ARRIVALS.append(batch_df, txn)
        DELIVERY_STATES.upsert(
            compute_delivery_states(_FILE_ARRIVALS.read(txn, only=batch_df)), txn
        )

    arrivals_df = files.select(DELIVERY_KEY, "kind", "received_at")
    _FILE_ARRIVALS.create(store, like=arrivals_df)
    DELIVERY_STATES.create(
        store,
        like=compute_delivery_states(
            store.spark.createDataFrame([], arrivals_df.schema)
        ),
    )
    return start_writing(
        arrivals_df, store, "track_deliveries", update_delivery_states, every
    )


def compute_delivery_states(arrivals_df: DataFrame) -> DataFrame:
    """Compute each delivery's file counts by kind, when it first had both kinds, and how many files came later."""
    is_unit = F.col("kind") == UNIT_EXPORT.file_kind
    is_roll = F.col("kind") == RENT_ROLL.file_kind
    first_unit_at, first_roll_at = (
        F.min(F.when(is_kind, F.col("received_at"))) for is_kind in (is_unit, is_roll)
    )
    ready_at = F.when(
        first_unit_at.isNotNull() & first_roll_at.isNotNull(),
        F.greatest(first_unit_at, first_roll_at),
    )
    joined_df = lookup_join(
        arrivals_df,
        arrivals_df.groupBy(DELIVERY_KEY).agg(ready_at.alias("ready_at")),
        [DELIVERY_KEY],
    )
    return joined_df.groupBy(DELIVERY_KEY).agg(
        F.count_if(is_unit).alias("unit_files"),
        F.count_if(is_roll).alias("roll_files"),
        F.min("ready_at").alias("ready_at"),
        F.count_if(
            (is_unit | is_roll) & (F.col("received_at") > F.col("ready_at"))
        ).alias("files_after_ready"),
    )
