"""Exactly-once sinks that write micro-batches to a store."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stowline.errors import CheckpointMismatchError
from stowline.sources.folders import Folder
from stowline.sources.scratch import materialize, scratch_scope
from stowline.sources.store import Store, Transaction


def start_writing(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, Transaction], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch within a single store transaction.

    The batch ID is committed atomically with the data, so a batch that Spark replays after a crash is
    detected and skipped. If ``every`` sets a trigger interval, such as ``"1 minute"``, the query keeps
    running; otherwise it processes all available data and stops.

    Batch IDs are only valid for the checkpoint that produced them. If that checkpoint is lost or replaced, or
    the store was restored to an earlier version, the job raises ``CheckpointMismatchError``.
    """
    checkpoint = Folder(store.spark, f"{store.root}/progress/{job_name}")
    last_batch_key = f"{job_name}.last_batch"
    stream_id_key = f"{job_name}.stream"

    def validate_stream_id(notes: Mapping[str, object]) -> str | None:
        actual_id = (
            json.loads(checkpoint.read_text("metadata"))["id"]
            if checkpoint.has("metadata")
            else None
        )
        if notes.get(stream_id_key, actual_id) != actual_id:
            raise CheckpointMismatchError(
                f"{checkpoint.path} is not the progress under which {job_name} filled this store"
            )
        return actual_id

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.transaction() as txn:
            stream_id = validate_stream_id(txn.notes)
            expected_batch_id = txn.notes.get(last_batch_key, -1) + 1
            if batch_id > expected_batch_id:
                raise CheckpointMismatchError(
                    f"{job_name} is at batch {batch_id}, but {store.root} lacks batch {expected_batch_id}"
                )
            # Replayed batches must still be computed, because that is what commits the query's state store.
            materialized_df = materialize(batch_df, read_with=store.spark)
            if batch_id == expected_batch_id:
                process_batch(materialized_df, txn)
                txn.notes |= {last_batch_key: batch_id, stream_id_key: stream_id}

    validate_stream_id(store.manifest().notes)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.path
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()


def start_appending(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    build_tables: Callable[[DataFrame], Mapping[str, DataFrame]],
    every: str | None = None,
) -> StreamingQuery:
    """Create the output tables, then start a query that appends the result of ``build_tables`` for each micro-batch."""
    empty_df = store.spark.createDataFrame([], stream_df.schema)
    store.create({name: df.schema for name, df in build_tables(empty_df).items()})
    return start_writing(
        stream_df,
        store,
        job_name,
        lambda df, txn: txn.append_all(build_tables(df)),
        every,
    )
