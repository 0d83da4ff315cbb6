"""Test that streaming feed ingestion shuffles only the affected rows, not the whole target."""

from __future__ import annotations
from stowline.streaming import tables
from stowline.streaming.target import (
    read_current_target,
    upsert_feed_into_target,
    get_feed_outcomes,
    compact_target,
)
from tests.support import measure_action


def test_batch_over_bucket_pruning_limit_does_not_shuffle_history(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "_MOST_BUCKETS_NAMED", 10)
    history = tables.HistoryTable("numbers", ("id",))
    with store.transaction() as txn:
        history.append(spark.range(20_000), txn)
    metrics = measure_action(
        spark, lambda: history.read(store, only=spark.range(100)).count()
    )
    assert metrics.result == 100 and metrics.shuffled_rows < 1000
