"""Test jump consistent hashing against the published reference algorithm."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stowline.llm import queries, sharding
from tests.llm.support import EDGE_CASE_TEXTS, frame
from tests.support import final_plan


def jump_consistent_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(8)
    shard_counts = [1, 2, 16, 17, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    for key, *shards in keys_df.select(
        "key", *(sharding.jump_hash(F.col("key"), count) for count in shard_counts)
    ).collect():
        assert shards == [jump_consistent_hash(key, count) for count in shard_counts]


def test_resharding_moves_proportional_share_of_keys_to_new_shards_only(spark):
    moved_rows = sharding.find_shard_moves(
        spark.range(8000).toDF("doc_id"), 16, 20
    ).collect()
    assert {row["grown_shard"] for row in moved_rows} == {16, 17, 18, 19}
    assert len(moved_rows) == pytest.approx(8000 * 4 / 20, rel=0.1)


def test_hot_key_stays_in_one_shard_with_contiguous_slots(spark, many_slices, tmp_path):
    rows = [
        (doc_id, "hot" if doc_id % 3 else f"text {doc_id}") for doc_id in range(900)
    ]
    rows += [(None, None), (5, "hot")] * 2
    sharding.write_shards(frame(spark, rows), str(tmp_path / "shards"), 4, key="text")
    sharded_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert (
        len(sharded_rows) == len(rows)
        and len({row["shard"] for row in sharded_rows if row["text"] == "hot"}) == 1
    )
    assert all(row["order"] == row["a.b"] == "extra" for row in sharded_rows)
    assert_contiguous_slots(sharded_rows)
    assert sharding.assign_shards(frame(spark, []), 4).isEmpty()


def test_shard_documents_handles_edge_cases_without_python_udfs(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 20
    frame(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.shard_documents(spark, str(tmp_path))
    sharded_rows = sorted(result_df.collect())
    payloads = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in sharded_rows] == [
        (len(payload) + 1, zlib.crc32(payload), "key") for payload in payloads
    ]
    assert all(row["grown_shard"] in (row["shard"], 16) for row in sharded_rows)
    assert_contiguous_slots(sharded_rows)
    assert not any(
        name in final_plan(result_df) for name in ("Python", "Arrow", "SinglePartition")
    )
