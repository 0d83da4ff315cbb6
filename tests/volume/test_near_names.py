"""Test that fuzzy name matching finds exactly the expected matches without shuffling deletion variants."""

from __future__ import annotations

from itertools import product

import pytest
from stowline.operators.sieve import BloomFilter, bloom_anti_join


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(5000).selectExpr("nullif(id, 7) AS key")
    keys_df = df.where("key % 100 = 0 OR key IS NULL").selectExpr("int(key) AS key")
    candidate_keys = {
        row["key"] for row in BloomFilter.of(keys_df, ["key"]).possible(df).collect()
    }
    assert candidate_keys >= {None, *range(0, 5000, 100)} and len(candidate_keys) < 60
    assert bloom_anti_join(df, keys_df, ["key"]).count() == 4950
