"""Skew-tolerant lookup joins and DataFrame unions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.partitioning import get_shuffle_partitions

# Keys beyond this limit each hold under 1% of the rows and are left to Spark's own skew handling.
MAX_HOT_KEYS = 100
SALTS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` that has few rows per key; ``how`` is left, inner, semi or anti.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, which is not the case when one was
    just grouped by the join key. Joining on null-safe equality always gives the join its own shuffle.
    Unless ``nulls_match`` is set, null keys are dropped from the lookup table first so they cannot match.
    """
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=list(keys))
    key_aliases = {key: f"_sought_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``df`` to rows whose key appears in ``batch_df``. A small batch avoids shuffling ``df``."""
    return lookup_join(
        df, batch_df.select(*keys).distinct(), keys, "semi", nulls_match=True
    )


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> list[dict[int, int]]:
    """For each set of key columns, find the keys with more rows than one shuffle partition should hold.

    Returns one dict per set, mapping each key's hash to a salt count proportional to its share of the rows.
    All sets are computed in one pass using fixed-size sketches, with at most ``MAX_HOT_KEYS`` keys per set.
    """
    num_partitions = get_shuffle_partitions(df)
    max_keys = F.lit(min(num_partitions, MAX_HOT_KEYS))
    top_k_exprs = (
        F.call_function("approx_top_k", F.xxhash64(*keys), max_keys)
        for keys in key_sets
    )
    row_count, *top_k_results = df.agg(F.count("*"), *top_k_exprs).first()
    threshold = max(row_count / num_partitions, num_partitions)
    return [
        {
            key_hash: math.ceil(SALTS_PER_PARTITION * count / threshold)
            for key_hash, count in top_k
            if count > threshold
        }
        for top_k in top_k_results
    ]


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, int],
    row_id_col: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a left ``lookup_join``, salting the keys from ``find_hot_keys`` and replicating their lookup rows per salt.

    Spark splits skewed partitions based on join input size. Use this for joins that multiply rows, where a
    partition with little input can account for most of the work. Rows with other keys are joined without salting.
    """
    if not hot_keys:
        return lookup_join(df, lookup_df, keys, nulls_match=nulls_match)
    key_hash = F.xxhash64(*keys)
    is_hot = key_hash.isin(*hot_keys)
    num_salts = F.create_map(*(F.lit(x) for pair in hot_keys.items() for x in pair))[
        key_hash
    ]
    salted_df = df.where(is_hot).withColumn(
        "_salt", F.pmod(F.hash(row_id_col), num_salts)
    )
    replicated_df = lookup_df.where(is_hot).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join, since a broadcast join would not redistribute the skewed rows.
    joined_df = lookup_join(
        salted_df,
        replicated_df.hint("merge"),
        [*keys, "_salt"],
        nulls_match=nulls_match,
    ).drop("_salt")
    return joined_df.unionByName(
        lookup_join(
            df.where(~is_hot), lookup_df.where(~is_hot), keys, nulls_match=nulls_match
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
