"""Partitioning and query plan helpers for expensive per-row transformations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, count: int) -> int:
    """Return the partition count for ``count`` rows at about ``ROWS_PER_TASK`` each, with at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_TASK)
    )


def ensure_min_parallelism(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan that has far fewer file splits than cores. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *key)
        if 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )


def repartition_before_explode(df: DataFrame, *key: str | Column) -> DataFrame:
    """Repartition ahead of an explode. Spark would otherwise size tasks by the data volume before the explode."""
    # Hash the key, or Spark would merge this shuffle with an earlier one and still coalesce its partitions.
    return df.repartition(get_shuffle_partitions(df), F.xxhash64(*key))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Stop whole-stage codegen from fusing the surrounding operators into one method, without a shuffle.

    The JVM does not JIT-compile methods over 8000 bytes, a limit that parsing plus cleaning a wide row exceeds.
    """
    return df.coalesce(2**31 - 1)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without predicate pushdown, which would compute them twice."""
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
