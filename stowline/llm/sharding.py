"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in functions only.

A key and the number of shards alone decide a row's shard; there is no ring or table to keep. When shards are
appended, a row either stays or moves to a new shard, and only as many move as the new shards need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.frames import settle, unpack_row_struct, row_struct
from stowline.operators.partitioning import get_shuffle_partitions

# The multiplier of the published 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1
# A key jumps about ln(shards) times. The chance of more jumps than this is below 1e-50 for any number of shards.
_MAX_JUMPS = 128
_SECTIONS_PER_PARTITION = 8


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit ``key``: bit for bit the published function."""
    if not 0 < shards < 2**31:
        raise ValueError(f"cannot make {shards} shards")

    def jump(state: Column, _: Column) -> Column:
        advanced = _lcg_step(state["key"])
        reach = F.lit(float(2**31)) / (F.shiftrightunsigned(advanced, 33) + 1)
        landed = _jump_state(
            advanced, state["next"], F.floor((state["next"] + 1) * reach)
        )
        return F.when(state["next"] < shards, landed).otherwise(state)

    def shard(state: Column) -> Column:
        return F.when(state["next"] >= shards, state["shard"]).otherwise(
            F.raise_error("a key did not settle")
        )

    start = _jump_state(
        key.cast("bigint"), F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(shards, _MAX_JUMPS))), start, jump, shard
    ).cast("int")


def shard_of(key: str | Column, shards: int) -> Column:
    """The shard of a key of any type. Null is a key like any other; the same number as another type is not."""
    return jump_hash(F.xxhash64(key), shards)


def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard``, and its ``slot`` there, gapless from 0 in the order of a hash of ``row_id``.

    Rows with the same ``key`` share a shard, and repeated rows take neighbouring slots. No task holds a whole
    shard, however hot a key is: a shard is numbered in sections, each starting where the ones before it end.
    """
    section_bits = (
        _SECTIONS_PER_PARTITION * get_shuffle_partitions(rows) // min(shards, 8)
    ).bit_length()
    order = F.xxhash64(F.lit("slot"), row_id)
    placed = rows.select(
        row_struct(),
        shard_of(key, shards).alias("shard"),
        F.shiftright(order, 64 - section_bits).alias("section"),
        order.alias("order"),
        F.col(row_id).alias("row_id"),
    )
    earlier = Window.partitionBy("shard").orderBy("section")
    sizes = placed.groupBy("shard", "section").count()
    starts = settle(
        sizes.select(
            "shard",
            "section",
            (F.sum("count").over(earlier) - F.col("count")).alias("first"),
        )
    )
    place = (
        F.row_number().over(
            Window.partitionBy("shard", "section").orderBy("order", "row_id")
        )
        - 1
    )
    numbered = placed.join(starts, ["shard", "section"], "left").withColumn(
        "slot", F.col("first") + place
    )
    return unpack_row_struct(numbered, "shard", "slot")


def find_shard_moves(
    rows: DataFrame, shards: int, grown_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows that must move when ``shards`` become ``grown_shards``, with ``shard`` and ``grown_shard``."""
    both = rows.select(
        row_struct(),
        shard_of(key, shards).alias("shard"),
        shard_of(key, grown_shards).alias("grown_shard"),
    )
    return unpack_row_struct(both.where("shard <> grown_shard"), "shard", "grown_shard")


def write_shards(
    rows: DataFrame, path: str, shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> None:
    """Write the rows as Parquet under ``path/shard=N``, each file in slot order. The path must be new."""
    assign_shards(rows, shards, key, row_id).orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _jump_state(key: Column, shard: Column, following: Column) -> Column:
    return F.struct(key.alias("key"), shard.alias("shard"), following.alias("next"))


def _lcg_step(key: Column) -> Column:
    """``key * multiplier + 1`` modulo 2**64, in 32-bit halves because ANSI arithmetic refuses to wrap around."""
    # With a signed low half, no partial product leaves the range of a bigint.
    times_low = (_MULTIPLIER & _LOW_32_MASK) - 2**32
    times_high = (_MULTIPLIER - times_low) >> 32
    high = F.shiftrightunsigned(key, 32)
    low = key.bitwiseAND(_LOW_32_MASK)
    lower = low * times_low + 1
    upper = (
        (high * times_low).bitwiseAND(_LOW_32_MASK)
        + low * times_high
        + F.shiftright(lower, 32)
    )
    return F.shiftleft(upper, 32).bitwiseOR(lower.bitwiseAND(_LOW_32_MASK))
