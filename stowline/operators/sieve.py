"""Bloom filters that keep non-matching rows out of a shuffle.

The filter is stored as a broadcast table of bounded size. It has no false negatives, but it can have false
positives, so rows that pass still go through an exact join. Above roughly ten million keys the false positive
rate climbs, which hurts performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowline.operators.joins import lookup_join
from stowline.sources.scratch import materialize

# A key's hash selects one of 2**20 words and three of that word's 64 bits.
_WORD_INDEX_SQL = "shiftrightunsigned(_hash, 44)"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic membership test for a set of keys. Key comparison is null-safe."""

    keys: StructType
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], more_than: int = 0) -> BloomFilter:
        """Build a filter from the keys whose row count exceeds ``more_than``."""
        hashes_df = df.select(F.xxhash64(*keys).alias("_hash"))
        if more_than:
            hashes_df = (
                hashes_df.groupBy("_hash").count().where(F.col("count") > more_than)
            )
        words_df = hashes_df.groupBy(F.expr(_WORD_INDEX_SQL).alias("_word")).agg(
            F.bit_or(F.expr(_BIT_MASK_SQL)).alias("_bits")
        )
        return cls(df.select(*keys).schema, materialize(words_df))

    def marked(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column that is false when the row's key is definitely not in the set."""
        hashed_df = df.withColumn(
            "_hash",
            F.xxhash64(*(F.col(key.name).try_cast(key.dataType) for key in self.keys)),
        )
        probed_df = hashed_df.join(
            F.broadcast(self.words), F.expr(f"_word = {_WORD_INDEX_SQL}"), "left"
        )
        return probed_df.select(
            *df.columns,
            F.expr(f"(({_BIT_MASK_SQL}) & ~coalesce(_bits, 0L)) = 0").alias(output_col),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        flagged_df = self.marked(df, "_possible")
        return flagged_df.where("_possible").drop("_possible"), flagged_df.where(
            "NOT _possible"
        ).drop("_possible")

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all matching rows, plus any false positives."""
        return self.split(df)[0]


def bloom_anti_join(
    df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an anti ``lookup_join`` optimized for few matches. Scans ``df`` twice but avoids shuffling most rows."""
    candidates_df, unmatched_df = BloomFilter.of(exclude_df, keys).split(df)
    return unmatched_df.unionByName(
        lookup_join(candidates_df, exclude_df.select(*keys), keys, "anti")
    )
