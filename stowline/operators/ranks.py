"""Rank rows by a unique integer column, such as a line number, without shuffling them.

Values are stored in a bitmap of 64-bit words, each with a prefix count of the values before it. The bitmap is
broadcast, so its size is capped. When it cannot be built, ``number_rows`` produces the same ranks.
Bitmaps of any size can also detect duplicate or missing keys, packing up to 64 keys into each shuffled row.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stowline.operators.joins import union_by_name
from stowline.sources.scratch import materialize

# Enough for 134 million consecutive values.
MAX_WORDS = 1 << 21
# Prefix counts are computed on the executors within each 4096-word page, and on the driver across pages.
MAX_PAGES = 1 << 12
_PAGE_BITS = 12


@dataclass(frozen=True)
class RankIndex:
    """A bitmap index that maps each value of a column to its rank."""

    column: str
    words: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> RankIndex | None:
        """Build the index. Return None if values are non-integer, null, duplicated, too numerous or too sparse."""
        if not is_integral_column(df, column):
            return None
        grouped = df.groupBy(_word_index(column).alias("_word"))
        bitmap_df = grouped.agg(
            F.bit_or(_bit_mask(column)).alias("_bits"), F.count("*").alias("rows")
        )
        page_index = F.shiftright("_word", _PAGE_BITS)
        prefix_window = (
            Window.partitionBy(page_index)
            .orderBy("_word")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        words_df = materialize(
            bitmap_df.withColumn(
                "_before", F.coalesce(F.sum("rows").over(prefix_window), F.lit(0))
            )
        )

        is_unique = F.bool_and(F.col("rows").eqNullSafe(F.bit_count("_bits"))).alias(
            "distinct"
        )
        page_aggs = F.sum("rows").alias("rows"), F.count("*").alias("words"), is_unique
        pages = (
            words_df.groupBy(page_index.alias("page"))
            .agg(*page_aggs)
            .orderBy("page")
            .take(MAX_PAGES + 1)
        )
        too_large = (
            len(pages) > MAX_PAGES or sum(page["words"] for page in pages) > MAX_WORDS
        )
        if too_large or not all(page["distinct"] for page in pages):
            return None
        offsets = list(accumulate((page["rows"] for page in pages), initial=0))
        offsets_sql = (
            ", ".join(
                f"{page['page']}L, {offset}L" for page, offset in zip(pages, offsets)
            )
            or "0L, 0L"
        )
        prefix_count = F.col("_before") + F.expr(f"map({offsets_sql})")[page_index]
        return cls(
            column,
            words_df.select("_word", "_bits", prefix_count.alias("_before")),
            offsets[-1],
        )

    def number(self, df: DataFrame, output_col: str, after: int = 0) -> DataFrame:
        """Prepend a column holding the 1-based rank plus ``after``. ``df`` may be any subset of the indexed rows."""
        joined_df = df.join(
            F.broadcast(self.words), _word_index(self.column) == F.col("_word"), "left"
        )
        rank_in_word = F.bit_count(
            F.call_function("shiftleft", F.col("_bits"), 63 - _bit_index(self.column))
        )
        return joined_df.select(
            (F.col("_before") + rank_in_word + after).alias(output_col), *df.columns
        )


def bitmap_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Return a DataFrame that is non-empty if and only if the integer column has duplicate non-null values."""
    grouped = df.dropna(subset=[column]).groupBy(_word_index(column).alias("_word"))
    return grouped.agg(
        (F.count("*") > F.bit_count(F.bit_or(_bit_mask(column)))).alias("found")
    ).where("found")


def bitmap_difference(df: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    """Return a DataFrame that is non-empty if and only if ``column`` has an integer missing from ``reference_df``."""
    sides = {"sought": df, "known": reference_df}
    words_df = union_by_name(
        side_df.select(
            _word_index(column).alias("_word"), _bit_mask(column).alias(name)
        )
        for name, side_df in sides.items()
    )
    has_unmatched = F.expr("(bit_or(sought) & ~coalesce(bit_or(known), 0L)) <> 0")
    return words_df.groupBy("_word").agg(has_unmatched.alias("found")).where("found")


def is_integral_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def _word_index(column: str) -> Column:
    return F.shiftright(F.col(column).cast("bigint"), 6)


def _bit_index(column: str) -> Column:
    return F.col(column).bitwiseAND(63).cast("int")


def _bit_mask(column: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit_index(column))
