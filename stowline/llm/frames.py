"""DataFrame helpers shared by the corpus operators. All of them run entirely in the JVM."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.session import override_settings
from stowline.sources.scratch import materialize, materialize_measuring

# Key for joining results back to documents. The text hash distinguishes documents that share an id.
DOCUMENT_KEY = ("doc_id", "text_hash")

MAX_BITMAP_WORDS = 1 << 21

_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def optimized_write_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable zstd compression, small Arrow batches and eager shuffle file cleanup for writes."""
    return override_settings(spark, _WRITE_SETTINGS)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, so it is computed once and survives executor loss."""
    with optimized_write_settings(df.sparkSession):
        return materialize(df)


def materialize_with_metrics(
    df: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` like ``settle``, computing ``aggregates`` in the same pass."""
    with optimized_write_settings(df.sparkSession):
        return materialize_measuring(df, **aggregates)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes. Null is treated as an empty string."""
    return text_or_empty(column).cast("binary")


def as_nullable(value: Column) -> Column:
    """Mark ``value`` as nullable, as Parquet reads do. Otherwise a struct key incurs a cast and an extra shuffle."""
    return F.nullif(value, F.lit(None))


def document_key() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        as_nullable(F.xxhash64(text_or_empty())).alias("text_hash"),
    ]


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row_struct(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_columns``, which replace any fields with the same name."""
    row = F.col("row")
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(*(row[name].alias(name) for name in field_names), *extra_columns)


def prefilter_by_bitmap(
    df: DataFrame, keys: DataFrame, column: str, num_keys: int
) -> DataFrame:
    """Keep all rows whose ``column`` is in ``keys``, without shuffling ``df``. The false positive rate is about 1/16.

    The key hashes are broadcast as a bitmap capped at ``MAX_BITMAP_WORDS`` words, regardless of ``num_keys``.
    Exceeding four keys per word only raises the false positive rate.
    """
    key_hash = F.xxhash64(column)
    word_index = F.pmod(
        F.shiftright(key_hash, 6), F.lit(min(num_keys // 4 + 1, MAX_BITMAP_WORDS))
    ).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    is_set = (word_index == bitmap["word"]) & (bit_mask.bitwiseAND(bitmap["bits"]) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


def select_documents_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``documents`` per ``DOCUMENT_KEY`` in ``keys``, shuffling the texts at most once."""
    # A struct key makes the join null-safe and lets the deduplication reuse the join's shuffle.
    keyed_documents = documents.select(
        F.struct(*document_key()).alias("key"), row_struct()
    )
    join_keys = keys.select(F.struct(*DOCUMENT_KEY).alias("key"))
    return unpack_row_struct(
        keyed_documents.join(join_keys, "key", "left_semi").dropDuplicates(["key"])
    )


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide and round up, with a minimum of 1. Gives the number of chunks needed for a given size."""
    return F.greatest(F.ceil(dividend / divisor), F.lit(1))
