"""Streaming sources that read landing folders with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.sources.dataset import FEED_DDL, FILES_DDL


def read_feed_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream feed lines from Parquet files in a landing folder. Use ``maxBytesPerTrigger`` to limit batch size."""
    return spark.readStream.schema(FEED_DDL).options(**options).parquet(folder)


def read_file_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream received CSV files, one per row, from Parquet files in a landing folder."""
    return spark.readStream.schema(FILES_DDL).options(**options).parquet(folder)
