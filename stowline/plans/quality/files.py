"""Structural checks and type inference for received CSV files, run before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.csv_text import BYTE_ORDER_MARK
from stowline.functions.text import marker_to_null
from stowline.model import EXPORTS
from stowline.operators.casting import infer_type
from stowline.operators.dedup import first_occurrences
from stowline.operators.joins import lookup_join
from stowline.sources.csv_files import file_records

# Deduplication key: files that match on these columns are resent copies of the same file.
FILE_IDENTITY = ("delivery_id", "kind", "digest")


def with_digest(files: DataFrame) -> DataFrame:
    """Add each file's SHA-256 ``digest``, so that comparing files shuffles 32 bytes instead of the full text."""
    return files.withColumn("digest", F.unhex(F.sha2("csv_text", 256)))


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's record count, ragged records, header drift, byte-order mark and the file it duplicates."""
    header = F.coalesce("header", F.array())
    expected = _expected_headers(F.col("kind"))
    header_drift = {
        "missing_columns": F.size(F.array_except(expected, header)),
        "extra_columns": F.size(
            F.filter(header, lambda name: ~F.array_contains(expected, name))
        ),
    }
    records = file_records(files, keep=["file_id", "kind"], **header_drift)
    field_count_diff = F.size("fields") - F.size("header")
    file_stats = records.groupBy("file_id").agg(
        F.count_if(F.col("record_no") > 0).alias("records"),
        F.count_if(field_count_diff < 0).alias("short_records"),
        F.count_if(field_count_diff > 0).alias("long_records"),
        *(F.max(name).alias(name) for name in header_drift),
    )

    has_bom = F.col("csv_text").startswith(BYTE_ORDER_MARK).alias("has_bom")
    digests = with_digest(files).select("file_id", *FILE_IDENTITY, has_bom)
    originals = first_occurrences(digests, FILE_IDENTITY, "file_id").withColumnRenamed(
        "file_id", "original"
    )
    with_originals = lookup_join(digests, originals, FILE_IDENTITY)
    return file_stats.join(
        with_originals.select(
            "file_id", "has_bom", F.nullif("original", "file_id").alias("copy_of")
        ),
        "file_id",
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest of ``bigint``, ``double`` and ``string`` that fits all values, per file and column."""
    exploded = file_records(files, keep=["file_id"]).select(
        "file_id",
        "record_no",
        "fields",
        F.posexplode("header").alias("place", "column_name"),
    )
    is_data_row = F.col("record_no") > 0
    value = F.col("value")
    values = exploded.withColumn(
        "value", F.when(is_data_row, marker_to_null(F.get("fields", "place")))
    )
    return values.groupBy(
        "file_id", (F.col("place") + 1).alias("column_no"), "column_name"
    ).agg(
        infer_type(value).alias("inferred_type"),
        F.count(value).alias("value_count"),
        (F.count_if(is_data_row) - F.count(value)).alias("missing_count"),
    )


def _expected_headers(kind: Column) -> Column:
    return F.coalesce(
        *(
            F.when(kind == export.file_kind, F.lit(export.headers))
            for export in EXPORTS
        ),
        F.array(),
    )
