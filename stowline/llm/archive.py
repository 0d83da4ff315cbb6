"""A content-addressed web archive: each distinct payload is stored once, keyed by its SHA-256.

Record headers are stored separately, byte for byte, each with the address of its payload. Joining the two tables
reconstructs the original WARC records, and every payload is verified against its address on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm.frames import optimized_write_settings
from stowline.llm.warc import field
from stowline.operators.joins import lookup_join, union_by_name
from stowline.sources.folders import Folder
from stowline.sources.scratch import scratch_path

_SCHEMAS = {
    "payloads": "address binary, payload binary",
    "headers": "header binary, address binary, payload_bytes bigint",
}


class PayloadArchive:
    """A folder containing the ``payloads`` and ``headers`` tables. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def scratch(cls, spark: SparkSession) -> PayloadArchive:
        """Create an empty temporary archive that exists for the lifetime of the Spark application."""
        return cls(spark, scratch_path(spark, "archive"))

    def add(self, records: DataFrame) -> None:
        """Append ``(header, payload)`` records, writing only payloads that are not already stored.

        Payloads are committed before headers, so a failure leaves no orphaned headers and the call can be retried.
        Duplicate records are preserved. A null or empty payload has no address and is not stored.
        """
        payload = F.coalesce("payload", F.lit(b""))
        hashed_df = records.select(
            F.coalesce("header", F.lit(b"")).alias("header"),
            F.when(F.length(payload) > 0, _content_address(payload)).alias("address"),
            F.length(payload).cast("bigint").alias("payload_bytes"),
            "payload",
        )
        deduped_df = (
            hashed_df.where("payload_bytes > 0")
            .select("address", "payload")
            .dropDuplicates(["address"])
        )
        with optimized_write_settings(self.spark):
            self._append(
                "payloads",
                deduped_df.join(
                    self.payloads().select("address"), "address", "left_anti"
                ),
            )
            self._append("headers", hashed_df.drop("payload"))

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its ``address``."""
        return self._read("payloads")

    def headers(self) -> DataFrame:
        """Return each record's ``header``, ``address`` and ``payload_bytes`` without scanning payloads."""
        return self._read("headers")

    def records(self, predicate: Column | None = None) -> DataFrame:
        """Reconstruct the records, optionally filtered by header. A missing or corrupt payload fails the job."""
        headers_df = (
            self.headers() if predicate is None else self.headers().where(predicate)
        )
        is_valid = (_content_address(F.col("payload")) == F.col("address")) & (
            F.length("payload") == F.col("payload_bytes")
        )
        error_message = F.format_string(
            "the payload of record %s is lost or altered", field("WARC-Record-ID")
        )
        verified_payload = F.when(is_valid, F.col("payload")).otherwise(
            F.raise_error(error_message)
        )
        joined_df = lookup_join(
            headers_df.where("payload_bytes > 0"),
            self.payloads().hint("merge"),
            ["address"],
        )
        header_only_df = headers_df.where("payload_bytes = 0").select(
            "header", F.lit(b"").alias("payload")
        )
        return union_by_name(
            [
                joined_df.select("header", verified_payload.alias("payload")),
                header_only_df,
            ]
        )

    def _append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.path}/{table}")

    def _read(self, table: str) -> DataFrame:
        paths = (
            [f"{self.path}/{table}"] if Folder(self.spark, self.path).has(table) else []
        )
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*paths)


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))
