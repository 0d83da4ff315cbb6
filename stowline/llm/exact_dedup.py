"""Exact deduplication against a persistent index of text digests, using only built-in Spark functions.

The index is a Parquet table bucketed and sorted by digest. New documents are deduplicated by digest, filtered with
a sort-merge anti-join against the index, and appended. Only the new rows are shuffled, never the index.
"""

from __future__ import annotations

import hashlib
import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm.frames import (
    document_key,
    select_documents_by_key,
    settle,
    materialize_with_metrics,
    text_or_empty,
    optimized_write_settings,
)
from stowline.operators.joins import lookup_join
from stowline.sources.folders import Folder
from stowline.sources.scratch import scratch_path

_LAYOUT_FILE = "_layout.json"


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text`` with ASCII letters lowercased. Null is treated as an empty string."""
    text = text_or_empty()
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.unhex(F.sha2(lowercased, 256))


class DigestIndex:
    """Persistent mapping from each text's ``digest`` to the id of its canonical document, ``keep_id``.

    All state is stored under ``path``, so any later application can reopen the index. Assumes a single writer.
    ``buckets`` applies only when the index is created, and defaults to the session's shuffle partition count.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        folder = Folder(spark, path)
        if not folder.has(_LAYOUT_FILE):
            num_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            folder.publish_text(_LAYOUT_FILE, json.dumps({"buckets": num_buckets}))
        self.buckets = int(json.loads(folder.read_text(_LAYOUT_FILE))["buckets"])
        self._table = f"digest_index_{hashlib.sha256(folder.address.encode()).hexdigest()[:24]}_{self.buckets}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}",
            location=folder.address,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> DigestIndex:
        """Create an empty temporary index that lasts for the lifetime of the application."""
        return cls(spark, scratch_path(spark, "digests"))

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Given ``(doc_id, digest)`` rows, return each digest not yet indexed, with its largest id as ``keep_id``."""
        # Materialize first, or Spark would push the join below the aggregation and send all duplicates to one task.
        candidates = settle(
            digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        )
        return candidates.join(
            self.entries().select("digest").hint("merge"), "digest", "left_anti"
        )

    def admit(self, digests: DataFrame) -> None:
        """Append the ``unseen`` entries, one sorted file per bucket. Idempotent, so safe to retry after a failure."""
        with optimized_write_settings(self.spark):
            self.unseen(digests).repartition(self.buckets, "digest").write.insertInto(
                self._table
            )


def mark_duplicates(
    documents: DataFrame, index: DigestIndex, waves: int = 2
) -> DataFrame:
    """Add documents to the index and map each row to the canonical document for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (input rows with the same text), ``kept`` and ``digest``.
    An already indexed text keeps its canonical document; a new text uses the largest ``doc_id``, so reruns
    are idempotent. Null and empty texts are equal. Identical rows are counted separately and get the same
    result. Null ids sort first.

    The input is indexed in ``waves`` batches, in descending id order. Each batch is durable once written and needs
    shuffle space only for its own rows. The number of batches does not affect the result.
    """
    return _with_canonical_ids(documents, index, waves).select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_duplicates(
    documents: DataFrame, index: DigestIndex, waves: int = 2
) -> DataFrame:
    """Return the documents kept by ``mark_duplicates``, with all columns. Identical rows are returned once."""
    canonical = _with_canonical_ids(documents, index, waves).where("kept")
    return select_documents_by_key(
        documents,
        canonical.groupBy("doc_id", "digest").agg(
            F.max("text_hash").alias("text_hash")
        ),
    )


def _with_canonical_ids(
    documents: DataFrame, index: DigestIndex, waves: int
) -> DataFrame:
    digests, id_bounds = materialize_with_metrics(
        documents.select(*document_key(), text_digest().alias("digest")),
        lowest=F.min("doc_id"),
        highest=F.max("doc_id"),
    )
    for id_range in _descending_id_ranges(
        id_bounds["lowest"] or 0, id_bounds["highest"] or 0, waves
    ):
        index.admit(digests.where(id_range))
    group_sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    joined = lookup_join(
        digests, group_sizes.join(index.entries().hint("merge"), "digest"), ["digest"]
    )
    return joined.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def _descending_id_ranges(min_id: int, max_id: int, num_ranges: int) -> list[Column]:
    """Return predicates for up to ``num_ranges`` equal-width id ranges, highest first. The last includes null ids."""
    bounds = [
        max_id - (max_id - min_id + 1) * i // num_ranges for i in range(num_ranges + 1)
    ]
    ranges = [
        F.col("doc_id").between(lower + 1, upper)
        for upper, lower in zip(bounds, bounds[1:])
        if lower < upper
    ]
    return [*ranges[:-1], ranges[-1] | F.col("doc_id").isNull()]
