"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``embeddings`` and ``pages``. For operators with large output, the query
returns sizes and digests of that output instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm import (
    exact_dedup,
    language,
    mixing,
    packing,
    sharding,
    substrings,
    warc,
)
from stowline.llm.archive import PayloadArchive
from stowline.llm.frames import settle, utf8_bytes
from stowline.llm.jaccard import JaccardJoin
from stowline.llm.neighbours import LshForest
from stowline.operators.joins import lookup_join
from stowline.sources.scratch import scratch_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, excluding the 25% ``held_out`` split from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    tagger = language.fit_tagger(documents.where(~is_held_out))
    return language.predict_languages(
        documents.select("doc_id", is_held_out.alias("held_out"), "text"), tagger
    ).drop("text")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one epoch of documents in random order, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring ASCII case."""
    marked_df = exact_dedup.mark_duplicates(
        read_table(spark, data_dir, "documents"), exact_dedup.DigestIndex.scratch(spark)
    )
    return marked_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 10 nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return LshForest.build(vectors).search(
        vectors.where(F.col("vec_id") % 100 == 0), k=10
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, rebuild WARC files from the archive, and return metadata for each record read back."""
    archive = PayloadArchive.scratch(spark)
    warc_path = scratch_path(spark, "warc")
    archive.add(
        warc.build_page_records(
            read_table(spark, data_dir, "pages"), datetime.now(timezone.utc)
        )
    )
    warc.write_warc(archive.records(), warc_path)
    records = settle(
        warc.read_warc(spark, warc_path).select(
            warc.extract_page_id(warc.field("WARC-Record-ID")).alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            warc.field("WARC-Type").alias("record_type"),
            warc.extract_page_id(warc.field("WARC-Refers-To")).alias("refers_to"),
        )
    )
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    payloads = responses.select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    ).distinct()
    return responses.unionByName(
        lookup_join(
            revisits.drop("payload_bytes", "payload_digest"), payloads, ["refers_to"]
        )
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise and pack documents into 1024-token sequences, returning each chunk's sequence id and offset."""
    documents = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(
        documents, packing.default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after resharding to 17."""
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(utf8_bytes()) + 1).cast("bigint").alias("size"),
        F.crc32(utf8_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(metadata_df, SHARDS).withColumn(
        "grown_shard", sharding.shard_of("doc_id", SHARDS + 1)
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, returning each document's removal stats and output digest."""
    deduplicated_df = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_length=400
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.9 on three-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).components()
