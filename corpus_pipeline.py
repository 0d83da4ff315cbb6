"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, and each result is written to Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm import exact_dedup, language, mixing, packing
from stowline.llm.frames import optimized_write_settings
from stowline.llm.jaccard import JaccardJoin
from stowline.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, read_table
from stowline.sources.scratch import scratch_path, scratch_scope


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match a language labelled in the corpus."""
    return language.filter_by_language_score(docs, language.fit_tagger(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return exact_dedup.drop_duplicates(docs, exact_dedup.DigestIndex.scratch(spark))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return JaccardJoin(docs, width=5, threshold=0.8).one_per_component()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicate and shuffle documents, weighting each source by the square root of its size. Copies keep their id."""
    mixed = mixing.replicate(
        docs.select(F.struct("*").alias("doc"), "doc_id", "source"),
        mixing.source_rates(docs),
    )
    return mixed.select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks, with their token ``ids``, into 1024-token sequences."""
    chunks = packing.tokenize_and_chunk(
        docs, packing.default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(chunks, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, cleaning up scratch data after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark), optimized_write_settings(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
