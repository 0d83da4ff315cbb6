"""Pack tokenised documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Chunks that fill a whole sequence skip packing. The rest are
hash-partitioned into pools of bounded size, so each pool has the corpus's length distribution regardless of source,
and pools are packed in parallel. Each pool is streamed longest chunk first, so only its open bins stay in memory.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.batches import (
    Batches,
    binary_array,
    split_by_size,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
from stowline.llm.frames import (
    materialize_with_metrics,
    text_or_empty,
    unpack_row_struct,
    row_struct,
)
from stowline.llm.tokens import get_worker_encoder
from stowline.operators.partitioning import ensure_min_parallelism

PIECES_PER_POOL = 200_000
_TEXT_BYTES_PER_STEP = 4 << 20
_ID_TYPE = np.dtype("<u4")


class BestFitBins:
    """Bins indexed by remaining capacity, with a segment tree for best-fit lookup in logarithmic time.

    Leaf ``r`` stores ``r`` if any bin has that remaining capacity, else 0. Internal nodes store their children's max.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        if remaining:
            self._bins[remaining].append(bin_id)
            self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and remaining capacity, or None if no bin fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each row's text, append ``end_id``, and split the ids into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers).
    Only a document's first chunk can be partial. Null or empty text yields just ``end_id``, and duplicate rows are
    chunked independently. The tokenizer file is read on the driver and broadcast to the executors.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    text = F.make_valid_utf8(text_or_empty()).cast("binary")
    texts = ensure_min_parallelism(
        documents.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        texts,
        _chunk_batches,
        schema,
        definition=definition,
        capacity=capacity,
        end_id=end_id,
    )


def pack(
    chunks: DataFrame, capacity: int, pieces_per_pool: int = PIECES_PER_POOL
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and a contiguous, zero-based ``offset`` in that sequence.

    Every row, including each duplicate, is assigned exactly once. Sequence ids are unique but not consecutive.
    Raises ``ValueError`` if any length is null, below 1 or above ``capacity``.
    """
    df = chunks.select(
        row_struct(), "length", F.monotonically_increasing_id().alias("piece_id")
    )
    df, metrics = materialize_with_metrics(
        df,
        short=F.count_if(F.col("length") < capacity),
        unfit=F.count_if(
            F.col("length").isNull() | ~F.col("length").between(1, capacity)
        ),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have no length from 1 to {capacity}"
        )

    num_pools = max(math.ceil(metrics["short"] / pieces_per_pool), 1)
    pool_id = F.pmod(F.xxhash64("piece_id"), F.lit(num_pools)).cast("int")
    partial_chunks = (
        df.where(F.col("length") < capacity)
        .withColumn("pool", pool_id)
        .repartitionById(num_pools, "pool")
    )
    sequence_cols = {
        "sequence_id": F.col("piece_id"),
        "offset": F.lit(0).cast("bigint"),
    }
    full_chunks = (
        df.where(F.col("length") == capacity)
        .withColumns(sequence_cols)
        .select("row", *sequence_cols)
    )
    sorted_chunks = partial_chunks.sortWithinPartitions(
        "pool", F.desc("length"), "piece_id"
    )
    packed_chunks = map_batches(
        sorted_chunks, _pack_pools, full_chunks.schema, capacity=capacity
    )
    return unpack_row_struct(packed_chunks.unionByName(full_chunks), *sequence_cols)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _chunk_batches(
    batches: Batches, definition: Broadcast, capacity: int, end_id: int
) -> Batches:
    # Disable tokenizer threading, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = get_worker_encoder(definition.value)
    for batch in split_by_size(batches, "text", _TEXT_BYTES_PER_STEP):
        ids, token_counts = encoder.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
            _ID_TYPE, copy=False
        )
        doc_lengths = token_counts.astype(np.int64) + 1
        chunk_counts = -(-doc_lengths // capacity)
        row_idx = np.repeat(np.arange(batch.num_rows), chunk_counts)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        end = doc_lengths[row_idx] - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": binary_array(
                    ids, lengths_to_offsets(end - start) * _ID_TYPE.itemsize
                ),
            }
        )


def _pack_pools(batches: Batches, capacity: int) -> Batches:
    """Assign each chunk to the best-fit bin in its pool. A bin's id is the ``piece_id`` of its first chunk."""
    bins_by_pool: dict[int, BestFitBins] = defaultdict(lambda: BestFitBins(capacity))
    for batch in batches:
        sequence_ids, offsets = np.empty((2, batch.num_rows), np.int64)
        chunks = zip(
            *(batch[name].to_pylist() for name in ("pool", "piece_id", "length"))
        )
        for row_idx, (pool_id, piece_id, length) in enumerate(chunks):
            bin_id, remaining = bins_by_pool[pool_id].take_tightest(length) or (
                piece_id,
                capacity,
            )
            bins_by_pool[pool_id].add(bin_id, remaining - length)
            sequence_ids[row_idx], offsets[row_idx] = bin_id, capacity - remaining
        yield pa.record_batch(
            {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
        )
