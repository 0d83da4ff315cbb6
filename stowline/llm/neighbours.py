"""Approximate nearest neighbour search by Euclidean distance, using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes every vector to a random-hyperplane bit signature and stores the signatures in a sorted array, so
those with a common prefix are contiguous. A query descends to its longest matching prefix in each tree, then ascends
all trees in lockstep, computing the exact distance to each candidate. The search stops once any vector closer than
the current k-th neighbour would have been found with the target probability (Aumüller et al., 2019), so recall does
not depend on tuning.

Vectors are hash-partitioned by id into shards of bounded size, each with its own trees, so duplicate vectors do not
cause skew. Queries are sent to every shard in blocks, and the per-shard results are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stowline.llm.batches import concat_ranges
from stowline.llm.frames import settle, materialize_with_metrics
from stowline.shipping import ship_package

SHARD_SIZE = 16_384
# Every shard is replicated once per query block, so a block should not be much smaller than a shard.
QUERY_BLOCK_SIZE = 16_384

_STRING_BITS = 32
_QUERIES_PER_DESCENT = 512
_VECTORS_PER_PRODUCT = 1024
_SHARD_SCHEMA = "dimensions int, shard bigint, ids binary, vectors binary, strings binary, members binary"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LshForest:
    """Sharded LSH index of all valid vectors. ``shards`` has one row per shard and can be persisted as is."""

    shards: DataFrame
    shard_count: int
    trees: int
    seed: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        trees: int = 128,
        shard_size: int = SHARD_SIZE,
        seed: int = 0,
    ) -> LshForest:
        """Build an index from ``(vec_id, embedding)`` rows. No training sample is needed.

        Rows are skipped if the id is null, or the vector is null, empty, all zeros or has a null or non-finite element.
        Duplicate ids keep their lexicographically smallest vector. Only vectors of the same dimension are compared.
        """
        shard_count = max(math.ceil(vectors.count() / shard_size), 1)
        ship_package(vectors.sparkSession)
        shard_key = ("dimensions", "shard")
        partitioned = (
            _filter_valid_vectors(vectors)
            .withColumn("shard", _hash_bucket(shard_count))
            .repartition(shard_count, *shard_key)
        )
        shards = partitioned.groupBy(*shard_key).applyInArrow(
            lambda table: _build_shard(table, trees, seed), _SHARD_SCHEMA
        )
        return cls(settle(shards), shard_count, trees, seed)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.95,
        block_size: int = QUERY_BLOCK_SIZE,
    ) -> DataFrame:
        """Return each valid query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The query's own id is excluded. The score is the exact distance, with ties broken by the smaller id. Each true
        neighbour is found with probability at least ``recall``; ``recall=1`` gives an exact search. If a query has
        fewer than ``k`` candidates, all of them are returned.
        """
        valid_queries, metrics = materialize_with_metrics(
            _filter_valid_vectors(queries), count=F.count("*")
        )
        num_blocks = max(math.ceil(metrics["count"] / block_size), 1)
        group_key = ("dimensions", "shard", "block")
        shards = self.shards.withColumn("block", _explode_buckets(num_blocks))
        valid_queries = valid_queries.withColumn(
            "block", _hash_bucket(num_blocks)
        ).withColumn("shard", _explode_buckets(self.shard_count))
        ship_package(queries.sparkSession)
        search_args = self.trees, self.seed, k, recall
        cogrouped = shards.groupBy(*group_key).cogroup(
            valid_queries.groupBy(*group_key)
        )
        candidates = cogrouped.applyInArrow(
            lambda shard, block: _search_shard(shard, block, *search_args),
            from_arrow_schema(_RESULT_SCHEMA),
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)


class _Shard:
    """In-memory shard. Tree ``t`` has sorted signatures in ``strings[t]``; ``members`` maps them to vector indices."""

    def __init__(self, shard_row: dict, trees: int):
        self.ids = np.frombuffer(shard_row["ids"], np.int64)
        self.vectors = np.frombuffer(shard_row["vectors"]).reshape(len(self.ids), -1)
        self.strings = np.frombuffer(shard_row["strings"], np.uint32).reshape(trees, -1)
        self.members = np.frombuffer(
            shard_row["members"], np.min_scalar_type(len(self.ids))
        )
        self.centre = self.vectors.mean(axis=0)
        radii = np.linalg.norm(self.vectors - self.centre, axis=1)
        self.inner = float(radii.min())
        self.outer = float(radii.max())

    def descend(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranges of ``members`` that match each query prefix, indexed by query, prefix length and tree."""
        suffix_masks = ((1 << _STRING_BITS - np.arange(_STRING_BITS + 1)) - 1).astype(
            np.uint32
        )
        starts, ends = np.empty(
            (2, len(signatures), len(suffix_masks), len(self.strings)), np.int32
        )
        for tree, tree_signatures in enumerate(self.strings):
            query_signatures = signatures[:, tree, None]
            starts[..., tree] = tree * len(tree_signatures) + np.searchsorted(
                tree_signatures, query_signatures & ~suffix_masks, "left"
            )
            ends[..., tree] = tree * len(tree_signatures) + np.searchsorted(
                tree_signatures, query_signatures | suffix_masks, "right"
            )
        return starts, ends

    def ascend(
        self,
        query_id: int,
        query: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search upward from the longest prefix match in any tree and return the nearest ids and their distances."""
        visited = self.ids == query_id
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        radius = float(np.linalg.norm(query - self.centre))
        for depth in np.flatnonzero((ends > starts).any(axis=1))[::-1].tolist():
            matches_prefix = np.zeros_like(visited)
            matches_prefix[
                self.members[concat_ranges(starts[depth], ends[depth] - starts[depth])]
            ] = True
            candidates = np.flatnonzero(matches_prefix & ~visited)
            if len(candidates):
                visited |= matches_prefix
                diffs = self.vectors[candidates] - query
                ids = np.append(ids, self.ids[candidates])
                distances = np.append(distances, np.sqrt((diffs * diffs).sum(axis=1)))
                top_k = np.lexsort((ids, distances))[:k]
                ids, distances = ids[top_k], distances[top_k]
            if len(ids) == k:
                miss_probability = (
                    1 - self._bit_agreement(radius, float(distances[-1])) ** depth
                ) ** len(self.strings)
                if miss_probability < 1 - recall:
                    break
        return ids, distances

    def _bit_agreement(self, radius: float, distance: float) -> float:
        """Return a lower bound on the per-bit collision probability for a vector within ``distance`` of the query."""
        max_angle_radius = min(
            max(math.sqrt(max(radius * radius - distance * distance, 0)), self.inner),
            self.outer,
        )
        denominator = 2 * radius * max_angle_radius
        cosine = (
            (
                radius * radius
                + max_angle_radius * max_angle_radius
                - distance * distance
            )
            / denominator
            if denominator
            else -1
        )
        return 1 - math.acos(min(cosine, 1)) / math.pi if cosine > -1 else 0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    deduplicated = valid_vectors.groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    ).agg(F.min(vector).alias("vector"))
    return deduplicated.withColumn("dimensions", F.size("vector"))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_buckets - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _hash_strings(centred_vectors: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """Compute random-hyperplane signatures, with one sign bit per hyperplane, indexed by vector and tree."""
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (centred_vectors.shape[1], trees * _STRING_BITS)
    )
    batch_starts = range(0, len(centred_vectors), _VECTORS_PER_PRODUCT)
    sign_bits = [
        np.packbits(
            centred_vectors[start : start + _VECTORS_PER_PRODUCT] @ hyperplanes > 0,
            axis=1,
        )
        for start in batch_starts
    ]
    return np.concatenate(sign_bits).view(np.uint32)


def _build_shard(table: pa.Table, trees: int, seed: int) -> pa.Table:
    table = table.sort_by("vec_id")
    vectors = _to_matrix(table)
    signatures = _hash_strings(vectors - vectors.mean(axis=0), trees, seed).T.copy()
    sort_indices = np.argsort(signatures, axis=1)
    arrays = {
        "ids": table["vec_id"].to_numpy(),
        "vectors": vectors,
        "strings": np.take_along_axis(signatures, sort_indices, axis=1),
        "members": sort_indices.astype(np.min_scalar_type(len(vectors))),
    }
    shard_key = {column: table[column][:1] for column in ("dimensions", "shard")}
    return pa.table(
        shard_key | {column: [values.tobytes()] for column, values in arrays.items()}
    )


def _search_shard(
    shard_table: pa.Table,
    queries: pa.Table,
    trees: int,
    seed: int,
    k: int,
    recall: float,
) -> pa.Table:
    if not shard_table.num_rows or not queries.num_rows:
        return _RESULT_SCHEMA.empty_table()
    shard = _Shard(shard_table.to_pylist()[0], trees)
    query_ids = queries["vec_id"].to_numpy()
    vectors = _to_matrix(queries)
    results = []
    for offset in range(0, len(query_ids), _QUERIES_PER_DESCENT):
        batch = slice(offset, offset + _QUERIES_PER_DESCENT)
        starts, ends = shard.descend(
            _hash_strings(vectors[batch] - shard.centre, trees, seed)
        )
        results += [
            shard.ascend(*query, k, recall)
            for query in zip(query_ids[batch], vectors[batch], starts, ends)
        ]
    neighbour_ids, distances = zip(*results)
    repeated_query_ids = np.repeat(query_ids, [len(ids) for ids in neighbour_ids])
    return pa.table(
        [repeated_query_ids, np.concatenate(neighbour_ids), np.concatenate(distances)],
        schema=_RESULT_SCHEMA,
    )
