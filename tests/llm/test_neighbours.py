"""Tests for LSH forest nearest-neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stowline.llm import queries
from stowline.llm.neighbours import LshForest
from tests.llm.support import frame, read_table_rows
from tests.support import data_folder, collect_tuples

VECTORS_DDL = "vec_id bigint, embedding array<double>"


def verify_and_compute_recall(
    results: list[tuple], vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> float:
    """Assert that the scores and their ordering are correct, then return recall@k."""
    hits = 0
    for query_id in query_ids:
        exact_ranking = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors.keys() - {query_id}
        )
        neighbours = [
            (score, vec_id)
            for result_query_id, _, vec_id, score in results
            if result_query_id == query_id
        ]
        assert neighbours == sorted(neighbours) and len(neighbours) == k
        assert all(
            score == pytest.approx(math.dist(vectors[query_id], vectors[vec_id]), 1e-12)
            for score, vec_id in neighbours
        )
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & {vec_id for _, vec_id in exact_ranking[:k]}
        )
    return hits / (k * len(query_ids))


def test_nearest_neighbours_query_meets_target_recall(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows("embeddings", "sf0.1")
    }
    results = collect_tuples(
        queries.nearest_neighbours(spark, data_folder("sf0.1")), "query_id", "rank"
    )
    assert (
        verify_and_compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
        )
        >= 0.9
    )


def test_approximate_and_exact_search_meet_recall_with_varied_norms_across_shards(
    spark, many_slices
):
    rng = np.random.default_rng(2)
    points = 50 + rng.normal(size=(900, 12)) * rng.lognormal(size=(900, 1))
    points[600:] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = frame(spark, list(vectors.items()), VECTORS_DDL)
    forest = LshForest.build(vectors_df, trees=16, shard_size=200)
    query_ids = list(range(0, 900, 30))
    for recall in (0.9, 1.0):
        results = forest.search(
            vectors_df.where("vec_id % 30 = 0"), k=5, recall=recall, block_size=8
        )
        assert (
            verify_and_compute_recall(
                collect_tuples(results, "query_id", "rank"), vectors, query_ids, 5
            )
            >= recall
        )


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (None, [1.0, 0.0]),
        (4, [1.0]),
    ]
    vectors_df = frame(spark, rows + list(enumerate(invalid_vectors, 10)), VECTORS_DDL)
    results = LshForest.build(vectors_df).search(
        vectors_df.where("vec_id NOT IN (2, 3)")
    )
    assert collect_tuples(results, "query_id", "rank") == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
    ]
    assert LshForest.build(frame(spark, [], VECTORS_DDL)).search(vectors_df).isEmpty()


def test_results_are_independent_of_query_block_size(spark):
    points = np.random.default_rng(5).standard_normal((700, 6)).tolist()
    vectors_df = spark.createDataFrame(
        list(enumerate(points)), "vec_id bigint, embedding array<double>"
    )
    forest = LshForest.build(vectors_df, trees=8, shard_size=400)
    single_block, multi_block = (
        sorted(forest.search(vectors_df, k=3, block_size=size).collect())
        for size in (1000, 100)
    )
    assert single_block == multi_block and len(single_block) == 3 * len(points)
