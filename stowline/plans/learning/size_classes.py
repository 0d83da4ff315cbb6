"""Derive standard size classes by running k-means on the distinct unit sizes, weighted by unit count."""

from __future__ import annotations

from functools import partial
from math import isclose, prod

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.errors import ConvergenceError
from stowline.functions.numbers import positive_or_null
from stowline.model import DIMENSIONS, UNIT
from stowline.session import run_concurrently
from stowline.sources.scratch import materialize

# k-means can converge to a poor local optimum, so keep the best of several runs.
NUM_KMEANS_RUNS = 4
MAX_STEPS = 100
MAX_SETTLING_STEPS = 1000

Centroid = tuple[float, ...]


def size_classes(units_df: DataFrame, classes: int) -> DataFrame:
    """Return the ``size_class``, numbered by ascending volume, and its centroid for each unit with valid dimensions."""
    valid_df = units_df.select(
        UNIT.key, *(positive_or_null(F.col(name)).alias(name) for name in DIMENSIONS)
    ).dropna()
    sizes = materialize(valid_df.groupBy(*DIMENSIONS).agg(F.count("*").alias("units")))
    centroids = [tuple(size) for size in sizes.select(*DIMENSIONS).take(classes + 1)]
    if len(centroids) > classes:
        fits = run_concurrently(
            units_df.sparkSession,
            *(
                partial(_fit_kmeans, sizes, classes, seed)
                for seed in range(NUM_KMEANS_RUNS)
            ),
        )
        centroids = _refine_centroids(sizes, min(fits)[1], classes)
    if not centroids:
        centroids = [(0.0,) * len(DIMENSIONS)]

    nearest = _nearest_centroid(
        sorted(centroids, key=lambda centroid: (prod(centroid), centroid))
    )
    return valid_df.withColumn("nearest", nearest).select(
        UNIT.key,
        (F.col("nearest.index") + 1).alias("size_class"),
        *(
            F.col("nearest.centre")[axis].alias(name.replace("unit", "centre_"))
            for axis, name in enumerate(DIMENSIONS)
        ),
    )


def _fit_kmeans(
    sizes: DataFrame, classes: int, seed: int
) -> tuple[float, list[Centroid]]:
    vectorized_df = sizes.withColumn("features", array_to_vector(F.array(*DIMENSIONS)))
    model = KMeans(k=classes, weightCol="units", seed=seed, maxIter=MAX_STEPS).fit(
        vectorized_df
    )
    return model.summary.trainingCost, [
        tuple(centroid.tolist()) for centroid in model.clusterCenters()
    ]


def _refine_centroids(
    sizes: DataFrame, centroids: list[Centroid], classes: int
) -> list[Centroid]:
    """Iterate until no cluster is empty and each centroid is its cluster's mean. ``KMeans`` guarantees neither.

    An empty cluster is reinitialized at the point furthest from its assigned centroid.
    """
    weighted_means = F.array(
        *(F.sum(F.col(name) * F.col("units")) / F.sum("units") for name in DIMENSIONS)
    )
    outlier = F.max(F.struct("nearest.distance", F.array(*DIMENSIONS).alias("size")))
    for _ in range(MAX_SETTLING_STEPS):
        assigned_df = sizes.withColumn("nearest", _nearest_centroid(centroids))
        cluster_stats = sorted(
            assigned_df.groupBy("nearest.index")
            .agg(weighted_means.alias("mean"), outlier.alias("outlier"))
            .collect()
        )
        new_centroids = [tuple(row.mean) for row in cluster_stats]
        if len(new_centroids) < classes:
            new_centroids.append(tuple(max(row.outlier for row in cluster_stats).size))
        elif all(map(isclose, sum(new_centroids, ()), sum(centroids, ()))):
            return new_centroids
        centroids = new_centroids
    raise ConvergenceError(
        f"the size classes were still moving after {MAX_SETTLING_STEPS} steps"
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance``, ``index`` and coordinates (``centre``)."""
    candidates = (
        F.struct(
            sum(
                (F.col(name) - coordinate) ** 2
                for name, coordinate in zip(DIMENSIONS, centroid)
            ).alias("distance"),
            F.lit(index).alias("index"),
            F.lit(list(centroid)).alias("centre"),
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))
