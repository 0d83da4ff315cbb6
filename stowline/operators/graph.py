"""Root finding and connected components, in a number of iterations logarithmic in the path length.

Each iteration is checkpointed to the shared scratch directory, which keeps query plans short and limits
recomputation after an executor failure to one iteration. A checkpoint is released once the next is written.
No iteration collects all of a node's neighbours in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.joins import lookup_join, union_by_name
from stowline.sources.scratch import IterationCheckpointer

# Each iteration doubles the distance covered and step counts are 64-bit, so only a cycle can reach this limit.
_MAX_DOUBLINGS = 62


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``root`` and its distance in ``steps``, given one ``(node, parent)`` edge per node.

    Uses pointer doubling: each unresolved node replaces its pointer with that of its current target.
    """
    non_roots_df = edges_df.select(
        F.col("node").alias("root"), F.lit(True).alias("open")
    )
    pointers_df = lookup_join(
        edges_df.select("node", F.col("parent").alias("root")), non_roots_df, ["root"]
    )
    pointers_df = pointers_df.withColumn("steps", F.lit(1).cast("bigint"))
    checkpointer = IterationCheckpointer()
    for _ in range(_MAX_DOUBLINGS):
        pointers_df, metrics = checkpointer.write(pointers_df, open=F.count("open"))
        if not metrics["open"]:
            return pointers_df.drop("open")
        targets_df = pointers_df.select(
            F.col("node").alias("root"),
            F.struct("root", "open", "steps").alias("onward"),
        )
        advanced_df = lookup_join(
            pointers_df.where("open"), targets_df, ["root"], "inner"
        ).select(
            "node",
            "onward.root",
            "onward.open",
            (F.col("steps") + F.col("onward.steps")).alias("steps"),
        )
        pointers_df = union_by_name(
            [pointers_df.where("open IS NULL"), advanced_df]
        ).hint("rebalance")
    raise ValueError("the links contain a cycle")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``(a, b)`` edges with its ``component``, the minimum connected node.

    The minimum node of each component is omitted from the result. Uses the alternating large-star/small-star
    algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    directed_df = edges_df.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    checkpointer = IterationCheckpointer()
    current_edges_df, _ = checkpointer.write(directed_df.distinct())
    while not _is_star_forest(current_edges_df):
        current_edges_df, _ = checkpointer.write(
            _small_star(_large_star(current_edges_df)).distinct()
        )
    return current_edges_df.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup_join(edges_df, min_neighbours_df, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), ["high"])
    return joined_df.select(source_node.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        F.explode(F.create_map("high", F.lit(True), "low", F.lit(False))).alias(
            "node", "points_down"
        )
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or("points_down").alias("points_down")
    )
    return degrees_df.where("points_down AND links > 1").isEmpty()
