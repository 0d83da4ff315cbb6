"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size in the mix divided by its actual size. Each document's copy count is drawn
from a Poisson distribution with that mean, using inverse transform sampling on a hash of its id. All copies are then
sorted into a global random order. Results are independent of input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.frames import (
    materialize_with_metrics,
    text_or_empty,
    unpack_row_struct,
    row_struct,
)
from stowline.operators.joins import lookup_join
from stowline.operators.partitioning import repartition_before_explode

# Maximum number of copies exploded from a single row. Larger counts are split into chunks first.
COPIES_PER_RUN = 256
# Standard deviations tabulated on each side of the mean. The remaining tail mass is below double precision.
_TABULATED_DEVIATIONS = 9


def source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    alpha: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``size``, its ``share`` of the mix and its sampling ``rate``.

    A document's size is its UTF-8 byte length plus one for the end of the document, so null and empty texts have
    size 1. The target mix size is ``epochs`` times the corpus size. Shares are ``weights`` normalized over the sources
    present; unlisted sources get a share of 0. Without weights, shares are proportional to ``size ** alpha``, which
    upsamples small sources when ``alpha < 1``. Null is treated as a regular source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    sizes = documents.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty()) + 1).alias("size")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", alpha))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_table = documents.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        weighted = lookup_join(
            sizes, weight_table, ["source"], nulls_match=True
        ).fillna({"weight": 0.0})
    weighted, totals = materialize_with_metrics(
        weighted, size=F.sum("size"), weight=F.sum("weight")
    )
    if totals["size"] and not totals["weight"]:
        raise ValueError("no source of these documents has a weight")
    share = F.col("weight") / (totals["weight"] or 1.0)
    rate = share * float(epochs * (totals["size"] or 0)) / F.col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def replicate(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Poisson-resample documents, adding a zero-based ``copy`` index and sorting by a random ``shuffle_key``.

    ``rates`` has one ``rate`` per ``source``; documents from other sources are dropped. Rows with the same id and
    source get the same copy count. For a fixed seed, increasing a rate only adds copies.
    """
    cdf_tables, metrics = materialize_with_metrics(
        _poisson_tables(rates), most=F.max(F.col("least") + F.size("cumulative"))
    )
    with_draws = documents.select(
        row_struct(), "doc_id", "source", _uniform_from_id(seed).alias("draw")
    )
    num_copies = F.col("least") + F.size(
        F.filter("cumulative", lambda cdf_value: cdf_value <= F.col("draw"))
    )
    with_counts = lookup_join(
        with_draws, cdf_tables, ["source"], "inner", nulls_match=True
    ).select("row", "doc_id", num_copies.alias("count"))

    chunk_starts = F.when(
        F.col("count") > 0,
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(COPIES_PER_RUN)),
    )
    chunks = with_counts.withColumn("first", F.explode(chunk_starts))
    if (metrics["most"] or 0) > COPIES_PER_RUN:
        chunks = repartition_before_explode(chunks, "doc_id", "first")
    chunk_end = F.least(F.col("first") + COPIES_PER_RUN, "count") - 1
    copies = chunks.withColumn("copy", F.explode(F.sequence("first", chunk_end)))
    keyed_copies = copies.withColumn(
        "shuffle_key", F.xxhash64(F.lit(seed), F.lit("order"), "doc_id", "copy")
    )
    return unpack_row_struct(keyed_copies, "copy", "shuffle_key").orderBy("shuffle_key")


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    alpha: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents with ``replicate``, using the rates from ``source_rates``."""
    return replicate(documents, source_rates(documents, weights, alpha, epochs), seed)


def _uniform_from_id(seed: int) -> Column:
    """Return a uniform value in [0, 1) from the top 53 bits of a hash of ``doc_id``."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.lit("count"), "doc_id"), 11
    ) / float(2**53)


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Tabulate each source's Poisson CDF as ``cumulative``, starting at the count ``least``.

    Probabilities are computed in log space from the ratios of successive terms, then normalized. This is numerically
    stable at any rate, whereas ``exp(-rate)`` underflows to 0 for rates above about 745.
    """
    half_width = _TABULATED_DEVIATIONS * (F.sqrt("rate") + 2)
    min_count = F.greatest(F.floor(F.col("rate") - half_width), F.lit(0))
    counts = rates.where("rate > 0").select(
        "source",
        "rate",
        F.explode(F.sequence(min_count, F.ceil(F.col("rate") + half_width))).alias(
            "count"
        ),
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    log_ratio = F.when(
        F.col("count") > 0, F.log(F.col("rate") / F.col("count"))
    ).otherwise(0.0)
    log_masses = counts.withColumn("log_mass", F.sum(log_ratio).over(running_window))
    masses = log_masses.withColumn(
        "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source_window))
    )
    cdf = masses.withColumn(
        "reached",
        F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
    )
    return cdf.groupBy("source").agg(
        F.min("count").alias("least"),
        F.sort_array(F.collect_list("reached")).alias("cumulative"),
    )
