"""Gap and overlap detection for half-open intervals ``[start, end)`` within groups. A null end means unbounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.joins import lookup_join
from stowline.operators.ordering import OrderedGroups, highest_before, total
from stowline.operators.partitioning import repartition_before_explode
from stowline.sources.scratch import materialize

# An interval's overlaps are exploded in chunks of this size, so one long interval is spread across many tasks.
PARTNERS_PER_RUN = 10_000


def has_positive_duration(start: str, end: str) -> Column:
    """Return whether an interval is unbounded or ends after it starts."""
    return F.isnull(end) | (F.col(end) > F.col(start))


def find_gaps(
    df: DataFrame, group_cols: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the gaps between each group's intervals as ``gap_start`` and ``gap_end``."""
    intervals_df = (
        df.where(has_positive_duration(start, end))
        .select(*group_cols, start, end)
        .distinct()
    )
    end_bound = F.struct(F.isnull(end).alias("endless"), F.col(end).alias("until"))
    coverage_df = (
        OrderedGroups.of(intervals_df, group_cols, [start, end])
        .with_running(cover=highest_before(end_bound))
        .rows()
    )
    return coverage_df.where(
        ~F.col("cover.endless") & (F.col("cover.until") < F.col(start))
    ).select(
        *group_cols,
        F.col("cover.until").alias("gap_start"),
        F.col(start).alias("gap_end"),
    )


def find_overlapping_pairs(
    df: DataFrame, group_cols: Sequence[str], key: str, start: str, end: str
) -> DataFrame:
    """Return each pair of overlapping intervals within a group as the structs ``earlier`` and ``later``.

    When ranked by start, the later intervals that overlap a given one are consecutive: those that start before
    it ends. A sweep line over start and end events finds that range of ranks, so the cost scales with the output
    size rather than with the number of possible pairs.
    """
    interval = F.struct(*df.columns).alias("period")
    endpoints = F.array(
        F.struct(F.col(start).alias("moment"), F.lit(1).alias("opens")),
        F.struct(F.col(end).alias("moment"), F.lit(0).alias("opens")),
    )
    events_df = df.where(has_positive_duration(start, end)).select(
        *group_cols, interval, F.inline(endpoints)
    )
    order = [F.asc_nulls_last("moment"), "opens", f"period.{key}"]
    start_counts_df = (
        OrderedGroups.of(events_df, group_cols, order)
        .with_running(started=total(F.col("opens")))
        .rows()
    )
    ranked_df = materialize(
        start_counts_df.groupBy(*group_cols, "period").agg(
            F.min("started").alias("rank"), F.max("started").alias("last_partner")
        )
    )

    chunk_start = F.explode(
        F.sequence(F.col("rank") + 1, "last_partner", F.lit(PARTNERS_PER_RUN))
    )
    chunks_df = ranked_df.where("last_partner > rank").withColumn(
        "run_start", chunk_start
    )
    chunk_end = F.least(F.col("run_start") + (PARTNERS_PER_RUN - 1), "last_partner")
    overlaps_df = repartition_before_explode(
        chunks_df, *group_cols, "rank", "run_start"
    ).select(
        *group_cols,
        F.col("period").alias("earlier"),
        F.explode(F.sequence("run_start", chunk_end)).alias("rank"),
    )
    later_df = ranked_df.select(*group_cols, "rank", F.col("period").alias("later"))
    return lookup_join(
        overlaps_df, later_df, [*group_cols, "rank"], nulls_match=True
    ).drop("rank")
