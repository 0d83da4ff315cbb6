"""Distributed row numbering and running aggregates for groups of any size.

A window function processes each group in a single task, and a global ``row_number`` does so for the whole
table. These operators range-partition on the group keys *and* sort keys instead, which gives balanced
partitions regardless of group boundaries. Each partition is processed independently, then adjusted using
summaries of the other partitions. Range bounds are sampled, so the sorted data is materialized once to
give every later read and task retry the same partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stowline.operators.joins import lookup_join
from stowline.operators.partitioning import get_shuffle_partitions
from stowline.sources.scratch import materialize, materialize_measuring

# monotonically_increasing_id stores the partition ID in its upper bits and a zero-based counter in the lower 33.
_COUNTER_BITS = 33
_POSITION = "_position"
_SLICE = "_slice"


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    within: Sequence[str] = (),
    after: int = 0,
    bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers starting at ``after + 1``.

    ``order`` must break all ties between distinct rows, so that the numbering does not depend on the input
    partitioning. If ``within`` is given, numbering restarts for each group.

    Spark evaluates the input an extra time to sample range bounds. To avoid this for an expensive, ungrouped
    input, pass the ``slice_bounds`` of the first ``order`` column, computed from a cheaper DataFrame.
    """
    if within:
        numbered_df = (
            OrderedGroups.of(df, within, order)
            .with_running(**{name: total(F.lit(1))})
            .rows()
        )
        return materialize(
            numbered_df.select((F.col(name) + after).alias(name), *df.columns)
        )

    # A sketch sized to track every partition gives exact row counts, collected during the write.
    sketch_size = F.lit(max(get_shuffle_partitions(df), len(bounds or ()) + 1))
    sorted_df, counts = _sort_into_slices(
        df,
        order,
        F.call_function("approx_top_k", _slice(), sketch_size, sketch_size * 4),
        bounds,
    )
    partition_sizes = dict(counts or ())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )
    offset = F.get(F.expr(f"array({_long_literals(offsets)})"), _slice())
    return sorted_df.select((offset + _index_in_slice()).alias(name), *df.columns)


def slice_bounds(df: DataFrame, column: str) -> list[float]:
    """Return approximate quantiles that split a non-null numeric column evenly across the shuffle partitions."""
    num_partitions = get_shuffle_partitions(df)
    return sorted(
        set(
            df.approxQuantile(
                column,
                [i / num_partitions for i in range(1, num_partitions)],
                0.1 / num_partitions,
            )
        )
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, defined by an aggregate function and a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool = True
    backwards: bool = False

    def frame(
        self, partition_cols: Sequence[str], order_col: str, includes_own_row: bool
    ) -> WindowSpec:
        sort_order = F.desc(order_col) if self.backwards else F.asc(order_col)
        frame_end = Window.currentRow if includes_own_row else -1
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )


def total(value: Column) -> RunningAggregate:
    """Build a running sum from the group's first row through the current row, treating nulls as 0."""
    return RunningAggregate(
        F.coalesce(value, F.lit(0)),
        F.sum,
        lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def remaining(value: Column) -> RunningAggregate:
    """Build a running sum from the current row through the group's last row, treating nulls as 0."""
    return replace(total(value), backwards=True)


def highest_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the group's preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest, includes_own_row=False)


def previous(value: Column) -> RunningAggregate:
    """Build an aggregate for the group's previous non-null value, like ``lag`` ignoring nulls."""
    return _nearest_value_aggregate(value, F.col(_POSITION), backwards=False)


def following(value: Column) -> RunningAggregate:
    """Build an aggregate for the group's next non-null value, like ``lead`` ignoring nulls."""
    return _nearest_value_aggregate(value, -F.col(_POSITION), backwards=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within groups for running aggregates. Chained operations reuse the same sort."""

    sliced: DataFrame
    by: tuple[str, ...]
    split_group_hashes: list[int]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column]
    ) -> OrderedGroups:
        """Sort ``df`` within groups. Tied rows land in the same partition, so ``order`` should break ties."""
        is_boundary_row = (_index_in_slice() == 0) & (_slice() > 0)
        boundary_hashes_agg = F.collect_set(
            F.when(is_boundary_row, F.xxhash64(*group_cols))
        )
        sorted_df, hashes = _sort_into_slices(
            df, [*group_cols, *order], boundary_hashes_agg
        )
        return cls(
            sorted_df.withColumn(_SLICE, _slice()),
            tuple(group_cols),
            sorted(hashes or []),
        )

    def with_running(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one column per running aggregate."""
        partition_cols = (_SLICE, *self.by)
        df = self.sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    agg.frame(partition_cols, _POSITION, agg.includes_own_row)
                )
                for name, agg in aggregates.items()
            }
        )
        carry_cols = {name: F.lit(None) for name in aggregates}
        if self.split_group_hashes:
            df = lookup_join(
                df,
                F.broadcast(self._carried_between_slices(aggregates)),
                partition_cols,
                nulls_match=True,
            )
            carry_cols = {name: F.col("_carried")[name] for name in aggregates}
        combined_cols = {
            name: agg.combine(F.col(name), carry_cols[name])
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=df.withColumns(combined_cols).drop("_carried"))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Subsequent running aggregates see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        return self.sliced.drop(_POSITION, _SLICE)

    def _carried_between_slices(
        self, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute the partial aggregates carried into each partition for groups that span several partitions.

        Only a partition's first and last groups can cross a boundary, so at most two rows per partition are broadcast.
        """
        split_groups_df = self.sliced.withColumn("_hash", F.xxhash64(*self.by)).where(
            f"_hash IN ({_long_literals(self.split_group_hashes)})"
        )
        partials_df = split_groups_df.groupBy(_SLICE, *self.by).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        carry_cols = (
            agg.aggregate(F.col(name))
            .over(agg.frame(self.by, _SLICE, includes_own_row=False))
            .alias(name)
            for name, agg in aggregates.items()
        )
        return partials_df.select(
            _SLICE, *self.by, F.struct(*carry_cols).alias("_carried")
        )


def _nearest_value_aggregate(
    value: Column, sort_key: Column, backwards: bool
) -> RunningAggregate:
    keyed_value = F.when(
        value.isNotNull(), F.struct(sort_key.alias("nearness"), value.alias("value"))
    )
    return RunningAggregate(
        keyed_value,
        F.max,
        lambda local, carry: F.coalesce(local, carry)["value"],
        False,
        backwards,
    )


def _sort_into_slices(
    df: DataFrame,
    order: Sequence[str | Column],
    summary: Column,
    bounds: Sequence[float] | None = None,
) -> tuple[DataFrame, object]:
    """Sort and materialize the rows with a position column, computing ``summary`` during the write."""
    if bounds is None:
        partitioned_df = df.repartitionByRange(*order)
    else:
        bucketizer = Bucketizer(
            splits=[-math.inf, *(bounds or [0.0]), math.inf],
            inputCol=order[0],
            outputCol=_SLICE,
        )
        partitioned_df = (
            bucketizer.transform(df)
            .repartitionById(len(bounds) + 1, F.col(_SLICE).cast("int"))
            .drop(_SLICE)
        )
    indexed_df = partitioned_df.sortWithinPartitions(*order).withColumn(
        _POSITION, F.monotonically_increasing_id()
    )
    sorted_df, metrics = materialize_measuring(indexed_df, summary=summary)
    return sorted_df, metrics["summary"]


def _slice() -> Column:
    return F.shiftright(_POSITION, _COUNTER_BITS).cast("int")


def _index_in_slice() -> Column:
    return F.col(_POSITION).bitwiseAND(2**_COUNTER_BITS - 1)


def _long_literals(numbers) -> str:
    return ", ".join(f"{number}L" for number in numbers)
