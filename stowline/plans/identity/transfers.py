"""Detect unit transfers that link several contracts into one continuous tenancy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.model import CONTRACT, TENANT, UNIT
from stowline.operators.graph import find_roots
from stowline.operators.joins import lookup_join, union_by_name
from stowline.operators.ordering import OrderedGroups, previous
from stowline.sources.scratch import materialize

# A contract is a transfer if it starts within this many hours after the tenant's contract on another unit ends.
MAX_GAP_HOURS = 168


def find_predecessors(contracts_df: DataFrame) -> DataFrame:
    """Return the ``predecessor_id`` of each transfer, choosing the latest end date, then the lowest key.

    A single pass over each tenant's start and end events tracks the last contract to end, and the last one
    before it on a different unit. The predecessor is always one of the two, which avoids a self-join.
    """
    ended_contract = F.struct(CONTRACT.key, UNIT.key, "enddate").alias("ending")
    ends_df = contracts_df.where("enddate > startdate").select(
        TENANT.key, CONTRACT.key, F.col("enddate").alias("at"), ended_contract
    )
    starts_df = contracts_df.select(
        TENANT.key, CONTRACT.key, UNIT.key, F.col("startdate").alias("at")
    )
    ends_before_starts = F.isnull("ending")
    last_ended = F.col("last_ended")
    unit_changed = F.col("ending")[UNIT.key] != last_ended[UNIT.key]
    events_df = (
        OrderedGroups.of(
            union_by_name([ends_df, starts_df]),
            [TENANT.key],
            ["at", ends_before_starts, F.desc(CONTRACT.key)],
        )
        .with_running(last_ended=previous(F.col("ending")))
        .with_running(last_elsewhere=previous(F.when(unit_changed, last_ended)))
        .rows()
    )
    candidate = F.when(last_ended[UNIT.key] != F.col(UNIT.key), last_ended).otherwise(
        F.col("last_elsewhere")
    )
    within_max_gap = F.col("at") <= F.timestamp_add(
        "HOUR", F.lit(MAX_GAP_HOURS), candidate["enddate"]
    )
    transfers_df = events_df.where(F.isnull("ending") & within_max_gap)
    return transfers_df.select(
        CONTRACT.key, candidate[CONTRACT.key].alias("predecessor_id")
    )


def trace_transfers(contracts_df: DataFrame) -> DataFrame:
    """Return each contract's predecessor, origin contract, transfer count and tenancy start date."""
    predecessors_df = materialize(find_predecessors(contracts_df))
    origins_df = find_roots(predecessors_df.toDF("node", "parent")).withColumnRenamed(
        "node", CONTRACT.key
    )
    origin_starts_df = contracts_df.select(
        F.col(CONTRACT.key).alias("root"), F.col("startdate").alias("since")
    )
    chains_df = lookup_join(
        predecessors_df.join(origins_df, CONTRACT.key), origin_starts_df, ["root"]
    )
    return contracts_df.join(chains_df, CONTRACT.key, "left").select(
        CONTRACT.key,
        "predecessor_id",
        F.coalesce("root", CONTRACT.key).alias("origin_id"),
        F.coalesce("steps", F.lit(0)).cast("int").alias("transfers"),
        F.coalesce("since", "startdate").alias("tenant_since"),
    )
