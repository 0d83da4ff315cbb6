"""Estimate the rent of every unit with a model trained on units with known rents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.model import DIMENSIONS, FACILITY, UNIT
from stowline.plans.learning.features import (
    IS_TRAINING_ROW,
    add_smoothed_group_effect,
    log_area,
    safe_log,
    with_split,
)
from stowline.sources.scratch import materialize

# (grouping columns, smoothing strength) for each group effect, in fitting order.
_GROUP_EFFECTS = (
    (("unittype",), 0.5),
    ((FACILITY.key,), 0.5),
    (("unittype", *DIMENSIONS), 1.0),
)


def estimate_rents(units_df: DataFrame) -> DataFrame:
    """Return each unit's ``estimated_rent``, which is null only if there is no training data.

    Rent is modelled as a power of floor area times factors for type, facility and exact size. Estimates
    are clipped to the range of the training rents, so outlier dimensions cannot produce extreme values.
    """
    df = with_split(units_df, UNIT.key, F.col("monthlyrent") > 0)
    df = materialize(
        df.withColumns({"log_rent": safe_log("monthlyrent"), "log_area": log_area()})
    )
    slope, intercept, mean_log_rent, min_log_rent, max_log_rent = map(
        F.lit,
        df.where(IS_TRAINING_ROW)
        .agg(
            F.regr_slope("log_rent", "log_area"),
            F.regr_intercept("log_rent", "log_area"),
            F.avg("log_rent"),
            F.min("log_rent"),
            F.max("log_rent"),
        )
        .first(),
    )
    df = df.withColumn(
        "estimate", F.coalesce(F.col("log_area") * slope + intercept, mean_log_rent)
    )
    for group_cols, smoothing in _GROUP_EFFECTS:
        df = add_smoothed_group_effect(
            df, group_cols, "log_rent", "estimate", smoothing
        )
    rent = F.round(
        F.exp(F.least(F.greatest("estimate", min_log_rent), max_log_rent)), 2
    )
    return df.select(UNIT.key, "split", "monthlyrent", rent.alias("estimated_rent"))
