"""Predict the type of every unit from the sizes and rents of units with known types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.model import DIMENSIONS, FACILITY, UNIT
from stowline.operators.joins import lookup_join
from stowline.plans.learning.features import (
    IS_TRAINING_ROW,
    add_smoothed_group_effect,
    log_area,
    safe_log,
    with_split,
)
from stowline.sources.scratch import materialize

# Bucket widths on the log scale: about 10% and about 50%.
_FINE, _COARSE = 0.1, 0.4


def infer_unit_types(units_df: DataFrame) -> DataFrame:
    """Return each unit's ``predicted_type``, which is null only if there is no training data.

    Each unit falls into several feature buckets, from exact size with similar rent to a catch-all. Each bucket
    predicts its most common training label, and the unit takes the prediction with the highest confidence.
    Training only aggregates counts, so this scales to any number of types.
    """
    df = materialize(
        _with_facility_adjusted_rent(
            with_split(units_df, UNIT.key, F.col("unittype") != "")
        )
    )
    bucketed_df = df.select(
        UNIT.key,
        "split",
        "unittype",
        F.posexplode(_feature_bucket_hashes()).alias("level", "cell"),
    )
    label_counts_df = (
        bucketed_df.where(IS_TRAINING_ROW).groupBy("level", "cell", "unittype").count()
    )
    predictions_df = label_counts_df.groupBy("level", "cell").agg(
        F.max_by("unittype", F.struct("count", "unittype")).alias("winner"),
        (F.max("count") / (F.sum("count") + 1)).alias("clarity"),
    )
    best_prediction = F.max_by("winner", F.struct("clarity", -F.col("level"))).alias(
        "predicted_type"
    )
    return (
        lookup_join(bucketed_df, predictions_df, ["level", "cell"])
        .groupBy(UNIT.key, "split", "unittype")
        .agg(best_prediction)
    )


def _with_facility_adjusted_rent(units_df: DataFrame) -> DataFrame:
    """Add ``local_rent``: log rent minus the facility's price premium, controlling for unit size."""
    df = units_df.withColumns(
        {"log_rent": safe_log("monthlyrent"), "usual": F.lit(0.0)}
    )
    size_effect_df = add_smoothed_group_effect(
        df, list(DIMENSIONS), "log_rent", "usual", caution=1e-9
    )
    facility_effect_df = add_smoothed_group_effect(
        size_effect_df.withColumn("here", F.col("usual")),
        [FACILITY.key],
        "log_rent",
        "here",
        1.0,
    )
    return facility_effect_df.withColumn(
        "local_rent", F.col("log_rent") - (F.col("here") - F.col("usual"))
    )


def _feature_bucket_hashes() -> Column:
    size_cols = [F.col(name) for name in DIMENSIONS]
    rent = F.col("local_rent")
    area = log_area()
    height = safe_log("unitheight")
    bucket_keys = (
        [*size_cols, F.floor(rent / _FINE)],
        [*size_cols, F.floor(rent / _COARSE)],
        size_cols,
        [F.floor(area / _COARSE), F.floor(height / _FINE)],
        [F.floor(area / _COARSE), F.floor(rent / _COARSE)],
        [F.floor(rent / _COARSE)],
        [F.lit("any")],
    )
    return F.array(
        *(
            F.xxhash64(*key_cols, *(col.isNull() for col in key_cols))
            for key_cols in bucket_keys
        )
    )
