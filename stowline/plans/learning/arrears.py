"""Predict each contract's risk of an unpaid balance with logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.dates import days_between
from stowline.functions.text import empty_to_null, strip
from stowline.model import CONTRACT, FACILITY, TENANT, UNIT
from stowline.operators.joins import lookup_join
from stowline.plans.learning.features import (
    IS_TRAINING_ROW,
    add_smoothed_group_effect,
    log_area,
    safe_log,
    with_split,
)
from stowline.sources.scratch import materialize_measuring

_REGULARIZATION = 0.01
_FACILITY_SMOOTHING = 100.0
# Clip probabilities so that they never reach 0 or 1.
_PROBABILITY_EPSILON = 0.001
# Round weights and risks so that they do not depend on floating-point summation order across tasks.
_DECIMALS = 5


def predict_arrears(
    units_df: DataFrame, tenants_df: DataFrame, contracts_df: DataFrame
) -> DataFrame:
    """Predict each contract's ``risk`` from its rent, unit size, duration, missing contact details and facility."""
    enriched_df = lookup_join(
        lookup_join(contracts_df, units_df, [UNIT.key]), tenants_df, [TENANT.key]
    )
    labelled_df = enriched_df.withColumn("in_arrears", F.col("currentamountowed") > 0)
    features = _features()
    numeric_cols = (
        value.cast("double").alias(name)
        for name, value in {"label": F.col("in_arrears"), **features}.items()
    )
    df = with_split(labelled_df, CONTRACT.key, F.isnotnull("in_arrears"))
    is_training = F.expr(IS_TRAINING_ROW)
    df, train_counts = materialize_measuring(
        df.select(CONTRACT.key, FACILITY.key, "split", "in_arrears", *numeric_cols),
        all=F.count_if(is_training),
        owing=F.count_if(is_training & F.col("in_arrears")),
    )

    if 0 < train_counts["owing"] < train_counts["all"]:
        risk = _fitted_risk(df.where(is_training), list(features))
    else:
        risk = F.lit((train_counts["owing"] + 1) / (train_counts["all"] + 2))
    scored_df = add_smoothed_group_effect(
        df.withColumn("risk", risk),
        [FACILITY.key],
        "label",
        "risk",
        _FACILITY_SMOOTHING,
    )
    clipped_risk = F.least(
        F.greatest("risk", F.lit(_PROBABILITY_EPSILON)), F.lit(1 - _PROBABILITY_EPSILON)
    )
    return scored_df.select(
        CONTRACT.key,
        "split",
        "in_arrears",
        F.round(clipped_risk, _DECIMALS).alias("risk"),
    )


def _features() -> dict[str, Column]:
    """Build the feature columns. Nullable numeric features are zero-filled and get a missing-value indicator."""
    duration_days = F.greatest(
        days_between(F.col("startdate"), F.col("enddate")), F.lit(0)
    )
    numeric_features = {
        "log_rent": safe_log("monthlyrent"),
        "log_area": log_area(),
        "log_days": F.when(F.isnotnull("enddate"), F.log1p(duration_days)),
    }
    features = {
        f"no_{name}": empty_to_null(strip(F.col(name))).isNull()
        for name in ("email", "phone", "lastname")
    }
    for name, value in numeric_features.items():
        features |= {name: F.coalesce(value, F.lit(0.0)), f"no_{name}": value.isNull()}
    return features


def _fitted_risk(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    vectorized_df = train_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"), "label"
    )
    model = LogisticRegression(regParam=_REGULARIZATION, family="binomial").fit(
        vectorized_df
    )
    intercept, *weights = (
        round(float(weight), _DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (F.col(name) * weight for name, weight in zip(feature_cols, weights)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-log_odds))
