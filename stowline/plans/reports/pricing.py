"""Pricing report on rent per square foot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.numbers import positive_or_null, sum_money
from stowline.functions.text import null_to_empty
from stowline.model import FACILITY
from stowline.operators.joins import lookup_join
from stowline.operators.quantiles import exact_median


def rent_per_area(units: DataFrame) -> DataFrame:
    """Compute rent per square foot by facility and unit type, and compare it with that type's overall rate."""
    group_keys = [FACILITY.key, "unittype"]
    area = positive_or_null(F.col("unitwidth")) * positive_or_null(F.col("unitlength"))
    unit_rates = units.where(area.isNotNull() & (F.col("monthlyrent") > 0)).select(
        FACILITY.key,
        null_to_empty(F.col("unittype")).alias("unittype"),
        "monthlyrent",
        area.alias("area"),
        F.try_divide("monthlyrent", area).alias("rate"),
    )
    totals = unit_rates.groupBy(*group_keys).agg(
        F.count("*").alias("units"),
        F.sum("area").alias("total_area"),
        sum_money("monthlyrent").alias("total_rent"),
    )
    type_rate = F.try_divide(F.sum("total_rent"), F.sum("total_area"))
    type_rates = totals.groupBy("unittype").agg(type_rate.alias("type_rate"))
    mean_rate = F.try_divide("total_rent", "total_area")
    with_medians = totals.join(
        exact_median(unit_rates, group_keys, "rate", "median_rate"), group_keys
    )
    return lookup_join(with_medians, type_rates, ["unittype"]).select(
        *totals.columns,
        mean_rate.alias("mean_rate"),
        "median_rate",
        F.try_divide(mean_rate, "type_rate").alias("price_index"),
    )
