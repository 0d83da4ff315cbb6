"""Single-pass estimates for sizing a migration. Only mergeable sketches are shuffled, never the raw values."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.model import TENANT_NATURAL_KEY
from stowline.operators.joins import union_by_name
from stowline.plans.migration.records import facility_group_key, with_contacts

# 2**14 HyperLogLog registers give a standard error below 1%.
DISTINCT_SKETCH_BITS = 14

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000

# A frequent-items sketch's error is at most 3.5 * lines / counters, so this keeps it within 4% of the threshold.
COUNTERS_PER_FREQUENT_VALUE = 100


def estimate_distinct_tenants(rent_roll_lines: DataFrame) -> DataFrame:
    """Estimate the distinct tenant count per facility and, by merging the sketches, for the whole rent roll."""
    # xxhash64 skips nulls, so each field's null flag is hashed as well.
    tenant_hash = F.xxhash64(*TENANT_NATURAL_KEY, *map(F.isnull, TENANT_NATURAL_KEY))
    facility_sketches = (
        with_contacts(rent_roll_lines)
        .groupBy(facility_group_key())
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg(tenant_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    total_sketch = facility_sketches.agg(
        F.sum("lines").alias("lines"), F.hll_union_agg("sketch").alias("sketch")
    )
    sketches = union_by_name(
        [
            facility_sketches.withColumn("level", F.lit("facility")),
            total_sketch.withColumn("level", F.lit("total")),
        ]
    )
    estimate = F.hll_sketch_estimate("sketch").alias("approx_tenants")
    return sketches.select("level", "facility_name", "lines", estimate).fillna(0)


def estimate_rent_quantiles(rentals: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of staged rents per facility. Each is a rent observed there."""
    quantiles = F.percentile_approx(
        "monthly_rent", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        rentals.dropna(subset=["facility_name", "monthly_rent"])
        .groupBy("facility_name")
        .agg(
            F.count("*").alias("rent_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_values(
    lines: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return each column's frequent values with approximate counts.

    Includes every value occurring in at least ``min_share`` of all lines, and none below half that share.
    """
    share_threshold = 0.75 * min_share
    top_k = ceil(1 / share_threshold)
    sketch_args = F.lit(top_k), F.lit(ceil(COUNTERS_PER_FREQUENT_VALUE / min_share))
    sketches = lines.agg(
        F.count("*").alias("_lines"),
        *(
            F.call_function("approx_top_k", F.col(name), *sketch_args).alias(name)
            for name in columns
        ),
    )
    top_values = sketches.unpivot("_lines", list(columns), "column_name", "top").select(
        "*", F.inline("top")
    )
    frequent_values = top_values.where(
        (F.col("item") != "") & (F.col("count") >= F.col("_lines") * share_threshold)
    )
    return frequent_values.select(
        "column_name",
        F.col("item").alias("value"),
        F.col("count").alias("approx_lines"),
    )
