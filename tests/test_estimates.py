"""Test sketch-based estimates and sampling against exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import sqrt

import pytest
from pyspark.sql import functions as F

from stowline.model import RENT_ROLL, TENANT_NATURAL_KEY
from stowline.plans.migration.records import (
    facility_group_key,
    decode_parseable_lines,
    with_contacts,
)
from stowline.plans.quality import queries
from stowline.plans.quality.estimates import find_frequent_values
from stowline.plans.quality.fields import sample_per_facility
from stowline.sources.dataset import Dataset
from tests.support import assert_same_rows, data_folder


@pytest.fixture(params=["awkward", "empty", "sf0.01"])
def folder(request) -> str:
    return (
        data_folder(request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


@pytest.fixture
def roll(spark, folder):
    return Dataset(spark, folder).lines(RENT_ROLL)


def test_tenant_estimates_are_within_five_percent(spark, folder, roll):
    tenants = defaultdict(list, {("total", None): []})
    for facility, *tenant_key in (
        with_contacts(roll).select(facility_group_key(), *TENANT_NATURAL_KEY).collect()
    ):
        for group in (("facility", facility), ("total", None)):
            tenants[group].append(tuple(tenant_key))
    estimates = queries.approx_distinct_tenants(spark, folder).collect()
    assert_same_rows(
        (row[:3] for row in estimates),
        ((*group, len(rows)) for group, rows in tenants.items()),
    )
    for row in estimates:
        assert row.approx_tenants == pytest.approx(len(set(tenants[row[:2]])), rel=0.05)


def test_rent_quantile_rank_error_is_within_one_percent(spark, folder, roll):
    rents = defaultdict(list)
    for facility, rent in (
        decode_parseable_lines(roll, RENT_ROLL)
        .select("facility_name", "monthly_rent")
        .dropna()
        .collect()
    ):
        rents[facility].append(rent)
    rows = queries.approx_rent_quantiles(spark, folder).collect()
    assert_same_rows(
        (row[:2] for row in rows),
        ((facility, len(values)) for facility, values in rents.items()),
    )
    for facility, count, *estimates in rows:
        assert estimates == sorted(estimates) and set(estimates) <= set(rents[facility])
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert (
                sum(rent < estimate for rent in rents[facility])
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(rent <= estimate for rent in rents[facility])
                >= (quantile - 0.01) * count - 1
            )


def test_finds_all_frequent_values_and_excludes_rare_values(spark, folder, roll):
    lines = roll.select("facility_name", "unit_number", "phone", "email").collect()
    exact_counts = Counter(
        cell for line in lines for cell in line.asDict().items() if cell[1]
    )
    approx_counts = {
        row[:2]: row.approx_lines
        for row in queries.approx_frequent_values(spark, folder).collect()
    }
    assert {
        cell for cell, count in exact_counts.items() if count >= 0.01 * len(lines)
    } <= set(approx_counts)
    for cell, estimate in approx_counts.items():
        assert (
            abs(estimate - exact_counts[cell])
            <= 0.005 * len(lines)
            <= exact_counts[cell]
        )


def test_finds_value_at_frequency_threshold_in_high_cardinality_column(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 10, "frequent")
        .when(bucket < 14, "rare")
        .otherwise(F.col("id").cast("string"))
    )
    actual = find_frequent_values(
        spark.range(0, 500_000, numPartitions=16).select(value.alias("v")), ["v"], 0.01
    ).collect()
    assert [row.value for row in actual] == ["frequent"]
    assert actual[0].approx_lines == pytest.approx(5000, abs=250)


def test_samples_five_unbiased_lines_per_facility_regardless_of_partitioning(
    spark, folder, roll
):
    line_numbers = defaultdict(list)
    for line_no, facility in sorted(
        roll.select("line_no", facility_group_key()).collect()
    ):
        line_numbers[facility].append(line_no)
    sample = queries.audit_sample(spark, folder).collect()
    assert Counter(row.facility_name for row in sample) == {
        name: min(5, len(lines)) for name, lines in line_numbers.items()
    }
    assert all(
        row.facility_lines == len(line_numbers[row.facility_name]) for row in sample
    )
    centered_ranks = [
        (line_numbers[row.facility_name].index(row.line_no) + 0.5) / row.facility_lines
        - 0.5
        for row in sample
    ]
    assert abs(sum(centered_ranks)) <= 1.5 * sqrt(len(centered_ranks))
    repartitioned_sample = sample_per_facility(roll.repartition(7), 5).collect()
    assert {row.line_no for row in repartitioned_sample} == {
        row.line_no for row in sample
    }
