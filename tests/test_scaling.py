"""Tests for properties that only matter on a cluster: scan pruning, shuffles and task retries."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stowline.catalog import discover_queries
from stowline.operators.graph import find_roots
from stowline.operators.joins import filter_by_batch_keys
from stowline.operators.ordering import number_rows, slice_bounds
from stowline.operators.partitioning import (
    repartition_before_explode,
    ensure_min_parallelism,
)
from stowline.session import override_settings
from stowline.sources.scratch import materialize, scratch_path, scratch_scope
from tests.support import data_folder, final_plan, collect_tuples


def get_query_plan(spark, name: str) -> str:
    return final_plan(discover_queries()[name](spark, data_folder("sf0.001")))


@pytest.mark.parametrize(
    "name", ["parse_dimensions", "parse_rental_dates", "clean_tenant_contacts"]
)
def test_cleaning_uses_single_codegen_stage_without_shuffle(spark, name):
    plan = get_query_plan(spark, name)
    assert (
        set(re.findall(r"\*\((\d+)\)", plan)) == {"1"}
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_query_plan(spark, "audit_phone_digits")
    assert (
        "ReadSchema: struct<line_no:bigint,phone:string>" in plan
        and "PushedFilters: [IsNotNull(phone)" in plan
    )


def test_paid_invoices_are_filtered_out_before_deduplication(spark):
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThan\(invoicebalance",
        get_query_plan(spark, "receivables_aging"),
    )


def test_units_without_rent_are_filtered_out_before_deduplication(spark):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            r"PushedFilters: \[[^\]]*GreaterThan\(monthlyrent",
            get_query_plan(spark, "rent_per_area"),
        )


def test_foreign_key_check_deduplicates_only_orphans(spark):
    plan = get_query_plan(spark, "check_foreign_keys")
    assert plan.rindex("Aggregate") < plan.index("Union")


def test_number_rows_with_explicit_bounds_evaluates_input_once(spark):
    evaluations = spark.sparkContext.accumulator(0)

    @F.udf("bigint", useArrow=False)
    def count_calls(value: int) -> int:
        evaluations.add(1)
        return value

    df = spark.range(2**62, 2**62 + 500_000, 1000)
    numbered = number_rows(
        df.select(count_calls("id").alias("id")),
        ["id"],
        "n",
        bounds=slice_bounds(df, "id"),
    )
    assert collect_tuples(numbered, "n") == [
        (step + 1, 2**62 + 1000 * step) for step in range(500)
    ]
    assert evaluations.value == 500


def test_each_graph_iteration_deletes_previous_scratch_data(spark):
    with scratch_scope(spark):
        roots = find_roots(
            spark.range(1, 9).selectExpr("id AS node", "id - 1 AS parent")
        )
        assert roots.where("root = 0").count() == 8
        assert len(list(Path(scratch_path(spark, "any")).parent.iterdir())) == 1


@pytest.mark.parametrize(
    "name",
    [
        "tenant_statements",
        "unit_vacancy_gaps",
        "rental_change_history",
        "rent_per_area",
    ],
)
def test_windows_partition_by_slice_not_whole_group(spark, name):
    partition_keys = re.findall(
        r"windowspecdefinition\((\w+)", get_query_plan(spark, name)
    )
    assert partition_keys and set(partition_keys) == {"_slice"}


def test_filter_on_parsed_dates_does_not_repeat_parsing(spark):
    assert get_query_plan(spark, "audit_end_dates").count("regexp_replace") == 2


def test_input_is_repartitioned_only_below_min_parallelism(spark):
    few_partitions = spark.range(100, numPartitions=1)
    many_partitions = spark.range(100, numPartitions=50)
    assert (
        ensure_min_parallelism(few_partitions, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert ensure_min_parallelism(many_partitions, "id") is many_partitions


def test_repartition_before_explode_is_not_coalesced(spark):
    assert (
        repartition_before_explode(
            spark.range(100).selectExpr("id % 9 AS k").distinct(), "k"
        ).rdd.getNumPartitions()
        == 8
    )


def test_small_batch_is_broadcast_without_shuffling_table(spark):
    table = spark.range(5_000_000).withColumn("other", F.lit(0))
    batch = materialize(spark.range(3))
    plan = final_plan(filter_by_batch_keys(table, batch, ["id"]))
    assert (
        plan.index("BroadcastHashJoin") < plan.index("Range") < plan.index("Exchange")
    )


def test_task_retries_preserve_dense_keys_and_row_count(spark, store, many_slices):
    @F.udf("bigint", useArrow=False)
    def fail_first_attempt(value: int) -> int:
        if value % 250 == 249 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return value

    numbered = number_rows(
        spark.range(2000).select(fail_first_attempt("id").alias("id")), ["id"], "n"
    )
    assert store.write("t", numbered.withColumn("id", fail_first_attempt("id"))) == 2000
    assert collect_tuples(store.read("t"), "n") == [
        (value + 1, value) for value in range(2000)
    ]
