"""Test that the readiness report shuffles only keys and counts."""

from __future__ import annotations

from stowline.plans.migration import records, screening
from stowline.plans.migration.screening import validate_exports
from stowline.plans.quality.consistency import assess_readiness
from stowline.session import override_settings
from tests.support import make_large_exports, final_plan, measure_action


def test_readiness_does_not_shuffle_export_lines(spark):
    units_df, rentals_df = make_large_exports(spark)
    metrics = measure_action(
        spark,
        lambda: assess_readiness(
            validate_exports(units_df.where("unit_number <> '4'"), rentals_df)
        ).first(),
    )
    assert (metrics.result["roll_lines"], metrics.result["unknown_unit"]) == (
        4000,
        400,
    ) and metrics.shuffled_rows < 200


def capture_unit_joins(spark, monkeypatch, module, writer_name: str) -> list[str]:
    """Run the readiness report and return the unit-key joins in the plans of all DataFrames passed to the named writer."""
    original_writer = getattr(module, writer_name)
    plan_lines = []

    def capture_plan_and_write(df, **aggregates):
        plan_lines.extend(final_plan(df).splitlines())
        return original_writer(df, **aggregates)

    monkeypatch.setattr(module, writer_name, capture_plan_and_write)
    units_df, rentals_df = make_large_exports(spark)
    report = assess_readiness(
        validate_exports(units_df.where("unit_number <> '4'"), rentals_df)
    ).first()
    assert (report["unit_lines"], report["roll_lines"], report["unknown_unit"]) == (
        9,
        4000,
        400,
    )
    return [line for line in plan_lines if "Join" in line and "unit_number" in line]


def test_listed_units_are_not_broadcast_regardless_of_file_size(spark, monkeypatch):
    joins = capture_unit_joins(spark, monkeypatch, screening, "materialize_measuring")
    assert joins and not any("Broadcast" in join for join in joins)


def test_unknown_units_over_threshold_are_not_broadcast_regardless_of_file_size(
    spark, monkeypatch
):
    monkeypatch.setattr(screening, "MAX_BROADCAST_BYTES", 0)
    joins = capture_unit_joins(spark, monkeypatch, records, "materialize")
    assert joins and not any("Broadcast" in join for join in joins)


def test_unit_keys_are_deduplicated_before_shuffle_even_with_few_units(spark):
    def run_report():
        with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
            return assess_readiness(
                validate_exports(*make_large_exports(spark))
            ).first()

    metrics = measure_action(spark, run_report)
    assert (metrics.result["roll_lines"], metrics.result["ready"]) == (
        4000,
        True,
    ) and metrics.shuffled_rows < 200
