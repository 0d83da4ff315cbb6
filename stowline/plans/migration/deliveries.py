"""Combine files from multiple operators into one table, or migrate each delivery independently.

All deliveries share one set of Spark jobs, with ``delivery_id`` in every key, so there is no per-delivery loop.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.errors import VerificationError
from stowline.functions.numbers import money_or_zero, sum_money
from stowline.model import (
    CONTRACT,
    EXPORTS,
    FACILITY,
    INVOICE,
    RENT_ROLL,
    TENANT,
    UNIT,
    UNIT_EXPORT,
)
from stowline.operators.joins import lookup_join, union_by_name
from stowline.operators.ordering import number_rows
from stowline.plans.migration.building import build_target
from stowline.plans.migration.screening import ValidatedExports, validate_exports
from stowline.schema import Export
from stowline.sources.csv_files import export_records
from stowline.sources.scratch import scratch_scope
from stowline.sources.store import Store

DELIVERY_KEY = "delivery_id"
OUTCOMES_TABLE = "delivery_outcome"
REJECTED_RECORDS_TABLE = "rejected_records"

# Maps each target table to its row count column in the report.
COUNT_COLUMNS = {
    FACILITY.name: "facilities",
    UNIT.name: "units",
    TENANT.name: "tenants",
    CONTRACT.name: "contracts",
    INVOICE.name: "invoices",
}


def combine_files(files: DataFrame, export: Export, store: Store) -> DataFrame:
    """Write all files of one export type to a single table of string fields, with an ``id`` in file order."""
    records = export_records(files, export, keep=["file_id", DELIVERY_KEY])
    with scratch_scope(store.spark):
        numbered = number_rows(records, ["file_id", "record_no"], "id")
        store.write(
            export.name,
            numbered.select(
                "file_id", "record_no", "id", DELIVERY_KEY, *export.columns
            ),
            "overwrite",
        )
    return store.read(export.name)


def migrate_deliveries(files: DataFrame, target: Store) -> None:
    """Migrate each delivery atomically, so that an invalid delivery does not block the others.

    Write the five target tables tagged with ``delivery_id``, each delivery's outcome, and the rejected records.
    """
    with scratch_scope(target.spark), target.transaction() as txn:
        validated = validate_exports(
            *(_parse_export_lines(files, export) for export in EXPORTS),
            scope=[DELIVERY_KEY],
        )
        txn.replace_all(
            {
                OUTCOMES_TABLE: _compute_delivery_outcomes(files, validated),
                REJECTED_RECORDS_TABLE: validated.rejected,
            }
        )
        valid_deliveries = (
            txn.read(OUTCOMES_TABLE).where("outcome = 'loaded'").select(DELIVERY_KEY)
        )
        units = lookup_join(
            validated.accepted_units, valid_deliveries, [DELIVERY_KEY], "semi"
        )
        rentals = lookup_join(
            validated.accepted_rentals, valid_deliveries, [DELIVERY_KEY], "semi"
        )
        built_tables = build_target(units, rentals, scope=[DELIVERY_KEY])
        txn.replace_all(built_tables)
        stored_tables = {name: txn.read(name) for name in built_tables}
        if (
            not _compute_delivery_totals(built_tables)
            .exceptAll(_compute_delivery_totals(stored_tables))
            .isEmpty()
        ):
            raise VerificationError(
                "a delivery's stored rows differ from those built for it"
            )


def build_delivery_report(target: Store) -> DataFrame:
    """Report each delivery's outcome, stored row count per table, and total amount owed on its contracts."""
    tables = target.read_all()
    report = (
        tables[OUTCOMES_TABLE]
        .join(_compute_delivery_totals(tables), DELIVERY_KEY, "left")
        .fillna(0, list(COUNT_COLUMNS.values()))
    )
    return report.withColumn("total_owed", money_or_zero(F.col("total_owed")))


def _parse_export_lines(files: DataFrame, export: Export) -> DataFrame:
    """Parse files into export lines. ``line_no`` is only a sort key, so a (file, record) struct avoids row numbering."""
    records = export_records(files, export, keep=["file_id", DELIVERY_KEY])
    return records.select(
        DELIVERY_KEY, F.struct("file_id", "record_no").alias("line_no"), *export.columns
    )


def _compute_delivery_outcomes(
    files: DataFrame, validated: ValidatedExports
) -> DataFrame:
    files_and_records = union_by_name(
        [
            files.select(DELIVERY_KEY, "kind"),
            validated.units.select(
                DELIVERY_KEY,
                "reason",
                F.lit(UNIT_EXPORT.file_kind).alias("record_kind"),
            ),
            validated.rentals.select(
                DELIVERY_KEY, "reason", F.lit(RENT_ROLL.file_kind).alias("record_kind")
            ),
        ]
    )
    min_file_count, min_record_count = (
        F.least(
            *(F.count_if(F.col(kind_column) == export.file_kind) for export in EXPORTS)
        )
        for kind_column in ("kind", "record_kind")
    )
    outcome = (
        F.when(
            (min_file_count == 0) | (F.count_if(F.col("reason") == "bad_number") > 0),
            "staging_failed",
        )
        .when(min_record_count == 0, "empty")
        .when(F.count("reason") > 0, "invalid")
        .otherwise("loaded")
    )
    return files_and_records.groupBy(DELIVERY_KEY).agg(outcome.alias("outcome"))


def _compute_delivery_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    all_rows = union_by_name(
        tables[name].withColumn("table_name", F.lit(name)) for name in COUNT_COLUMNS
    )
    return all_rows.groupBy(DELIVERY_KEY).agg(
        *(
            F.count_if(F.col("table_name") == name).alias(column)
            for name, column in COUNT_COLUMNS.items()
        ),
        sum_money("currentamountowed").alias("total_owed"),
    )
