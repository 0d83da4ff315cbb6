"""Validate export lines against the target's constraints and assign rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.dates import DEFAULT_DATE_RULES, DateRules
from stowline.functions.numbers import overflows_money
from stowline.model import (
    FACILITY,
    RENT_ROLL,
    TENANT,
    TENANT_NATURAL_KEY,
    UNIT,
    UNIT_EXPORT,
    UNIT_NATURAL_KEY,
)
from stowline.operators.constraints import is_too_long
from stowline.operators.joins import lookup_join, union_by_name
from stowline.operators.sieve import BloomFilter, bloom_anti_join
from stowline.plans.migration.records import (
    RENTAL_COLUMNS,
    UNIT_COLUMNS,
    filter_valid_records,
    decode,
    decode_for_validation,
    materialize_with_reason,
    with_contacts,
    with_dates,
    with_dimensions,
)
from stowline.schema import Table
from stowline.sources.scratch import materialize_measuring, scratch_scope
from stowline.sources.store import Store

# In priority order: a line gets the first reason that applies.
REJECTION_REASONS = (
    "bad_number",
    "too_long",
    "bad_size",
    "out_of_range",
    "bad_start",
    "unknown_unit",
)

REJECTED_LINES_TABLE = "rejected_lines"

# Broadcast the rent roll's unmatched unit keys only if their estimated size is within this limit.
MAX_BROADCAST_BYTES = 8 << 20


@dataclass(frozen=True)
class ValidatedExports:
    """Cleaned records of both exports. Rejected records have a ``reason`` and their raw fields in ``received``."""

    units: DataFrame
    rentals: DataFrame

    @property
    def accepted_units(self) -> DataFrame:
        return filter_valid_records(self.units)

    @property
    def accepted_rentals(self) -> DataFrame:
        return filter_valid_records(self.rentals)

    @property
    def rejected(self) -> DataFrame:
        """The rejected lines of both exports: ``source``, ``line_no``, ``reason`` and the raw fields."""
        return union_by_name(
            df.where("reason IS NOT NULL").select(
                F.lit(export.name).alias("source"), "line_no", "reason", "received.*"
            )
            for export, df in ((UNIT_EXPORT, self.units), (RENT_ROLL, self.rentals))
        )


def validate_exports(
    unit_lines: DataFrame,
    rent_roll_lines: DataFrame,
    scope: Sequence[str] = (),
    dates: DateRules = DEFAULT_DATE_RULES,
) -> ValidatedExports:
    """Validate a pair of raw or staged exports. With ``scope`` columns, each group is validated independently.

    The result is materialized, so downstream steps read cleaned values instead of parsing the text again.
    """
    units = validate_units(unit_lines, scope)
    return ValidatedExports(
        units,
        validate_rentals(rent_roll_lines, filter_valid_records(units), scope, dates),
    )


def validate_units(lines: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return unit records with a rejection ``reason``, which is null for valid records."""
    units = with_dimensions(decode_for_validation(lines, UNIT_EXPORT))
    too_long = _any_too_long(FACILITY, name=F.col("facility_name")) | _any_too_long(
        UNIT, number=F.col("unit_number").cast("string"), unittype=F.col("unit_type")
    )
    reason = _first_rejection_reason(
        bad_number=F.col("bad_number"), too_long=too_long, bad_size=F.col("malformed")
    )
    return materialize_with_reason(units, reason, [*scope, "line_no", *UNIT_COLUMNS])


def validate_rentals(
    lines: DataFrame,
    accepted_units: DataFrame,
    scope: Sequence[str] = (),
    dates: DateRules = DEFAULT_DATE_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return rental records with the ``keep`` columns and a rejection ``reason``, which is null for valid records."""
    flagged_lines = _flag_unmatched_units(
        lines, accepted_units, [*scope, *UNIT_NATURAL_KEY]
    )
    rentals = with_dates(
        with_contacts(decode_for_validation(flagged_lines, RENT_ROLL)), dates
    )
    has_start_date = F.isnotnull("rent_start_date")
    reason = _first_rejection_reason(
        bad_number=F.col("bad_number"),
        too_long=_any_too_long(
            TENANT, **{name: F.col(name) for name in TENANT_NATURAL_KEY}
        ),
        out_of_range=overflows_money(F.col("monthly_rent"))
        | overflows_money(F.col("current_rent_owed")),
        bad_start=has_start_date & F.isnull("startdate"),
        unknown_unit=has_start_date & F.isnotnull("unlisted"),
    )
    return materialize_with_reason(
        rentals, reason, [*scope, *keep, "line_no", *RENTAL_COLUMNS]
    )


def write_valid_and_rejected_lines(
    audit_store: Store, unit_lines: DataFrame, rent_roll_lines: DataFrame
) -> None:
    """Write the rejected lines, with reasons, and each export's accepted lines to separate tables, keeping raw values."""
    with scratch_scope(audit_store.spark), audit_store.transaction() as txn:
        txn.replace(
            REJECTED_LINES_TABLE, validate_exports(unit_lines, rent_roll_lines).rejected
        )
        accepted_tables = {}
        for export, lines in ((UNIT_EXPORT, unit_lines), (RENT_ROLL, rent_roll_lines)):
            rejected = (
                txn.read(REJECTED_LINES_TABLE)
                .where(F.col("source") == export.name)
                .select("line_no")
            )
            accepted_tables[f"accepted_{export.name}"] = bloom_anti_join(
                lines, rejected, ["line_no"]
            )
        txn.replace_all(accepted_tables)


def _flag_unmatched_units(
    lines: DataFrame, units: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``unlisted``: true where a line has no match in ``units``, otherwise null.

    Only the join keys are shuffled. The few unmatched keys are then joined back to the lines on their raw values.
    The join strategy is explicit because Spark broadcasts by compressed size, and millions of keys fit into a few MB.
    """
    referenced_keys = decode(
        lines.dropDuplicates(key).withColumn("written", F.struct(*key)), RENT_ROLL
    ).select(*key, "written")
    unit_keys = units.select(*key, F.lit(True).alias("listed")).distinct()
    # Left join and filter: Spark may push an anti-join below the deduplication, and would then sort one key per line.
    unmatched = lookup_join(referenced_keys, unit_keys.hint("merge"), key).where(
        "listed IS NULL"
    )
    unmatched_keys, metrics = materialize_measuring(
        unmatched.select("written.*", F.lit(True).alias("unlisted")),
        size=F.sum(
            F.octet_length(
                F.concat_ws("", *(F.col(name).cast("string") for name in key))
            )
            + 64
        ),
    )
    if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES:
        return lookup_join(lines, F.broadcast(unmatched_keys), key, nulls_match=True)
    candidate_lines, matched_lines = BloomFilter.of(unmatched_keys, key).split(lines)
    return union_by_name(
        [
            lookup_join(
                candidate_lines, unmatched_keys.hint("merge"), key, nulls_match=True
            ),
            matched_lines,
        ]
    )


def _any_too_long(table: Table, **values: Column) -> Column:
    return reduce(
        or_,
        (
            is_too_long(values[field.name], field)
            for field in table.fields
            if field.name in values
        ),
    )


def _first_rejection_reason(**conditions: Column) -> Column:
    return F.coalesce(
        *(
            F.when(conditions[reason], reason)
            for reason in REJECTION_REASONS
            if reason in conditions
        )
    )
