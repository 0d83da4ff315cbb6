"""Process the rent-roll change feed, where each record holds the full new state of a rental.

A rental's natural key is its facility name, unit number and start date. Records are ordered by event time (when the
legacy system exported them), never by arrival time, so loads are idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.model import RENT_ROLL, RENTAL_NATURAL_KEY
from stowline.operators.dedup import latest_per_key
from stowline.operators.joins import lookup_join
from stowline.operators.ordering import OrderedGroups, following, previous, total
from stowline.operators.partitioning import filter_without_pushdown, add_codegen_barrier
from stowline.plans.migration.records import (
    filter_valid_records,
    decode_for_validation,
    materialize_with_reason,
    decode_parseable_lines,
    with_dates,
)
from stowline.session import run_concurrently
from stowline.sources.scratch import scratch_scope
from stowline.sources.store import Store

RENTALS_TABLE = "rentals"
QUARANTINE_TABLE = "rentals_quarantine"

TERM_COLUMNS = ("enddate", "monthly_rent", "current_rent_owed")
STATE_COLUMNS = ("first_name", "last_name", "phone", "email", *TERM_COLUMNS)

# Feed records take precedence over export records. Ties go to the latest export time, then the highest line ID.
_PRECEDENCE_COLUMNS = ("from_feed", "exported_at", "line_id")


def parse_feed_rentals(feed: DataFrame) -> DataFrame:
    """Decode a batch or streaming feed and parse its dates, keeping parseable records with a complete rental key."""
    return filter_without_pushdown(
        with_dates(add_codegen_barrier(decode_parseable_lines(feed, RENT_ROLL))),
        _has_rental_key(),
    )


def merge_rent_roll(store: Store, rent_roll_lines: DataFrame) -> None:
    """Merge an export into the rentals table, creating it if needed. State from the feed is never overwritten."""
    source_columns = {
        "line_id": F.col("line_no"),
        "from_feed": F.lit(False),
        "exported_at": F.lit(None).cast("timestamp_ntz"),
    }
    _merge_rental_lines(store, rent_roll_lines.withColumns(source_columns))


def merge_feed(store: Store, feed: DataFrame) -> None:
    """Merge feed records into the rentals table, creating it if needed."""
    _merge_rental_lines(
        store, feed.withColumns({"line_id": F.col("feed_id"), "from_feed": F.lit(True)})
    )


def read_current_rentals(store: Store) -> DataFrame:
    """Return each rental's state and whether the feed ``inserted`` it, ``updated`` it or ``kept`` it as exported."""
    action = (
        F.when(~F.col("in_export"), "inserted")
        .when(F.col("from_feed"), "updated")
        .otherwise("kept")
    )
    return store.read(RENTALS_TABLE).select(
        *RENTAL_NATURAL_KEY, *STATE_COLUMNS, action.alias("action")
    )


def roll_back(store: Store, version: int) -> DataFrame:
    """Restore the store to an earlier version and return the rentals that were ``removed`` or ``restored``."""
    before_rollback = store.read(RENTALS_TABLE).select(
        *RENTAL_NATURAL_KEY, F.struct(*TERM_COLUMNS).alias("undone")
    )
    store.restore(version)
    after_rollback = store.read(RENTALS_TABLE).select(
        *RENTAL_NATURAL_KEY, F.struct(*TERM_COLUMNS).alias("restored")
    )
    changed = before_rollback.join(
        after_rollback, list(RENTAL_NATURAL_KEY), "left"
    ).where("NOT undone <=> restored")
    return changed.select(
        *RENTAL_NATURAL_KEY,
        F.when(F.isnull("restored"), "removed").otherwise("restored").alias("action"),
        "restored.*",
        F.col("undone.current_rent_owed").alias("undone_rent_owed"),
    )


def build_change_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each rental's end date, rent and amount owed, effective-dated by export time."""
    timestamped = parse_feed_rentals(feed.where("exported_at IS NOT NULL"))
    lines = timestamped.select(
        *RENTAL_NATURAL_KEY,
        "exported_at",
        "feed_id",
        F.struct(*TERM_COLUMNS).alias("terms"),
    )
    deduplicated = latest_per_key(
        lines, [*RENTAL_NATURAL_KEY, "exported_at"], ["feed_id"]
    )
    versions = (
        OrderedGroups.of(deduplicated, RENTAL_NATURAL_KEY, ["exported_at"])
        .with_running(earlier_terms=previous(F.col("terms")))
        .where(~F.col("terms").eqNullSafe(F.col("earlier_terms")))
        .with_running(
            version_no=total(F.lit(1)), valid_to=following(F.col("exported_at"))
        )
        .rows()
    )
    return versions.select(
        *RENTAL_NATURAL_KEY,
        F.col("version_no").cast("int"),
        "terms.*",
        F.col("exported_at").alias("valid_from"),
        "valid_to",
    )


def _has_rental_key() -> Column:
    return (
        F.isnotnull("facility_name")
        & F.isnotnull("unit_number")
        & F.isnotnull("startdate")
    )


def _merge_rental_lines(store: Store, lines: DataFrame) -> None:
    reason = F.when(F.col("bad_number"), "bad_number").when(
        ~_has_rental_key(), "missing_key"
    )
    decoded = with_dates(decode_for_validation(lines, RENT_ROLL))

    with scratch_scope(store.spark), store.transaction() as txn:
        validated = materialize_with_reason(
            decoded, reason, [*RENTAL_NATURAL_KEY, *STATE_COLUMNS, *_PRECEDENCE_COLUMNS]
        )
        accepted = filter_valid_records(validated).withColumn(
            "in_export", ~F.col("from_feed")
        )
        rejected = validated.where("reason IS NOT NULL").select(
            *_PRECEDENCE_COLUMNS, "reason", "received.*"
        )
        txn.create(RENTALS_TABLE, accepted.schema)
        txn.create(QUARANTINE_TABLE, rejected.schema)
        combined = txn.read(RENTALS_TABLE).unionByName(accepted)
        latest = latest_per_key(
            combined,
            RENTAL_NATURAL_KEY,
            _PRECEDENCE_COLUMNS,
            in_export=F.bool_or("in_export"),
        )
        quarantined = txn.read(QUARANTINE_TABLE).select("from_feed", "line_id")
        run_concurrently(
            store.spark,
            lambda: txn.replace(RENTALS_TABLE, latest),
            lambda: txn.append(
                QUARANTINE_TABLE,
                lookup_join(rejected, quarantined, quarantined.columns, "anti"),
            ),
        )
