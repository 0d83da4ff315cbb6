"""Feed ingestion: deduplication, staging and data quality monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.functions.dates import parse_date
from stowline.functions.numbers import is_unparseable_number, parse_number
from stowline.functions.text import empty_to_null
from stowline.model import RENT_ROLL, UNIT_NATURAL_KEY
from stowline.plans.migration.records import (
    facility_group_key,
    has_bad_number,
    decode_parseable_lines,
)
from stowline.plans.quality.consistency import find_unmatched_rentals
from stowline.sources.scratch import materialize
from stowline.sources.store import Store
from stowline.streaming.sinks import start_appending, start_writing
from stowline.streaming.tables import KeyedTable

STAGED_FEED_TABLE = "raw_feed"
FEED_QUARANTINE_TABLE = "raw_feed_quarantine"
DISTINCT_LINES_TABLE = "distinct_feed_lines"
UNKNOWN_UNIT_ALERTS_TABLE = "unknown_unit_alerts"
DAILY_QUALITY = KeyedTable("daily_feed_quality", ("facility_name", "export_day"))

LATE_AFTER_HOURS = 1

_DEDUP_SALT_BUCKETS = 1024


def stage_feed(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Decode and stage each line exactly once. Lines with an unparseable number are quarantined unchanged instead."""

    def route_lines(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            STAGED_FEED_TABLE: decode_parseable_lines(batch_df, RENT_ROLL),
            FEED_QUARANTINE_TABLE: batch_df.where(has_bad_number(batch_df, RENT_ROLL)),
        }

    return start_appending(feed, store, "stage_feed", route_lines, every)


def deduplicate_feed(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each distinct line once. The state store holds SHA-256 digests rather than the full text.

    Streaming deduplication has no partial aggregation before the shuffle. A salted first pass reduces the
    copies of a heavily duplicated line, so that they do not all land in one skewed task.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*RENT_ROLL.columns)), 256)).alias(
        "digest"
    )
    salt = F.pmod(F.hash("feed_id"), F.lit(_DEDUP_SALT_BUCKETS)).alias("salt")
    deduplicated_df = (
        feed.select("exported_at", *RENT_ROLL.columns, digest, salt)
        .dropDuplicates(["exported_at", "digest", "salt"])
        .dropDuplicates(["exported_at", "digest"])
        .drop("digest", "salt")
    )
    return start_appending(
        deduplicated_df,
        store,
        "drop_resent_lines",
        lambda df: {DISTINCT_LINES_TABLE: df},
        every,
    )


def alert_unknown_units(
    feed: DataFrame, units_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append an alert, with its cause, for each line that matches no staged unit in ``units_df``."""
    unit_keys_df = materialize(units_df.select(*UNIT_NATURAL_KEY).distinct())

    def build_alerts(batch_df: DataFrame) -> dict[str, DataFrame]:
        keyed_df = batch_df.select(
            F.struct("feed_id", *UNIT_NATURAL_KEY).alias("line"),
            empty_to_null(F.col("facility_name")).alias("facility_name"),
            parse_number(F.col("unit_number"), "int").alias("unit_number"),
        )
        cause = F.when(
            is_unparseable_number(F.col("line.unit_number"), "int"), "bad_number"
        ).otherwise(F.col("cause"))
        return {
            UNKNOWN_UNIT_ALERTS_TABLE: find_unmatched_rentals(
                keyed_df, unit_keys_df
            ).select("line.*", cause.alias("cause"))
        }

    return start_appending(
        feed.select("feed_id", *UNIT_NATURAL_KEY),
        store,
        "alert_unknown_units",
        build_alerts,
        every,
    )


def monitor_daily_quality(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of total, late and unparseable lines per facility and export day."""
    export_day = (
        F.coalesce("exported_at", "received_at").cast("date").alias("export_day")
    )
    is_late = F.col("received_at") > F.timestamp_add(
        "HOUR", F.lit(LATE_AFTER_HOURS), F.col("exported_at")
    )
    has_bad_start_date = (F.col("rent_start_date") != "") & parse_date(
        F.col("rent_start_date")
    ).isNull()
    counts_df = feed.groupBy(facility_group_key(), export_day).agg(
        F.count("*").alias("lines"),
        F.count_if(is_late).alias("late_lines"),
        F.count_if(has_bad_number(feed, RENT_ROLL)).alias("bad_number_lines"),
        F.count_if(has_bad_start_date).alias("bad_start_lines"),
    )
    DAILY_QUALITY.create(store, like=counts_df)
    return start_writing(
        counts_df,
        store,
        "monitor_daily_quality",
        DAILY_QUALITY.upsert,
        every,
        output_mode="update",
    )
