"""Streaming jobs that maintain rentals, tenants and arrears alerts from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.model import RENTAL_NATURAL_KEY, TENANT, TENANT_NATURAL_KEY
from stowline.operators.dedup import first_occurrences, latest_per_key
from stowline.operators.joins import lookup_join, union_by_name
from stowline.operators.merge import get_max_key
from stowline.operators.ordering import OrderedGroups, number_rows, previous
from stowline.plans.migration.records import with_contacts
from stowline.plans.upkeep.feed import STATE_COLUMNS, parse_feed_rentals
from stowline.sources.scratch import materialize
from stowline.sources.store import Store, Transaction
from stowline.streaming.sinks import start_writing
from stowline.streaming.tables import HistoryTable, KeyedTable

# Sort order for a rental's lines; the last line is its current state.
FEED_ORDER = ("exported_at", "feed_id")

LATEST_RENTALS = KeyedTable("latest_rentals", RENTAL_NATURAL_KEY, order=FEED_ORDER)

_BALANCE_HISTORY = HistoryTable("rental_balances", RENTAL_NATURAL_KEY)
_ALERTS = KeyedTable(
    "arrears_alerts", ("feed_id", *RENTAL_NATURAL_KEY), sought_by=RENTAL_NATURAL_KEY
)
_TENANT_INDEX = HistoryTable("tenant_index", TENANT_NATURAL_KEY)


def upsert_rentals(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each rental's latest state. The table orders lines by export time, so the query is stateless."""
    rentals_df = parse_feed_rentals(feed).select(
        *RENTAL_NATURAL_KEY, "feed_id", "exported_at", *STATE_COLUMNS
    )

    def upsert_batch(batch_df: DataFrame, change: Transaction) -> None:
        LATEST_RENTALS.upsert(
            latest_per_key(batch_df, RENTAL_NATURAL_KEY, FEED_ORDER), change
        )

    LATEST_RENTALS.create(store, like=rentals_df)
    return start_writing(rentals_df, store, "upsert_rentals", upsert_batch, every)


def register_tenants(
    feed: DataFrame, target: Store, every: str | None = None
) -> StreamingQuery:
    """Append new tenants from the feed to ``target``, with stable surrogate keys that continue the existing sequence."""
    target.create({TENANT.name: TENANT.ddl})
    return start_writing(
        with_contacts(feed).select(*TENANT_NATURAL_KEY),
        target,
        "register_tenants",
        get_or_create_tenants,
        every,
    )


def get_or_create_tenants(people: DataFrame, change: Transaction) -> DataFrame:
    """Return the lowest ``tenantid`` for each distinct person in ``people``, inserting any missing tenants.

    Lookups use a tenant index, and the maximum key is cached in the manifest notes. The tenant table is
    rescanned to rebuild both only when another job has modified it.
    """
    index_metadata = change.notes.get(_TENANT_INDEX.name, {})
    if index_metadata.get("folders") != sorted(change.tables[TENANT.name].folders):
        _TENANT_INDEX.replace(change.read(TENANT.name), change)
        index_metadata = {"highest": get_max_key(change.read(TENANT.name), TENANT.key)}
    existing_df = materialize(
        first_occurrences(
            _TENANT_INDEX.read(change, only=people), TENANT_NATURAL_KEY, TENANT.key
        )
    )
    unmatched_df = lookup_join(
        people.select(*TENANT_NATURAL_KEY).distinct(),
        existing_df,
        TENANT_NATURAL_KEY,
        "anti",
        nulls_match=True,
    )
    new_df = number_rows(
        unmatched_df, TENANT_NATURAL_KEY, TENANT.key, after=index_metadata["highest"]
    )
    max_key = index_metadata["highest"] + change.append(TENANT.name, new_df)
    _TENANT_INDEX.append(new_df, change)
    change.limit_folders(TENANT.name)
    change.notes[_TENANT_INDEX.name] = {
        "folders": sorted(change.tables[TENANT.name].folders),
        "highest": max_key,
    }
    return existing_df.unionByName(new_df)


def alert_arrears(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each line where a rental ``entered`` arrears or was ``cleared``.

    A late-arriving line can add or retract alerts anywhere in a rental's history, so the full history is needed.
    It is stored in a table rather than in per-key state, where a hot key's history would have to fit in memory.
    Each batch recomputes the alerts for the affected rentals.
    """
    valid_df = parse_feed_rentals(feed).dropna(
        subset=["exported_at", "current_rent_owed"]
    )
    balances_df = valid_df.select(
        "feed_id", *RENTAL_NATURAL_KEY, "exported_at", "current_rent_owed"
    )

    def update_alerts(batch_df: DataFrame, change: Transaction) -> None:
        _BALANCE_HISTORY.append(batch_df, change)
        recomputed_df = detect_arrears_changes(
            _BALANCE_HISTORY.read(change, only=batch_df)
        )
        existing_df = _ALERTS.read(change, only=batch_df).withColumnRenamed(
            "change", "raised"
        )
        comparison_df = (
            union_by_name([recomputed_df, existing_df])
            .groupBy(*balances_df.columns)
            .agg(F.max("change").alias("change"), F.max("raised").alias("raised"))
        )
        # An alert that no longer applies gets a null "change" value, which acts as a tombstone.
        _ALERTS.upsert(
            comparison_df.where("NOT change <=> raised").drop("raised"), change
        )

    _BALANCE_HISTORY.create(store, like=balances_df)
    _ALERTS.create(store, like=balances_df.withColumn("change", F.lit("")))
    return start_writing(balances_df, store, "alert_arrears", update_alerts, every)


def read_arrears_alerts(store: Store) -> DataFrame:
    """Read the alerts raised by ``alert_arrears``, excluding retracted ones."""
    return _ALERTS.read(store).where("change IS NOT NULL")


def detect_arrears_changes(balances_df: DataFrame) -> DataFrame:
    """Return the lines whose arrears status differs from the previous line for the same rental."""
    deduplicated_df = latest_per_key(
        balances_df, [*RENTAL_NATURAL_KEY, "exported_at"], ["feed_id"]
    )
    is_owing = F.col("current_rent_owed") > 0
    lagged_df = (
        OrderedGroups.of(deduplicated_df, RENTAL_NATURAL_KEY, ["exported_at"])
        .with_running(was_owing=previous(is_owing))
        .rows()
    )
    transitions_df = lagged_df.where(is_owing != F.coalesce("was_owing", F.lit(False)))
    return transitions_df.select(
        *balances_df.columns,
        F.when(is_owing, "entered").otherwise("cleared").alias("change"),
    )
