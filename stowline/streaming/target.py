"""Incrementally update a migrated target from the rent-roll feed.

New tenants, contracts and invoices are appended to their tables. Updating those tables in place would rewrite
the whole target in every micro-batch, so updates go to a contract ledger instead, in the same transaction.
``read_current_target`` merges the ledger on read, and ``compact_target`` writes it into the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.errors import CheckpointMismatchError, VerificationError
from stowline.functions.dates import DEFAULT_DATE_RULES, DateRules
from stowline.functions.numbers import as_money, parse_number
from stowline.model import (
    CONTRACT,
    FACILITY,
    INVOICE,
    RENTAL_NATURAL_KEY,
    TARGET_TABLES,
    TENANT,
    TENANT_NATURAL_KEY,
    UNIT,
    UNIT_NATURAL_KEY,
)
from stowline.operators.constraints import conform_to_schema
from stowline.operators.dedup import first_occurrences, latest_per_key
from stowline.operators.joins import lookup_join, union_by_name
from stowline.operators.merge import get_max_key
from stowline.operators.ordering import number_rows
from stowline.operators.ranks import bitmap_difference
from stowline.operators.sieve import BloomFilter, bloom_anti_join
from stowline.plans.migration.building import (
    build_invoices,
    deduplicate_units,
    with_unit_natural_keys,
)
from stowline.plans.migration.screening import validate_rentals
from stowline.sources.scratch import materialize, scratch_scope
from stowline.sources.store import Store, Transaction, verify_count
from stowline.streaming.rentals import FEED_ORDER, get_or_create_tenants
from stowline.streaming.sinks import start_writing
from stowline.streaming.tables import HistoryTable, KeyedTable

FEED_REJECTS_TABLE = "feed_rejects"

_UNIT_INDEX = HistoryTable("unit_index", UNIT_NATURAL_KEY)
_CONTRACT_INDEX = HistoryTable("contract_index", (UNIT.key, "startdate"))
_LEDGER = KeyedTable(
    "contract_ledger", (*RENTAL_NATURAL_KEY, CONTRACT.key), sought_by=RENTAL_NATURAL_KEY
)
_IMMUTABLE_COLUMNS = (CONTRACT.key, INVOICE.key, UNIT.key, "monthlyrent", "migrated")
_TERM_COLUMNS = ("enddate", "currentamountowed", *FEED_ORDER)
_MUTABLE_TABLES = (CONTRACT, INVOICE)


def upsert_feed_into_target(
    feed: DataFrame,
    target: Store,
    trigger_interval: str | None = None,
    date_rules: DateRules = DEFAULT_DATE_RULES,
) -> StreamingQuery:
    """Upsert each rental's latest feed record into its contracts and their first invoices.

    A migrated contract keeps its unit and tenant. Records that fail migration validation or have no start date
    go to ``feed_rejects`` with a reason. No other job may modify the contracts while the feed is being consumed.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        _require_unchanged(txn)
        unit_keys = batch_df.select(
            "facility_name",
            parse_number(F.col("unit_number"), "int").alias("unit_number"),
        )
        units = materialize(_UNIT_INDEX.read(txn, only=unit_keys))
        validated = validate_rentals(
            batch_df.withColumn("line_no", F.col("feed_id")),
            units,
            dates=date_rules,
            keep=FEED_ORDER,
        )
        flagged = validated.withColumn(
            "reason", F.coalesce("reason", F.when(F.isnull("startdate"), "no_start"))
        )
        reasons = flagged.select("feed_id", "reason").dropna()
        txn.append(
            FEED_REJECTS_TABLE,
            BloomFilter.of(reasons, ["feed_id"])
            .possible(batch_df)
            .join(reasons, "feed_id"),
        )
        valid_df = flagged.where("reason IS NULL").withColumn(
            "currentamountowed", as_money(F.col("current_rent_owed"))
        )
        rentals = valid_df.select(
            *RENTAL_NATURAL_KEY, *TENANT_NATURAL_KEY, *_TERM_COLUMNS
        )
        _upsert_latest_rentals(
            materialize(latest_per_key(rentals, RENTAL_NATURAL_KEY, FEED_ORDER)),
            units,
            txn,
        )

    with target.transaction() as txn:
        if not txn.has(_LEDGER.name):
            txn.create(FEED_REJECTS_TABLE, feed.withColumn("reason", F.lit("")).schema)
            _initialize_ledger(txn)
        _require_unchanged(txn)
    return start_writing(
        feed, target, "feed_into_target", process_batch, trigger_interval
    )


def read_current_target(source: Store | Transaction) -> dict[str, DataFrame]:
    """Return the five target tables by name, read from one snapshot with all feed changes applied."""
    snapshot = (
        Transaction(source, source.manifest()) if isinstance(source, Store) else source
    )
    tables = {table.name: snapshot.read(table.name) for table in TARGET_TABLES}
    # The ledger is stale once another job has replaced the tables.
    if snapshot.has(_LEDGER.name) and set(
        snapshot.notes[_LEDGER.name]["folders"]
    ) <= set(_list_table_folders(snapshot)):
        updates = build_invoices(_read_ledger_contracts(snapshot))
        for table in (
            () if snapshot.notes[_LEDGER.name].get("folded") else _MUTABLE_TABLES
        ):
            unchanged = tables[table.name].join(
                updates.select(table.key), table.key, "anti"
            )
            tables[table.name] = unchanged.unionByName(
                conform_to_schema(updates, table)
            )
    return tables


def compact_target(target: Store) -> None:
    """Rewrite contracts and invoices with the ledger applied, for readers that bypass ``read_current_target``."""
    with scratch_scope(target.spark), target.transaction() as txn:
        _require_unchanged(txn)
        updates = build_invoices(materialize(_read_ledger_contracts(txn)))
        tables = {}
        for table in _MUTABLE_TABLES:
            unchanged = bloom_anti_join(txn.read(table.name), updates, [table.key])
            tables[table.name] = unchanged.unionByName(
                conform_to_schema(updates, table)
            )
        txn.replace_all(tables)
        _record_table_metadata(txn, txn.notes[_LEDGER.name]["highest"], folded=True)


def get_feed_outcomes(target: Store) -> DataFrame:
    """Return each feed rental's action (``updated`` or ``inserted``) and its first contract as stored."""
    tables = read_current_target(target)
    rentals = materialize(
        _read_ledger_contracts(target)
        .groupBy(*RENTAL_NATURAL_KEY)
        .agg(
            F.when(F.bool_or("migrated"), "updated")
            .otherwise("inserted")
            .alias("action"),
            F.count("*").alias("contracts"),
            F.min(CONTRACT.key).alias(CONTRACT.key),
            F.min_by(INVOICE.key, CONTRACT.key).alias(INVOICE.key),
        )
    )
    contracts, invoices = (
        BloomFilter.of(rentals, [table.key]).possible(tables[table.name])
        for table in _MUTABLE_TABLES
    )
    tenants = BloomFilter.of(contracts, [TENANT.key]).possible(tables[TENANT.name])
    invoiced = rentals.join(contracts.drop("startdate"), CONTRACT.key).join(
        invoices.drop(CONTRACT.key), INVOICE.key
    )
    return lookup_join(invoiced, tenants, [TENANT.key]).select(
        *(
            *RENTAL_NATURAL_KEY,
            "action",
            "contracts",
            CONTRACT.key,
            UNIT.key,
            *TENANT_NATURAL_KEY,
        ),
        *("enddate", "currentamountowed", *INVOICE.columns[2:]),
    )


def _read_ledger_contracts(source: Store | Transaction) -> DataFrame:
    """Return the current ledger row for each contract that the feed has inserted or updated."""
    return _LEDGER.read_where(source, F.isnotnull("feed_id"))


def _initialize_ledger(txn: Transaction) -> None:
    """Index the migrated units and contracts and create an empty ledger. Only this step scans the whole target."""
    units = with_unit_natural_keys(txn.read(UNIT.name), txn.read(FACILITY.name))
    _UNIT_INDEX.replace(units.select(*UNIT_NATURAL_KEY, UNIT.key, "monthlyrent"), txn)
    invoiced = _with_first_invoices(txn.read(CONTRACT.name), txn.read(INVOICE.name))
    keys = invoiced.select(*_CONTRACT_INDEX.key, CONTRACT.key, INVOICE.key, TENANT.key)
    verify_count(
        _CONTRACT_INDEX.name,
        txn.tables[CONTRACT.name].rows,
        _CONTRACT_INDEX.replace(keys, txn),
    )
    _LEDGER.upsert(
        _select_ledger_columns(
            _with_ledger_defaults(lookup_join(invoiced, units, [UNIT.key]))
        ).limit(0),
        txn,
    )
    _record_table_metadata(
        txn,
        {
            table.key: get_max_key(txn.read(table.name), table.key)
            for table in _MUTABLE_TABLES
        },
    )


def _with_first_invoices(contracts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add each contract's lowest ``invoiceid``. A load sets it to the contract key, so only mismatches need a join."""
    if bitmap_difference(contracts, invoices, CONTRACT.key).count():
        raise VerificationError(
            "the feed needs a migrated target, in which every contract has an invoice"
        )
    mismatch_filter = BloomFilter.of(
        invoices.where(F.col(INVOICE.key) != F.col(CONTRACT.key)), [CONTRACT.key]
    )
    first_invoices = first_occurrences(
        mismatch_filter.possible(invoices), [CONTRACT.key], INVOICE.key
    )
    needs_join, same_key = mismatch_filter.split(contracts)
    return union_by_name(
        [
            same_key.withColumn(INVOICE.key, F.col(CONTRACT.key)),
            needs_join.join(first_invoices, CONTRACT.key),
        ]
    )


def _lookup_contracts(
    rentals: DataFrame, units: DataFrame, txn: Transaction
) -> DataFrame:
    """Look up the rentals' contracts in the ledger, falling back to the index for rentals new to the feed."""
    ledger_rows = materialize(_LEDGER.read(txn, only=rentals))
    # A ledger initialized without an index already contains the migrated contracts.
    if not txn.has(_CONTRACT_INDEX.name):
        return ledger_rows
    unmatched = lookup_join(
        rentals.select(*RENTAL_NATURAL_KEY),
        ledger_rows.select(*RENTAL_NATURAL_KEY),
        RENTAL_NATURAL_KEY,
        "anti",
    )
    lookup_keys = materialize(lookup_join(unmatched, units, UNIT_NATURAL_KEY, "inner"))
    migrated = lookup_join(
        _CONTRACT_INDEX.read(txn, only=lookup_keys),
        lookup_keys,
        _CONTRACT_INDEX.key,
        "inner",
    )
    return union_by_name([ledger_rows, materialize(_with_ledger_defaults(migrated))])


def _with_ledger_defaults(migrated: DataFrame) -> DataFrame:
    null_feed_columns = (
        "CAST(NULL AS timestamp_ntz) AS exported_at",
        "CAST(NULL AS bigint) AS feed_id",
    )
    return migrated.selectExpr("*", "TRUE AS migrated", *null_feed_columns)


def _upsert_latest_rentals(
    latest_rentals: DataFrame, units: DataFrame, txn: Transaction
) -> None:
    existing = _lookup_contracts(latest_rentals, units, txn)
    current_state = existing.groupBy(*RENTAL_NATURAL_KEY).agg(
        F.max(F.struct(*FEED_ORDER)).alias("held"),
        F.bool_or("migrated").alias("keeps_tenant"),
    )
    with_state = lookup_join(latest_rentals, current_state, RENTAL_NATURAL_KEY)
    newer = materialize(
        with_state.where(F.isnull("held") | (F.struct(*FEED_ORDER) > F.col("held")))
    )
    tenants = get_or_create_tenants(newer.where("keeps_tenant IS NOT TRUE"), txn)
    changes = lookup_join(newer, tenants, TENANT_NATURAL_KEY, nulls_match=True)

    immutable_df = existing.select(
        *RENTAL_NATURAL_KEY,
        *_IMMUTABLE_COLUMNS,
        F.when(F.col("migrated"), F.col(TENANT.key)).alias("kept_tenant"),
    )
    updates = lookup_join(immutable_df, changes, RENTAL_NATURAL_KEY, "inner")
    updates = updates.withColumn(TENANT.key, F.coalesce("kept_tenant", TENANT.key))
    max_keys = txn.notes[_LEDGER.name]["highest"]
    new_rentals = lookup_join(
        changes.where("held IS NULL"), deduplicate_units(units), UNIT_NATURAL_KEY
    )
    numbered = number_rows(
        new_rentals.drop(*TENANT_NATURAL_KEY), RENTAL_NATURAL_KEY, "count"
    )
    surrogate_keys = {
        key: F.col("count") + max_key for key, max_key in max_keys.items()
    }
    inserts = numbered.withColumns(surrogate_keys).withColumn("migrated", F.lit(False))

    _LEDGER.upsert(union_by_name(map(_select_ledger_columns, (updates, inserts))), txn)
    inserted_count = txn.append(CONTRACT.name, conform_to_schema(inserts, CONTRACT))
    txn.append(INVOICE.name, conform_to_schema(build_invoices(inserts), INVOICE))
    _record_table_metadata(
        txn, {key: max_key + inserted_count for key, max_key in max_keys.items()}
    )


def _select_ledger_columns(contracts: DataFrame) -> DataFrame:
    return contracts.select(
        *RENTAL_NATURAL_KEY, *_IMMUTABLE_COLUMNS, TENANT.key, *_TERM_COLUMNS
    )


def _record_table_metadata(
    txn: Transaction, max_keys: dict[str, int], folded: bool = False
) -> None:
    """Record max keys and folders. ``folded`` means the tables contain all ledger changes, until the next batch."""
    for table in _MUTABLE_TABLES:
        txn.limit_folders(table.name)
    txn.notes[_LEDGER.name] = {
        "highest": max_keys,
        "folders": _list_table_folders(txn),
        "folded": folded,
    }


def _require_unchanged(txn: Transaction) -> None:
    if txn.notes[_LEDGER.name]["folders"] != _list_table_folders(txn):
        raise CheckpointMismatchError(
            "another job has changed the units, contracts or invoices that the feed was following"
        )


def _list_table_folders(txn: Transaction) -> list[str]:
    return sorted(
        folder
        for table in (UNIT, *_MUTABLE_TABLES)
        for folder in txn.tables[table.name].folders
    )
