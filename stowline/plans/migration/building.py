"""Build the five target tables from cleaned unit and rental records.

Surrogate keys run 1..n without gaps in a deterministic order, so the same exports always produce the
same tables. With ``scope`` columns, each group is built independently, with keys starting at 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.dates import due_date
from stowline.functions.numbers import as_money
from stowline.model import (
    CONTRACT,
    DIMENSIONS,
    FACILITY,
    INVOICE,
    PERSON_NATURAL_KEY,
    TENANT,
    TENANT_NATURAL_KEY,
    UNIT,
    UNIT_NATURAL_KEY,
)
from stowline.operators.constraints import conform_to_schema
from stowline.operators.dedup import first_occurrences, latest_per_key
from stowline.operators.joins import (
    find_hot_keys,
    lookup_join,
    salted_lookup_join,
    union_by_name,
)
from stowline.operators.merge import get_max_key
from stowline.operators.ordering import number_rows, slice_bounds
from stowline.operators.ranks import RankIndex
from stowline.operators.sieve import BloomFilter
from stowline.session import run_concurrently
from stowline.sources.scratch import materialize


class RentalDistribution(NamedTuple):
    """Hot join keys and line number bounds of rentals with a start date. Affects partitioning only, not results."""

    hot_people: dict[int, int]
    hot_units: dict[int, int]
    line_bounds: list[float] | None

    @classmethod
    def of(cls, rentals: DataFrame, scope: Sequence[str] = ()) -> RentalDistribution:
        dated_rentals = rentals.where("rent_start_date IS NOT NULL")
        hot_keys = find_hot_keys(
            dated_rentals, [*scope, *PERSON_NATURAL_KEY], [*scope, *UNIT_NATURAL_KEY]
        )
        return cls(*hot_keys, None if scope else slice_bounds(dated_rentals, "line_no"))


class RentalSplit(NamedTuple):
    """Rentals split by whether their person key is unique. Reduces shuffling without affecting results.

    ``alone`` holds rentals whose person key occurs once. Their tenant keys derive from the line number, so their names
    are not shuffled. Only ``others`` are deduplicated, into the ``further`` tenants, and joined back to them.
    """

    alone: DataFrame
    others: DataFrame
    further: DataFrame

    @classmethod
    def of(
        cls, rentals: DataFrame, existing_tenants: DataFrame | None = None
    ) -> RentalSplit | None:
        """Split the rentals and assign keys to new tenants only, continuing after any ``existing_tenants``.

        Return None if no ``RankIndex`` can be built for the line numbers.
        """
        all_people = (
            rentals
            if existing_tenants is None
            else union_by_name(
                df.select(*PERSON_NATURAL_KEY) for df in (rentals, existing_tenants)
            )
        )
        possible_duplicates, unique_rentals = BloomFilter.of(
            all_people, PERSON_NATURAL_KEY, more_than=1
        ).split(rentals)
        deduped_tenants, key_offset = get_distinct_tenants(possible_duplicates), 0
        if existing_tenants is not None:
            existing_keys = (
                BloomFilter.of(possible_duplicates, TENANT_NATURAL_KEY)
                .possible(existing_tenants)
                .select(*TENANT_NATURAL_KEY)
                .distinct()
            )
            deduped_tenants = lookup_join(
                deduped_tenants,
                existing_keys,
                TENANT_NATURAL_KEY,
                "anti",
                nulls_match=True,
            )
            key_offset = get_max_key(existing_tenants, TENANT.key)
        deduped_tenants = materialize(deduped_tenants)
        rank_index = RankIndex.of(
            union_by_name(
                df.select("line_no") for df in (unique_rentals, deduped_tenants)
            ),
            "line_no",
        )
        if not rank_index:
            return None
        return cls(
            rank_index.number(unique_rentals, TENANT.key, key_offset),
            possible_duplicates,
            rank_index.number(deduped_tenants, TENANT.key, key_offset),
        )

    def new_tenants(self) -> DataFrame:
        return union_by_name(
            df.select(*TENANT.columns) for df in (self.alone, self.further)
        )


def build_target(
    units: DataFrame,
    rentals: DataFrame,
    scope: Sequence[str] = (),
    merge_repeats: bool = True,
) -> dict[str, DataFrame]:
    """Return all five tables by name, parents first, each with the ``scope`` columns followed by its schema columns."""
    facilities, keyed_units, (tenants, rental_split), distribution = run_concurrently(
        units.sparkSession,
        lambda: build_facilities(units, scope),
        lambda: build_units(units, rentals, scope, merge_repeats),
        lambda: _build_tenants_and_split(rentals, scope),
        lambda: RentalDistribution.of(rentals, scope),
    )
    contracts = build_contracts(
        rentals, keyed_units, tenants, scope, distribution, rental_split
    )
    tables = {
        FACILITY: facilities,
        UNIT: with_facility_keys(keyed_units, facilities, scope),
        TENANT: tenants,
        CONTRACT: contracts,
        INVOICE: build_invoices(contracts),
    }
    return {
        table.name: conform_to_schema(df, table, keep=scope)
        for table, df in tables.items()
    }


def get_distinct_facility_names(
    units: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct facility ``name`` in the unit export, without normalizing case, whitespace or Unicode."""
    return (
        units.select(*scope, F.col("facility_name").alias("name"))
        .where("name IS NOT NULL")
        .distinct()
    )


def build_facilities(units: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build one facility per name, keyed in code-point order, even if none of its lines has a unit number."""
    return number_rows(
        get_distinct_facility_names(units, scope), ["name"], FACILITY.key, within=scope
    )


def join_unit_rents(
    units: DataFrame,
    rentals: DataFrame,
    scope: Sequence[str] = (),
    merge_repeats: bool = True,
) -> DataFrame:
    """Join units to each distinct ``monthly_rent`` and the ``rent_line`` on which it first appears.

    Rents come only from the rent roll, and there is no way to resolve conflicts, so a unit with
    several rents becomes one unit per rent. Lines with identical unit attributes are deduplicated
    unless ``merge_repeats`` is False.
    """
    unit_key = [*scope, *UNIT_NATURAL_KEY]
    dedup_columns = [*unit_key, *DIMENSIONS, "unit_type"]
    unit_records = units.dropna(subset=list(UNIT_NATURAL_KEY)).select(
        *dedup_columns, "line_no"
    )
    if merge_repeats:
        unit_records = first_occurrences(unit_records, dedup_columns, "line_no")
    rents = first_occurrences(rentals, [*unit_key, "monthly_rent"], "line_no")
    (hot_unit_keys,) = find_hot_keys(units, unit_key)
    return salted_lookup_join(
        unit_records,
        rents.withColumnRenamed("line_no", "rent_line"),
        unit_key,
        hot_unit_keys,
        "line_no",
    )


def build_units(
    units: DataFrame,
    rentals: DataFrame,
    scope: Sequence[str] = (),
    merge_repeats: bool = True,
) -> DataFrame:
    """Join units to their rents and assign keys, ordered by facility name and numeric unit number.

    Use ``with_facility_keys`` to add the facility foreign key.
    """
    sort_columns = [*UNIT_NATURAL_KEY, "line_no", "rent_line"]
    return with_unit_columns(
        number_rows(
            join_unit_rents(units, rentals, scope, merge_repeats),
            sort_columns,
            UNIT.key,
            scope,
        )
    )


def with_unit_columns(units: DataFrame) -> DataFrame:
    """Add the target's ``number``, ``unittype`` and ``monthlyrent`` to unit records already joined to rents."""
    return units.withColumns(
        {
            "number": F.col("unit_number").cast("string"),
            "unittype": F.col("unit_type"),
            "monthlyrent": as_money(F.col("monthly_rent")),
        }
    )


def with_facility_keys(
    units: DataFrame, facilities: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``facilityid`` by joining on facility name."""
    return lookup_join(
        units,
        facilities.withColumnRenamed("name", "facility_name"),
        [*scope, "facility_name"],
    )


def with_facility_names(units: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add ``facility_name`` by joining on facility key; null where the facility is missing."""
    return lookup_join(
        units, facilities.withColumnRenamed("name", "facility_name"), [FACILITY.key]
    )


def with_unit_natural_keys(units: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add the natural key used by the exports, ``facility_name`` and ``unit_number``, to stored units."""
    return with_facility_names(units, facilities).withColumn(
        "unit_number", F.col("number").try_cast("int")
    )


def deduplicate_units(units: DataFrame) -> DataFrame:
    """Return the lowest ``unitid`` and its ``monthlyrent`` for each facility name and unit number."""
    ranked = units.select(
        *UNIT_NATURAL_KEY,
        UNIT.key,
        "monthlyrent",
        F.bitwise_not(UNIT.key).alias("seniority"),
    )
    return latest_per_key(ranked, UNIT_NATURAL_KEY, ["seniority"]).drop("seniority")


def get_distinct_tenants(rentals: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each distinct combination of cleaned name, email and phone, with its first line number."""
    return first_occurrences(rentals, [*scope, *TENANT_NATURAL_KEY], "line_no")


def build_tenants(
    rentals: DataFrame, scope: Sequence[str] = (), people: RentalSplit | None = None
) -> DataFrame:
    """Build the distinct tenants, keyed in order of first appearance. Passing the ``people`` split avoids a sort."""
    if people:
        return people.new_tenants()
    return number_rows(
        get_distinct_tenants(rentals, scope), ["line_no"], TENANT.key, within=scope
    ).drop("line_no")


def build_contracts(
    rentals: DataFrame,
    units: DataFrame,
    tenants: DataFrame,
    scope: Sequence[str] = (),
    spread: RentalDistribution | None = None,
    people: RentalSplit | None = None,
) -> DataFrame:
    """Build one contract per dated rental, matching tenant and matching unit, with that unit's ``monthlyrent``.

    Tenants are joined on name and email, so a person with several phones fans out into several contracts, as does
    a unit with several rents. An unmatched unit or unparseable start date leaves a null for the quality checks.
    If the tenants were built from a ``RentalSplit``, pass it as ``people``.
    """
    person_key = [*scope, *PERSON_NATURAL_KEY]
    unit_key = [*scope, *UNIT_NATURAL_KEY]
    has_start_date = F.isnotnull("rent_start_date")
    hot_person_keys, hot_unit_keys, bounds = spread or RentalDistribution.of(
        rentals, scope
    )
    rentals_to_join, tenants_to_join = (
        (people.others, people.further) if people else (rentals, tenants)
    )
    # Force sort-merge joins: Spark decides to broadcast by file size, and both lookups are many times larger in memory.
    tenant_lookup = tenants_to_join.select(*person_key, TENANT.key).hint("merge")
    unit_lookup = units.select(*unit_key, UNIT.key, "monthlyrent").hint("merge")
    with_tenant = salted_lookup_join(
        rentals_to_join.where(has_start_date),
        tenant_lookup,
        person_key,
        hot_person_keys,
        "line_no",
        nulls_match=True,
    )
    if people:
        with_tenant = with_tenant.unionByName(people.alone.where(has_start_date))
    contracts = salted_lookup_join(
        with_tenant, unit_lookup, unit_key, hot_unit_keys, "line_no"
    ).select(
        *scope,
        "line_no",
        UNIT.key,
        TENANT.key,
        "startdate",
        "enddate",
        as_money(F.col("current_rent_owed")).alias("currentamountowed"),
        "monthlyrent",
    )
    return number_rows(
        contracts,
        ["line_no", TENANT.key, UNIT.key],
        CONTRACT.key,
        within=scope,
        bounds=bounds,
    )


def build_units_and_contracts(
    units: DataFrame, rentals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the keyed units and their contracts, for jobs that do not need the facility table."""
    keyed_units, (tenants, rental_split), distribution = run_concurrently(
        units.sparkSession,
        lambda: build_units(units, rentals),
        lambda: _build_tenants_and_split(rentals),
        lambda: RentalDistribution.of(rentals),
    )
    return keyed_units, build_contracts(
        rentals, keyed_units, tenants, spread=distribution, people=rental_split
    )


def with_unit_rents(contracts: DataFrame, units: DataFrame) -> DataFrame:
    """Add the ``monthlyrent`` of each contract's unit; null where the unit is missing."""
    return lookup_join(contracts, units.select(UNIT.key, "monthlyrent"), [UNIT.key])


def build_invoices(contracts: DataFrame) -> DataFrame:
    """Build each contract's first invoice, due on the first of the month after its start date.

    The amount is the unit's rent, and the balance is the total currently owed on the contract.
    """
    return contracts.withColumns(
        {
            INVOICE.key: F.col(CONTRACT.key),
            "invoiceduedate": due_date(F.col("startdate")),
            "invoiceamount": F.col("monthlyrent"),
            "invoicebalance": F.col("currentamountowed"),
        }
    )


def _build_tenants_and_split(
    rentals: DataFrame, scope: Sequence[str] = ()
) -> tuple[DataFrame, RentalSplit | None]:
    rental_split = None if scope else RentalSplit.of(rentals)
    return build_tenants(rentals, scope, rental_split), rental_split
