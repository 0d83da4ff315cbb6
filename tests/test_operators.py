"""Test the generic operators against brute force on skewed inputs, where one key holds at least a third of the rows."""

from __future__ import annotations

from itertools import combinations, groupby
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from stowline.errors import ConstraintViolationError
from stowline.model import FACILITY, UNIT
from stowline.operators import intervals, ordering
from stowline.operators.casting import cast_leniently
from stowline.operators.constraints import (
    conform_to_schema,
    enforce_constraints,
    find_violations,
)
from stowline.operators.dedup import latest_per_key, top_n_per_key
from stowline.operators.graph import connected_components, find_roots
from stowline.operators.joins import find_hot_keys, lookup_join, salted_lookup_join
from stowline.operators.merge import upsert
from stowline.operators.ordering import OrderedGroups, number_rows
from stowline.operators.quantiles import exact_median
from stowline.session import override_settings
from tests.support import assert_same_rows, final_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("many_slices")


def make_skewed_rows(count: int = 300) -> list[tuple]:
    """Return (group, sort key, value) rows that include a hot group, a null group and null values."""
    rng = Random(7)
    groups = ["hot"] * 6 + [None] * 3 + list("abcxyz")
    values = [None, *range(-3, 9)]
    return [
        (rng.choice(groups), sort_key, rng.choice(values))
        for sort_key in rng.sample(range(9999), count)
    ]


def group_rows(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row[0])]


def get_non_null_values(rows: list[tuple]) -> list[int]:
    return [value for _, _, value in rows if value is not None]


@pytest.fixture
def skewed(spark):
    return spark.createDataFrame(make_skewed_rows(), "grp string, place int, value int")


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_dense_and_ordered_regardless_of_partitioning(
    skewed, partitions
):
    numbered = number_rows(
        skewed.repartition(partitions), ["grp", "place"], "n", after=40
    )
    sorted_rows = [row for group in group_rows(make_skewed_rows()) for row in group]
    assert collect_tuples(numbered, "n") == [
        (n, *row) for n, row in enumerate(sorted_rows, start=41)
    ]


def test_row_numbers_restart_in_each_group(skewed):
    expected = [
        (n, *row)
        for group in group_rows(make_skewed_rows())
        for n, row in enumerate(group, start=1)
    ]
    assert_same_rows(
        number_rows(skewed, ["place"], "n", within=["grp"]).collect(), expected
    )


def test_number_rows_handles_empty_input(skewed):
    assert number_rows(skewed.where("place < 0"), ["place"], "n").collect() == []
    assert number_rows(skewed.limit(0), ["place"], "n", within=["grp"]).collect() == []


def test_running_values_carry_across_slices(skewed):
    groups = OrderedGroups.of(skewed, ["grp"], ["place"])
    names = ("total", "remaining", "highest_before", "previous", "following")
    result = groups.with_running(
        **{name: getattr(ordering, name)(F.col("value")) for name in names}
    ).rows()

    expected = []
    for group in group_rows(make_skewed_rows()):
        for index, row in enumerate(group):
            before = get_non_null_values(group[:index])
            after = get_non_null_values(group[index + 1 :])
            sums = sum(before) + (row[2] or 0), sum(after) + (row[2] or 0)
            expected.append(
                (
                    *row,
                    *sums,
                    max(before, default=None),
                    (before or [None])[-1],
                    (after or [None])[0],
                )
            )
    assert_same_rows(result.collect(), expected)


def test_single_group_is_split_into_balanced_slices(spark):
    df = spark.range(8000).withColumn("grp", F.col("id") * 0)
    sizes = (
        OrderedGroups.of(df, ["grp"], ["id"]).sliced.groupBy("_slice").count().collect()
    )
    assert max(size for _, size in sizes) < 2000


def test_exact_median(skewed):
    expected = [
        (group[0][0], float(median(get_non_null_values(group))))
        for group in group_rows(make_skewed_rows())
    ]
    assert_same_rows(
        exact_median(skewed, ["grp"], "value", "middle").collect(), expected
    )


def test_lookup_join_is_null_safe_only_when_requested(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "id int, key string")
    lookup_df = spark.createDataFrame([("a", 10), (None, 20)], "key string, found int")
    assert collect_tuples(lookup_join(df, lookup_df, ["key"]), "id") == [
        (1, "a", 10),
        (2, None, None),
        (3, "", None),
    ]
    assert collect_tuples(
        lookup_join(df, lookup_df, ["key"], nulls_match=True), "id"
    ) == [(1, "a", 10), (2, None, 20), (3, "", None)]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_allows_aqe_skew_handling_between_aggregations(spark, how):
    df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id)")
    )
    low_threshold_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with override_settings(spark, low_threshold_settings):
        joined = lookup_join(
            df, df.groupBy("key").count().where("count + key < 30000"), ["key"], how
        )
        assert "skew=true" in final_plan(
            joined.groupBy("key").agg(*map(F.max, joined.columns))
        )


def test_salting_balances_hot_keys_without_changing_join_results(spark):
    df = spark.range(6000).withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (None, "c"), (1, "d")], "key bigint, found string"
    )
    hot_keys, hot_ids = find_hot_keys(df, ["key"], ["id"])
    assert (list(hot_keys.values()), hot_ids) == ([11, 11], {})
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for nulls_match in (False, True):
            salted = salted_lookup_join(
                df, lookup_df, ["key"], hot_keys, "id", nulls_match
            )
            assert_same_rows(
                salted.collect(),
                lookup_join(df, lookup_df, ["key"], nulls_match=nulls_match).collect(),
            )
            assert max(salted.rdd.glom().map(len).collect()) < 2000


def test_latest_per_key_keeps_whole_row_and_sorts_nulls_first(spark):
    versions = [("a", None, 9, 1), ("a", 1, 1, 2), ("a", 1, 2, None)]
    df = spark.createDataFrame(versions, "key string, at int, id int, v int")
    assert collect_tuples(latest_per_key(df, ["key"], ["at", "id"])) == [
        ("a", 1, 2, None)
    ]
    assert collect_tuples(latest_per_key(df, ["key"], ["at", "id"], v=F.max("v"))) == [
        ("a", 1, 2, 2)
    ]


def test_top_n_per_key_limits_each_partition_before_shuffle(skewed):
    top = top_n_per_key(skewed, ["grp"], ["place"], 2, "rank")
    assert "Partial" in next(
        line
        for line in reversed(final_plan(top).splitlines())
        if "WindowGroupLimit" in line
    )
    expected = [
        (*row, rank)
        for group in group_rows(make_skewed_rows())
        for rank, row in enumerate(group[:2], start=1)
    ]
    assert_same_rows(top.collect(), expected)


def test_upsert_preserves_keys_and_reports_action_per_row(spark):
    existing = [(3, "a", 1, 1), (4, "a", 2, 1), (7, "b", 1, 1), (9, "c", 1, 1)]
    incoming = [("a", 2, None), ("b", None, 5), ("z", 0, None), ("y", 0, 0)]
    merged = upsert(
        spark.createDataFrame(existing, "id bigint, name string, size int, rent int"),
        spark.createDataFrame(incoming, "name string, size int, rent int"),
        "id",
        match=["name"],
        order=["name"],
        overwrite=["size"],
        overwrite_if_given=["rent"],
    )
    assert collect_tuples(merged, "id") == [
        (3, "a", 2, 1, "updated"),
        (4, "a", 2, 1, "unchanged"),
        (7, "b", None, 5, "updated"),
        (9, "c", 1, 1, "kept"),
        (10, "y", 0, 0, "inserted"),
        (11, "z", 0, None, "inserted"),
    ]


def test_column_stays_string_if_any_value_fails_to_cast(spark):
    df = spark.createDataFrame(
        [(" 1", "1", "3/7/25"), (None, "x", None)], "`a.b` string, c string, d string"
    )
    typed_df, failure_counts = cast_leniently(
        df, {"a.b": "bigint", "c": "bigint", "d": "date"}
    )
    assert typed_df.dtypes == [("a.b", "bigint"), ("c", "string"), ("d", "date")]
    assert failure_counts == {"a.b": 0, "c": 1, "d": 0}


def test_unmapped_columns_get_the_narrowest_type(spark):
    rows = [("1", "1", "1", None), ("-2", "2.5", "x", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    assert collect_tuples(cast_leniently(df, {})[0], "a") == [
        (-2, 2.5, "x", None),
        (1, 1.0, "1", None),
    ]


def test_detects_each_constraint_violation_type(spark):
    facilities = [
        (1, "a" * 100),
        (2, "b" * 101),
        (3, None),
        (4, "c"),
        (5, "c"),
        (6, "c "),
    ]
    units = [
        (1, 1, 99999999.994),
        (1, 1, float("nan")),
        (2, 9, 99999999.995),
        (3, None, None),
    ]
    dfs = {
        FACILITY.name: spark.createDataFrame(facilities, FACILITY.ddl),
        UNIT.name: spark.createDataFrame(
            units, "unitid bigint, facilityid bigint, monthlyrent double"
        ).withColumns(
            {
                "number": F.lit(7),
                "unittype": F.lit(""),
                **dict.fromkeys(UNIT.columns[3:6], F.lit(float("nan"))),
            }
        ),
    }
    expected = [
        ("facility", "name", "max_length", 2),
        ("facility", "name", "not_null", 3),
        ("facility", "name", "unique", 4),
        ("unit", "unitid", "unique", 1),
        ("unit", "facilityid", "foreign_key", 2),
        ("unit", "monthlyrent", "type_range", 2),
        ("unit", "facilityid", "not_null", 3),
    ]
    assert_same_rows(
        find_violations(dfs, [FACILITY, UNIT]).drop("value").collect(), expected
    )
    with pytest.raises(ConstraintViolationError) as exc_info:
        enforce_constraints(dfs, [FACILITY])
    assert exc_info.value.count == 3
    conformed = conform_to_schema(dfs[UNIT.name].where("isnan(monthlyrent)"), UNIT)
    assert collect_tuples(conformed) == [(1, 1, "7", None, None, None, "", None)]


def make_random_intervals() -> list[tuple]:
    rng, periods = Random(3), []
    for key in range(150):
        start = rng.randrange(120)
        end = (
            None
            if start > 100 and rng.random() < 0.3
            else start + rng.choice([-1, 0, 1, 1, 2, 3, 12])
        )
        periods.append((rng.choice("aaabc"), key, start, end))
    return periods


def expand_interval(start: int, end: int | None) -> set[int]:
    return set(range(start, 200 if end is None else end))


def test_overlapping_pairs(spark, monkeypatch):
    monkeypatch.setattr(intervals, "PARTNERS_PER_RUN", 3)
    periods = spark.createDataFrame(
        make_random_intervals(), "grp string, key int, start int, end int"
    )
    pairs = intervals.find_overlapping_pairs(
        periods, ["grp"], "key", "start", "end"
    ).select("earlier.key", "later.key")
    expected = [
        (a[1], b[1])
        for group in group_rows(make_random_intervals())
        for a, b in combinations(group, 2)
        if expand_interval(*a[2:]) & expand_interval(*b[2:])
    ]
    assert_same_rows((sorted(pair) for pair in pairs.collect()), expected)


def test_gaps(spark):
    expected = []
    for group in group_rows(make_random_intervals()):
        covered = sorted(
            set().union(*(expand_interval(*period[2:]) for period in group))
        )
        expected += [
            (group[0][0], prev + 1, curr)
            for prev, curr in zip(covered, covered[1:])
            if curr > prev + 1
        ]
    periods = spark.createDataFrame(
        make_random_intervals(), "grp string, key int, start int, end int"
    )
    assert_same_rows(
        intervals.find_gaps(periods, ["grp"], "start", "end").collect(), expected
    )


def test_connected_components_on_shuffled_chain_star_and_random_edges(spark):
    rng = Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, node) for node in range(200, 399)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect(),
        expected,
    )


def test_find_roots_on_deep_chain_and_high_fanout(spark):
    edges = (
        [(node, node + 1) for node in range(70)]
        + [(node, 5) for node in range(100, 140)]
        + [(200, 201)]
    )
    expected = [(node, 70, 70 - node) for node in range(70)] + [
        (node, 70, 66) for node in range(100, 140)
    ]
    expected.append((200, 201, 1))
    assert_same_rows(
        find_roots(
            spark.createDataFrame(edges, "node bigint, parent bigint")
        ).collect(),
        expected,
    )


def make_mutated_texts(rng: Random, lengths: list[int]) -> list[str]:
    """Generate synthetic variants of random strings, each with up to two character edits."""
    alphabet, texts = "ab \xe9\U0001f4e6", set()
    for length in lengths:
        original = rng.choices(alphabet, k=length)
        for _ in range(12):
            chars = list(original)
            for _ in range(rng.randint(0, 2)):
                index = rng.choice(
                    [0, len(chars), rng.randint(0, len(chars)), len(chars) // 2]
                )
                chars[index : index + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            texts.add("".join(chars))
    return sorted(texts)
