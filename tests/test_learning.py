"""Tests for the ML models on held-out rows and on degenerate or empty training data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal
from math import isfinite
from statistics import mean, median, mode

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowline.errors import ConvergenceError
from stowline.model import CONTRACT, DIMENSIONS, TENANT, UNIT
from stowline.plans.learning import queries
from stowline.plans.learning.arrears import predict_arrears
from stowline.plans.learning.rents import estimate_rents
from stowline.plans.learning.size_classes import size_classes
from stowline.plans.learning.unit_types import infer_unit_types
from stowline.sources.dataset import Dataset
from tests.support import data_folder


@pytest.fixture(scope="module")
def data(spark) -> Dataset:
    return Dataset(spark, data_folder("sf0.01"))


def split_train_test(rows: list) -> tuple[list, list]:
    return [row for row in rows if row.split == "train"], [
        row for row in rows if row.split == "test"
    ]


def collect_predictions(df) -> dict:
    return {row[0]: row[-1] for row in df.collect()}


def replace_test_labels(df, key: str, label: str, has_label: str, value):
    return df.withColumn(
        label,
        F.when(F.expr(f"{key} % 5 = 0 AND {has_label}"), F.lit(value)).otherwise(
            F.col(label)
        ),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_rent_model_outperforms_median_baseline(spark, scale):
    train, test = split_train_test(
        queries.estimate_missing_rents(spark, data_folder(scale)).collect()
    )
    median_rent = median(float(row.monthlyrent) for row in train)
    mae = mean(abs(row.estimated_rent - float(row.monthlyrent)) for row in test)
    assert mae <= 0.25 * mean(abs(median_rent - float(row.monthlyrent)) for row in test)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_unit_type_model_outperforms_majority_class_baseline(spark, scale):
    train, test = split_train_test(
        queries.infer_missing_unit_types(spark, data_folder(scale)).collect()
    )
    majority_class = mode(row.unittype for row in train)
    errors = sum(row.predicted_type != row.unittype for row in test)
    assert errors <= 0.35 * sum(majority_class != row.unittype for row in test)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.67)])
def test_arrears_model_meets_minimum_auc_on_test_set(spark, scale, least_area):
    _, test = split_train_test(
        queries.predict_arrears(spark, data_folder(scale)).collect()
    )
    negatives = sorted(row.risk for row in test if not row.in_arrears)
    ranks = [
        (bisect_left(negatives, row.risk) + bisect_right(negatives, row.risk)) / 2
        for row in test
        if row.in_arrears
    ]
    assert mean(ranks) / len(negatives) >= least_area


def test_held_out_rents_do_not_leak_into_estimates(data):
    relabeled = replace_test_labels(
        data.stored(UNIT),
        UNIT.key,
        "monthlyrent",
        "monthlyrent > 0",
        Decimal("9999.00"),
    )
    assert collect_predictions(
        estimate_rents(relabeled.repartition(3))
    ) == collect_predictions(estimate_rents(data.stored(UNIT)))


def test_held_out_types_do_not_leak_into_predictions(data):
    relabeled = replace_test_labels(
        data.stored(UNIT), UNIT.key, "unittype", "unittype <> ''", "Hangar"
    )
    assert collect_predictions(
        infer_unit_types(relabeled.repartition(3))
    ) == collect_predictions(infer_unit_types(data.stored(UNIT)))


def test_held_out_amounts_do_not_leak_into_risk_scores(data):
    parent_dfs = (data.stored(UNIT), data.stored(TENANT))
    contracts = data.stored(CONTRACT)
    relabeled = replace_test_labels(
        contracts, CONTRACT.key, "currentamountowed", "true", Decimal("50.00")
    )
    assert collect_predictions(
        predict_arrears(*parent_dfs, relabeled.repartition(3))
    ) == collect_predictions(predict_arrears(*parent_dfs, contracts))


@pytest.mark.parametrize("name", ["awkward", "empty"])
def test_every_row_gets_a_valid_prediction(spark, request, name):
    folder = request.getfixturevalue(name)
    unit_count, contract_count = (
        Dataset(spark, folder).stored(table).count() for table in (UNIT, CONTRACT)
    )
    rents = queries.estimate_missing_rents(spark, folder).collect()
    assert len(rents) == unit_count and all(
        isfinite(row.estimated_rent) and row.estimated_rent > 0 for row in rents
    )
    types = queries.infer_missing_unit_types(spark, folder).collect()
    assert len(types) == unit_count and {row.predicted_type for row in types} <= {
        row.unittype for row in split_train_test(types)[0]
    }
    risks = queries.predict_arrears(spark, folder).collect()
    assert len(risks) == contract_count and all(0 <= row.risk <= 1 for row in risks)


@pytest.mark.parametrize(
    ("key", "rent", "kind"), [(5, None, None), (6, 80.0, "Locker")]
)
def test_models_handle_zero_or_one_training_row(spark, key, rent, kind):
    rows = [
        (key, 1, "1", 5.0, 5.0, 8.0, "Locker", Decimal(80)),
        (1, 2, "2", None, None, None, None, None),
    ]
    units = spark.createDataFrame(rows, UNIT.ddl)
    assert collect_predictions(estimate_rents(units)) == {key: rent, 1: rent}
    assert collect_predictions(infer_unit_types(units)) == {key: kind, 1: kind}


def test_risk_is_low_without_positive_labels(data):
    paid = data.stored(CONTRACT).where("currentamountowed <= 0")
    assert (
        max(
            collect_predictions(
                predict_arrears(data.stored(UNIT), data.stored(TENANT), paid)
            ).values()
        )
        < 0.01
    )


def assert_kmeans_converged(units, clustered, num_clusters: int) -> float:
    """Assert that k-means converged and return the fraction of variance the clusters leave unexplained."""
    rows = (
        units.join(clustered, UNIT.key)
        .select(*DIMENSIONS, *clustered.columns[1:])
        .collect()
    )
    sizes, labels, assigned_centroids = (
        np.array([row[cols] for row in rows]) for cols in (slice(3), 3, slice(4, 7))
    )
    assert set(labels) == set(range(1, num_clusters + 1))
    centroids = np.array(
        [sizes[labels == label].mean(axis=0) for label in range(1, num_clusters + 1)]
    )
    assert assigned_centroids == pytest.approx(centroids[labels - 1])
    assert np.all(np.diff(centroids.prod(axis=1)) >= -1e-9)
    squared_distances = ((sizes - assigned_centroids) ** 2).sum(axis=1)
    assert squared_distances == pytest.approx(
        ((sizes[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    return squared_distances.sum() / ((sizes - sizes.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_six_clusters_explain_most_size_variance(spark, scale):
    units = Dataset(spark, data_folder(scale)).stored(UNIT)
    assert (
        assert_kmeans_converged(
            units, queries.cluster_unit_sizes(spark, data_folder(scale)), 6
        )
        <= 0.2
    )


@pytest.mark.parametrize(
    ("widths", "classes"), [([1, 1, 2, 3], 3), ([1] * 50 + [2, 3, 4, 5, 1e4, 1e8], 6)]
)
def test_no_empty_clusters_with_few_distinct_sizes_or_outliers(spark, widths, classes):
    invalid_widths = [None, 0.0, -1.0, float("nan"), float("inf")]
    rows = [
        (key, 1, "1", width, 5.0, 8.0, None, None)
        for key, width in enumerate([*map(float, widths), *invalid_widths])
    ]
    units = spark.createDataFrame(rows, UNIT.ddl)
    clustered = size_classes(units, 6)
    assert clustered.count() == len(widths)
    assert_kmeans_converged(units, clustered, classes)


def test_clustering_raises_when_not_converged(data, monkeypatch):
    monkeypatch.setattr("stowline.plans.learning.size_classes.MAX_STEPS", 0)
    monkeypatch.setattr("stowline.plans.learning.size_classes.MAX_SETTLING_STEPS", 1)
    with pytest.raises(ConvergenceError):
        size_classes(data.stored(UNIT), 6)


def test_empty_unit_table_returns_no_clusters(spark, empty):
    assert queries.cluster_unit_sizes(spark, empty).isEmpty()
