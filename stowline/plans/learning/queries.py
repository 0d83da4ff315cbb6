"""Entry points that train and apply each model on a dataset's copy of the target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.model import CONTRACT, TENANT, UNIT
from stowline.plans.learning import arrears, rents, size_classes, unit_types
from stowline.sources.dataset import Dataset

NUM_SIZE_CLASSES = 6


def estimate_missing_rents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the rent of every unit, mainly to impute it for units that have never been rented."""
    return rents.estimate_rents(Dataset(spark, folder).stored(UNIT))


def infer_missing_unit_types(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the type of every unit from its size and rent."""
    return unit_types.infer_unit_types(Dataset(spark, folder).stored(UNIT))


def predict_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each contract's risk of an unpaid balance."""
    dataset = Dataset(spark, folder)
    return arrears.predict_arrears(
        dataset.stored(UNIT), dataset.stored(TENANT), dataset.stored(CONTRACT)
    )


def cluster_unit_sizes(
    spark: SparkSession, folder: str, classes: int = NUM_SIZE_CLASSES
) -> DataFrame:
    """Cluster the units of all facilities into standard size classes."""
    return size_classes.size_classes(Dataset(spark, folder).stored(UNIT), classes)
