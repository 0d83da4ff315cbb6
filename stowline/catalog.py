"""Catalog of the jobs that run on a dataset folder, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stowline.plans.identity import queries as identity
from stowline.plans.learning import queries as learning
from stowline.plans.migration import queries as migration
from stowline.plans.migration import rehearsals
from stowline.plans.quality import queries as quality
from stowline.plans.reports import queries as reports
from stowline.plans.upkeep import queries as upkeep


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, folder)`` functions in the query modules, in definition order."""
    return {
        name: function
        for module in (
            migration,
            rehearsals,
            quality,
            upkeep,
            reports,
            identity,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
