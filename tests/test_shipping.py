"""Tests for shipping the package to executors."""

from __future__ import annotations

from functools import partial

from stowline import shipping
from stowline.session import run_concurrently


def test_concurrent_jobs_ship_package_once(spark, monkeypatch):
    shipped_files = []
    monkeypatch.setattr(shipping, "_supplied_applications", set())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", shipped_files.append)
    run_concurrently(spark, *[partial(shipping.ship_package, spark)] * 4)
    assert len(shipped_files) == 1
