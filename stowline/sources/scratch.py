"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks, they survive executor loss,
and downstream steps benefit from column pruning and accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stowline.errors import StowlineError
from stowline.sources.folders import TempFolder

_application_folders: dict[tuple[str, str], TempFolder] = {}
_scope_folder: ContextVar[TempFolder | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise StowlineError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stowline-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else on application exit."""
    folder = _scope_folder.get() or get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on success. Intended for jobs that persist their results to a store.

    On failure the data is kept until the application exits, since the error may refer to it.
    """
    folder = TempFolder(spark, get_application_folder(spark).path)
    with _use_scratch_folder(folder):
        yield
    folder.remove()


def parquet_options(spark: SparkSession) -> dict[str, str]:
    """Return Parquet write options, using Zstandard compression unless the session configures a codec."""
    return {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
    }


def materialize(df: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Truncate lineage by writing ``df`` to scratch and reading it back, in its own session or in ``read_with``."""
    spark = read_with or df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.options(**parquet_options(df.sparkSession)).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_measuring(
    df: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and collect ``aggregates`` as observed metrics during the write, avoiding an extra job."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


class IterationCheckpointer:
    """Checkpoints each iteration's result and deletes the previous checkpoint once the new one is written."""

    def __init__(self):
        self._latest: TempFolder | None = None

    def write(self, df: DataFrame, /, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Like ``materialize_measuring``, but invalidates the DataFrame returned by the previous call."""
        spark = df.sparkSession
        folder = TempFolder(
            spark, (_scope_folder.get() or get_application_folder(spark)).path
        )
        with _use_scratch_folder(folder):
            result = (
                materialize_measuring(df, **aggregates)
                if aggregates
                else (materialize(df), {})
            )
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return result


def get_application_folder(spark: SparkSession) -> TempFolder:
    """Return this application's subfolder of the checkpoint folder. It is deleted on application exit."""
    parent = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        folder = TempFolder(spark, parent)
        folder.remove_at_exit()
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


@contextmanager
def _use_scratch_folder(folder: TempFolder) -> Iterator[None]:
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
