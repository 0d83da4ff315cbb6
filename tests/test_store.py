"""Tests for versioned stores and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stowline.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    StowlineError,
    TableExistsError,
    TableNotFoundError,
    VerificationError,
)
from stowline.session import run_concurrently
from stowline.sources.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    get_checkpoint_folder,
)
from stowline.sources.store import Store
from tests.support import collect_tuples


def ids(store: Store, table: str = "t", version: int | None = None) -> list[int]:
    return sorted(row.id for row in store.read(table, version).collect())


def test_write_modes(spark, store):
    store.create({"t": "id bigint"})
    assert ids(store) == []
    assert store.write("t", spark.range(2), "append") == 2
    store.write("t", spark.range(1), "append")
    assert store.write("t", spark.range(9), "ignore") == 0
    with pytest.raises(TableExistsError):
        store.write("t", spark.range(9))
    assert ids(store) == [0, 0, 1]
    store.write("t", spark.range(5, 6), "overwrite")
    assert ids(store) == [5]
    with pytest.raises(ValueError, match="mode"):
        store.write("t", spark.range(1), "merge")


def test_append_resolves_columns_by_name_and_rejects_type_mismatch(spark, store):
    store.write("t", spark.createDataFrame([(1, "a")], "id int, name string"))
    store.write("t", spark.createDataFrame([("b", 2)], "name string, id int"), "append")
    with pytest.raises(SchemaMismatchError):
        store.write(
            "t", spark.createDataFrame([("3", "c")], "id string, name string"), "append"
        )
    assert collect_tuples(store.read("t"), "id") == [(1, "a"), (2, "b")]


def test_uncommitted_and_failed_transactions_are_invisible_to_readers(spark, store):
    store.replace_all({"t": spark.range(1), "u": spark.range(1)})
    with pytest.raises(Exception, match="task died"), store.transaction() as txn:
        txn.replace("t", spark.range(3))
        assert txn.read("t").count() == 3
        assert ids(Store(spark, store.root)) == [0]
        txn.replace("u", spark.range(3).where(F.raise_error("task died").isNull()))
    assert (store.version(), ids(store), ids(store, "u")) == (1, [0], [0])


def test_row_count_mismatch_on_read_back_aborts_commit(spark, store, tmp_path):
    spark.range(1).coalesce(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(
        VerificationError, match="should hold 5 rows but holds 6"
    ), store.transaction() as txn:
        txn.replace_all({"t": spark.range(5), "u": spark.range(2)})
        (folder,), (extra_file,) = txn.tables["t"].folders, (tmp_path / "other").glob(
            "*.parquet"
        )
        (Path(store.root) / folder / "part-stray.parquet").write_bytes(
            extra_file.read_bytes()
        )
    assert store.version() == 0


def test_table_can_be_overwritten_by_query_on_itself(spark, store):
    store.write("t", spark.range(3))
    store.write("t", store.read("t").where("id > 0"), "overwrite")
    assert ids(store) == [1, 2]


def test_small_appends_are_compacted_without_rewriting_large_folder(
    spark, store, monkeypatch
):
    monkeypatch.setattr("stowline.sources.store.MAX_FOLDERS", 3)
    store.write("t", spark.range(100))
    (large_folder,) = store.manifest().tables["t"].folders
    for row_id in range(100, 110):
        store.write("t", spark.range(row_id, row_id + 1), "append")
    folders = store.manifest().tables["t"].folders
    assert large_folder in folders and len(folders) <= 3
    assert (ids(store), Store(spark, store.root).version()) == (list(range(110)), 11)


def test_restore_reverts_tables_and_notes_and_preserves_version_history(spark, store):
    for size in (1, 2):
        with store.transaction() as txn:
            txn.replace("t", spark.range(size))
            txn.notes["size"] = size
    store.restore(1)
    assert (ids(store), store.manifest().notes, ids(store, version=2)) == (
        [0],
        {"size": 1},
        [0, 1],
    )
    with pytest.raises(TableNotFoundError):
        store.restore(9)


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as txn:
        txn.replace("t", spark.range(1))
        Store(spark, store.root).write("t", spark.range(2))
    assert ids(store) == [0, 1]


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_data_written_inside_it(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(spark, lambda: scratch_path(spark, "rows"))
        spark.range(3).write.parquet(scoped_path)
    assert unscoped_df.count() == 3 and not Path(scoped_path).exists()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StowlineError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
