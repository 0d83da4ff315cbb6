"""Test that table and scratch files use zstd compression unless the session sets another codec."""

from __future__ import annotations

from stowline.session import override_settings
from stowline.sources.scratch import materialize


def test_files_use_zstd_unless_session_sets_codec(spark, store):
    def write_and_get_codecs() -> set[str]:
        store.write("t", spark.range(5), "overwrite")
        files = store.read("t").inputFiles() + materialize(spark.range(5)).inputFiles()
        return {path.split(".")[-2] for path in files}

    with override_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codecs() == {"snappy"}
    assert write_and_get_codecs() == {"zstd"}
