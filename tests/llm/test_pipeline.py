"""End-to-end tests for the five-stage corpus pipeline."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from stowline.llm.frames import settle
from tests.llm.support import frame, read_table_rows

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark):
    docs_by_suffix = {
        row["text"][-60:]: row
        for row in read_table_rows("documents")
        if 1500 < len(row["text"]) < 2500
    }
    rows = [tuple(row.values()) for row in list(docs_by_suffix.values())[::8]]
    (copied_id, copied_text, *_), (edited_id, edited_text, *_) = rows[:2]
    # Synthetic rows: three with no letters, an exact duplicate, a near-duplicate and a repeated row.
    synthetic_texts = [None, "", "404 !!", copied_text, edited_text + " end"]
    rows += [
        (5000 + index, text, None, None, None)
        for index, text in enumerate(synthetic_texts)
    ] + [rows[2]]

    docs_df, input_ids = frame(spark, rows, DOCUMENTS_DDL), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == frame(spark, [], DOCUMENTS_DDL).columns
        input_ids.append(
            Counter(row["doc_id"] for row in docs_df.select("doc_id").collect())
        )
        docs_df = settle(stage(spark, docs_df, "unused"))

    assert input_ids[0] - input_ids[1] == Counter([5000, 5001, 5002])
    assert input_ids[1] - input_ids[2] == Counter([copied_id, rows[2][0]])
    assert input_ids[2] - input_ids[3] == Counter([5004]) and edited_id in input_ids[3]
    assert set(input_ids[4]) < set(input_ids[3]) and max(input_ids[4].values()) > 1
    assert (
        Counter(row["doc_id"] for row in docs_df.where("piece = 0").collect())
        == input_ids[4]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
