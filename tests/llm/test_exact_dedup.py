"""Tests for exact deduplication with the digest index, across batches and Spark applications."""

from __future__ import annotations

from stowline.llm import queries
from stowline.llm.exact_dedup import (
    DigestIndex,
    drop_duplicates,
    mark_duplicates,
    text_digest,
)
from tests.llm.support import assert_matches_relation, frame
from tests.support import assert_same_rows, data_folder, final_plan

EDGE_CASE_ROWS = [
    (1, "Abc é"),
    (9, "aBC é"),
    (2, "abc É"),
    (3, None),
    (4, ""),
    (5, "twice"),
    (5, "twice"),
    (None, "TWICE"),
    (-(2**63), "Z" * 200_000),
    (2**63 - 1, "z" * 200_000),
]


def test_exact_copies_query_matches_reference_sql(spark):
    assert_matches_relation(
        queries.exact_copies(spark, data_folder("sf0.01")),
        "exact_copy_groups",
        "documents",
    )


def test_mark_duplicates_ignores_only_ascii_case_and_keeps_max_id(spark):
    marked = mark_duplicates(
        frame(spark, EDGE_CASE_ROWS), DigestIndex.scratch(spark), waves=3
    ).drop("digest")
    max_id = 2**63 - 1
    assert_same_rows(
        marked.collect(),
        [
            (1, 9, 2, False),
            (9, 9, 2, True),
            (2, 2, 1, True),
            (3, 4, 2, False),
            (4, 4, 2, True),
            (5, 5, 3, True),
        ]
        + [
            (5, 5, 3, True),
            (None, 5, 3, False),
            (-max_id - 1, max_id, 2, False),
            (max_id, max_id, 2, True),
        ],
    )


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    documents = frame(spark, EDGE_CASE_ROWS)
    deduplicated = drop_duplicates(documents, DigestIndex.scratch(spark), waves=1)
    assert deduplicated.columns == documents.columns
    assert sorted(row["doc_id"] for row in deduplicated.collect()) == [
        2,
        4,
        5,
        9,
        2**63 - 1,
    ]
    assert drop_duplicates(frame(spark, []), DigestIndex.scratch(spark)).isEmpty()


def test_reopened_index_keeps_earlier_documents_and_is_not_shuffled(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    mark_duplicates(
        frame(spark, [(1, "old"), (2, "older")]),
        DigestIndex(spark, path, buckets=8),
        waves=1,
    )
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, path, buckets=3)
    next_batch = frame(spark, [(7, "OLD"), (8, "new"), (6, "new")])
    for _ in range(2):
        marked = mark_duplicates(next_batch, index, waves=1).select("doc_id", "keep_id")
        assert_same_rows(marked.collect(), [(7, 1), (8, 8), (6, 8)])
    assert (index.buckets, index.entries().count()) == (8, 3)
    plan = final_plan(
        index.unseen(
            frame(spark, [(9, "newer")]).select("doc_id", text_digest().alias("digest"))
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1
