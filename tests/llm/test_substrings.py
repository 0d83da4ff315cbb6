"""Test substring deduplication against a brute-force count of every sliding window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm import bwt, queries
from stowline.llm.batches import lengths_to_offsets
from stowline.llm.substrings import remove_duplicate_substrings
from tests.llm.support import EDGE_CASE_TEXTS, frame, generate_text, read_table_rows
from tests.support import assert_same_rows, data_folder


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    """Return the document ID, byte size, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", duplicate_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    actual = remove_duplicate_substrings(
        frame(spark, rows), length, **options
    ).collect()
    assert_same_rows(
        [(*row[:2], tuple(map(tuple, row[2])), row[3]) for row in actual],
        brute_force(rows, length),
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.text("ab", max_size=60), st.integers(1, 9))
def test_lcp_array_is_exact_up_to_bound(text, bound):
    symbols = [*text.encode(), 0]
    suffix_array = bwt.suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    expected_lcp = [
        min(len(commonprefix(pair)), bound) for pair in zip(suffixes, suffixes[1:])
    ]
    assert suffixes == sorted(suffixes)
    assert bwt.bounded_lcp_array(
        np.array(symbols, np.uint16)[suffix_array - 1], bound
    ).tolist() == [0, *expected_lcp, 0]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("a\0é", max_size=25).map(str.encode), min_size=1, max_size=5),
    st.integers(1, 7),
)
def test_repeated_windows_do_not_cross_text_boundaries(texts, length):
    windows = [
        text[start : start + length] for text in texts for start in range(len(text))
    ]
    actual = bwt.mark_repeated_windows(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
        length,
    )
    assert actual.tolist() == [
        len(window) == length and windows.count(window) > 1 for window in windows
    ]


def test_handles_boundary_lengths_periodic_text_and_edge_case_rows(spark):
    passage = generate_text(0, 200).replace("é", "e")
    texts = [
        *EDGE_CASE_TEXTS,
        "<" + passage[:400] + ">",
        "[" + passage[:400],
        "(" + passage[500:899] + ")",
        passage[500:899],
    ]
    texts += ["b" * 400, "c" * 401, "xy" * 200 + "x", "pq" * 201]
    texts += [
        generate_text(1, 60),
        generate_text(2, 60),
        generate_text(1, 60) + generate_text(2, 60),
    ]
    texts += [
        (generate_text(period, 80)[:period] * 200)[: period + extra]
        for period in (3, 90, 333)
        for extra in (380, 420)
    ]
    rows = [
        *enumerate(texts),
        (50, generate_text(3, 100)),
        (50, generate_text(3, 100)),
        (50, generate_text(4, 100)),
        (None, generate_text(5, 90) * 2),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [1, 24])
def test_skewed_anchors_are_split_without_missing_duplicates(
    spark, many_slices, length
):
    rng = random.Random(length)
    contexts = ["".join(rng.choices("ab", k=30)) for _ in range(300)]
    rows = [
        (doc_id, context[:15] + "a passage that all share" + context[15:])
        for doc_id, context in enumerate(contexts)
    ]
    assert_matches_brute_force(
        spark, rows + [(-1, "unique: z")], length, block_bytes=500
    )


def test_remove_repeated_passages_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows("documents", "sf0.001")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force(rows, 400)
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert_same_rows(
        queries.remove_repeated_passages(spark, data_folder("sf0.001")).collect(),
        expected,
    )
    assert remove_duplicate_substrings(frame(spark, [])).isEmpty()
