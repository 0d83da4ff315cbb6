"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline import session
from stowline.llm import queries
from stowline.llm.jaccard import JaccardJoin
from stowline.llm.prefix_filter import PrefixFilter
from tests.llm.support import EDGE_CASE_TEXTS, frame, generate_text, read_table_rows
from tests.support import assert_same_rows, data_folder


def shingle_set(text: str | None, width: int) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[i : i + width] for i in range(max(len(words) - width + 1, 1)) if words
    )


def brute_force(
    rows: list[tuple], width: int, threshold: Fraction
) -> tuple[list[tuple], list[tuple]]:
    """Return each row's (id, set size, component) and the similar pairs of distinct sets, by each set's lowest id."""
    sets = {
        doc_id: shingle_set(text, width)
        for doc_id, text in sorted(rows, key=lambda row: row[0])
    }
    first_ids = {shingles: doc_id for doc_id, shingles in reversed(sets.items())}
    labels, pairs = {doc_id: doc_id for doc_id in sets}, []
    for (a, left), (b, right) in combinations(sets.items(), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
            if (first_ids[left], first_ids[right]) == (a, b):
                pairs.append((a, b, overlap / len(left | right)))
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id, _ in rows], pairs


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "new", f"w{rng.random()}"])
    return " ".join(words)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=8),
    st.fractions("1/5", 1, max_denominator=10),
)
def test_prefix_filter_finds_all_similar_pairs(token_sets, threshold):
    prefix_filter = PrefixFilter(threshold, 3)
    arrays = [
        np.array(sorted(tokens), np.uint64) << np.uint64(58) for tokens in token_sets
    ]
    pairs = combinations(enumerate(token_sets), 2)
    expected = {
        (a, b)
        for (a, x), (b, y) in pairs
        if Fraction(len(x & y), len(x | y)) >= threshold
    }
    assert {
        (a, b)
        for a, matches, _ in prefix_filter.links(arrays, np.arange(len(arrays)))
        for b in matches
    } == expected


@pytest.mark.parametrize(
    "threshold",
    [Fraction(1, 20), Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)],
)
def test_similar_sets_share_enough_join_keys_when_common_tokens_sort_last(threshold):
    prefix_filter = PrefixFilter(threshold, 3)
    for sizes in combinations_with_replacement(range(1, 100), 2):
        overlap = math.ceil(sum(sizes) * threshold / (1 + threshold))
        if overlap <= min(sizes):
            disjoint_tokens = (
                [*range(start, start + size - overlap)]
                for start, size in zip((0, 100), sizes)
            )
            a, b = (
                prefix_filter.meeting_keys(
                    np.array([*tokens, *range(200, 200 + overlap)], np.uint64) * 64
                )
                for tokens in disjoint_tokens
            )
            assert (
                len(np.intersect1d(a, b))
                >= max(map(prefix_filter.keys_needed, sizes))
                >= 1
            )


def test_each_additional_token_ordering_prunes_candidates():
    rng = np.random.default_rng(0)
    sets = [
        np.sort(rng.choice(200, 40, replace=False)).astype(np.uint64) for _ in range(60)
    ]
    candidate_counts = [
        PrefixFilter(Fraction(9, 10), num_orderings)
        .candidates(sets, np.arange(60))
        .sum()
        for num_orderings in (1, 2, 3)
    ]
    assert candidate_counts[0] > candidate_counts[1] > candidate_counts[2]


def test_large_groups_chains_and_shared_passages_across_many_tiles(spark, many_slices):
    rng = random.Random(4)
    base_text = generate_text(0, 80)
    passage = generate_text(1, 40)
    texts = [
        apply_random_edits(base_text, rng.choice([0, 1, 1, 2, 4]), rng)
        for _ in range(120)
    ]
    texts += [
        passage + " " + generate_text(100 + i, rng.randint(1, 12)) for i in range(60)
    ]
    texts += [
        " ".join(generate_text(2, 200).split()[offset : offset + 60])
        for offset in range(0, 120, 4)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    components, pairs = brute_force(rows, 3, Fraction(4, 5))
    join = JaccardJoin(frame(spark, rows), width=3, threshold=0.8, block_size=12)
    assert 20 < len({row[2] for row in components}) < 100
    assert_same_rows(join.components().collect(), components)
    assert_same_rows(join.pairs().collect(), pairs)


def test_handles_edge_case_rows_short_texts_and_threshold_boundary(spark):
    words = generate_text(3, 14).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "two words",
        "TWO\x0b\nwords ",
        "two words",
        "words two",
        "é",
        "É",
    ]
    texts += [
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[3:]),
        generate_text(4, 20_000),
        generate_text(4, 19_000),
    ]
    rows = [*enumerate(texts), (99, "same row"), (99, "same row")]
    components, _ = brute_force(rows, 5, Fraction(4, 5))
    join = JaccardJoin(frame(spark, rows))
    assert_same_rows(join.components().collect(), components)
    deduplicated = join.one_per_component()
    assert deduplicated.columns == frame(spark, []).columns
    assert sorted(row["doc_id"] for row in deduplicated.collect()) == sorted(
        {row[2] for row in components}
    )


def test_reads_correct_texts_from_later_slices_of_large_batch(spark):
    # Whitespace padding forces each task to split its batch into many slices.
    texts = [
        generate_text(doc_id // 2, 40) + " " * 100_000 + f" {doc_id}"
        for doc_id in range(300)
    ]
    with session.override_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        actual = (
            JaccardJoin(frame(spark, list(enumerate(texts)))).components().collect()
        )
    assert_same_rows(
        actual, [(doc_id, 37, doc_id - doc_id % 2) for doc_id in range(300)]
    )


def test_near_copies_query_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows("documents", "sf0.001")
    ]
    components, _ = brute_force(rows, 3, Fraction(9, 10))
    assert_same_rows(
        queries.near_copies(spark, data_folder("sf0.001")).collect(), components
    )
    assert JaccardJoin(frame(spark, [])).components().isEmpty()
