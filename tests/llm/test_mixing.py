"""Tests for source mixing, checking Poisson replication against a reference inverse CDF."""

from __future__ import annotations

import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from stowline.llm import mixing
from tests.llm.support import frame

SOURCED_DOCUMENTS_DDL = "doc_id bigint, text string, source string"


def poisson_quantile(rate: float, probability: float) -> int:
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        if cdf > probability:
            return k


def test_replicate_matches_inverse_cdf_and_sorts_by_shuffle_key(spark, many_slices):
    rates = {"rare": 0.2, "even": 1.0, None: 3.5, "tiny": 2000.0, "none": 0.0}
    sources = (
        ["rare"] * 200
        + ["even"] * 200
        + [None] * 50
        + ["tiny"] * 2
        + ["none", "unlisted"] * 5
    )
    documents = frame(
        spark,
        [(doc_id, None, source) for doc_id, source in enumerate(sources)],
        SOURCED_DOCUMENTS_DDL,
    )
    hashes = dict(
        documents.select(
            "doc_id", F.xxhash64(F.lit(7), F.lit("count"), "doc_id")
        ).collect()
    )
    expected = {
        (doc_id, copy)
        for doc_id, source in enumerate(sources)
        if rates.get(source)
        for copy in range(
            poisson_quantile(rates[source], (hashes[doc_id] % 2**64 >> 11) / 2**53)
        )
    }
    mixed = mixing.replicate(
        documents, spark.createDataFrame(rates.items(), "source string, rate double"), 7
    ).collect()
    assert Counter((row["doc_id"], row["copy"]) for row in mixed) == Counter(expected)
    keys = [row["shuffle_key"] for row in mixed]
    assert keys == sorted(keys) and all(
        row["COUNT"] == row["first"] == "extra" for row in mixed
    )


def test_mix_matches_target_weights_with_skewed_sources(spark):
    rows = [
        (doc_id, "x" * (doc_id % 20), "web" if doc_id % 10 else "books")
        for doc_id in range(6000)
    ]
    mixed = mixing.mix_sources(
        frame(spark, rows, SOURCED_DOCUMENTS_DDL),
        {"web": 1, "books": 3, "absent": 5},
        epochs=2,
    ).collect()
    sizes = Counter()
    for row in mixed:
        sizes[row["source"]] += len(row["text"]) + 1
    assert sizes["books"] / sizes.total() == pytest.approx(0.75, abs=0.02)
    assert sizes.total() == pytest.approx(
        2 * sum(len(text) + 1 for _, text, _ in rows), rel=0.05
    )


def test_source_rates_weight_by_sqrt_of_size_and_include_edge_case_rows(spark):
    rows = [
        (1, "é" * 3 + "x", "a"),
        (1, "é" * 3 + "x", "a"),
        (2, None, None),
        (None, "", None),
        (4, "y", None),
    ]
    rates = {
        row["source"]: row[1:]
        for row in mixing.source_rates(
            frame(spark, rows, SOURCED_DOCUMENTS_DDL)
        ).collect()
    }
    assert rates == {
        "a": pytest.approx((16, 2 / 3, 5 / 6)),
        None: pytest.approx((4, 1 / 3, 5 / 3)),
    }


def test_empty_corpus_returns_empty_mix_and_invalid_weights_raise(spark):
    assert mixing.mix_sources(frame(spark, [], SOURCED_DOCUMENTS_DDL)).isEmpty()
    for weights in ({"other": 1}, {"a": -1}):
        with pytest.raises(ValueError):
            mixing.source_rates(
                frame(spark, [(1, "x", "a")], SOURCED_DOCUMENTS_DDL), weights
            )
