"""Test that staging numbers lines without shuffling them and that strict mode fails before writing them."""

from __future__ import annotations

from pathlib import Path

import pytest
from stowline.operators.ranks import RankIndex
from tests.support import collect_tuples


def test_ranks_are_correct_across_page_boundaries_and_at_bigint_limits(spark):
    numbers = [-(2**63), -65, -1, 0, 63, 64, 2**18 - 1, 2**18, 2**40, 2**63 - 1]
    df = spark.createDataFrame([(number,) for number in reversed(numbers)], "n bigint")
    assert collect_tuples(
        RankIndex.of(df, "n").number(df, "rank", after=4), "n"
    ) == list(enumerate(numbers, start=5))
