"""Parsing for unit sizes such as ``5x10x8 (WxLxH)``, where the labels give the order of the dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.functions.numbers import DECIMAL
from stowline.functions.text import matches, strip


def split_size(size: Column) -> Column:
    """Split a size into a struct of two arrays: the ``lengths`` before the first space and the ``labels`` after it.

    Ignores case, parentheses, surrounding whitespace and text after the labels. A double space counts as one.
    """
    single_spaced = F.replace(size, F.lit("  "), F.lit(" "))
    tokens = F.split(strip(F.translate(single_spaced, "wlhx()", "WLHX")), " ")
    return F.struct(
        F.split(F.get(tokens, 0), "X").alias("lengths"),
        F.split(F.get(tokens, 1), "X").alias("labels"),
    )


def dimension(parts: Column, label: str) -> Column:
    """Return dimension ``W``, ``L`` or ``H`` from a ``split_size`` result, or null if missing or non-numeric."""
    length = F.get(
        parts["lengths"], F.array_position(parts["labels"], label).cast("int") - 1
    )
    return F.when(matches(length, DECIMAL), length.try_cast("double"))
