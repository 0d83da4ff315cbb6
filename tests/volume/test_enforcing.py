"""Test that key constraint checks are exact while packing many keys into each shuffled row."""

from __future__ import annotations

import pytest

from stowline.errors import ConstraintViolationError
from stowline.operators.constraints import enforce_constraints
from stowline.schema import Table, foreign_key, primary_key
from tests.support import measure_action

PARENT = Table("parent", (primary_key("parentid"),))
CHILD = Table("child", (primary_key("childid"), foreign_key(PARENT)))


def make_parent_child_tables(spark, childid: str = "id", parentid: str = "id"):
    keys_df = spark.range(-10_000, 10_000, numPartitions=2).where("id <> 70")
    child_df = keys_df.selectExpr(f"{childid} AS childid", f"{parentid} AS parentid")
    return {PARENT.name: keys_df.toDF(PARENT.key), CHILD.name: child_df}


def test_checking_valid_keys_shuffles_few_rows(spark):
    assert (
        measure_action(
            spark,
            lambda: enforce_constraints(
                make_parent_child_tables(spark), [PARENT, CHILD]
            ),
        ).shuffled_rows
        < 2000
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"childid": "if(id = 9000, -1, id)"},
        {"parentid": "if(id = 5, 70, id)"},
        {"parentid": "if(id = 5, 99999, id)"},
    ],
)
def test_raises_on_single_duplicate_or_orphaned_key(spark, fault):
    with pytest.raises(ConstraintViolationError):
        enforce_constraints(make_parent_child_tables(spark, **fault), [CHILD])
