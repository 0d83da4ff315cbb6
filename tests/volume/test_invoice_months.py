"""Test that contracts are repartitioned based on the number of billing months they expand into."""

from __future__ import annotations

import re
from datetime import date

from stowline.model import INVOICE
from stowline.operators import partitioning
from stowline.plans.quality.reconciliation import find_misbilled_months
from tests.support import final_plan


def test_partition_count_scales_with_contract_length(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 600)
    contracts_df = spark.range(100).selectExpr(
        "id AS rentalcontractid",
        "TIMESTAMP_NTZ'2015-12-15' AS startdate",
        "CAST(NULL AS timestamp_ntz) AS enddate",
    )
    misbilled_df = find_misbilled_months(
        contracts_df, spark.createDataFrame([], INVOICE.ddl), date(2026, 1, 1)
    )
    assert re.search(r", 20\), REPARTITION_BY_NUM", final_plan(misbilled_df))
    assert misbilled_df.where("problem = 'missing'").count() == 100 * 120
