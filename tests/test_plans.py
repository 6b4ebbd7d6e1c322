"""Physical plans: one scan per chained-index job, filters and columns pushed to Parquet, no Python in SQL jobs."""

import os

from panelkit.plans import indicators, municipal


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sector_indices_scan_once_and_prune(spark, data_root):
    df = indicators.sector_chain_indices(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [IsNotNull(units)" in plan or "IsNotNull(kind_of_activity)" in plan
    assert "okato" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_shares_combine_map_side(spark, data_root):
    df = municipal.model_shares_by_region(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert "HashAggregate" in plan and "partial_count" in plan
