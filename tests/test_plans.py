"""Plan checks: the analyses run as JVM-side Spark plans, with no Python evaluation."""

from __future__ import annotations

import pytest

from martlens import jobs

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")

QUERIES = ["executive_summary", "rfm_segmentation", "customer_ltv", "cohort_retention", "market_basket",
           "seller_scorecard", "payment_analysis", "drill_down", "check_constraints", "table_profile",
           "geo_performance", "category_performance"]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_plan(spark, tiny, name):
    df = getattr(jobs, name)(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan[:2000]
