"""Physical plan checks: filters and projections reach the scan, no row-at-a-time Python."""

import pytest

from convene.plans import catalog, judging, reports, workflows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(catalog.pending_arrivals(spark, sf001))
    assert "ReadSchema" in plan
    scan = _plan(reports.capacity_watch(spark, sf001))
    assert "EventDescription" not in scan and "Rules" not in scan
    sponsor = _plan(workflows.settle_contracts(spark, sf001))
    assert "PushedFilters" in sponsor


def test_work_is_multiplied_by_judges_and_rounds_after_the_last_shuffle(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(judging.judge_worklist(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.index("Generate explode") < plan.index("Exchange")
