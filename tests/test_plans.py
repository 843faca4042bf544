"""Physical plans stay on the intended path: no cross joins, no row-at-a-time Python."""

import pytest

from storelens import jobs

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython")

JOBS = [
    "rfm_scores", "segment_distribution", "segment_preferences", "overall_stats", "top_products",
    "location_summary", "engagement_matrix", "best_products", "latest_report", "product_features",
    "recommend_cold_start", "recommend_from_history", "similar_products", "recommend_from_interests",
    "budget_candidates", "customer_360", "track_events", "register_visitors", "load_products",
]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cross_join_or_row_udf(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not [w for w in FORBIDDEN if w in plan]


def test_event_filters_reach_the_scan(spark, sf_small):
    plan = jobs.rfm_metrics(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "event_logs" in line]
    assert scan and "DataFilters: [isnotnull(event_type" in scan[0]
    assert "ingested_at" not in scan[0].split("ReadSchema")[-1]
