"""Approximate aggregates stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from storelens import jobs
from storelens.operators import events as ev
from storelens.tables import ShopTables


def test_daily_active_customers_within_five_percent(spark, sf_mid):
    t = ShopTables(spark, sf_mid)
    exact = {r["day"]: r["n"] for r in t.event_logs.where("event_ts is not null").groupBy(
        F.to_date("event_ts").alias("day")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r["day"]: r["approx_customers"] for r in jobs.approx_daily_active_customers(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_dwell_quantiles_within_rank_error(spark, sf_mid):
    t = ShopTables(spark, sf_mid)
    views = ev.shop_events(t.event_logs).where("event_type = 'view' and dwell_time is not null") \
        .select("product_id", "dwell_time").join(t.product_catalog.select("product_id", "category"), "product_id")
    groups = {}
    for r in views.collect():
        groups.setdefault(r["category"], []).append(r["dwell_time"])
    got = {r["category"]: r for r in jobs.approx_dwell_quantiles(spark, sf_mid).collect()}
    assert set(got) == set(groups)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat]["views"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[cat][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
