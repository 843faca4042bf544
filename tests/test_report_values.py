"""Values of stored documents and audits, against the reports they are made of or a plain count."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens import jobs
from storelens.functions import json_id_list
from storelens.operators.interests import recommend_from_interests
from storelens.sources.requests import register_visitors
from storelens.streaming.requests import visitor_lists
from storelens.tables import ShopTables


def test_metrics_document(spark, sf_mid):
    row, funnel = jobs.metrics_snapshot(spark, sf_mid).first(), jobs.recommendation_funnel(spark, sf_mid).first()
    assert row.aov == pytest.approx(jobs.average_order_value(spark, sf_mid).first().aov)
    assert (row.ctr, row.cart_rate, row.conversion_rate) == (funnel.ctr, funnel.cart_rate, funnel.conversion_rate)
    assert {s.segment_tag: pytest.approx(s.asDict()) for s in row.segments} \
        == {r.segment_tag: r.asDict() for r in jobs.segment_activity(spark, sf_mid).collect()}


def test_insights_document(spark, sf_mid):
    body = jobs.insights_report(spark, sf_mid).first().asDict(recursive=True)
    heat = {(category, tag): n for category, tags in body["engagement_heatmap"].items() for tag, n in tags.items()}
    assert heat == {(r.category, r.segment_tag): r.event_count for r in jobs.engagement_matrix(spark, sf_mid).collect()}
    assert [p["product_id"] for p in body["best_performing_products"]] \
        == [r.product_id for r in jobs.best_products(spark, sf_mid).orderBy("rank").collect()]
    conversion = {r.segment_tag: r.conversion_rate for r in jobs.segment_conversion(spark, sf_mid).collect()}
    assert {s["segment_tag"]: s["conversion_rate"] for s in body["segment_metrics"]} == conversion


def test_orphans_equal_a_plain_count(spark, sf_mid):
    t = ShopTables(spark, sf_mid)
    customers, products = ({r[0] for r in table.select(key).collect()} for table, key in
                           ((t.customer_sessions, "customer_id"), (t.product_catalog, "product_id")))
    listed = t.recommendation_results.select(F.explode(json_id_list("recommendations")).alias("product_id"))
    sources = {"event_customer": (t.event_logs, customers), "event_product": (t.event_logs, products),
               "segment_customer": (t.customer_segments, customers), "vector_product": (t.product_embeddings, products),
               "history_customer": (t.recommendation_results, customers), "history_product": (listed, products),
               "shopper_customer": (t.shopper_records, customers), "offer_product": (t.offer_records, products)}
    expected = {}
    for name, (table, known) in sources.items():
        ids = Counter(r[0] for r in table.select(f"{name.split('_')[1]}_id").collect() if r[0] is not None)
        missing = {i: n for i, n in ids.items() if i not in known}
        expected[name] = (sum(ids.values()), sum(missing.values()), len(missing))
    assert {r.check_name: tuple(r)[1:] for r in jobs.orphan_key_audit(spark, sf_mid).collect()} == expected


def test_visitors_get_what_customers_with_their_interests_get(spark, sf_small):
    t = ShopTables(spark, sf_small)
    visitors = visitor_lists(register_visitors(t.web_requests))
    as_customers = visitors.select(F.col("request_id").alias("customer_id"), F.array_join("interests", ",").alias("interests"))
    expected = recommend_from_interests(as_customers, t.product_catalog, t.taxonomy_keywords) \
        .select("customer_id", "rank", "product_id", F.round("score", 9)).collect()
    for job in (jobs.visitor_recommendations, jobs.visitor_recommendation_run):
        found = job(spark, sf_small).select("request_id", "rank", "product_id", F.round("score", 9)).collect()
        assert sorted(map(tuple, found)) == sorted(map(tuple, expected)) and found


def test_dashboard_holds_its_reports(spark, sf_small):
    found = {(r.section, r.rank): json.loads(r.payload) for r in jobs.reports_dashboard_run(spark, sf_small).collect()}
    expected = {("overall_stats", 1): jobs.overall_stats(spark, sf_small).first().asDict()}
    for job in (jobs.top_products, jobs.location_summary):
        expected |= {(job.__name__, r["rank"]): {k: v for k, v in r.asDict().items() if k != "rank"} for r in job(spark, sf_small).collect()}
    assert {k: pytest.approx(v) for k, v in expected.items()} == found
