"""Past prices, baskets, collaborative lists and the backtest against plain calculations."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from storelens import jobs
from storelens.operators import collaborative, purchases
from storelens.operators.events import shop_events
from storelens.tables import ShopTables

NOON = dt.datetime(2024, 3, 5, 12)


def test_each_purchase_counts_at_the_price_before_it(spark):
    # Made-up offers and purchases; the last two offers came at one instant.
    offered = spark.createDataFrame(
        [("u1", 2, NOON, "p1", 5.0), ("u2", 2, NOON + dt.timedelta(days=1), "p1", 7.0), ("u1", 9, NOON + dt.timedelta(days=1), "p1", 6.0),
         ("u2", 3, NOON + dt.timedelta(days=1), "p1", 8.0)], "upload_id string, line_no int, uploaded_at timestamp, product_id string, price double")
    catalog = spark.createDataFrame([("p1", "Home", 10.0), ("p2", "Home", 1.0)], "product_id string, category string, price double")
    events = spark.createDataFrame([("p1", "purchase", NOON + dt.timedelta(hours=h)) for h in (-1, 0, 1, 24, 30)]
                                   + [("p2", "purchase", NOON), ("p1", "view", NOON), ("p9", "purchase", NOON), ("p1", "purchase", None)],
                                   "product_id string, event_type string, event_ts timestamp")
    found = {r.day.day: tuple(r)[2:] for r in purchases.revenue_at_past_prices(events, offered, catalog).collect()}
    assert found == {5: (4, 2, 10.0 + 5 + 5 + 1, 31.0), 6: (2, 2, 16.0, 20.0)}


def test_one_very_large_basket_has_exact_counts(spark):
    rows = [("guest", "s1", f"p{i:03}", "purchase") for i in range(300)] + [("c", "s1", "p000", "purchase"), ("c", "s1", "p001", "purchase")] * 3
    events = spark.createDataFrame(rows + [(None, "s1", "p000", "purchase"), ("c", None, "p002", "purchase")],
                                   "customer_id string, session_id string, product_id string, event_type string")
    pairs = purchases.frequently_bought_together(events, events.select("product_id").distinct())
    assert pairs.count() == 300 * 299
    assert sorted(map(tuple, pairs.where("baskets_together = 2").collect())) == [("p000", "p001", 2, 1.0, 1.0), ("p001", "p000", 2, 1.0, 1.0)]


def test_collaborative_lists_find_later_purchases(spark, sf_large):
    t = ShopTables(spark, sf_large)
    events = shop_events(t.event_logs).where(F.col("event_ts").isNotNull())
    past = events.where(F.col("event_ts") < F.lit(collaborative.BACKTEST_DATE))
    lists = collaborative.collaborative_recommendations(t.customer_sessions, past, t.product_catalog).toPandas()
    touched = defaultdict(set)
    for customer, product in past.select("customer_id", "product_id").distinct().collect():
        touched[customer].add(product)
    assert not any(product in touched[customer] for customer, product in zip(lists.customer_id, lists.product_id))
    assert not lists.duplicated(["customer_id", "product_id"]).any() and not lists.duplicated(["customer_id", "rank"]).any()
    catalog = {r.product_id for r in t.product_catalog.collect()}
    targets = {(r.customer_id, r.product_id) for r in collaborative.later_purchases(t.customer_sessions, events, t.product_catalog).collect()}
    by_chance = sum(5 * n / (len(catalog) - len(touched[c] & catalog)) for c, n in Counter(c for c, _ in targets).items())
    assert len(targets & set(zip(lists.customer_id, lists.product_id))) >= 2 * by_chance > 0


def test_backtest_measures_equal_a_plain_calculation(spark, sf_mid):
    t = ShopTables(spark, sf_mid)
    at = collaborative.BACKTEST_DATE.replace(tzinfo=None)
    events = [r for r in shop_events(t.event_logs).collect() if r.event_ts]
    catalog, customers = {r.product_id for r in t.product_catalog.collect()}, {r.customer_id for r in t.customer_sessions.collect()}
    touched, targets, sales = defaultdict(set), defaultdict(set), Counter()
    for e in events:
        if e.event_ts < at:
            touched[e.customer_id].add(e.product_id)
            sales[e.product_id] += e.event_type == "purchase"
    for e in events:
        if e.event_ts >= at and e.event_type == "purchase" and e.customer_id in customers and e.product_id in catalog - touched[e.customer_id]:
            targets[e.customer_id].add(e.product_id)
    past = shop_events(t.event_logs).where(F.col("event_ts") < F.lit(collaborative.BACKTEST_DATE))
    lists = {"history": defaultdict(dict), "best_sellers": {}}
    for r in jobs.hist.recommend_from_history(t.customer_sessions, past, t.product_catalog, t.product_embeddings, t.customer_segments).collect():
        lists["history"][r.customer_id][r.rank] = r.product_id
    for customer in targets:
        unseen = sorted(catalog - touched[customer], key=lambda p: (-sales[p], p))[:5]
        lists["best_sellers"][customer] = dict(enumerate(unseen, 1))
    for row in jobs.recommendation_backtest(spark, sf_mid).collect():
        ranks = {c: [rank for rank, p in lists[row.method].get(c, {}).items() if p in own] for c, own in targets.items()}
        n = len(targets)
        assert (row.customers, row.hits) == (n, sum(map(len, ranks.values()))) and n
        assert row.hit_rate == pytest.approx(sum(map(bool, ranks.values())) / n)
        assert row.recall == pytest.approx(sum(len(r) / len(targets[c]) for c, r in ranks.items()) / n)
        assert row.mrr == pytest.approx(sum(1 / min(r) for r in ranks.values() if r) / n)


def test_backtest_without_later_purchases(spark, sf_small):
    t = ShopTables(spark, sf_small)
    events = shop_events(t.event_logs).where("event_ts < '2024-05-01'")
    rows = collaborative.recommendation_backtest(t.customer_sessions, events, t.product_catalog, t.product_embeddings, t.customer_segments).collect()
    assert sorted(map(tuple, rows)) == [(m, 0, 0, None, None, None) for m in ("best_sellers", "history")]
