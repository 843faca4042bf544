"""Searches whose intermediate rows must not grow with cells or copies: same results as plain comparisons."""

import numpy as np

from storelens.operators import bot, capped_search


def test_found_offers_are_not_copied_for_their_customers(spark, monkeypatch):
    profiles = spark.createDataFrame([("c1", ["Books", "Toys"], 10.0), ("c2", ["Toys"], 10.0), ("c3", ["Books"], None)],
                                     "customer_id string, preferences array<string>, budget double")
    offers = spark.createDataFrame([("p1", "Toys", 15.0), ("p2", "Books", 3.0), ("p3", "Toys", 1.0), ("p4", "Toys", 15.5)],
                                   "product_id string, category string, price double")
    first_k = capped_search.first_k_under_cap
    monkeypatch.setattr(capped_search, "first_k_under_cap", lambda *args: first_k(*args).localCheckpoint())
    found = bot.budget_candidates(profiles, offers, cap=2)
    assert "_salt" not in found._jdf.queryExecution().toString()
    assert sorted(map(tuple, found.collect())) == [
        ("c1", "p1", "Toys", 15.0), ("c1", "p2", "Books", 3.0), ("c2", "p1", "Toys", 15.0), ("c2", "p3", "Toys", 1.0)]


def test_queries_are_spread_over_tasks_by_their_number(spark):
    items = spark.createDataFrame([("g", f"i{n:03}", float(n % 50)) for n in range(200)], "group string, item_id string, price double")
    queries = spark.createDataFrame([("g", float(cap)) for cap in range(60)], "group string, cap double")
    found = capped_search.first_k_under_cap(items, queries, 3, fanout=4, queries_per_part=10)
    assert ", 6), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    expected = [("g", float(cap), f"i{n:03}") for cap in range(60) for n in [n for n in range(200) if n % 50 <= cap][:3]]
    assert sorted((r.group, r.cap, r.item_id) for r in found.collect()) == expected
