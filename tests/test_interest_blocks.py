"""Interest lists scored in blocks: the same as comparing every list with every product, and no pair is shuffled."""

import itertools
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storelens.operators import interests as ints
from storelens.streaming.requests import recommend_visitors

TERMS = ["tea", "yoga mat", "book", "o", "lamp", "tech", "novel", "green tea", "zzz", "mat"]
CATEGORIES = ["Books", "Electronics", "Fashion", "Food"]


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up lists and products; several products have the same texts."""
    rng = random.Random(8)
    products = [(f"p{i:03}", " ".join(rng.choices(["Tea", "Mat", "Book", "Lamp", "Cup"], k=2)),
                 rng.choice([None, "", "a yoga mat for tech", "Green tea with a novel"]), 1.0, rng.choice(CATEGORIES), float(i % 7)) for i in range(90)]
    lists = [list(items) for size in (1, 2) for items in itertools.product(TERMS, repeat=size)]
    schema = "product_id string, name string, description string, price double, category string, popularity double"
    taxonomy = [("Food", None, "tea"), ("Books", "Fiction", "novel"), ("Books", None, "book")]
    return dict(products=spark.createDataFrame(products, schema),
                taxonomy=spark.createDataFrame(taxonomy, "category string, subcategory string, keyword string"),
                lists=spark.createDataFrame([(items,) for items in [*lists, []]], "interests array<string>")), products, lists


def plain_score(items, product, taxonomy=(("Food", None, "tea"), ("Books", "Fiction", "novel"), ("Books", None, "book"))):
    _, name, description, _, category, _ = product
    name, description, category = name.lower(), (description or "").lower(), category.lower()
    words = [w for t in items for w in t.split() if len(w) > 3]
    d = min(1, sum(1.2 * (t in name) + 0.8 * (t in description) + (t in category) for t in items) / 3 / len(items))
    k = min(1, sum(0.7 * (w in name) + 0.4 * (w in description) for w in words) / 1.1 / len(items))
    hits = sorted((0.6 if sub is None else 0.4 for t in items for _, sub, key in taxonomy if key in t or t in key), reverse=True)[:3]
    s = 0.5 * d + 0.2 * k + (0.3 * sum(hits) / len(hits) / 1.8 if hits else 0)
    return max(0.1, min(1, 1.2 * s) if d > 0.8 else s) if d or k else 0.1


SIZES = [{}, {"lists_per_block": 30, "products_per_block": 20}]


@pytest.mark.parametrize("sizes", SIZES)
def test_scores_equal_comparing_every_pair(made_up, sizes):
    tables, products, lists = made_up
    rows = ints.interest_scores(tables["lists"], tables["products"], tables["taxonomy"], **sizes).collect()
    found = {(tuple(r.interests), r.product_id): round(r.interest_score, 7) for r in rows}
    every = {(tuple(items), p[0]): round(plain_score(items, p), 7) for items in lists for p in products}
    assert len(found) == len(rows) and found == {pair: score for pair, score in every.items() if score > 0.1}
    rows = ints.match_scores(tables["lists"], tables["products"], **sizes).collect()
    simple = {(tuple(items), p[0]): 0.6 * any(t in p[4].lower() for t in items) + 0.4 * any(t in (p[2] or "").lower() for t in items)
              for items in lists for p in products}
    assert {(tuple(r.interests), r.product_id): r.score for r in rows} == {pair: score for pair, score in simple.items() if score}


@pytest.mark.parametrize("sizes", SIZES)
def test_picks_equal_sorting_every_product(made_up, sizes):
    tables, products, lists = made_up
    found = {}
    for r in ints.recommend_for_lists(tables["lists"], tables["products"], tables["taxonomy"], **sizes).orderBy("rank").collect():
        found.setdefault(r.list_key, []).append((r.product_id, round(r.interest_score, 7)))
    for items in [*lists, []]:
        scored = sorted((-round(plain_score(items, p) if items else 0.5, 9), p[0], p[4]) for p in products)
        primary = next((c for c, terms in ints.PRIMARY_RULES if any(t in " ".join(items) for t in terms)), None)
        inside, outside = ([row for row in scored if (row[2] == primary) == side] for side in (True, False))
        wanted = scored[:5] if primary is None else inside[:4] + outside[:1]
        assert found[",".join(items)] == [(p, round(-score, 7)) for score, p, _ in wanted]


@pytest.mark.parametrize("job", ["interest_scores", "match_scores"])
def test_scored_pairs_are_not_shuffled(made_up, job):
    tables, _, _ = made_up
    given = [tables["lists"], tables["products"]] + ([tables["taxonomy"]] if job == "interest_scores" else [])
    plan = getattr(ints, job)(*given)._jdf.queryExecution().executedPlan().toString()
    after_scoring = plan.split("FlatMapGroupsInArrow")[0]
    assert after_scoring != plan and "Exchange" not in after_scoring and "Join" not in after_scoring


def test_shared_lists_are_joined_without_copies(spark):
    keyed = spark.createDataFrame([("a", "tea"), ("b", "tea"), ("c", "none")], "customer_id string, list_key string")
    recs = spark.createDataFrame([("tea", 1, "p1", 0.5, 0.4), ("tea", 2, "p2", 0.3, 0.2)],
                                 "list_key string, rank int, product_id string, interest_score double, score double")
    joined = ints.lists_with_picks(keyed, recs)
    assert sorted(map(tuple, joined.select("customer_id", "rank", F.col("product_id")).collect())) == [
        ("a", 1, "p1"), ("a", 2, "p2"), ("b", 1, "p1"), ("b", 2, "p2")]


def copies(df) -> bool:
    """Whether the plan copies the picks of every list to spread customers with the same list."""
    return "_salt" in df._jdf.queryExecution().toString()


def test_visitors_get_picks_without_copies(spark, made_up):
    tables, _, _ = made_up
    visitors = spark.createDataFrame([("r1", "accepted", ["tea"]), ("r2", "rejected", ["tea"])],
                                     "request_id string, status string, interests array<string>")
    found = recommend_visitors(visitors, tables["products"], tables["taxonomy"])
    assert not copies(found) and [r.request_id for r in found.collect()] == ["r1"] * 5


def test_impressions_are_made_without_copies_of_picks(spark, made_up):
    tables, _, _ = made_up
    customers = spark.createDataFrame([("c1", "tea, lamp"), ("c2", "[]"), ("c3", None)], "customer_id string, interests string")
    events = ints.impression_events(ints.recommend_from_interests(customers, tables["products"], tables["taxonomy"]), "run", "2024-07-01")
    assert not copies(events) and events.select("interaction_id").distinct().count() == 15


def test_terms_are_looked_up_from_a_stored_table(made_up, monkeypatch):
    tables, _, _ = made_up
    plans, look_up = [], ints.short_text_matches
    monkeypatch.setattr(ints, "short_text_matches", lambda texts, terms: (
        plans.append(texts.unionByName(terms.toDF(*texts.columns))._jdf.queryExecution().toString()), look_up(texts, terms))[1])
    ints.recommend_for_lists(tables["lists"], tables["products"], tables["taxonomy"])
    assert len(plans) == 3 and not any("explode" in plan for plan in plans)
