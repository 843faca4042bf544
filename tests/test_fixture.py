"""A small hand-worked shop: four products, five customers, five events.

Expected values are worked out by hand from the scoring rules; times are
midnight UTC in January 2024 and the clock reads the 11th.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.operators import attribution as att
from storelens.operators import bot
from storelens.operators import events as ev
from storelens.operators import interests as ints
from storelens.operators import reports as rep
from storelens.operators import segmentation as seg
from storelens.functions import list_items

AS_OF = dt.datetime(2024, 1, 11, tzinfo=dt.timezone.utc)


def day(d):
    return dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def shop(spark):
    products = spark.createDataFrame([
        ("p1", "Yoga Mat", "grippy yoga mat", 20.0, "Sports & Fitness", 65.0, 5),
        ("p2", "Book Light", "clip-on book light", 10.0, "Books", 80.0, 5),
        ("p3", "Travel Kettle", "folding kettle", 50.0, "Food & Beverage", 40.0, 5),
        ("p4", "Rain Shell", "thin jacket", 100.0, "Fashion", 90.0, 5),
    ], "product_id string, name string, description string, price double, category string, "
       "popularity double, stock int")
    vectors = spark.createDataFrame([
        ("p1", [1.0, 0.0]), ("p2", [0.0, 1.0]), ("p3", [3.0, 4.0]), ("p4", [4.0, 3.0]),
    ], "product_id string, embedding array<double>")
    customers = spark.createDataFrame([
        ("c1", 20, "North", None), ("c2", 40, "North", None), ("c3", 30, "South", None),
        ("c4", 50, "South", None), ("c5", 60, "South", None),
    ], "customer_id string, age int, location string, interests string")
    segments = spark.createDataFrame([
        ("c1", "gold", 0.9), ("c2", "gold", 0.8), ("c3", "basic", 0.2), ("c4", "basic", 0.1),
    ], "customer_id string, segment_tag string, score double")
    history = spark.createDataFrame([
        (1, "c1", '["p2", "p3"]', "[0.9, 0.8]", day(7)),
        (2, "c2", '["p3"]', "[0.7]", day(6)),
        (3, "c3", "[]", "[]", day(1)),
    ], "result_id bigint, customer_id string, recommendations string, confidence_scores string, "
       "created_at timestamp")
    raw = spark.createDataFrame([
        ("e1", "c1", "p1", "view", day(8), 30.0),
        ("e2", "c1", "p1", "purchase", day(9), 5.0),
        ("e3", "c1", "p2", "purchase", day(10), 5.0),
        ("e4", "c2", "p3", "purchase", day(6), 5.0),
        ("e5", "c3", "p4", "purchase", day(2), 5.0),
    ], "interaction_id string, customer_id string, product_id string, event_type string, "
       "event_ts timestamp, dwell_time double") \
        .withColumn("session_id", F.lit(None).cast("string")) \
        .withColumn("category", F.lit(None).cast("string")) \
        .withColumn("ingested_at", F.col("event_ts"))
    taxonomy = spark.createDataFrame([
        ("Books", None, "books"), ("Books", "Academic", "textbook"), ("Books", "Children", "picture book"),
        ("Sports & Fitness", "Yoga", "yoga"),
    ], "category string, subcategory string, keyword string")
    return dict(products=products, vectors=vectors, customers=customers, segments=segments,
                history=history, events=ev.shop_events(raw), raw=raw, taxonomy=taxonomy)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx(values, digits=6):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in row) for row in values]


def test_rfm_and_segments(shop):
    metrics = seg.rfm_metrics(shop["events"], shop["products"], AS_OF)
    assert approx(rows(metrics, "customer_id", "recency", "frequency", "total_spent")) == [
        ("c1", 1, 2, 30), ("c2", 5, 1, 50), ("c3", 9, 1, 100)]
    scores = seg.rfm_scores(metrics)
    assert approx(rows(scores, "customer_id", "total_score")) == [("c1", 0.6), ("c2", 0.264286), ("c3", 0.4)]
    km = seg.segment_kmeans(scores, k=3, tags=("low", "mid", "high"))
    assert rows(km, "customer_id", "segment_tag") == [("c1", "high"), ("c2", "low"), ("c3", "mid")]
    tiers = seg.segment_tiers(scores)
    assert rows(tiers, "customer_id", "segment_tag") == [("c1", "regular"), ("c2", "new_user"), ("c3", "new_user")]


def lists_of(spark, *items):
    return spark.createDataFrame([(list(i),) for i in items], "interests array<string>")


def test_interest_scores(spark, shop):
    scores = ints.interest_scores(lists_of(spark, ["yoga"], ["book"]), shop["products"], shop["taxonomy"])
    got = approx(sorted((tuple(r["interests"]), r["product_id"], r["interest_score"]) for r in scores.collect()))
    assert got == [(("book",), "p2", 0.933333), (("yoga",), "p1", 0.6)]


def test_interest_recommender(spark, shop):
    recs = ints.recommend_for_lists(lists_of(spark, ["yoga"], ["book"]), shop["products"], shop["taxonomy"])
    got = {}
    for r in recs.orderBy("list_key", "rank").collect():
        got.setdefault(r["list_key"], []).append((r["product_id"], round(r["score"], 6)))
    assert got == {
        "yoga": [("p1", 0.615), ("p2", 0.31), ("p3", 0.19), ("p4", 0.34)],
        "book": [("p2", 0.893333), ("p1", 0.265)],
    }


def test_match_scores(spark, shop):
    scores = ints.match_scores(lists_of(spark, ["yoga"], ["book"]), shop["products"])
    got = approx(sorted((tuple(r["interests"]), r["product_id"], r["score"]) for r in scores.collect()))
    assert got == [(("book",), "p2", 1.0), (("yoga",), "p1", 0.4)]


def test_attribution_and_funnel(spark, shop):
    attributed = att.attribute_events(shop["history"], shop["events"])
    got = rows(attributed, "customer_id", "product_id", "interaction_id")
    assert got == [("c1", "p2", "e3"), ("c1", "p3", None), ("c2", "p3", None)]
    funnel = att.recommendation_funnel(shop["history"], shop["events"]).first()
    assert (funnel["ctr"], funnel["cart_rate"], funnel["conversion_rate"]) == (0.0, 0.0, 0.0)
    extra = spark.createDataFrame([
        ("e6", "c1", "p2", "click", day(8), 1.0, None, None, day(8)),
        ("e7", "c1", "p2", "add_to_cart", day(8), 1.0, None, None, day(8)),
    ], shop["raw"].schema)
    more = ev.shop_events(shop["raw"].unionByName(extra))
    funnel = att.recommendation_funnel(shop["history"], more).first()
    assert (funnel["ctr"], funnel["cart_rate"], funnel["conversion_rate"]) == (0.5, 1.0, 1.0)


def test_shop_reports(shop):
    metrics = seg.rfm_metrics(shop["events"], shop["products"], AS_OF)
    assert rep.average_order_value(metrics).first()["aov"] == 60.0
    activity = rep.segment_activity(shop["segments"], shop["events"], shop["products"])
    assert approx(rows(activity, "segment_tag", "active_customers", "purchasing_customers",
                       "avg_purchase_value")) == [("basic", 1, 1, 100.0), ("gold", 2, 2, 26.666667)]
    best = att.best_products(shop["products"], shop["history"], shop["events"])
    assert rows(best, "product_id", "recommendation_count", "purchase_count", "conversion_rate",
                "total_revenue") == [("p2", 1, 1, 100.0, 10.0), ("p3", 2, 1, 50.0, 50.0)]
    conversion = att.segment_conversion(shop["segments"], shop["history"], shop["events"])
    assert rows(conversion, "segment_tag", "total_recommendations", "purchases", "conversion_rate") == [
        ("basic", 1, 1, 100.0), ("gold", 2, 2, 100.0)]
    matrix = rep.engagement_matrix(shop["segments"], shop["events"], shop["products"])
    nonzero = rows(matrix.where("event_count > 0"), "segment_tag", "category", "event_count")
    assert nonzero == [("basic", "Fashion", 1), ("gold", "Books", 1), ("gold", "Food & Beverage", 1),
                       ("gold", "Sports & Fitness", 2)]
    assert matrix.count() == 8
    overall = rep.overall_stats(shop["customers"], shop["events"]).first()
    assert tuple(overall) == (5, 3, 4, 1, 30.0)
    places = rep.location_summary(shop["customers"], shop["events"])
    assert rows(places, "location", "customer_count", "avg_age", "purchasing_customers") == [
        ("North", 2, 25, 2), ("South", 3, 47, 1)]
    unweighted = rep.location_summary(shop["customers"], shop["events"], weight_by_events=False)
    assert rows(unweighted.where("location = 'North'"), "avg_age") == [(30,)]


def test_budget(spark, shop):
    profiles = spark.createDataFrame([("s1", ["Books", "Fashion"], 20.0)],
                                     "customer_id string, preferences array<string>, budget double")
    offers = shop["products"].select("product_id", "category", "price",
                                     F.lit("Lights").alias("subcategory"), F.lit(0.8).alias("probability"),
                                     F.lit(0.6).alias("sentiment"))
    assert rows(bot.budget_candidates(profiles, offers), "product_id") == [("p2",)]

    def encoder(texts):
        # Fixed vectors with cosine 0.5 between the preference and offer texts.
        return [[1.0, 0.0] if t == "Books Fashion" else [0.5, 0.75 ** 0.5] for t in texts]

    recs = bot.recommend_within_budget(profiles, offers, encoder=encoder)
    assert approx(rows(recs, "product_id", "score")) == [("p2", 0.61)]


def test_list_parsing(spark):
    df = spark.createDataFrame([("['A', 'B']",), ("A, ,B",), (None,), ("[\"Men's Wear\", 'x']",)], "t string")
    got = [r[0] for r in df.select(list_items("t")).collect()]
    assert got == [["A", "B"], ["A", "B"], [], ["Mens Wear", "x"]]
