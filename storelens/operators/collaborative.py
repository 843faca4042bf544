"""Recommendations learnt from what customers use alike, and how good past recommendations were."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.history import interaction_weights, recommend_from_history
from storelens.operators.ranking import row_number_within
from storelens.operators.vector_search import top_k_by_dot
from storelens.sources.sinks import checkpoint

BACKTEST_DATE = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def _numbered(ids: DataFrame, name: str, number: str) -> DataFrame:
    return row_number_within(ids.select(F.lit(0).alias("every"), name).distinct(), "every", [F.col(name)], number).select(name, number)


def collaborative_recommendations(customers: DataFrame, events: DataFrame, products: DataFrame, n: int = 5,
                                  factors: int = 8, rounds: int = 8, confidence: float = 2.0, seed: int = 7) -> DataFrame:
    """The ``n`` best products per customer that they have no event on, learnt from all customers' events.

    The summed interaction weights of customers and products are factorised by
    alternating least squares, and a product's score is the inner
    product of both factor vectors.  Customers need an event on a catalog
    product; products need one by any customer.
    """
    weights = interaction_weights(events).join(products.select("product_id"), "product_id", "left_semi")
    weights = checkpoint(weights.select("customer_id", "product_id", F.log1p("weight_sum").cast("float").alias("weight")))
    if weights.isEmpty():
        return weights.select("customer_id", F.lit(1).alias("rank"), "product_id", F.lit(0.0).alias("score"))
    users, items = _numbered(weights, "customer_id", "user"), _numbered(weights, "product_id", "item")
    users, items = checkpoint(users), checkpoint(items)
    rated = weights.join(users, "customer_id").join(items, "product_id").select("user", "item", "weight")
    model = ALS(userCol="user", itemCol="item", ratingCol="weight", implicitPrefs=True, rank=factors, maxIter=rounds,
                alpha=confidence, regParam=0.05, seed=seed).fit(rated)
    vector = F.col("features").cast("array<double>").alias("vec")
    queries = model.userFactors.withColumnRenamed("id", "user").join(users, "user") \
        .join(customers.select("customer_id"), "customer_id", "left_semi") \
        .select(F.col("customer_id").alias("query_id"), vector, F.lit(None).cast("string").alias("grp"))
    candidates = model.itemFactors.withColumnRenamed("id", "item").join(items, "item") \
        .select(F.col("product_id").alias("item_id"), vector, F.lit(None).cast("array<string>").alias("boost"))
    seen = weights.select(F.col("customer_id").alias("query_id"), F.col("product_id").alias("item_id")) \
        .join(customers.select(F.col("customer_id").alias("query_id")), "query_id", "left_semi")
    return top_k_by_dot(queries, candidates, n, exclude=seen) \
        .select(F.col("query_id").alias("customer_id"), F.col("rank").cast("int").alias("rank"), F.col("item_id").alias("product_id"), "score")


def later_purchases(customers: DataFrame, events: DataFrame, products: DataFrame, at: dt.datetime = BACKTEST_DATE) -> DataFrame:
    """``customer_id, product_id``: catalog products that customers bought from ``at`` on and had no event on before."""
    past = events.where(F.col("event_ts") < F.lit(at)).select("customer_id", "product_id").distinct()
    return events.where((F.col("event_ts") >= F.lit(at)) & (F.col("event_type") == "purchase")) \
        .select("customer_id", "product_id").distinct() \
        .join(customers.select("customer_id"), "customer_id", "left_semi") \
        .join(products.select("product_id"), "product_id", "left_semi").join(past, ["customer_id", "product_id"], "left_anti")


def best_sellers(customers: DataFrame, events: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` catalog products most often bought by anyone, for each customer without those they have an event on.

    All products get a place by sales once.  A customer with ``s`` of them behind
    them finds ``n`` others among the first ``s + n`` places.
    """
    sales = events.where(F.col("event_type") == "purchase").groupBy("product_id").agg(F.count("*").alias("sales"))
    placed = products.select(F.lit(0).alias("every"), "product_id").join(sales, "product_id", "left").na.fill(0, ["sales"])
    placed = checkpoint(row_number_within(placed, "every", [F.desc("sales"), F.col("product_id")], "place").select("place", "product_id"))
    seen = events.select("customer_id", "product_id").distinct().join(placed, "product_id") \
        .groupBy("customer_id").agg(F.collect_list("place").alias("seen"))
    places = F.slice(F.array_except(F.sequence(F.lit(1), F.size("seen") + n), "seen"), 1, n)
    return customers.select("customer_id").join(seen, "customer_id", "left") \
        .withColumn("seen", F.coalesce("seen", F.array().cast("array<int>"))) \
        .select("customer_id", F.posexplode(places).alias("rank", "place")) \
        .join(placed, "place").select("customer_id", (F.col("rank") + 1).alias("rank"), "product_id")


def hit_measures(lists: DataFrame, targets: DataFrame, method: str) -> DataFrame:
    """How many ``targets`` recommendation ``lists`` hold, over all customers with a target.

    One row: customers, hits, the share of customers with a hit, the mean share
    of targets found, and the mean of 1 / rank of the first hit.
    """
    hits = lists.join(targets, ["customer_id", "product_id"]).groupBy("customer_id") \
        .agg(F.count("*").alias("found"), F.min("rank").alias("first"))
    per_customer = targets.groupBy("customer_id").agg(F.count("*").alias("targets")).join(hits, "customer_id", "left").na.fill(0, ["found"])
    return per_customer.agg(
        F.count("*").alias("customers"), F.coalesce(F.sum("found"), F.lit(0)).alias("hits"),
        F.avg((F.col("found") > 0).cast("double")).alias("hit_rate"), F.avg(F.col("found") / F.col("targets")).alias("recall"),
        F.avg(F.coalesce(1 / F.col("first"), F.lit(0.0))).alias("mrr")).select(F.lit(method).alias("method"), "*")


def recommendation_backtest(customers: DataFrame, events: DataFrame, products: DataFrame, vectors: DataFrame,
                            segments: DataFrame, at: dt.datetime = BACKTEST_DATE) -> DataFrame:
    """The history recommender as of a past date against later purchases, beside the best sellers of that time.

    Only customers who bought something new later are given recommendations;
    what others did until then still counts for segments and sales.
    """
    dated = checkpoint(events.where(F.col("event_ts").isNotNull()).select("customer_id", "product_id", "event_type", "event_ts"))
    targets = checkpoint(later_purchases(customers, dated, products, at))
    past, judged = dated.where(F.col("event_ts") < F.lit(at)), targets.select("customer_id").distinct()
    history = recommend_from_history(judged, past, products, vectors, segments)
    return hit_measures(history, targets, "history").unionByName(hit_measures(best_sellers(judged, past, products), targets, "best_sellers"))
