"""The shopping bot's tables and its budget recommender.

Shopper and offer loads arrive as repeated full or partial snapshots.  The
current table keeps, per key, the row of the newest load.  Profiles merge a
shopper's browsing and purchase lists into preferences; the recommender picks
offers in those categories within 1.5 times the shopper's budget and scores
them on text similarity, probability, sentiment and price fit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import list_items
from storelens.functions.vectors import dot
from storelens.operators.vector_search import SCORES_AT_ONCE, best_per_row
from storelens.sources.sinks import checkpoint

BUDGET_FACTOR = 1.5
CANDIDATE_CAP = 100
#: Distinct budgets, and offers, that meet in one task.
BLOCK_ROWS = 100_000
EMBED_BUCKETS = 64

# Weights of the budget score.
SIMILARITY_WEIGHT, PROBABILITY_WEIGHT, SENTIMENT_WEIGHT, PRICE_FIT_WEIGHT = 0.4, 0.3, 0.2, 0.1


def normalize_list_columns(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus each of ``cols`` parsed from list-like text into an array."""
    return df.select(*keep, *[list_items(c).alias(c) for c in cols])


def upsert_latest(loads: DataFrame, key: str, order_by: str = "loaded_at") -> DataFrame:
    """Per key, the row of the newest load; exact repeats collapse.

    ``max`` over a struct led by the load time is a partial aggregate, so a key
    repeated in every load never needs a sorted window.  Equal load times can
    only hold copies, and the struct order makes the choice deterministic.
    """
    others = [c for c in loads.columns if c not in (key, order_by)]
    newest = loads.groupBy(key).agg(F.max(F.struct(order_by, *others)).alias("_r"))
    return newest.select(key, *[F.col(f"_r.{c}").alias(c) for c in others], F.col(f"_r.{order_by}").alias(order_by)) \
        .select(*loads.columns)


def customer_profiles(shoppers: DataFrame) -> DataFrame:
    """Current shopper profile: sorted distinct preferences, budget, season, holiday flag, location."""
    current = upsert_latest(shoppers, "customer_id")
    return current.select(
        "customer_id",
        F.array_sort(F.array_distinct(F.concat(list_items("browsing_history"), list_items("purchase_history"))))
        .alias("preferences"),
        F.col("avg_order_value").alias("budget"),
        "season",
        F.coalesce(F.col("holiday") == "Yes", F.lit(False)).alias("holiday"),
        "location",
    )


def budget_candidates(profiles: DataFrame, offers: DataFrame, factor: float = BUDGET_FACTOR,
                      cap: int | None = CANDIDATE_CAP, fanout: int = 32) -> DataFrame:
    """Offers in a preferred category (exact match) priced at most ``factor`` x budget; first ``cap`` by id.

    Customers sharing a (category, price cap) share one lookup.  Each lookup
    walks a per-category tree of offers in id order
    (:func:`storelens.operators.capped_search.first_k_under_cap`), so its cost
    is bounded by the cap, not by the size of the category.  The offers found by
    a lookup travel to its customers as one row, and the per-customer cut
    merges at most ``cap`` offers per preferred category.
    """
    from storelens.operators.capped_search import first_k_under_cap

    wanted = profiles.where(F.col("budget").isNotNull()).select(
        "customer_id", F.explode("preferences").alias("group"),
        (F.lit(factor) * F.col("budget")).alias("cap"))
    priced = offers.where(F.col("price").isNotNull() & F.col("category").isNotNull()).select(
        F.col("category").alias("group"), F.col("product_id").alias("item_id"), "price")
    if cap is None:
        matched = wanted.join(priced, "group", "inner").where(F.col("price") <= F.col("cap"))
        return matched.select("customer_id", F.col("item_id").alias("product_id"),
                              F.col("group").alias("category"), "price")
    firsts = first_k_under_cap(priced, wanted.select("group", "cap").distinct(), cap, fanout)
    found = firsts.groupBy("group", "cap").agg(F.collect_list(
        F.struct(F.col("item_id").alias("product_id"), F.col("group").alias("category"), "price")).alias("found"))
    per_customer = wanted.join(found, ["group", "cap"]).groupBy("customer_id").agg(F.flatten(F.collect_list("found")).alias("found"))
    return per_customer.select("customer_id", F.inline(F.slice(F.array_sort("found"), 1, cap)))


def hash_embedding(text) -> F.Column:
    """Default text encoder: counts of lower-cased word tokens hashed into 64 buckets.

    A token's bucket is the first 8 hex digits of its MD5, modulo 64.  It
    measures shared words, not meaning; pass ``encoder`` to the jobs to use a
    real model instead.
    """
    tokens = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")
    buckets = F.transform(tokens, lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint"),
                                                   F.lit(EMBED_BUCKETS)))
    return F.transform(F.sequence(F.lit(0), F.lit(EMBED_BUCKETS - 1)),
                       lambda i: F.size(F.filter(buckets, lambda b: b == i)).cast("double"))


def embed_texts(texts: DataFrame, encoder=None) -> DataFrame:
    """``text, embedding`` for each distinct text.

    ``encoder`` is an optional function from a pandas Series of texts to a
    sequence of float vectors; it runs batch by batch in ``mapInPandas``.
    """
    distinct = texts.select("text").where(F.col("text").isNotNull()).distinct()
    if encoder is None:
        return distinct.select("text", hash_embedding(F.col("text")).alias("embedding"))

    def encode(batches):
        import pandas as pd
        for pdf in batches:
            vectors = encoder(pdf["text"])
            yield pd.DataFrame({"text": pdf["text"], "embedding": [list(map(float, v)) for v in vectors]})

    return distinct.mapInPandas(encode, "text string, embedding array<double>")


def catalog_texts(products: DataFrame, offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """The texts the shop embeds, with their kind: products, offers and preference lists."""
    product_text = products.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"),
                                   F.concat_ws(" ", "name", F.coalesce("description", F.lit(""))).alias("text"))
    offer_text = offers.select(F.lit("offer").alias("kind"), F.col("product_id").alias("id"),
                               F.concat_ws(" ", "category", "subcategory").alias("text"))
    pref_text = profiles.select(F.lit("preferences").alias("kind"), F.col("customer_id").alias("id"),
                                F.array_join("preferences", " ").alias("text"))
    return product_text.unionByName(offer_text).unionByName(pref_text)


def _unit(vector: F.Column) -> F.Column:
    """The vector at length one; a zero vector stays zero, so its cosine with anything is 0."""
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    return F.transform(vector, lambda x: F.when(length > 0, x / length).otherwise(F.lit(0.0)))


def _best_in_block(n: int, factor: float):
    """For each budget of a block, the best ``n`` offers of each subcategory, apart from their texts."""
    def best(budgets: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
        found = []
        amounts = budgets["budget"].to_numpy()
        for subcategory, sold in offers.sort_values("product_id").groupby("subcategory") if len(amounts) else ():
            price, ids = sold["price"].to_numpy(), sold["product_id"].to_numpy()
            fixed = PROBABILITY_WEIGHT * sold["probability"].to_numpy() + SENTIMENT_WEIGHT * sold["sentiment"].to_numpy()
            step = max(1, SCORES_AT_ONCE // len(sold))
            for start in range(0, len(amounts), step):
                budget = amounts[start:start + step, None]
                value = np.where(price <= factor * budget, fixed + PRICE_FIT_WEIGHT * (1 - abs(price - budget) / budget), -np.inf)
                rows, cols, values = best_per_row(value, n)
                found.append(pd.DataFrame({"budget": amounts[start + rows], "subcategory": subcategory, "product_id": ids[cols],
                                           "price": price[cols], "value": values}))
        if not found:
            return pd.DataFrame(columns=["category", "budget", "subcategory", "product_id", "price", "value"], dtype=object)
        return pd.concat(found).assign(category=offers["category"].iloc[0])

    return best


def _best_for_budgets(budgets: DataFrame, offers: DataFrame, n: int, factor: float, block_rows: int) -> DataFrame:
    """``category, budget, subcategory, product_id, price, value``: ``n`` offers or more for each subcategory and budget.

    Budgets and offers of a category meet in blocks, so that no task holds a whole category.
    """
    budget_blocks, offer_blocks = (math.ceil((df.count() or 1) / block_rows) for df in (budgets, offers))

    def dealt(df: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks))) \
            .withColumn(other, F.explode(F.expr(f"sequence(0L, {others - 1}L)")))

    keys = ["category", "budget_block", "offer_block"]
    wanted = dealt(budgets, "budget", "budget_block", budget_blocks, "offer_block", offer_blocks)
    sold = dealt(offers, "product_id", "offer_block", offer_blocks, "budget_block", budget_blocks)
    return wanted.groupBy(*keys).cogroup(sold.groupBy(*keys)).applyInPandas(
        _best_in_block(n, factor),
        "category string, budget double, subcategory string, product_id string, price double, value double")


def _text_similarity(shoppers: DataFrame, offers: DataFrame, encoder) -> DataFrame:
    """``text, category, subcategory, similarity``: each preference text against the offer texts of its categories."""
    wishes = shoppers.select("text", "category").distinct()
    kinds = offers.select("category", "subcategory").distinct().withColumn("offer_text", F.concat_ws(" ", "category", "subcategory"))
    texts = wishes.select("text").unionByName(kinds.select(F.col("offer_text").alias("text")))
    vectors = checkpoint(embed_texts(texts, encoder).select("text", _unit(F.col("embedding")).alias("vector")))
    described = kinds.join(vectors.select(F.col("text").alias("offer_text"), F.col("vector").alias("offered")), "offer_text")
    return wishes.join(vectors, "text").join(described, "category") \
        .select("text", "category", "subcategory", dot("vector", "offered").alias("similarity"))


def recommend_within_budget(profiles: DataFrame, offers: DataFrame, n: int = 3, encoder=None,
                            factor: float = BUDGET_FACTOR, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Top ``n`` offers per shopper by similarity, probability, sentiment and price fit.

    Every offer in a preferred category that costs at most ``factor`` times
    the budget counts.  Offers of one subcategory have the same text, so which of
    them are best depends on the budget alone: they are ranked once per
    distinct budget, and texts are compared once per distinct pair.  Shoppers
    without a budget and offers that miss an input are skipped.
    """
    shoppers = checkpoint(profiles.where("budget IS NOT NULL AND budget != 0").select(
        "customer_id", F.col("budget").cast("double").alias("budget"), F.array_join("preferences", " ").alias("text"),
        F.explode(F.array_distinct("preferences")).alias("category")))
    usable = checkpoint(offers.dropna(subset=["category", "subcategory", "price", "probability", "sentiment"]).select(
        "product_id", "category", "subcategory", "price", "probability", "sentiment"))
    best = _best_for_budgets(shoppers.select("category", "budget").distinct(), usable, n, factor, block_rows)
    scored = shoppers.join(_text_similarity(shoppers, usable, encoder), ["text", "category"]) \
        .join(best, ["category", "subcategory", "budget"]) \
        .withColumn("score", F.lit(SIMILARITY_WEIGHT) * F.col("similarity") + F.col("value"))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("customer_id").orderBy(
        F.desc(F.round("score", 9)), F.asc("product_id"))))
    return ranked.where(F.col("rank") <= n).select(
        "customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "subcategory", "price", "score")


def product_lookup(history: DataFrame, products: DataFrame, offers: DataFrame) -> DataFrame:
    """Catalog and current-offer details for every product id in the recommendation history."""
    from storelens.functions import json_id_list

    ids = history.select(F.explode(json_id_list("recommendations")).alias("product_id")) \
        .where(F.col("product_id").isNotNull()).distinct()
    catalog = products.select("product_id", "name", "description", "price", "category", "popularity", "stock") \
        .withColumn("_found", F.lit(True))
    current = upsert_latest(offers, "product_id").select(
        "product_id", "brand", "product_rating",
        F.when(F.col("holiday") == "Yes", True).when(F.col("holiday") == "No", False).alias("holiday"),
        list_items("similar_products").alias("similar_products"))
    return ids.join(catalog, "product_id", "left").join(current, "product_id", "left").select(
        "product_id", F.coalesce("_found", F.lit(False)).alias("found"), "name", "description", "price",
        "category", "popularity", "stock", "brand", "product_rating", "holiday",
        F.coalesce("similar_products", F.array().cast("array<string>")).alias("similar_products"))
