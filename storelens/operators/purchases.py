"""What customers buy together, leave in their carts, and paid at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["customer_id", "product_id"]


def abandoned_carts(events: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customers' cart events on a product that are later than their last purchase of it.

    One row per customer and product, with the number of these events, the
    first and last of them, and the product's price.  A purchase closes cart
    events up to its own instant; without one they stay open.
    """
    dated = events.where(F.col("event_ts").isNotNull())
    bought = dated.where(F.col("event_type") == "purchase").groupBy(*PAIR).agg(F.max("event_ts").alias("bought_ts"))
    # Carts at one instant are one row before the joins, so a busy account stays small.
    carts = dated.where(F.col("event_type") == "add_to_cart").groupBy(*PAIR, "event_ts").agg(F.count("*").alias("carts"))
    return carts.join(customers.select("customer_id"), "customer_id", "left_semi").join(bought, PAIR, "left") \
        .where(F.col("bought_ts").isNull() | (F.col("event_ts") > F.col("bought_ts"))) \
        .groupBy(*PAIR).agg(F.sum("carts").alias("cart_events"), F.min("event_ts").alias("first_cart_ts"),
                            F.max("event_ts").alias("last_cart_ts")) \
        .join(products.select("product_id", "price"), "product_id") \
        .select(*PAIR, "cart_events", "first_cart_ts", "last_cart_ts", "price")


def frequently_bought_together(events: DataFrame, products: DataFrame) -> DataFrame:
    """Ordered pairs of catalog products that share a basket, with confidence and lift.

    A basket is what one customer bought in one session.  Every unordered
    pair is made and counted once and then given in both directions, so the
    work is that of the pairs the result counts.
    """
    items = events.where((F.col("event_type") == "purchase") & F.col("customer_id").isNotNull() & F.col("session_id").isNotNull()) \
        .select("customer_id", "session_id", "product_id").distinct() \
        .join(products.select("product_id"), "product_id", "left_semi")
    basket = ["customer_id", "session_id"]
    baskets = items.select(*basket).distinct().count()
    holding = items.groupBy("product_id").agg(F.count("*").alias("baskets"))
    pairs = items.join(items.withColumnRenamed("product_id", "companion_id"), basket).where("product_id < companion_id") \
        .groupBy("product_id", "companion_id").agg(F.count("*").alias("baskets_together"))
    both_ways = F.explode(F.array(F.struct(F.col("product_id").alias("p"), F.col("companion_id").alias("c")),
                                  F.struct(F.col("companion_id").alias("p"), F.col("product_id").alias("c"))))
    counted = pairs.join(holding.toDF("product_id", "left_baskets"), "product_id") \
        .join(holding.toDF("companion_id", "right_baskets"), "companion_id") \
        .withColumn("lift", F.col("baskets_together") * F.lit(float(baskets)) / (F.col("left_baskets") * F.col("right_baskets")))
    own = F.when(F.col("pair.p") == F.col("product_id"), F.col("left_baskets")).otherwise(F.col("right_baskets"))
    return counted.select("*", both_ways.alias("pair")) \
        .select(F.col("pair.p").alias("product_id"), F.col("pair.c").alias("companion_id"), "baskets_together",
                (F.col("baskets_together") / own).alias("confidence"), "lift")


def revenue_at_past_prices(events: DataFrame, offered: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases per day and catalog category, at the price then in force and at the current one.

    ``offered`` has the accepted lines of product uploads.  The price in force is that of the newest
    upload before the purchase (of the greatest id and line among equals),
    or else the current one.  Each product's prices form one sorted list, in
    which a purchase looks its own up, so no purchase meets more than one row.
    """
    prices = offered.groupBy("product_id", "uploaded_at") \
        .agg(F.max_by("price", F.struct("upload_id", "line_no")).alias("price")) \
        .groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("uploaded_at", "price"))).alias("prices"))
    priced = products.select("product_id", F.col("category").alias("shelf"), F.col("price").alias("current")).join(prices, "product_id", "left")
    past = F.filter("prices", lambda p: p["uploaded_at"] <= F.col("event_ts"))
    return events.where((F.col("event_type") == "purchase") & F.col("event_ts").isNotNull()).select("product_id", "event_ts") \
        .join(priced, "product_id") \
        .select(F.to_date("event_ts").alias("day"), F.col("shelf").alias("category"), "current", F.try_element_at(past, F.lit(-1))["price"].alias("past")) \
        .groupBy("day", "category").agg(F.count("*").alias("purchases"), F.count("past").alias("repriced"),
                                        F.sum(F.coalesce("past", "current")).alias("revenue"), F.sum("current").alias("current_revenue"))
