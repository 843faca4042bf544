"""Shop reports: headline figures, product and location rankings, engagement.

Event-level inputs are reduced per customer (or per customer and product)
with partial aggregates before any join, so a customer holding a large share
of the log — the guest account, say — becomes a handful of rows before the
shuffle.  Global top-k lists use ``orderBy().limit()``, which Spark runs as a
per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import list_items, strip_ws
from storelens.operators.segmentation import customer_segment

GRID_PARTS = 16


def _is(t: str) -> F.Column:
    return F.col("event_type") == t


def _ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """Global top ``limit`` rows with a 1-based ``rank`` column in that order."""
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def overall_stats(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Customers, purchasers, purchases, views and mean view time of known customers."""
    per_customer = events.groupBy("customer_id").agg(
        F.count_if(_is("purchase")).alias("purchases"),
        F.count_if(_is("view")).alias("views"),
        F.sum(F.when(_is("view"), F.col("dwell_time"))).alias("dwell_sum"),
        F.count(F.when(_is("view"), F.col("dwell_time"))).alias("dwell_n"),
    )
    return customers.select("customer_id").join(per_customer, "customer_id", "left").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("purchases") > 0).alias("purchasing_customers"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("total_purchases"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("total_views"),
        F.round(F.try_divide(F.sum("dwell_sum"), F.sum("dwell_n")), 2).alias("avg_view_time"),
    )


def _product_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("product_id").agg(
        F.count_if(_is("view")).alias("views"),
        F.count_if(_is("click")).alias("clicks"),
        F.count_if(_is("add_to_cart")).alias("carts"),
        F.count_if(_is("purchase")).alias("purchases"),
        F.avg(F.when(_is("view"), F.col("dwell_time"))).alias("avg_view_time"),
    )


def top_products(products: DataFrame, events: DataFrame, limit: int = 10) -> DataFrame:
    """Catalog products with most purchases, then views; products without events can fill the list."""
    stats = products.select("product_id", "name", "category").join(_product_counts(events), "product_id", "left")
    stats = stats.select(
        "product_id", "name", "category",
        F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("purchases", F.lit(0)).alias("purchases"),
        "avg_view_time",
    )
    ranked = _ranked(stats, [F.desc("purchases"), F.desc("views"), F.asc("product_id")], limit)
    return ranked.select("rank", "product_id", "name", "category", "views", "purchases", "avg_view_time")


def product_funnel(products: DataFrame, events: DataFrame) -> DataFrame:
    """View, click, cart and purchase counts per catalog product with events."""
    per_customer = events.groupBy("product_id", "customer_id").agg(
        F.count_if(_is("view")).alias("views"),
        F.count_if(_is("click")).alias("clicks"),
        F.count_if(_is("add_to_cart")).alias("carts"),
        F.count_if(_is("purchase")).alias("purchases"),
    )
    per_product = per_customer.groupBy("product_id").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("carts").cast("bigint").alias("carts"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.count_if((F.col("views") > 0) & F.col("customer_id").isNotNull()).alias("unique_viewers"),
    )
    return (
        per_product.join(products.select("product_id"), "product_id", "left_semi")
        .withColumn("view_to_purchase", F.try_divide(F.col("purchases").cast("double"), F.col("views")))
    )


def location_summary(customers: DataFrame, events: DataFrame, limit: int = 10,
                     weight_by_events: bool = True) -> DataFrame:
    """Locations with most customers: count, mean age and purchasers.

    The mean age weighs each customer by ``max(1, their events)`` unless
    ``weight_by_events`` is off.
    """
    per_customer = events.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(_is("purchase")).alias("n_purchases"),
    )
    people = customers.where(F.col("location").isNotNull()).select("customer_id", "location", "age")
    people = people.join(per_customer, "customer_id", "left")
    weight = F.greatest(F.coalesce("n_events", F.lit(0)), F.lit(1)) if weight_by_events else F.lit(1)
    weight = F.when(F.col("age").isNotNull(), weight)
    per_location = people.groupBy("location").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.round(F.try_divide(F.sum(F.col("age") * weight).cast("double"), F.sum(weight)), 0)
        .cast("bigint").alias("avg_age"),
        F.count_if(F.col("n_purchases") > 0).alias("purchasing_customers"),
    )
    ranked = _ranked(per_location, [F.desc("customer_count"), F.asc("location")], limit)
    return ranked.select("rank", "location", "customer_count", "avg_age", "purchasing_customers")


def engagement_matrix(segments: DataFrame, events: DataFrame, products: DataFrame) -> DataFrame:
    """Event counts for every (segment, catalog category) pair, zeros included."""
    seg = customer_segment(segments)
    per_pair = events.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        per_pair.join(seg, "customer_id", "inner")
        .join(products.select("product_id", "category"), "product_id", "inner")
        .groupBy("segment_tag", "category")
        .agg(F.sum("n").alias("event_count"))
    )
    # Every segment meets every category; the grid is made in parts, by category.
    categories = products.select("category").distinct().withColumn("part", F.pmod(F.xxhash64("category"), F.lit(GRID_PARTS)).cast("int"))
    grid = seg.select("segment_tag").distinct() \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(GRID_PARTS - 1)))) \
        .join(categories, "part").select("segment_tag", "category")
    return grid.join(counts, ["segment_tag", "category"], "left").select(
        "segment_tag", "category", F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"))


def segment_activity(segments: DataFrame, events: DataFrame, products: DataFrame) -> DataFrame:
    """Per stored segment: active and purchasing customers and mean purchase price."""
    priced = events.join(products.select("product_id", "price"), "product_id", "left")
    per_customer = priced.groupBy("customer_id").agg(
        F.count_if(_is("purchase")).alias("n_purchases"),
        F.sum(F.when(_is("purchase"), F.col("price"))).alias("value_sum"),
        F.count(F.when(_is("purchase"), F.col("price"))).alias("value_n"),
    )
    seg = customer_segment(segments)
    return seg.join(per_customer, "customer_id", "left").groupBy("segment_tag").agg(
        F.count("n_purchases").alias("active_customers"),
        F.count_if(F.col("n_purchases") > 0).alias("purchasing_customers"),
        F.coalesce(F.try_divide(F.sum("value_sum"), F.sum("value_n")), F.lit(0.0)).alias("avg_purchase_value"),
    )


def average_order_value(metrics: DataFrame) -> DataFrame:
    """Mean total spend over purchasing customers (0 when there are none)."""
    return metrics.agg(
        F.count(F.lit(1)).alias("purchasing_customers"),
        F.coalesce(F.avg("total_spent").cast("double"), F.lit(0.0)).alias("aov"),
    )


def catalog_duplicate_names(products: DataFrame) -> DataFrame:
    """Names (trimmed, lower-cased) that the catalog holds under two or more ids."""
    return (
        products.groupBy(F.lower(strip_ws("name")).alias("name_key"))
        .agg(F.array_sort(F.collect_list("product_id")).alias("product_ids"),
             F.count(F.lit(1)).alias("product_count"))
        .where(F.col("product_count") >= 2)
    )


def interest_term_counts(customers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """How many customers name each interest term, mentions with repeats, and taxonomy coverage."""
    terms = customers.select("customer_id", F.explode(list_items("interests", lower=True)).alias("term"))
    per_customer = terms.groupBy("term", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_customer.groupBy("term").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("n").cast("bigint").alias("mentions"))
    keywords = taxonomy.select(F.col("keyword").alias("term")).distinct().withColumn("in_taxonomy", F.lit(True))
    return counts.join(keywords, "term", "left").select(
        "term", "customers", "mentions", F.coalesce("in_taxonomy", F.lit(False)).alias("in_taxonomy"))


def approx_daily_active_customers(events: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Distinct active customers per UTC event day, estimated by one HyperLogLog sketch a day.

    The sketch lists its hashes while there are few, so quiet days come out
    exact; with 2^14 buckets, busy days are off by about 0.8%.
    """
    return events.where(F.col("event_ts").isNotNull()).groupBy(F.to_date("event_ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log2_buckets)).cast("double").alias("approx_customers"))


def approx_dwell_quantiles(events: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of view dwell per catalog category."""
    views = events.where(_is("view") & F.col("dwell_time").isNotNull()).select("product_id", "dwell_time").join(
        products.select("product_id", "category"), "product_id", "inner")
    return views.groupBy("category").agg(
        F.count(F.lit(1)).alias("views"),
        F.percentile_approx("dwell_time", [0.5, 0.9], accuracy).alias("_q"),
    ).select("category", "views", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def category_affinity(events: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer and catalog category: their events there and the share of their catalog events.

    Counts are aggregated per (customer, category) before the per-customer
    total, so the window only sees one row per category a customer touched.
    """
    counts = events.where(F.col("customer_id").isNotNull()).select("customer_id", "product_id") \
        .join(products.select("product_id", "category"), "product_id", "inner") \
        .groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy("customer_id"))
    return counts.withColumn("share", F.col("events") / total)


def cohort_retention(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Customers by registration month and the share active in each later month.

    Activity is reduced to distinct (customer, month) pairs before the join,
    so a very active customer adds at most one row per month.
    """
    def month_index(d):
        return F.year(d) * 12 + F.month(d) - 1

    cohorts = customers.where(F.col("registration_date").isNotNull()).select(
        "customer_id", F.trunc("registration_date", "month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = events.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "customer_id", F.trunc(F.to_date("event_ts"), "month").alias("activity_month")).distinct()
    counts = cohorts.join(active, "customer_id", "inner") \
        .withColumn("months_since", (month_index(F.col("activity_month")) - month_index(F.col("cohort_month")))
                    .cast("int")) \
        .where(F.col("months_since") >= 0) \
        .groupBy("cohort_month", "activity_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "activity_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def repeat_purchase_intervals(events: DataFrame, products: DataFrame) -> DataFrame:
    """Days between a customer's purchase days in a catalog category: the median and the last.

    Purchases are reduced to distinct days first, so repeated log rows do not
    count and a busy account adds at most one row per day and category.
    """
    days = events.where(_is("purchase") & F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull()) \
        .join(products.select("product_id", F.col("category").alias("_category")), "product_id", "inner") \
        .select("customer_id", F.col("_category").alias("category"), F.to_date("event_ts").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("customer_id", "category").orderBy("day"))
    return days.withColumn("gap", F.datediff("day", before)).groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.max("day").alias("last_purchase"),
        F.max_by("gap", "day").alias("last_interval"), F.median("gap").alias("median_interval"),
    ).where(F.col("purchase_days") > 1)
