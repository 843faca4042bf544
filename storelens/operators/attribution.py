"""What happened after a recommendation: attribution, funnels and report documents.

The recommendation history stores each run's list as JSON text in rank
order.  :func:`history_items` turns it into one row per list position.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import json_id_list, json_score_list, round_half_up
from storelens.operators.segmentation import as_timestamp, customer_segment, one_row


def history_items(history: DataFrame) -> DataFrame:
    """``result_id, rank, customer_id, product_id, created_at``; unparseable lists give nothing."""
    return history.select(
        "result_id", "customer_id", "created_at",
        F.posexplode(json_id_list("recommendations")).alias("pos", "product_id"),
    ).select("result_id", (F.col("pos") + 1).cast("int").alias("rank"), "customer_id", "product_id", "created_at")


def attribute_events(history: DataFrame, events: DataFrame) -> DataFrame:
    """Each history item with that customer's events on the product strictly after the list.

    Unmatched items stay with null event columns.  Every run counts and there
    is no upper time bound.
    """
    items = history_items(history)
    later = events.where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_ts").isNotNull()
    ).select("customer_id", "product_id", "interaction_id", "event_type", "event_ts")
    joined = items.alias("h").join(
        later.alias("e"),
        (F.col("h.customer_id") == F.col("e.customer_id"))
        & (F.col("h.product_id") == F.col("e.product_id"))
        & (F.col("e.event_ts") > F.col("h.created_at")),
        "left",
    )
    return joined.select(
        "h.result_id", "h.rank", "h.customer_id", "h.product_id", "h.created_at",
        "e.interaction_id", "e.event_type", "e.event_ts",
    )


STAGES = {"clicked": "click", "carted": "add_to_cart", "purchased": "purchase"}


def recommended_customers(history: DataFrame, events: DataFrame) -> DataFrame:
    """One row per recommended customer: whether a click, cart add or purchase followed.

    An event follows some list with the product exactly if the latest such
    event is after the earliest such list, so both sides shrink to one row per
    customer and product before they meet.  Repeated events change nothing.
    """
    first_shown = history_items(history).where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id", "product_id").agg(F.min("created_at").alias("shown"))
    latest = events.where(F.col("event_type").isin(*STAGES.values()) & F.col("customer_id").isNotNull()
                          & F.col("product_id").isNotNull()) \
        .groupBy("customer_id", "product_id").agg(
            *[F.max(F.when(F.col("event_type") == kind, F.col("event_ts"))).alias(stage) for stage, kind in STAGES.items()])
    return first_shown.join(latest, ["customer_id", "product_id"], "left").groupBy("customer_id").agg(
        *[F.max(F.col(stage) > F.col("shown")).alias(stage) for stage in STAGES])


def _rate(num: str, den: str) -> F.Column:
    return F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")), F.lit(0.0))


def _funnel(flags: DataFrame, *keys: str) -> DataFrame:
    grouped = flags.groupBy(*keys) if keys else flags
    counted = grouped.agg(
        F.count(F.lit(1)).alias("recommended_customers"),
        F.count_if(F.coalesce("clicked", F.lit(False))).alias("clicked"),
        F.count_if(F.coalesce("carted", F.lit(False))).alias("carted"),
        F.count_if(F.coalesce("purchased", F.lit(False))).alias("purchased"),
    )
    return counted.select(
        *keys, "recommended_customers", "clicked", "carted", "purchased",
        _rate("clicked", "recommended_customers").alias("ctr"),
        _rate("carted", "clicked").alias("cart_rate"),
        _rate("purchased", "carted").alias("conversion_rate"),
    )


def recommendation_funnel(history: DataFrame, events: DataFrame) -> DataFrame:
    """Click, cart and purchase rates among recommended customers; stages are not nested."""
    return _funnel(recommended_customers(history, events))


def segment_funnel(history: DataFrame, events: DataFrame, segments: DataFrame) -> DataFrame:
    """The recommendation funnel within each stored segment."""
    flags = recommended_customers(history, events).join(customer_segment(segments), "customer_id", "inner")
    return _funnel(flags, "segment_tag")


def best_products(products: DataFrame, history: DataFrame, events: DataFrame, limit: int = 10) -> DataFrame:
    """Recommended catalog products with the highest revenue from their purchasers.

    Both sides are reduced to distinct (product, customer) pairs and counted
    per product before they meet, so the join is product-sized.
    """
    recommended = (
        history_items(history).select("product_id", "customer_id").distinct()
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("recommendation_count"))
    )
    bought = (
        events.where((F.col("event_type") == "purchase") & F.col("customer_id").isNotNull())
        .select("product_id", "customer_id").distinct()
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    stats = (
        products.select("product_id", "name", "price")
        .join(recommended, "product_id", "inner")
        .join(bought, "product_id", "left")
        .withColumn("purchase_count", F.coalesce("purchase_count", F.lit(0)).cast("bigint"))
        .select(
            "product_id", "name", "recommendation_count", "purchase_count",
            round_half_up(F.lit(100.0) * F.col("purchase_count") / F.col("recommendation_count"), 2)
            .alias("conversion_rate"),
            round_half_up(F.col("price") * F.col("purchase_count"), 2).alias("total_revenue"),
        )
    )
    order = [F.desc("total_revenue"), F.asc("product_id")]
    top = stats.orderBy(*order).limit(limit).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return top.select("rank", "product_id", "name", "recommendation_count", "purchase_count",
                      "conversion_rate", "total_revenue")


def segment_conversion(segments: DataFrame, history: DataFrame, events: DataFrame) -> DataFrame:
    """Share of each segment's recommended customers who purchased anything, in percent."""
    recommended = history.select("customer_id").distinct().withColumn("_rec", F.lit(True))
    buyers = (
        events.where((F.col("event_type") == "purchase") & F.col("customer_id").isNotNull())
        .select("customer_id").distinct().withColumn("_buy", F.lit(True))
    )
    per_segment = (
        customer_segment(segments)
        .join(recommended, "customer_id", "left")
        .join(buyers, "customer_id", "left")
        .groupBy("segment_tag")
        .agg(F.count("_rec").alias("total_recommendations"), F.count("_buy").alias("purchases"))
    )
    return per_segment.withColumn(
        "conversion_rate",
        F.coalesce(round_half_up(F.try_divide(F.lit(100.0) * F.col("purchases"),
                                              F.col("total_recommendations")), 2), F.lit(0.0)),
    )


SEGMENT_ACTIVITY_TYPE = ("array<struct<segment_tag:string,active_customers:bigint,purchasing_customers:bigint,"
                         "avg_purchase_value:double>>")


def metrics_snapshot(funnel: DataFrame, aov: DataFrame, activity: DataFrame, run_id: str, as_of) -> DataFrame:
    """One metrics row per run: funnel rates, average order value and per-segment activity.

    Its parts are one-row aggregates and one row per segment, so the document
    is assembled from their collected values.
    """
    spark = funnel.sparkSession
    rates = one_row(funnel.select("ctr", "cart_rate", "conversion_rate"))
    mean_order = one_row(aov.select("aov"))["aov"]
    segments = one_row(activity.agg(F.array_sort(F.collect_list(
        F.struct("segment_tag", "active_customers", "purchasing_customers", "avg_purchase_value"))).alias("s")))["s"]
    row = spark.createDataFrame(
        [(run_id, rates["ctr"], rates["cart_rate"], rates["conversion_rate"], mean_order, segments or [])],
        f"run_id string, ctr double, cart_rate double, conversion_rate double, aov double, "
        f"segments {SEGMENT_ACTIVITY_TYPE}")
    return row.withColumn("created_at", as_timestamp(as_of))


def metrics_document(snapshot: DataFrame) -> DataFrame:
    """The stored form: ``{overall: {ctr, cart_rate, conversion_rate, aov}, segments: [...]}``."""
    body = F.to_json(F.struct(
        F.struct("ctr", "cart_rate", "conversion_rate", "aov").alias("overall"), "segments"),
        {"ignoreNullFields": "false"})
    return snapshot.select("run_id", body.alias("metrics_json"), "created_at")


_BEST_STRUCT = ("product_id", "name", "recommendation_count", "purchase_count", "conversion_rate", "total_revenue")
_SEG_STRUCT = ("segment_tag", "total_recommendations", "purchases", "conversion_rate")


BEST_TYPE = ("array<struct<product_id:string,name:string,recommendation_count:bigint,purchase_count:bigint,"
             "conversion_rate:double,total_revenue:double>>")
SEGMENT_METRICS_TYPE = ("array<struct<segment_tag:string,total_recommendations:bigint,purchases:bigint,"
                        "conversion_rate:double>>")


def insights_report(best: DataFrame, conversion: DataFrame, engagement: DataFrame,
                    run_id: str, as_of) -> DataFrame:
    """One performance-insights row from best products, segment conversion and engagement.

    All three parts are small, bounded tables (ten products, one row per
    segment, segments x categories); each is gathered into one array or map
    and the row is assembled from them.  No row when all three are empty.
    """
    spark = best.sparkSession
    best_part = one_row(best.agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", F.struct(*_BEST_STRUCT).alias("v")))),
        lambda x: x["v"]).alias("p")))["p"] or []
    seg_part = one_row(conversion.agg(F.transform(
        F.array_sort(F.collect_list(F.struct(
            (-F.col("conversion_rate")).alias("k1"), F.col("segment_tag").alias("k2"),
            F.struct(*_SEG_STRUCT).alias("v")))),
        lambda x: x["v"]).alias("p")))["p"] or []
    segments = F.map_from_entries(F.collect_list(F.struct("segment_tag", "event_count")))
    heat = engagement.groupBy("category").agg(segments.alias("segments")) \
        .agg(F.map_from_entries(F.collect_list(F.struct("category", "segments"))).alias("engagement_heatmap")) \
        .withColumn("run_id", F.lit(run_id))
    parts = spark.createDataFrame(
        [(run_id, "performance_insights", best_part, seg_part)],
        f"run_id string, report_type string, best_performing_products {BEST_TYPE}, segment_metrics {SEGMENT_METRICS_TYPE}")
    return parts.join(heat, "run_id").where(F.lit(bool(best_part or seg_part)) | (F.size("engagement_heatmap") > 0)) \
        .withColumn("created_at", as_timestamp(as_of))


def report_document(report: DataFrame) -> DataFrame:
    """The stored form of an insights row: its parts and a timestamp as JSON text."""
    body = F.to_json(F.struct(
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        "best_performing_products", "segment_metrics", "engagement_heatmap"),
        {"ignoreNullFields": "false"})
    return report.select("run_id", "report_type", body.alias("data_blob"), "created_at")


def _is_json(texts: pd.Series) -> pd.Series:
    """Whether each text as a whole is JSON; not so for null."""
    def valid(text) -> bool:
        try:
            json.loads(text, parse_constant=int)  # int() refuses NaN and Infinity
            return True
        except (TypeError, ValueError):
            return False

    return texts.map(valid).astype(bool)


def latest_report(reports: DataFrame) -> DataFrame:
    """The newest report (ties to the greatest id), whether its body is JSON, and the report count.

    One global aggregate: ``max`` over a struct led by (created_at, report_id)
    picks the newest row while counting all of them.
    """
    newest = reports.agg(
        F.max(F.struct("created_at", "report_id", "report_type", "data_blob")).alias("r"),
        F.count(F.lit(1)).alias("report_count"),
    ).where(F.col("report_count") > 0)
    return newest.select(
        "r.report_id", "r.report_type", "r.created_at", "r.data_blob",
        F.pandas_udf(_is_json, "boolean")("r.data_blob").alias("is_valid_json"),
        "report_count",
    )


def newest_history(history: DataFrame) -> DataFrame:
    """Each customer's newest history row (greatest ``created_at``, then ``result_id``).

    A ``max`` over a struct is a partial aggregate, so a customer with many
    runs never needs a sorted window.
    """
    newest = history.groupBy("customer_id").agg(
        F.max(F.struct("created_at", "result_id", "recommendations", "confidence_scores")).alias("h"))
    return newest.select("customer_id", "h.created_at", "h.result_id", "h.recommendations",
                         "h.confidence_scores")


def customer_recommendations_lookup(segments: DataFrame, history: DataFrame, products: DataFrame,
                                    n: int = 5) -> DataFrame:
    """For every segmented customer, items 1..n of their newest list with product details."""
    seg = segments.where(F.col("segment_tag").isNotNull()).select(
        "customer_id", "segment_tag", F.col("score").alias("segment_score"))
    newest = newest_history(history).join(seg.select("customer_id"), "customer_id", "left_semi")
    items = newest.select(
        "customer_id",
        json_score_list("confidence_scores").alias("scores"),
        F.posexplode(F.slice(json_id_list("recommendations"), 1, n)).alias("pos", "product_id"),
    ).select(
        "customer_id", (F.col("pos") + 1).cast("int").alias("rank"), "product_id",
        F.when(F.col("pos") < F.size("scores"), F.col("scores")[F.col("pos")]).alias("confidence"),
    )
    return (
        items.join(products.select("product_id", "name", "price", "category"), "product_id", "inner")
        .join(seg, "customer_id", "inner")
        .select("customer_id", "rank", "product_id", "confidence", "name", "price", "category",
                "segment_tag", "segment_score")
    )


def recommendation_coverage(history: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog category: products, those on any customer's newest list, and the covered share.

    Shows which parts of the catalog the recommenders never surface.
    """
    shown = newest_history(history).select(F.explode(json_id_list("recommendations")).alias("product_id")) \
        .where(F.col("product_id").isNotNull()).distinct().withColumn("_shown", F.lit(True))
    per_category = products.select("product_id", "category").join(shown, "product_id", "left") \
        .groupBy("category").agg(F.count(F.lit(1)).alias("products"),
                                 F.count("_shown").alias("recommended_products"))
    return per_category.withColumn("coverage", F.col("recommended_products") / F.col("products"))
