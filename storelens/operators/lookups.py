"""Wide per-customer profile joining attributes, segment, value, activity and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import json_id_list, strip_ws
from storelens.operators.attribution import newest_history
from storelens.operators.interests import customer_interests
from storelens.operators.segmentation import rfm_metrics


def customer_360(customers: DataFrame, segments: DataFrame, events: DataFrame, products: DataFrame,
                 history: DataFrame, as_of=None) -> DataFrame:
    """One row per customer: attributes, parsed interests, segment, RFM, activity, newest list.

    Every side is first reduced to one row per customer (partial aggregates),
    so the final joins are one-to-one.
    """
    metrics = rfm_metrics(events, products) if as_of is None else rfm_metrics(events, products, as_of)
    activity = events.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("event_count"), F.max("event_ts").alias("last_event_ts"))
    seg = segments.select("customer_id", F.lower(strip_ws("segment_tag")).alias("segment_tag"),
                          F.col("score").alias("segment_score"))
    newest = newest_history(history).select("customer_id",
                                            json_id_list("recommendations").alias("latest_recommendations"))
    base = customers.select("customer_id", "age", "gender", "location").join(
        customer_interests(customers), "customer_id", "left")
    return (
        base.join(seg, "customer_id", "left")
        .join(metrics.select("customer_id", "frequency", "total_spent", "recency"), "customer_id", "left")
        .join(activity, "customer_id", "left")
        .join(newest, "customer_id", "left")
        .select("customer_id", "age", "gender", "location", "interests", "segment_tag", "segment_score",
                "frequency", "total_spent", "recency",
                F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
                "last_event_ts", "latest_recommendations")
    )
