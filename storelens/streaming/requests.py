"""Streaming jobs over the request log: event ingest and visitor recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import list_items
from storelens.operators import interests as ints
from storelens.sources.requests import register_visitors, track_events
from storelens.sources.sinks import read_store
from storelens.streaming.incremental import run_stream, stream_table, write_batch
from storelens.tables import WEB_REQUEST_SCHEMA

INTERACTION_COLUMNS = ("interaction_id", "customer_id", "product_id", "event_type", "event_ts",
                       "dwell_time", "session_id", "category")


def event_tracking_ingest(spark: SparkSession, source: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append accepted tracked events to the interaction table and rejects to a quarantine.

    The parser is stateless and per request, so each batch writes exactly its
    own requests; replaying a batch rewrites its partition.
    """
    interactions, quarantine = f"{root}/interactions", f"{root}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = track_events(batch)
        write_batch(parsed.where(F.col("status") == "accepted").select(*INTERACTION_COLUMNS),
                    interactions, batch_id)
        write_batch(parsed.where(F.col("status") == "rejected").select(
            F.col("interaction_id").alias("request_id"), "reject_reason"), quarantine, batch_id)

    run_stream(stream_table(spark, source, WEB_REQUEST_SCHEMA, max_files_per_trigger), handle,
               f"{root}/checkpoint")
    stored = read_store(spark, interactions)
    if stored is None:
        return track_events(spark.createDataFrame([], WEB_REQUEST_SCHEMA)).select(*INTERACTION_COLUMNS)
    return stored.select(*INTERACTION_COLUMNS)


def visitor_lists(visitors: DataFrame) -> DataFrame:
    """Accepted sign-ups with their interests lower-cased: ``request_id, interests``."""
    return visitors.where(F.col("status") == "accepted").select(
        "request_id", list_items(F.array_join("interests", ","), lower=True).alias("interests"))


def recommend_visitors(visitors: DataFrame, products: DataFrame, taxonomy: DataFrame, n: int = 5) -> DataFrame:
    """Interest recommendations for accepted sign-ups, keyed by request id."""
    lists = visitor_lists(visitors)
    recs = ints.recommend_for_lists(lists.select("interests"), products, taxonomy, n)
    keyed = lists.select("request_id", F.array_join("interests", ",").alias("list_key"))
    return ints.lists_with_picks(keyed, recs).select(
        "request_id", "rank", "product_id", "interest_score", "score")


def visitor_recommendations(spark: SparkSession, source: str, products: DataFrame, taxonomy: DataFrame,
                            root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arriving batch of requests: register visitors and recommend five products each."""
    out = f"{root}/recommendations"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(recommend_visitors(register_visitors(batch), products, taxonomy), out, batch_id)

    run_stream(stream_table(spark, source, WEB_REQUEST_SCHEMA, max_files_per_trigger), handle,
               f"{root}/checkpoint")
    stored = read_store(spark, out)
    if stored is None:
        return spark.createDataFrame([], "request_id string, rank int, product_id string, "
                                         "interest_score double, score double")
    return stored.select("request_id", "rank", "product_id", "interest_score", "score")
