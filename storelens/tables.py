"""The shop's stored tables and how to read them from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.session import use_utc

SHOP_TABLES = (
    "customer_sessions",
    "product_catalog",
    "event_logs",
    "product_embeddings",
    "customer_segments",
    "recommendation_results",
    "report_documents",
    "shopper_records",
    "offer_records",
    "web_requests",
    "csv_uploads",
    "taxonomy_keywords",
)

EVENT_COLUMNS = (
    "interaction_id", "customer_id", "product_id", "event_type", "event_ts",
    "dwell_time", "session_id", "category", "ingested_at",
)

EVENT_SCHEMA = (
    "interaction_id string, customer_id string, product_id string, event_type string, "
    "event_ts timestamp, dwell_time double, session_id string, category string, "
    "ingested_at timestamp"
)

WEB_REQUEST_SCHEMA = "request_id string, endpoint string, received_at timestamp, body string"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class ShopTables:
    """Lazy readers for the shop tables under one folder (local path or URI)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        use_utc(spark)
        self.spark = spark
        self.base_dir = base_dir

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SHOP_TABLES:
            return self.read(name)
        raise AttributeError(name)
