"""End-to-end runs that chain the operators in data order and persist every step.

Each step writes its output table under the run's folder and the next step
reads it back, so a failed step can be re-run from stored inputs and long
lineages never build up.  The returned DataFrame is a small step summary.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import attribution as att
from storelens.operators import events as ev
from storelens.operators import history as hist
from storelens.operators import interests as ints
from storelens.operators import reports as rep
from storelens.operators import segmentation as seg
from storelens.session import new_location
from storelens.sources import csv_uploads as csv
from storelens.sources import requests as req
from storelens.sources import sinks
from storelens.streaming.requests import recommend_visitors
from storelens.tables import EVENT_COLUMNS, ShopTables

SUMMARY_SCHEMA = "step string, location string, rows bigint"


def _summary(spark: SparkSession, steps: list[tuple[str, str, DataFrame]]) -> DataFrame:
    return spark.createDataFrame([(name, path, df.count()) for name, path, df in steps], SUMMARY_SCHEMA)


def _stored_history_format(rows: DataFrame) -> DataFrame:
    """History rows of a run in the stored form: JSON lists, a numeric id."""
    return rows.select(
        F.xxhash64("run_id", "customer_id").alias("result_id"), "customer_id",
        F.to_json("recommendations").alias("recommendations"),
        F.to_json("confidence_scores").alias("confidence_scores"), "created_at")


def with_uploads(table: DataFrame, uploaded: DataFrame, key: str, replace: bool) -> DataFrame:
    """``table`` with the uploaded rows added, one per key; known keys are replaced or kept.

    Of several uploaded rows with one key, the newest upload's last line counts.
    Columns that the upload lacks are null.
    """
    columns = [F.col(f.name).cast(f.dataType) if f.name in uploaded.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in table.schema]
    newest = uploaded.groupBy(key).agg(F.max_by(F.struct(*[c for c in uploaded.columns if c != key]),
                                                F.struct("uploaded_at", "upload_id", "line_no")).alias("_row"))
    rows = newest.select(key, "_row.*").select(*columns)
    if replace:
        return table.join(rows.select(key), key, "left_anti").select(*table.columns).unionByName(rows)
    return table.unionByName(rows.join(table.select(key), key, "left_anti").select(*table.columns))


def complete_vectors(products: DataFrame, vectors: DataFrame) -> DataFrame:
    """The stored vectors, and for products without one the mean vector of their category.

    The mean keeps new products in the space of the stored vectors, whatever
    encoder made those.  Products of a category without any vector get none.
    """
    known = vectors.where(F.col("embedding").isNotNull()).select("product_id", "embedding")
    means = products.join(known, "product_id").groupBy("category").agg(
        Summarizer.mean(array_to_vector("embedding")).alias("_mean"))
    missing = products.join(known, "product_id", "left_anti").select("product_id", "category") \
        .join(means, "category").select("product_id", vector_to_array("_mean").alias("embedding"))
    return known.unionByName(missing)


def nightly_batch_run(spark: SparkSession, base_dir: str, run_id: str, as_of=seg.DEFAULT_AS_OF) -> DataFrame:
    """Load uploads, clean events, segment, store vectors, recommend, measure and report.

    Steps follow their data dependencies: segments need purchases priced by
    the catalog, recommendations need segments and vectors, and the metrics
    and report read the history the run has just extended.
    """
    t = ShopTables(spark, base_dir)
    root = new_location(spark, f"nightly/{run_id}")
    steps = []

    upload_times = t.csv_uploads.groupBy("upload_id").agg(F.max("uploaded_at").alias("uploaded_at"))
    uploaded = csv.load_customers(t.csv_uploads).where(F.col("status") == "accepted").select(
        "upload_id", "line_no", "customer_id", "age", "gender", "location", "registration_date").join(upload_times, "upload_id")
    customers = sinks.write_table(with_uploads(t.customer_sessions, uploaded, "customer_id", replace=False),
                                  f"{root}/customers")
    steps.append(("load_customers", f"{root}/customers", customers))
    # A product upload holds the whole catalog, so the newest one takes the place of the stored one.
    offered = csv.newest_upload(csv.load_products(t.csv_uploads).where(F.col("status") == "accepted"))
    catalog = t.product_catalog if offered.isEmpty() else t.product_catalog.limit(0)
    products = sinks.write_table(with_uploads(catalog, offered, "product_id", replace=True), f"{root}/products")
    steps.append(("load_products", f"{root}/products", products))
    uploaded_events = csv.load_interactions(t.csv_uploads).where(F.col("status") == "accepted")
    upload_rows = uploaded_events.join(upload_times, "upload_id")
    upload_rows = upload_rows.select(*[F.col("uploaded_at").alias(c) if c == "ingested_at" else
                                       (F.col(c) if c in uploaded_events.columns else F.lit(None).alias(c))
                                       for c in EVENT_COLUMNS])
    upload_rows = upload_rows.select(*[F.col(c).cast(t.event_logs.schema[c].dataType) for c in EVENT_COLUMNS])

    log = t.event_logs.select(*EVENT_COLUMNS).unionByName(upload_rows)
    marked = sinks.write_table(ev.clean_event_log(ev.dedupe_event_log(log), customers, products),
                               f"{root}/events_marked")
    clean = marked.where(F.col("status") == "valid").select(*EVENT_COLUMNS)
    steps.append(("clean_events", f"{root}/events_marked", clean))
    events = ev.shop_events(clean)

    scores = sinks.write_table(seg.rfm_scores(seg.rfm_metrics(events, products, as_of)), f"{root}/rfm_scores")
    fresh = seg.segment_kmeans(scores).select("customer_id", "segment_tag", "score")
    segments = sinks.replace_snapshot(fresh, t.customer_segments.select("customer_id", "segment_tag", "score"),
                                      f"{root}/segments")
    steps.append(("segments", f"{root}/segments", segments))

    vectors = sinks.write_table(complete_vectors(products, t.product_embeddings), f"{root}/vectors")
    steps.append(("vectors", f"{root}/vectors", vectors))

    recs = hist.recommend_from_history(customers, events, products, vectors, segments)
    rows = hist.history_rows(customers, recs, run_id, seg.as_timestamp(as_of))
    history_store = f"{root}/recommendation_history"
    stored = sinks.append_partition(rows, history_store, "run_id").where(F.col("run_id") == run_id)
    steps.append(("recommend", history_store, stored))

    history = t.recommendation_results.select("result_id", "customer_id", "recommendations",
                                              "confidence_scores", "created_at") \
        .unionByName(_stored_history_format(stored))
    funnel = att.recommendation_funnel(history, events)
    aov = rep.average_order_value(seg.rfm_metrics(events, products, as_of))
    activity = rep.segment_activity(segments, events, products)
    metrics = sinks.append_partition(att.metrics_document(att.metrics_snapshot(funnel, aov, activity, run_id, as_of)),
                                     f"{root}/metric_snapshots", "run_id")
    steps.append(("measure", f"{root}/metric_snapshots", metrics))

    best = att.best_products(products, history, events)
    conversion = att.segment_conversion(segments, history, events)
    engagement = rep.engagement_matrix(segments, events, products)
    report = att.report_document(att.insights_report(best, conversion, engagement, run_id, as_of))
    reports = sinks.append_partition(report, f"{root}/reports", "run_id")
    steps.append(("report", f"{root}/reports", reports))
    return _summary(spark, steps)


def visitor_recommendation_run(spark: SparkSession, base_dir: str, run_id: str, as_of=seg.DEFAULT_AS_OF) -> DataFrame:
    """Register every visitor in the request log, recommend five products each, log the impressions.

    Returns one row per recommendation with the visitor's new customer id.
    """
    t = ShopTables(spark, base_dir)
    root = new_location(spark, f"visitors/{run_id}")
    visitors = sinks.write_table(req.register_visitors(t.web_requests), f"{root}/visitors")
    sinks.write_table(visitors.where(F.col("status") == "accepted").select(
        "customer_id", "age", "gender", "location", "interests", "registration_date"), f"{root}/customers")
    recs = recommend_visitors(visitors, t.product_catalog, t.taxonomy_keywords)
    recs = recs.join(visitors.select("request_id", "customer_id"), "request_id", "inner")
    stored = sinks.write_table(recs.select("request_id", "customer_id", "rank", "product_id", "interest_score",
                                           "score"), f"{root}/recommendations")
    impressions = ints.impression_events(stored, run_id, as_of).withColumn("run_id", F.lit(run_id))
    sinks.append_partition(impressions, f"{root}/impressions", "run_id")
    return stored


def reports_dashboard_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures, top products and location summary from one shared event table.

    The de-duplicated events are checkpointed once and feed all three
    reports.  Returns ``section, rank, payload`` with each report row as JSON.
    """
    t = ShopTables(spark, base_dir)
    events = sinks.checkpoint(ev.shop_events(t.event_logs).select(
        "customer_id", "product_id", "event_type", "dwell_time"))
    overall = rep.overall_stats(t.customer_sessions, events)
    top = rep.top_products(t.product_catalog, events)
    places = rep.location_summary(t.customer_sessions, events)

    def section(name: str, df: DataFrame, ranked: bool) -> DataFrame:
        rank = F.col("rank") if ranked else F.lit(1)
        cols = [c for c in df.columns if c != "rank"]
        return df.select(F.lit(name).alias("section"), rank.cast("int").alias("rank"),
                         F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("payload"))

    result = section("overall_stats", overall, False).unionByName(section("top_products", top, True)) \
        .unionByName(section("location_summary", places, True))
    return sinks.write_table(result, new_location(spark, "reports_dashboard"))
