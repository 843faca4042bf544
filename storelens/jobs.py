"""Jobs over the shop's stored tables: one function per report or run.

Each job takes a Spark session and the folder that holds the shop tables
(``customer_sessions.parquet``, ``event_logs.parquet`` and so on), runs the
operators and returns a DataFrame.  Jobs that must persist something write it
under :func:`storelens.session.storage_root` and return what they wrote, read
back from storage.  Loaders and streams take a ``store`` folder: a later call
with the same one adds what is new and resumes where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import attribution as att
from storelens.operators import bot
from storelens.operators import collaborative as collab
from storelens.operators import events as ev
from storelens.operators import features as feat
from storelens.operators import history as hist
from storelens.operators import interests as ints
from storelens.operators import lookups as look
from storelens.operators import purchases as buys
from storelens.operators import reports as rep
from storelens.operators import segmentation as seg
from storelens.plans import runs
from storelens.plans.uploads import PRODUCT_COLUMNS, refresh_catalog, take_in_uploads
from storelens.session import new_location
from storelens.sources import csv_uploads as csv
from storelens.sources import requests as req
from storelens.sources import sinks
from storelens.sources.versions import VersionedStore
from storelens.streaming import events as st_ev
from storelens.streaming import requests as st_req
from storelens.tables import ShopTables


def _events(t: ShopTables) -> DataFrame:
    return ev.shop_events(t.event_logs)


# ---------------------------------------------------------------- event log

def dedupe_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collapse repeated and redelivered log rows into one row per event."""
    return ev.dedupe_event_log(ShopTables(spark, base_dir).event_logs)


def clean_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the de-duplicated log into clean interactions and a quarantine."""
    t = ShopTables(spark, base_dir)
    marked = ev.clean_event_log(ev.dedupe_event_log(t.event_logs), t.customer_sessions, t.product_catalog)
    root = new_location(spark, "clean_event_log")
    written = sinks.write_table(marked, f"{root}/marked")
    cols = [c for c in written.columns if c not in ("status", "reason")]
    sinks.write_table(written.where(F.col("status") == "valid").select(*cols), f"{root}/interactions")
    sinks.write_table(written.where(F.col("status") == "quarantined").select(*cols, "reason"),
                      f"{root}/quarantine")
    return written


def late_event_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily arrival-delay audit of the raw log."""
    return ev.late_event_audit(ShopTables(spark, base_dir).event_logs)


def refresh_last_active(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move each customer's last active date up to their latest event day."""
    t = ShopTables(spark, base_dir)
    customers = t.customer_sessions
    refreshed = ev.refresh_last_active(customers, t.event_logs)
    root = new_location(spark, "refresh_last_active")
    stored = sinks.write_table(refreshed, f"{root}/changes")
    sinks.write_table(ev.merge_last_active(customers, stored), f"{root}/customers")
    return stored


def orphan_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count references to customers and products the master tables lack."""
    t = ShopTables(spark, base_dir)
    return ev.orphan_key_audit(t.event_logs, t.customer_sessions, t.product_catalog, t.customer_segments,
                               t.product_embeddings, t.recommendation_results, t.shopper_records,
                               t.offer_records)


# ------------------------------------------------------------- segmentation

def rfm_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and spend per purchasing customer."""
    t = ShopTables(spark, base_dir)
    return seg.rfm_metrics(_events(t), t.product_catalog)


def _rfm_scores(t: ShopTables) -> DataFrame:
    return seg.rfm_scores(seg.rfm_metrics(_events(t), t.product_catalog))


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised RFM measures blended into one total score."""
    return _rfm_scores(ShopTables(spark, base_dir))


def segment_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """premium / regular / new_user by fixed cuts on the RFM score."""
    return seg.segment_tiers(_rfm_scores(ShopTables(spark, base_dir)))


def _renewed_segments(spark: SparkSession, base_dir: str, store: str | None) -> tuple[DataFrame, DataFrame]:
    """A k-means run over all customers, and the stored segments after it."""
    t, columns = ShopTables(spark, base_dir), ["customer_id", "segment_tag", "score"]
    scores = sinks.materialize(_rfm_scores(t), new_location(spark, "rfm_scores"))
    clusters = sinks.materialize(seg.segment_kmeans(scores), new_location(spark, "clusters"))
    versions = VersionedStore(spark, store or new_location(spark, "segments"))
    if not clusters.isEmpty():
        versions.commit(replaced={"customer_segments": [versions.write("customer_segments", clusters.select(*columns))]})
    stored = versions.read("customer_segments")
    return clusters, t.customer_segments.select(*columns) if stored is None else stored


def segment_kmeans(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Named segments from one-dimensional k-means on the RFM score; they replace the stored snapshot."""
    return _renewed_segments(spark, base_dir, store)[0]


def store_segment_snapshot(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Replace the stored segments with a fresh k-means run unless it is empty."""
    return _renewed_segments(spark, base_dir, store)[1]


def segment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per stored segment and their share."""
    return seg.segment_distribution(ShopTables(spark, base_dir).customer_segments)


def segment_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products ranked by purchases within each stored segment."""
    t = ShopTables(spark, base_dir)
    return seg.segment_preferences(_events(t), t.customer_segments, t.product_catalog)


# ------------------------------------------------------------------ reports



def overall_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures: customers, purchasers, purchases, views, mean view time."""
    t = ShopTables(spark, base_dir)
    return rep.overall_stats(t.customer_sessions, _events(t))


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten catalog products with most purchases, then views."""
    t = ShopTables(spark, base_dir)
    return rep.top_products(t.product_catalog, _events(t))


def product_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-product view, click, cart and purchase counts."""
    t = ShopTables(spark, base_dir)
    return rep.product_funnel(t.product_catalog, _events(t))


def location_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten locations with most customers."""
    t = ShopTables(spark, base_dir)
    return rep.location_summary(t.customer_sessions, _events(t))


def engagement_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event counts by segment and product category."""
    t = ShopTables(spark, base_dir)
    return rep.engagement_matrix(t.customer_segments, _events(t), t.product_catalog)


def segment_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active and purchasing customers and mean purchase value per segment."""
    t = ShopTables(spark, base_dir)
    return rep.segment_activity(t.customer_segments, _events(t), t.product_catalog)


def average_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean total spend per purchasing customer."""
    t = ShopTables(spark, base_dir)
    return rep.average_order_value(seg.rfm_metrics(_events(t), t.product_catalog))


def catalog_duplicate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product names held under more than one id."""
    return rep.catalog_duplicate_names(ShopTables(spark, base_dir).product_catalog)


def interest_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each stated interest term occurs, and whether the taxonomy knows it."""
    t = ShopTables(spark, base_dir)
    return rep.interest_term_counts(t.customer_sessions, t.taxonomy_keywords)


def approx_daily_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct active customers per day."""
    return rep.approx_daily_active_customers(ShopTables(spark, base_dir).event_logs)


def approx_dwell_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of view dwell per category."""
    t = ShopTables(spark, base_dir)
    return rep.approx_dwell_quantiles(_events(t), t.product_catalog)


# -------------------------------------------------------------- attribution

DEFAULT_RUN_ID = "run-2024-07-01"


def attribute_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommended products paired with the customer's later events on them."""
    t = ShopTables(spark, base_dir)
    return att.attribute_events(t.recommendation_results, _events(t))


def recommendation_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click, cart and purchase rates among recommended customers."""
    t = ShopTables(spark, base_dir)
    return att.recommendation_funnel(t.recommendation_results, ev.typed_events(t.event_logs))


def segment_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recommendation funnel per stored segment."""
    t = ShopTables(spark, base_dir)
    return att.segment_funnel(t.recommendation_results, ev.typed_events(t.event_logs), t.customer_segments)


def best_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten recommended products with the highest purchaser revenue."""
    t = ShopTables(spark, base_dir)
    return att.best_products(t.product_catalog, t.recommendation_results, _events(t))


def segment_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each segment's recommended customers who purchased."""
    t = ShopTables(spark, base_dir)
    return att.segment_conversion(t.customer_segments, t.recommendation_results, _events(t))


def _metrics_snapshot(t: ShopTables, run_id: str, as_of) -> DataFrame:
    events = _events(t)
    funnel = att.recommendation_funnel(t.recommendation_results, ev.typed_events(t.event_logs))
    aov = rep.average_order_value(seg.rfm_metrics(events, t.product_catalog, as_of))
    activity = rep.segment_activity(t.customer_segments, events, t.product_catalog)
    return att.metrics_snapshot(funnel, aov, activity, run_id, as_of)


def metrics_snapshot(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID,
                     as_of=seg.DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """One metrics row per run, also appended as a JSON document to the metrics store.

    The store is partitioned by run id; re-running a run replaces its document.
    """
    t = ShopTables(spark, base_dir)
    snapshot = sinks.materialize(_metrics_snapshot(t, run_id, as_of), new_location(spark, "metrics_row"))
    sinks.append_partition(att.metrics_document(snapshot), store or new_location(spark, "metric_snapshots"),
                           "run_id")
    return snapshot


def _insights_report(t: ShopTables, run_id: str, as_of) -> DataFrame:
    events = _events(t)
    best = att.best_products(t.product_catalog, t.recommendation_results, events)
    conversion = att.segment_conversion(t.customer_segments, t.recommendation_results, events)
    engagement = rep.engagement_matrix(t.customer_segments, events, t.product_catalog)
    return att.insights_report(best, conversion, engagement, run_id, as_of)


def insights_report(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID,
                    as_of=seg.DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """One performance-insights report per run, appended as JSON to the report store.

    The store is partitioned by run id; re-running a run replaces its report.
    """
    t = ShopTables(spark, base_dir)
    report = sinks.materialize(_insights_report(t, run_id, as_of), new_location(spark, "insights_row"))
    sinks.append_partition(att.report_document(report), store or new_location(spark, "reports"), "run_id")
    return report


def latest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest stored report with a JSON validity check and the report count."""
    return att.latest_report(ShopTables(spark, base_dir).report_documents)


def customer_recommendations_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five items of each segmented customer's newest list, with details."""
    t = ShopTables(spark, base_dir)
    return att.customer_recommendations_lookup(t.customer_segments, t.recommendation_results, t.product_catalog)


# -------------------------------------------------------- interest matching

def interest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interest score of every catalog product for each distinct interest list."""
    t = ShopTables(spark, base_dir)
    lists = ints.customer_interests(t.customer_sessions).select("interests")
    return ints.interest_scores(lists, t.product_catalog, t.taxonomy_keywords)


def match_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simple category and description match per distinct interest list and product."""
    t = ShopTables(spark, base_dir)
    lists = ints.customer_interests(t.customer_sessions).select("interests")
    return ints.match_scores(lists, t.product_catalog)


def primary_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's primary category from the interest-term rules."""
    return ints.primary_category(ShopTables(spark, base_dir).customer_sessions)


def recommend_from_interests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five products per customer from stated interests."""
    t = ShopTables(spark, base_dir)
    return ints.recommend_from_interests(t.customer_sessions, t.product_catalog, t.taxonomy_keywords)


# ------------------------------------------------------ history recommender

def interaction_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of each customer-product pair from its event types."""
    return hist.interaction_weights(_events(ShopTables(spark, base_dir)))


def recommend_cold_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fallback recommendations for customers without events."""
    t = ShopTables(spark, base_dir)
    return hist.recommend_cold_start(t.customer_sessions, _events(t), t.customer_segments, t.product_catalog)


def _history_recs(t: ShopTables) -> DataFrame:
    return hist.recommend_from_history(t.customer_sessions, _events(t), t.product_catalog,
                                       t.product_embeddings, t.customer_segments)


def recommend_from_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five unseen products per customer by similarity to their history."""
    return _history_recs(ShopTables(spark, base_dir))


def recommend_history_ann(spark: SparkSession, base_dir: str) -> DataFrame:
    """History recommendations with approximate nearest-cell search."""
    t = ShopTables(spark, base_dir)
    return hist.recommend_history_ann(t.customer_sessions, _events(t), t.product_catalog,
                                      t.product_embeddings, t.customer_segments)


def similar_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most similar catalog products per product by stored vectors."""
    t = ShopTables(spark, base_dir)
    return hist.similar_products(t.product_catalog, t.product_embeddings)


def history_recommendation_run(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID,
                               as_of=seg.DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Nightly step: recommend from history for every customer and store one history row each.

    Rows go to the history store partitioned by ``run_id``; re-running a run id
    replaces its partition.
    """
    t = ShopTables(spark, base_dir)
    rows = hist.history_rows(t.customer_sessions, _history_recs(t), run_id, seg.as_timestamp(as_of))
    store = store or new_location(spark, "recommendation_history")
    stored = sinks.append_partition(rows, store, "run_id")
    return stored.where(F.col("run_id") == run_id).select(
        "run_id", "customer_id", "recommendations", "confidence_scores", "created_at")


# --------------------------------------------------------------------- bot

def normalize_list_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shoppers' list-like history texts as clean string arrays."""
    shoppers = ShopTables(spark, base_dir).shopper_records
    return bot.normalize_list_columns(shoppers, ["browsing_history", "purchase_history"],
                                      ["customer_id", "loaded_at"])


def upsert_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current shopper table: the newest load's row per customer, written to a new location."""
    current = bot.upsert_latest(ShopTables(spark, base_dir).shopper_records, "customer_id")
    return sinks.write_table(current, new_location(spark, "shoppers"))


def upsert_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current offer table: the newest load's row per product, written to a new location."""
    current = bot.upsert_latest(ShopTables(spark, base_dir).offer_records, "product_id")
    return sinks.write_table(current, new_location(spark, "offers"))


def customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current shopper profiles: preferences, budget, season, holiday flag."""
    return bot.customer_profiles(ShopTables(spark, base_dir).shopper_records)


def budget_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers in a shopper's preferred categories within 1.5 x budget, first 100 each."""
    t = ShopTables(spark, base_dir)
    return bot.budget_candidates(bot.customer_profiles(t.shopper_records),
                                 bot.upsert_latest(t.offer_records, "product_id"))


def recommend_within_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three budget offers per shopper."""
    t = ShopTables(spark, base_dir)
    return bot.recommend_within_budget(bot.customer_profiles(t.shopper_records),
                                       bot.upsert_latest(t.offer_records, "product_id"))


def embed_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors for the distinct product, offer and preference texts."""
    t = ShopTables(spark, base_dir)
    texts = bot.catalog_texts(t.product_catalog, bot.upsert_latest(t.offer_records, "product_id"),
                              bot.customer_profiles(t.shopper_records))
    vectors = bot.embed_texts(texts.select("text"))
    return texts.select("kind", "text").distinct().join(vectors, "text", "inner").select("kind", "text", "embedding")


def product_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog and offer details of every product id in the recommendation history."""
    t = ShopTables(spark, base_dir)
    return bot.product_lookup(t.recommendation_results, t.product_catalog, t.offer_records)


def bot_database_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean list fields and upsert shoppers and offers into current tables at new locations."""
    t = ShopTables(spark, base_dir)
    shoppers = bot.upsert_latest(t.shopper_records, "customer_id")
    shoppers = shoppers.select(*[bot.list_items(c).alias(c) if c in ("browsing_history", "purchase_history")
                                 else F.col(c) for c in shoppers.columns])
    offers = bot.upsert_latest(t.offer_records, "product_id")
    offers = offers.select(*[bot.list_items(c).alias(c) if c == "similar_products" else F.col(c)
                             for c in offers.columns])
    sinks.write_table(offers, new_location(spark, "bot_offers"))
    return sinks.write_table(shoppers, new_location(spark, "bot_shoppers"))


def bot_budget_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bot's job for every shopper: load, profile, pick candidates, score, keep three."""
    t = ShopTables(spark, base_dir)
    offers = sinks.write_table(bot.upsert_latest(t.offer_records, "product_id"), new_location(spark, "bot_offers"))
    shoppers = sinks.write_table(bot.upsert_latest(t.shopper_records, "customer_id"),
                                 new_location(spark, "bot_shoppers"))
    recs = bot.recommend_within_budget(bot.customer_profiles(shoppers), offers)
    return sinks.write_table(recs, new_location(spark, "bot_recommendations"))


# ------------------------------------------------------ requests and lookups

def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide profile row per customer."""
    t = ShopTables(spark, base_dir)
    return look.customer_360(t.customer_sessions, t.customer_segments, _events(t), t.product_catalog,
                             t.recommendation_results)


def track_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked-event requests as interaction rows or rejects."""
    return req.track_events(ShopTables(spark, base_dir).web_requests)


def resolve_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each customer id named by tracked events exists."""
    t = ShopTables(spark, base_dir)
    return req.resolve_customers(t.web_requests, t.customer_sessions)


def register_visitors(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Visitor sign-ups as new customers or rejects; accepted ones are appended to a customer table."""
    visitors = sinks.materialize(req.register_visitors(ShopTables(spark, base_dir).web_requests),
                                 new_location(spark, "visitor_requests"))
    root = store or new_location(spark, "register_visitors")
    accepted, rejected = visitors.where(F.col("status") == "accepted"), visitors.where(F.col("status") == "rejected")
    sinks.append_new(accepted.drop("status", "reject_reason", "request_id"), f"{root}/customers", ["customer_id"])
    sinks.append_new(rejected.select("request_id", "reject_reason"), f"{root}/rejects", ["request_id"])
    return visitors


def log_impressions(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID,
                    as_of=seg.DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Every product shown by the interest recommender as a ``recommendation`` event."""
    t = ShopTables(spark, base_dir)
    recs = ints.recommend_from_interests(t.customer_sessions, t.product_catalog, t.taxonomy_keywords)
    events = ints.impression_events(recs, run_id, as_of).withColumn("run_id", F.lit(run_id))
    store = store or new_location(spark, "impressions")
    stored = sinks.append_partition(events, store, "run_id")
    return stored.where(F.col("run_id") == run_id).drop("run_id")


# -------------------------------------------------------------- csv uploads

def load_customers(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Typed customer rows from uploaded customer files; malformed lines are set aside."""
    parsed = sinks.materialize(csv.load_customers(ShopTables(spark, base_dir).csv_uploads),
                               new_location(spark, "customer_upload_lines"))
    root = store or new_location(spark, "load_customers")
    rejected = parsed.where(F.col("status") == "rejected").select("upload_id", "line_no", "line", "reject_reason")
    sinks.append_new(rejected, f"{root}/rejects", ["upload_id", "line_no"])
    accepted = parsed.where(F.col("status") == "accepted").select(
        "upload_id", "line_no", "customer_id", "age", "gender", "location", "registration_date")
    return sinks.append_new(accepted, f"{root}/customers", ["upload_id", "line_no"])


def load_interactions(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Interaction rows from uploaded event files; lines with a wrong field count are set aside."""
    parsed = sinks.materialize(csv.load_interactions(ShopTables(spark, base_dir).csv_uploads),
                               new_location(spark, "event_upload_lines"))
    root = store or new_location(spark, "load_interactions")
    rejected = parsed.where(F.col("status") == "rejected").select("upload_id", "line_no", "line", "reject_reason")
    sinks.append_new(rejected, f"{root}/rejects", ["upload_id", "line_no"])
    accepted = parsed.where(F.col("status") == "accepted").select(
        "upload_id", "line_no", "interaction_id", "session_id", "customer_id", "product_id", "category",
        "dwell_time", "event_type", "event_ts")
    return sinks.append_new(accepted, f"{root}/interactions", ["upload_id", "line_no"])


def load_products(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Validated catalog rows and rejects; the newest upload's accepted rows replace the stored catalog."""
    parsed = sinks.materialize(csv.load_products(ShopTables(spark, base_dir).csv_uploads),
                               new_location(spark, "product_upload_lines"))
    versions = VersionedStore(spark, store or new_location(spark, "load_products"))
    newest = csv.newest_upload(parsed.where(F.col("status") == "accepted")).select(*PRODUCT_COLUMNS)
    rejected = parsed.where(F.col("status") == "rejected").select("upload_id", "line_no", "line", "reject_reason")
    replaced = {"rejected_lines": [versions.write("rejected_lines", rejected)]}
    if not newest.isEmpty():
        replaced["product_catalog"] = [versions.write("product_catalog", newest)]
    versions.commit(replaced=replaced)
    return parsed.select("upload_id", "line_no", *PRODUCT_COLUMNS, "status", "reject_reason")


def csv_upload_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace customer, product and (when uploaded) event tables from the newest uploads.

    Types are inferred and every column is kept; lines with more fields than
    their header are stored apart.  Returns one row per imported table: its
    name, where it was written, row count and columns.
    """
    uploads = ShopTables(spark, base_dir).csv_uploads
    root = new_location(spark, "csv_upload_import")
    summary = []
    for kind in ("customers", "products", "events"):
        imported = csv.import_dataset(uploads, kind, f"{root}/staging_{kind}")
        if imported is not None:
            stored = sinks.write_table(imported[0], f"{root}/{kind}")
            sinks.write_table(imported[1], f"{root}/{kind}_rejects")
            summary.append((kind, f"{root}/{kind}", stored.count(), stored.columns))
    return spark.createDataFrame(summary, "table string, location string, rows bigint, columns array<string>")


def upload_intake_run(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Take new uploads into lasting customer, product and interaction tables; returns the ledger of all uploads."""
    return take_in_uploads(ShopTables(spark, base_dir), VersionedStore(spark, store or new_location(spark, "upload_intake")))


def catalog_refresh_run(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Replace the catalog and its text vectors by the newest product upload."""
    return refresh_catalog(ShopTables(spark, base_dir).csv_uploads, VersionedStore(spark, store or new_location(spark, "catalog_refresh")))


# ---------------------------------------------------------------- streaming

def event_tracking_ingest(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Stream tracked-event requests into the interaction table, restartably."""
    t = ShopTables(spark, base_dir)
    return st_req.event_tracking_ingest(spark, t.path("web_requests"), store or new_location(spark, "event_tracking"))


def incremental_event_merge(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Stream the log into a de-duplicated event table, restartably."""
    t = ShopTables(spark, base_dir)
    return st_ev.incremental_event_merge(spark, t.path("event_logs"), store or new_location(spark, "event_merge"))


def hourly_event_counts_stream(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Hourly event counts by type from the streamed log, with a one-hour lateness allowance."""
    t = ShopTables(spark, base_dir)
    return st_ev.hourly_event_counts(spark, t.path("event_logs"), store or new_location(spark, "hourly_counts"))


def daily_funnel_stream(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Daily distinct customers per funnel stage from the streamed log."""
    t = ShopTables(spark, base_dir)
    return st_ev.daily_funnel(spark, t.path("event_logs"), store or new_location(spark, "daily_funnel"))


def session_summary_stream(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Event-time sessions with a 30-minute gap from the streamed log."""
    t = ShopTables(spark, base_dir)
    return st_ev.session_summary(spark, t.path("event_logs"), store or new_location(spark, "sessions"))


def visitor_recommendations(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Interest-based top five for each accepted visitor sign-up, batch by batch."""
    t = ShopTables(spark, base_dir)
    return st_req.visitor_recommendations(spark, t.path("web_requests"), t.product_catalog, t.taxonomy_keywords,
                                          store or new_location(spark, "visitor_recommendations"))


# --------------------------------------------------------------------- runs

def nightly_batch_run(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID,
                      as_of=seg.DEFAULT_AS_OF) -> DataFrame:
    """The shop's full batch run, in data order; returns the step summary."""
    return runs.nightly_batch_run(spark, base_dir, run_id, as_of)


def visitor_recommendation_run(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID,
                               as_of=seg.DEFAULT_AS_OF) -> DataFrame:
    """Register visitors from the request log, recommend by interests, log impressions."""
    return runs.visitor_recommendation_run(spark, base_dir, run_id, as_of)


def reports_dashboard_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reports page: headline figures, top products and locations together."""
    return runs.reports_dashboard_run(spark, base_dir)


def product_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised numeric product features and one-hot category flags."""
    return feat.product_features(ShopTables(spark, base_dir).product_catalog)


def recommendation_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each catalog category that appears on customers' newest recommendation lists."""
    t = ShopTables(spark, base_dir)
    return att.recommendation_coverage(t.recommendation_results, t.product_catalog)


def category_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's events per catalog category and their share."""
    t = ShopTables(spark, base_dir)
    return rep.category_affinity(_events(t), t.product_catalog)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration-month cohorts and the share of each active in every later month."""
    t = ShopTables(spark, base_dir)
    return rep.cohort_retention(t.customer_sessions, t.event_logs)


def repeat_purchase_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between a customer's purchases in each category, median and last."""
    t = ShopTables(spark, base_dir)
    return rep.repeat_purchase_intervals(ev.typed_events(t.event_logs), t.product_catalog)


# ------------------------------------------------- purchases and backtests

def abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that customers put in their cart and have not bought since."""
    t = ShopTables(spark, base_dir)
    return buys.abandoned_carts(_events(t), t.customer_sessions, t.product_catalog)


def frequently_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products bought in the same visit, with confidence and lift."""
    t = ShopTables(spark, base_dir)
    return buys.frequently_bought_together(ev.typed_events(t.event_logs), t.product_catalog)


def revenue_at_past_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue per category at the prices of the time, beside current prices."""
    t = ShopTables(spark, base_dir)
    offered = sinks.materialize(csv.load_products(t.csv_uploads).where(F.col("status") == "accepted"), new_location(spark, "offered_prices"))
    return buys.revenue_at_past_prices(_events(t), offered, t.product_catalog)


def collaborative_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five new products per customer, learnt from customers with similar behaviour."""
    t = ShopTables(spark, base_dir)
    return collab.collaborative_recommendations(t.customer_sessions, _events(t), t.product_catalog)


def recommendation_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history recommender replayed at a past date, beside a best-seller baseline."""
    t = ShopTables(spark, base_dir)
    return collab.recommendation_backtest(t.customer_sessions, _events(t), t.product_catalog, t.product_embeddings, t.customer_segments)
