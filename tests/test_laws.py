"""Properties of jobs whose exact output is open: ids, re-runs, bounds and partition independence."""

import os
import tempfile

from pyspark.sql import functions as F

from storelens import jobs
from storelens.operators import bot
from storelens.tables import ShopTables


def scratch():
    return tempfile.mkdtemp(prefix="storelens-test-")


def test_register_visitors_ids_and_reasons(spark, sf_mid):
    first = jobs.register_visitors(spark, sf_mid)
    rows = first.collect()
    accepted = [r for r in rows if r["status"] == "accepted"]
    assert accepted and all(r["customer_id"] for r in accepted)
    assert len({r["customer_id"] for r in accepted}) == len(accepted)
    assert all(r["customer_id"] is None for r in rows if r["status"] == "rejected")
    assert {r["reject_reason"] for r in rows if r["status"] == "rejected"} <= {
        "bad_age", "bad_gender", "no_location", "no_interests"}
    for r in accepted:
        assert 1 <= r["age"] <= 120 and r["gender"] in ("Male", "Female", "Other")
        assert r["location"] and r["interests"] and all(i == i.strip() and i for i in r["interests"])
    again = {r["request_id"]: r["customer_id"] for r in jobs.register_visitors(spark, sf_mid).collect()}
    assert all(again[r["request_id"]] == r["customer_id"] for r in rows)
    requests = ShopTables(spark, sf_mid).web_requests.where("endpoint = '/recommendations'").count()
    assert len(rows) == requests


def test_register_visitors_form_parsing(spark):
    # Made-up form posts for the test.
    requests = spark.createDataFrame([
        ("r1", "/recommendations", "age=41&gender=Female&location=S%C3%B6dra+Vik&interests=Yoga%2C+%2C+tea+"),
        ("r2", "/recommendations", "age=41.0&gender=Female&location=X&interests=a"),
        ("r3", "/recommendations", "age=30&gender=female&location=X&interests=a"),
        ("r4", "/recommendations", "age=30&gender=Other&location=+&interests=a"),
        ("r5", "/recommendations", "age=30&gender=Other&location=X&interests=+%2C+"),
        ("r6", "/recommendations", None),
    ], "request_id string, endpoint string, body string").withColumn(
        "received_at", F.to_timestamp(F.lit("2024-03-01 10:00:00")))
    from storelens.sources.requests import register_visitors
    got = {r["request_id"]: r for r in register_visitors(requests).collect()}
    assert got["r1"]["status"] == "accepted" and got["r1"]["location"] == "Södra Vik"
    assert got["r1"]["interests"] == ["Yoga", "tea"]
    assert [got[k]["reject_reason"] for k in ("r2", "r3", "r4", "r5", "r6")] == [
        "bad_age", "bad_gender", "no_location", "no_interests", "bad_age"]


def test_log_impressions_rerun_adds_nothing(spark, sf_small):
    store = os.path.join(scratch(), "impressions")
    first = jobs.log_impressions(spark, sf_small, run_id="r1", store=store).count()
    jobs.log_impressions(spark, sf_small, run_id="r1", store=store)
    stored = spark.read.parquet(store)
    assert stored.count() == first
    assert stored.select("interaction_id").distinct().count() == first
    assert stored.where("event_type <> 'recommendation' or dwell_time is not null").count() == 0


def test_history_run_rows_and_rerun(spark, sf_small):
    store = os.path.join(scratch(), "history")
    rows = jobs.history_recommendation_run(spark, sf_small, run_id="r1", store=store).collect()
    customers = ShopTables(spark, sf_small).customer_sessions.count()
    assert len(rows) == customers
    for r in rows:
        assert len(r["recommendations"]) == len(r["confidence_scores"]) <= 5
        assert len(set(r["recommendations"])) == len(r["recommendations"])
    jobs.history_recommendation_run(spark, sf_small, run_id="r1", store=store)
    assert spark.read.parquet(store).count() == customers


def test_history_never_returns_touched_products(spark, sf_mid):
    t = ShopTables(spark, sf_mid)
    recs = jobs.recommend_from_history(spark, sf_mid)
    touched = t.event_logs.select("customer_id", "product_id").where("product_id is not null").distinct()
    assert recs.join(touched, ["customer_id", "product_id"], "inner").count() == 0
    assert recs.groupBy("customer_id").count().where("count > 5").count() == 0


def test_approximate_history_recall(spark, sf_mid):
    exact = {(r[0], r[1]) for r in jobs.recommend_from_history(spark, sf_mid).select("customer_id", "product_id")
             .collect()}
    approx = jobs.recommend_history_ann(spark, sf_mid).collect()
    got = {(r["customer_id"], r["product_id"]) for r in approx}
    assert len(exact & got) >= 0.9 * len(exact)
    exact_counts, approx_counts = {}, {}
    for c, _ in exact:
        exact_counts[c] = exact_counts.get(c, 0) + 1
    for c, _ in got:
        approx_counts[c] = approx_counts.get(c, 0) + 1
    assert all(approx_counts.get(c, 0) == n for c, n in exact_counts.items() if n < 5)
    assert all(approx_counts.get(c, 0) == 5 for c, n in exact_counts.items() if n == 5)


def test_interest_scores_within_bounds(spark, sf_mid):
    scores = jobs.interest_scores(spark, sf_mid).agg(F.min("interest_score"), F.max("interest_score")).first()
    assert 0.1 < scores[0] and scores[1] <= 1.0


def test_upsert_is_idempotent_and_order_free(spark, sf_mid):
    loads = ShopTables(spark, sf_mid).shopper_records
    once = bot.upsert_latest(loads, "customer_id")
    twice = bot.upsert_latest(loads.unionByName(loads).orderBy(F.rand(7)), "customer_id")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == loads.select("customer_id").distinct().count()


def test_store_segment_snapshot_keeps_one_row_per_customer(spark, sf_mid):
    stored = jobs.store_segment_snapshot(spark, sf_mid)
    assert stored.count() == stored.select("customer_id").distinct().count() > 0


def test_embed_texts_cover_every_kind(spark, sf_small):
    vectors = jobs.embed_texts(spark, sf_small)
    row = vectors.first()
    assert len(row["embedding"]) == 64 and sum(row["embedding"]) >= 1
    assert vectors.select("kind").distinct().count() == 3


def test_capped_search_matches_brute_force(spark):
    import random

    from storelens.operators.capped_search import first_k_under_cap

    rng = random.Random(5)
    items = [(g, f"i{g}{j:04d}", float(rng.randint(1, 50))) for g in ("a", "b") for j in range(300)]
    items += [("c", "i_c1", 5.0)]
    caps = [("a", 1.0), ("a", 3.0), ("a", 17.5), ("a", 60.0), ("b", 2.0), ("b", 25.0), ("c", 4.0), ("c", 5.0),
            ("d", 10.0)]
    got = first_k_under_cap(spark.createDataFrame(items, "group string, item_id string, price double"),
                            spark.createDataFrame(caps, "group string, cap double"), k=7, fanout=3,
                            items_per_part=50)
    want = []
    for g, cap in caps:
        fit = sorted(i for i in items if i[0] == g and i[2] <= cap)[:7]
        want += [(g, cap, i[1], i[2]) for i in fit]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_nightly_batch_run_steps(spark, sf_mid):
    summary = {r["step"]: r["rows"] for r in jobs.nightly_batch_run(spark, sf_mid, run_id="n1").collect()}
    assert list(summary) == ["load_customers", "load_products", "clean_events", "segments", "vectors", "recommend", "measure",
                             "report"]
    uploaded = jobs.load_customers(spark, sf_mid).select("customer_id")
    customers = ShopTables(spark, sf_mid).customer_sessions.select("customer_id").union(uploaded).distinct().count()
    assert summary["recommend"] == summary["load_customers"] == customers
    assert summary["measure"] == 1 and summary["report"] == 1
    assert summary["segments"] > 0 and summary["clean_events"] > 0


def test_csv_import_keeps_every_column(spark, sf_mid):
    imported = {r["table"]: r for r in jobs.csv_upload_import(spark, sf_mid).collect()}
    uploads = ShopTables(spark, sf_mid).csv_uploads
    for kind, row in imported.items():
        newest = uploads.where(F.col("file_kind") == kind).orderBy(F.desc("uploaded_at"), F.desc("upload_id")) \
            .first()["upload_id"]
        lines = uploads.where((F.col("upload_id") == newest) & (F.col("line_no") > 1)).count()
        header = uploads.where((F.col("upload_id") == newest) & (F.col("line_no") == 1)).first()["line"]
        assert row["rows"] == lines
        assert row["columns"] == [h.strip() for h in header.split(",")]


def test_bot_budget_run_top_three(spark, sf_mid):
    recs = jobs.bot_budget_run(spark, sf_mid).collect()
    by_customer = {}
    for r in recs:
        by_customer.setdefault(r["customer_id"], []).append((r["rank"], r["score"]))
    assert by_customer
    for rows in by_customer.values():
        rows.sort()
        assert [rank for rank, _ in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 3
        assert all(round(a, 9) >= round(b, 9) for (_, a), (_, b) in zip(rows, rows[1:]))


def test_metric_and_report_documents(spark, sf_small):
    import json

    metrics_store = os.path.join(scratch(), "metrics")
    reports_store = os.path.join(scratch(), "reports")
    for run in ("a", "a", "b"):
        jobs.metrics_snapshot(spark, sf_small, run_id=run, store=metrics_store)
        jobs.insights_report(spark, sf_small, run_id=run, store=reports_store)
    docs = spark.read.parquet(metrics_store).collect()
    assert sorted(r["run_id"] for r in docs) == ["a", "b"]
    body = json.loads(docs[0]["metrics_json"])
    assert set(body) == {"overall", "segments"} and set(body["overall"]) == {"ctr", "cart_rate",
                                                                           "conversion_rate", "aov"}
    reports = spark.read.parquet(reports_store).collect()
    assert sorted(r["run_id"] for r in reports) == ["a", "b"]
    assert set(json.loads(reports[0]["data_blob"])) == {"timestamp", "best_performing_products",
                                                       "segment_metrics", "engagement_heatmap"}


def test_row_number_within_matches_window(spark):
    from pyspark.sql import Window

    from storelens.operators.ranking import row_number_within

    rows = [(g, f"p{i:03d}", (i * 7) % 11) for g in ("x", "y", "z") for i in range(40 if g != "z" else 3)]
    df = spark.createDataFrame(rows, "g string, item string, n bigint")
    order = [F.desc("n"), F.asc("item")]
    got = row_number_within(df, "g", order, rows_per_part=9)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "item", "rank").collect())) == \
        sorted(map(tuple, want.select("g", "item", "rank").collect()))


def test_refresh_last_active_is_idempotent_and_monotone(spark, sf_mid):
    from storelens.operators import events as ev

    t = ShopTables(spark, sf_mid)
    first = ev.refresh_last_active(t.customer_sessions, t.event_logs)
    merged = ev.merge_last_active(t.customer_sessions, first)
    assert merged.columns == t.customer_sessions.columns
    second = ev.refresh_last_active(merged, t.event_logs)
    a = {r["customer_id"]: r["last_active"] for r in first.collect()}
    b = {r["customer_id"]: r["last_active"] for r in second.collect()}
    assert a == b
    for r in first.collect():
        if r["previous_last_active"] is not None:
            assert r["last_active"] >= r["previous_last_active"]


def test_track_events_one_row_per_request(spark, sf_mid):
    rows = jobs.track_events(spark, sf_mid).collect()
    requests = ShopTables(spark, sf_mid).web_requests.where("endpoint = '/api/track_event'").count()
    assert len(rows) == requests == len({r["interaction_id"] for r in rows})
    for r in rows:
        if r["status"] == "accepted":
            assert r["customer_id"] and r["product_id"] and r["event_type"] and r["event_ts"] is not None
            assert r["session_id"].startswith("S") and len(r["session_id"]) == 15
        else:
            assert r["reject_reason"] in ("bad_json", "missing_field") and r["customer_id"] is None
