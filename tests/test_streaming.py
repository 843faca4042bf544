"""Streams equal their batch definition whatever the batch boundaries, and restarts add nothing."""

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.streaming import events as st_ev
from storelens.streaming import requests as st_req
from storelens.tables import ShopTables
from tests.compare import assert_same


def arrival_files(spark, table, order_col, parts):
    """Copy a table into ``parts`` files written one after another in ``order_col`` order."""
    folder = tempfile.mkdtemp(prefix="storelens-stream-src-")
    ranked = table.withColumn("_q", F.ntile(parts).over(Window.orderBy(order_col)))
    ranked = ranked.cache()
    for q in range(1, parts + 1):
        ranked.where(F.col("_q") == q).drop("_q").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    ranked.unpersist()
    return folder


@pytest.fixture(scope="module")
def event_files(spark, sf_mid):
    return arrival_files(spark, ShopTables(spark, sf_mid).event_logs, "ingested_at", 4)


@pytest.fixture(scope="module")
def request_files(spark, sf_mid):
    return arrival_files(spark, ShopTables(spark, sf_mid).web_requests, "received_at", 3)


@pytest.mark.parametrize("name,job", [
    ("incremental_event_merge", st_ev.incremental_event_merge),
    ("hourly_event_counts_stream", st_ev.hourly_event_counts),
    ("daily_funnel_stream", st_ev.daily_funnel),
    ("session_summary_stream", st_ev.session_summary),
])
def test_event_streams_match_batch(spark, sf_mid, event_files, name, job):
    root = tempfile.mkdtemp(prefix="storelens-stream-")
    first = job(spark, event_files, root, max_files_per_trigger=1)
    assert_same(first, name, sf_mid)
    again = job(spark, event_files, root, max_files_per_trigger=1)
    assert_same(again, name, sf_mid)


def test_late_event_joins_two_sessions(spark):
    # Made-up sessions: two of c1 half an hour apart on either side of a late event, one of c2 that nothing touches.
    def at(minutes):
        return dt.datetime(2024, 3, 5, 12) + dt.timedelta(minutes=minutes)

    schema = "customer_id string, session_start timestamp, session_end timestamp, events long, purchases long, products array<string>"
    earlier = spark.createDataFrame([("c1", at(0), at(10), 2, 0, ["a"]), ("c1", at(60), at(70), 3, 1, ["a", "b"]), ("c2", at(0), at(9), 1, 0, [])], schema)
    late = spark.createDataFrame([("c1", at(35), at(35), 1, 0, ["c"]), ("c3", at(0), at(0), 1, 0, [])], schema)
    changed = {(r.customer_id, r.session_start): r for r in st_ev.merge_sessions(late, earlier).collect()}
    assert set(changed) == {("c1", at(0)), ("c1", at(60)), ("c3", at(0))}
    joined = changed["c1", at(0)]
    assert (joined.session_end, joined.events, joined.purchases, sorted(joined.products)) == (at(70), 6, 1, ["a", "b", "c"])
    assert changed["c1", at(60)].removed and not joined.removed


def test_merge_batches_were_several(spark, event_files):
    root = tempfile.mkdtemp(prefix="storelens-stream-")
    st_ev.incremental_event_merge(spark, event_files, root, max_files_per_trigger=1)
    assert spark.read.parquet(f"{root}/events").select("batch_id").distinct().count() == 4


def test_visitor_recommendations_do_not_depend_on_batches(spark, sf_mid, request_files):
    t = ShopTables(spark, sf_mid)
    streamed = st_req.visitor_recommendations(spark, request_files, t.product_catalog, t.taxonomy_keywords,
                                              tempfile.mkdtemp(prefix="storelens-stream-"), max_files_per_trigger=1)
    whole = st_req.visitor_recommendations(spark, t.path("web_requests"), t.product_catalog, t.taxonomy_keywords,
                                           tempfile.mkdtemp(prefix="storelens-stream-"))
    cols = ["request_id", "rank", "product_id"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, whole.select(*cols).collect()))
    assert streamed.groupBy("request_id").count().where("count > 5").count() == 0
