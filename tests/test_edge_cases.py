"""Inputs that sit just outside the usual form; all rows are made up for the tests."""

import datetime as dt

from storelens.operators import attribution, bot
from storelens.operators.events import CONTENT_COLUMNS
from storelens.sources.requests import track_events
from storelens.streaming.incremental import first_seen
from storelens.streaming.requests import visitor_lists
from storelens.tables import EVENT_SCHEMA, WEB_REQUEST_SCHEMA

NOON = dt.datetime(2024, 3, 5, 12)


def test_best_offer_wins_wherever_its_id_sorts(spark):
    profiles = spark.createDataFrame([("s1", ["Books"], 20.0), ("s2", ["Books"], 5.0), ("s3", ["Books"], None)],
                                     "customer_id string, preferences array<string>, budget double")
    offers = spark.createDataFrame([(f"p{i:04}", "Books", "Crime", 20.0, i / 300, 0.5) for i in range(250)] + [("p9", "Books", None, 1.0, 1.0, 1.0)],
                                   "product_id string, category string, subcategory string, price double, probability double, sentiment double")
    for block_rows in (20_000, 7):
        best = bot.recommend_within_budget(profiles, offers, block_rows=block_rows).orderBy("rank").collect()
        assert [(r.customer_id, r.product_id) for r in best] == [("s1", "p0249"), ("s1", "p0248"), ("s1", "p0247")]


def test_merge_across_batches_compares_whole_events(spark, tmp_path):
    def event(event_ts, arrived):
        return ("i1", "c1", "p1", "view", event_ts, 1.5, "s1", "Books", NOON + dt.timedelta(hours=arrived))

    later = NOON + dt.timedelta(microseconds=1)
    store = str(tmp_path / "store")
    first = first_seen(spark.createDataFrame([event(None, 0), event(NOON, 0)], EVENT_SCHEMA), store, 0)
    second = first_seen(spark.createDataFrame([event(None, 1), event(NOON, 1), event(later, 1)], EVENT_SCHEMA), store, 1)
    assert first.select(*CONTENT_COLUMNS).count() == 2
    assert [r.event_ts for r in second.collect()] == [later]


def test_reports_are_valid_only_as_a_whole(spark):
    for body, valid in [('{"a":1}', True), ('{"a":1} x', False), ('{"a":1,"a":2}', True), ("[NaN]", False), ("", False), (None, False)]:
        report = spark.createDataFrame([(1, "t", body, NOON)], "report_id long, report_type string, data_blob string, created_at timestamp")
        assert attribution.latest_report(report).first().is_valid_json is valid


def test_id_lists_that_do_not_parse_give_no_ids(spark):
    from storelens.functions import json_id_list

    lists = spark.createDataFrame([('["a", "b"]',), ('["a"] x',), ('["a"',), ("[]",), (None,)], "ids string")
    assert [r[0] for r in lists.select(json_id_list("ids")).collect()] == [["a", "b"], None, None, [], None]


def test_tracked_events_need_one_object_and_a_full_date(spark):
    bodies = ['{"customer_id":"c","product_id":"p","event_type":"view","timestamp":"10:00"}',
              '{"customer_id":"c","product_id":"p","event_type":"view","timestamp":"2024-03-01T10:00:00Z"}',
              '{"customer_id":"c","product_id":"p","event_type":"view"} x', "{} {}"]
    requests = spark.createDataFrame([(str(i), "/api/track_event", NOON, b) for i, b in enumerate(bodies)], WEB_REQUEST_SCHEMA)
    found = {r.interaction_id: (r.status, r.event_ts) for r in track_events(requests).collect()}
    assert found["0"] == ("accepted", NOON) and found["1"] == ("accepted", dt.datetime(2024, 3, 1, 10))
    assert found["2"][0] == found["3"][0] == "rejected"


def test_visitor_interests_are_parsed_like_other_lists(spark):
    visitors = spark.createDataFrame([("r1", "accepted", ["Men's Wear", "[yoga]"])], "request_id string, status string, interests array<string>")
    assert visitor_lists(visitors).first().interests == ["mens wear", "yoga"]
