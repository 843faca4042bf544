"""Uploads taken into lasting tables: a plain replay, stops and restarts. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens import jobs
from storelens.functions import json_id_list
from storelens.plans.uploads import refresh_catalog, take_in_uploads
from storelens.sources.versions import VersionedStore
from storelens.tables import ShopTables

NOON = dt.datetime(2024, 3, 5, 12)
UPLOADS = "upload_id string, uploaded_at timestamp, file_kind string, line_no int, line string"
PRODUCT_HEADER = "product_id,name,price,category,description"


def upload(name, hours, kind, *lines):
    return [(name, NOON + dt.timedelta(hours=hours), kind, i, line) for i, line in enumerate(lines, 1)]


FILES = [
    upload("u1", 0, "customers", "customer_id,age", "c1,30", "c9,40", "c9,41", ",5", "c8"),
    upload("u3", 1, "products", PRODUCT_HEADER, "p1,Lamp,5,Home,", "p1,Lamp,6,Home,red", 'p2,"5"" pipe, steel",2.5,Tools,', "p3,x,,Home,"),
    upload("u2", 1, "customers", "customer_id,age", "c9,1", "c7,2"),
    upload("u4", 2, "events", "customer_id,product_id,event_type", "c1,p1,view", "c1,p1,view", "c1,p1"),
    upload("u5", 3, "products", PRODUCT_HEADER, "p4,Kite,3,Toys,"),
    upload("u6", 4, "events", "customer_id,product_id,event_type"),
]


class Shop(ShopTables):
    """The shop's tables with the uploads that have arrived so far."""

    def __init__(self, spark, base_dir, files):
        super().__init__(spark, base_dir)
        self.csv_uploads = spark.createDataFrame([line for file in files for line in file], UPLOADS)


def expected_ledger(shop):
    customers = {r.customer_id for r in shop.customer_sessions.collect()}
    start, events = len(customers), shop.event_logs.count()
    return [("u1", "customers", 3, 2, 2, start + 2), ("u2", "customers", 2, 0, 1, start + 3), ("u3", "products", 3, 1, 2, 2),
            ("u4", "events", 2, 1, 2, events + 2), ("u5", "products", 1, 0, 1, 1), ("u6", "events", 0, 0, 0, events + 2)]


def test_uploads_taken_at_once_or_one_by_one(spark, sf_small, tmp_path):
    shop = Shop(spark, sf_small, FILES)
    at_once = VersionedStore(spark, str(tmp_path / "at_once"))
    assert sorted(map(tuple, take_in_uploads(shop, at_once).collect())) == expected_ledger(shop)
    for taken in range(1, len(FILES) + 1):
        one_by_one = VersionedStore(spark, str(tmp_path / "one_by_one"))
        ledger = take_in_uploads(Shop(spark, sf_small, FILES[:taken]), one_by_one)
    assert sorted(map(tuple, ledger.collect())) == expected_ledger(shop)
    for store in (at_once, one_by_one):
        assert [r.asDict() for r in store.read("product_catalog").select("product_id", "name", "price").collect()] \
            == [{"product_id": "p4", "name": "Kite", "price": 3.0}]
        added = store.read("customer_sessions").join(shop.customer_sessions, "customer_id", "left_anti")
        assert sorted((r.customer_id, r.age) for r in added.collect()) == [("c1", 30), ("c7", 2), ("c9", 40)]
        assert store.read("event_logs").where("customer_id = 'c1'").count() == 2
        assert store.read("event_logs").schema == shop.event_logs.schema
        assert {(r.upload_id, r.line_no, r.reject_reason) for r in store.read("rejected_lines").collect()} \
            == {("u1", 5, "missing_customer_id"), ("u1", 6, "field_count"), ("u3", 5, "missing_field"), ("u4", 4, "field_count")}


@pytest.mark.parametrize("writes", [1, 4, 6])
def test_a_stop_neither_loses_nor_repeats_an_upload(spark, sf_small, tmp_path, monkeypatch, writes):
    root, shop = str(tmp_path / "store"), Shop(spark, sf_small, FILES)
    take_in_uploads(Shop(spark, sf_small, FILES[:2]), VersionedStore(spark, root))
    stopped, left = VersionedStore(spark, root), [writes]
    for step in ("write", "commit"):
        def stop(*args, real=getattr(stopped, step), **named):
            left[0] -= 1
            if left[0] < 0:
                raise KeyboardInterrupt
            return real(*args, **named)
        monkeypatch.setattr(stopped, step, stop)
    try:
        take_in_uploads(shop, stopped)
    except KeyboardInterrupt:
        assert VersionedStore(spark, root).read("upload_ledger").count() == 2
    again = take_in_uploads(shop, VersionedStore(spark, root))
    found = {r.upload_id: tuple(r) for r in again.collect()}
    # Customers of u2 and u1 are counted in the order in which they were taken.
    assert sorted(found.values()) == expected_ledger(shop)
    assert VersionedStore(spark, root).read("event_logs").count() == shop.event_logs.count() + 2


def test_two_runs_cannot_make_the_same_version(spark, tmp_path):
    one, other = (VersionedStore(spark, str(tmp_path / "store")) for _ in range(2))
    one.commit(replaced={"t": [one.write("t", spark.range(3))]})
    with pytest.raises(RuntimeError):
        other.commit(replaced={"t": [other.write("t", spark.range(5))]})
    assert VersionedStore(spark, one.root).read("t").count() == 3


def test_many_parts_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("storelens.sources.versions.MOST_PARTS", 3)
    store = VersionedStore(spark, str(tmp_path / "store"))
    for n in range(6):
        store.commit(extended={"t": store.write("t", spark.range(n, n + 1))})
    assert sorted(r.id for r in store.read("t").collect()) == list(range(6)) and len(store.tables["t"]) <= 3


def test_catalog_refresh_follows_the_newest_upload(spark, sf_small, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    first = refresh_catalog(Shop(spark, sf_small, FILES[:2]).csv_uploads, store).collect()
    assert {r.product_id: (r.text, r.price) for r in first} == {"p1": ("Lamp red", 6.0), "p2": ('5" pipe, steel', 2.5)}
    assert all(len(r.embedding) == 64 and any(r.embedding) for r in first)
    refresh_catalog(Shop(spark, sf_small, FILES).csv_uploads, store)
    assert refresh_catalog(Shop(spark, sf_small, FILES[:1]).csv_uploads, store).count() == 0
    for name in ("product_catalog", "product_embeddings"):
        assert [r.product_id for r in VersionedStore(spark, store.root).read(name).collect()] == ["p4"]


def test_next_run_finds_the_replaced_tables(spark, sf_small, tmp_path, monkeypatch):
    store = str(tmp_path / "segments")
    stored = {tuple(r) for r in jobs.store_segment_snapshot(spark, sf_small, store).collect()}
    monkeypatch.setattr(jobs.seg, "segment_kmeans", lambda scores: scores.select(
        "customer_id", F.lit("x").alias("segment_tag"), F.lit(0.5).alias("score"), F.lit(0.5).alias("centroid")).limit(0))
    assert {tuple(r) for r in jobs.store_segment_snapshot(spark, sf_small, store).collect()} == stored


def test_text_around_an_id_list_makes_it_invalid(spark):
    texts = ['["a"]', '["a"]}', '["a"],"x":1', '["a"]]', '["a"],["b"]', ' [ "a" , "b]}" ] ', '{"a":1}', "a"]
    lists = spark.createDataFrame([(t,) for t in texts], "ids string").select(json_id_list("ids")).collect()
    assert [r[0] for r in lists] == [["a"], None, None, None, None, ["a", "b]}"], None, None]
