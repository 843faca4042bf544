"""Stores that last between runs, and what a batch run takes from uploads; all rows are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from storelens import jobs
from storelens.plans.runs import complete_vectors, with_uploads

NOON = dt.datetime(2024, 3, 5, 12)


def test_loading_twice_adds_nothing(spark, sf_small, tmp_path):
    for job, table in ((jobs.load_customers, "customers"), (jobs.load_interactions, "interactions"),
                       (jobs.register_visitors, "customers")):
        store = str(tmp_path / job.__name__)
        job(spark, sf_small, store)
        once = {name: spark.read.parquet(f"{store}/{name}").count() for name in (table, "rejects")}
        job(spark, sf_small, store)
        assert once[table] > 0
        assert once == {name: spark.read.parquet(f"{store}/{name}").count() for name in once}


def test_stream_resumes_in_its_store(spark, sf_small, tmp_path):
    store = str(tmp_path / "merge")
    first = jobs.incremental_event_merge(spark, sf_small, store).count()
    files = {name for _, _, names in os.walk(store) for name in names if name.endswith(".parquet")}
    assert jobs.incremental_event_merge(spark, sf_small, store).count() == first > 0
    assert files == {name for _, _, names in os.walk(store) for name in names if name.endswith(".parquet")}


def test_uploaded_product_joins_the_catalog_with_a_vector(spark):
    catalog = spark.createDataFrame([("p1", "Lamp", "Home", 5.0), ("p2", "Rug", "Home", 9.0)],
                                    "product_id string, name string, category string, price double")
    uploaded = spark.createDataFrame(
        [("u1", 2, NOON, "p2", "Rug", "Home", 8.0), ("u1", 3, NOON, "p3", "Vase", "Home", 3.0),
         ("u0", 9, NOON - dt.timedelta(1), "p3", "Vase", "Home", 4.0), ("u1", 4, NOON, "p4", "Kite", "Toys", 2.0)],
        "upload_id string, line_no int, uploaded_at timestamp, product_id string, name string, category string, price double")
    products = with_uploads(catalog, uploaded, "product_id", replace=True)
    assert {r.product_id: r.price for r in products.collect()} == {"p1": 5.0, "p2": 8.0, "p3": 3.0, "p4": 2.0}
    kept = with_uploads(catalog, uploaded, "product_id", replace=False)
    assert kept.where(F.col("product_id") == "p2").first().price == 9.0 and kept.count() == 4
    vectors = spark.createDataFrame([("p1", [1.0, 0.0]), ("p2", [0.0, 1.0]), ("p3", None)],
                                    "product_id string, embedding array<double>")
    completed = {r.product_id: list(r.embedding) for r in complete_vectors(products, vectors).collect()}
    assert completed == {"p1": [1.0, 0.0], "p2": [0.0, 1.0], "p3": [0.5, 0.5]}
