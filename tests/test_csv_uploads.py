"""CSV upload parsing checked against Python's csv module applied line by line."""

import csv
import re

from storelens import jobs
from storelens.tables import ShopTables
from tests.conftest import data_root


def clean(v):
    v = v.strip()
    return v if v != "" else None


def brute_force(spark, base_dir, kind):
    lines = ShopTables(spark, base_dir).csv_uploads.where(f"file_kind = '{kind}'").collect()
    files = {}
    for r in lines:
        files.setdefault(r["upload_id"], {})[r["line_no"]] = r["line"]
    out = {}
    for upload, rows in files.items():
        header = [(clean(h) or "").lower() for h in next(csv.reader([rows[1]]))]
        for no, line in rows.items():
            if no == 1:
                continue
            fields = [clean(f) for f in next(csv.reader([line]))]
            out[(upload, no)] = (header, fields)
    return out


def whole(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", v):
        return None
    return int(float(v))


def test_load_customers(spark, sf_mid):
    expected = {}
    for key, (header, fields) in brute_force(spark, sf_mid, "customers").items():
        if len(fields) != len(header):
            continue
        row = dict(zip(header, fields))
        if row.get("customer_id") is None:
            continue
        start = row.get("start_time")
        expected[key] = (row["customer_id"], whole(row.get("age")), row.get("gender"), row.get("location"),
                         start[:10] if start else None)
    got = {(r["upload_id"], r["line_no"]): (r["customer_id"], r["age"], r["gender"], r["location"],
                                            r["registration_date"].isoformat() if r["registration_date"] else None)
           for r in jobs.load_customers(spark, sf_mid).collect()}
    assert got == expected and got


def test_load_products(spark):
    base = f"{data_root()}/sf0.1"
    expected = {}
    for key, (header, fields) in brute_force(spark, base, "products").items():
        row = dict(zip(header, fields))
        if len(fields) != len(header):
            expected[key] = ("rejected", "field_count", None, None)
        elif any(row.get(c) is None for c in ("product_id", "name", "price", "category")):
            expected[key] = ("rejected", "missing_field", None, None)
        elif not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", row["price"]):
            expected[key] = ("rejected", "bad_number", None, None)
        else:
            pop = row.get("popularity")
            try:
                pop = round(100.0 * float(pop), 9) if pop is not None else None
            except ValueError:
                pop = None
            expected[key] = ("accepted", None, float(row["price"]), pop)
    got = {(r["upload_id"], r["line_no"]): (r["status"], r["reject_reason"], r["price"],
                                            round(r["popularity"], 9) if r["popularity"] is not None else None)
           for r in jobs.load_products(spark, base).collect()}
    assert got == expected and got


def test_load_interactions(spark, sf_mid):
    expected = {}
    for key, (header, fields) in brute_force(spark, sf_mid, "events").items():
        if len(fields) != len(header):
            continue
        row = dict(zip(header, fields))
        expected[key] = (row.get("customer_id"), row.get("product_id"), row.get("event_type"))
    got = {(r["upload_id"], r["line_no"]): (r["customer_id"], r["product_id"], r["event_type"])
           for r in jobs.load_interactions(spark, sf_mid).collect()}
    assert got == expected and got
