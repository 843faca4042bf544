"""Taking uploaded CSV files into the shop's lasting tables.

The tables lie in a :class:`~storelens.sources.versions.VersionedStore`, so
whatever a run changes (tables, ledger, rejected lines) appears together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.bot import embed_texts
from storelens.session import new_location
from storelens.sources import csv_uploads as csv
from storelens.sources.sinks import write_table
from storelens.sources.versions import VersionedStore
from storelens.tables import ShopTables

PARSERS = {"customers": csv.load_customers, "products": csv.load_products, "events": csv.load_interactions}
TARGETS = {"customers": "customer_sessions", "products": "product_catalog", "events": "event_logs"}
LEDGER = ("upload_id", "file_kind", "accepted_lines", "rejected_lines", "rows_added", "table_rows")
PRODUCT_COLUMNS = ("product_id", "name", "description", "price", "category", "popularity", "stock")


def _shaped_like(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with the columns and types of ``table``; columns that they lack are null."""
    return rows.select(*((F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in table.schema))


def take_in_uploads(shop: ShopTables, store: VersionedStore) -> DataFrame:
    """Take in all uploads that the store's ledger lacks, and return the ledger.

    Uploads count in the order of their time and id.  Each customer that is
    not known yet is added from the first line that names them, the rows of a
    product upload replace the catalog, and event lines are appended.  All
    new uploads are parsed, ordered and counted together in one pass however
    many there are, and become visible with their ledger rows in one version.

    A new store starts with the shop's stored tables, which stay where they are.
    """
    spark = store.spark
    tables = {name: store.read(name) for name in TARGETS.values()} if store.tables \
        else {name: shop.read(name) for name in TARGETS.values()}
    start = {} if store.tables else {name: [shop.path(name)] for name in tables}
    ledger = store.read("upload_ledger")
    lines = shop.csv_uploads.dropDuplicates(["upload_id", "line_no"])
    lines = write_table(lines if ledger is None else lines.join(ledger, "upload_id", "left_anti"),
                        new_location(spark, "new_uploads"))
    if ledger is not None and lines.isEmpty():
        return ledger.select(*LEDGER)

    files = lines.groupBy("upload_id").agg(F.min("file_kind").alias("file_kind"), F.max("uploaded_at").alias("taken_as_of"),
                                           F.count_if(F.col("line_no") > 1).alias("data_lines"))
    parsed = {kind: write_table(parse(lines), new_location(spark, f"parsed_{kind}")) for kind, parse in PARSERS.items()}
    accepted = {kind: rows.where("status = 'accepted'").drop("uploaded_at").join(files, "upload_id") for kind, rows in parsed.items()}

    at = F.struct("taken_as_of", "upload_id", "line_no")
    found = {}
    columns = ["upload_id", *(c for c in accepted["customers"].columns if c in tables["customer_sessions"].columns)]
    found["customers"] = accepted["customers"].groupBy(F.col("customer_id").alias("id")).agg(F.min_by(F.struct(*columns), at).alias("row")) \
        .join(tables["customer_sessions"].select(F.col("customer_id").alias("id")), "id", "left_anti").select("row.*")
    found["products"] = accepted["products"].groupBy("upload_id", F.col("product_id").alias("id")) \
        .agg(F.max_by(F.struct("taken_as_of", *PRODUCT_COLUMNS), "line_no").alias("row")).select("upload_id", "row.*")
    found["events"] = accepted["events"].withColumn("ingested_at", F.col("taken_as_of"))
    found = {kind: write_table(rows, new_location(spark, f"new_{kind}")) for kind, rows in found.items()}

    def per_upload(rows: dict[str, DataFrame], name: str) -> DataFrame:
        counts = [df.groupBy("upload_id").agg(F.count("*").alias(name)) for df in rows.values()]
        return counts[0].unionAll(counts[1]).unionAll(counts[2])

    before = F.when(F.col("file_kind") == "products", 0)
    for kind in ("customers", "events"):
        before = before.when(F.col("file_kind") == kind, tables[TARGETS[kind]].count())
    so_far = Window.partitionBy("file_kind").orderBy("taken_as_of", "upload_id")
    taken = files.join(per_upload(accepted, "accepted_lines"), "upload_id", "left") \
        .join(per_upload(found, "rows_added"), "upload_id", "left").na.fill(0, ["accepted_lines", "rows_added"]) \
        .withColumn("rejected_lines", F.col("data_lines") - F.col("accepted_lines")) \
        .withColumn("table_rows", before + F.when(F.col("file_kind") == "products", F.col("rows_added"))
                    .otherwise(F.sum("rows_added").over(so_far)))

    reasons = [rows.select("upload_id", "line_no", "line", "status", "reject_reason") for rows in parsed.values()]
    reasons = reasons[0].unionAll(reasons[1]).unionAll(reasons[2])
    # Lines of a file without a header cannot be parsed at all.
    rejected = lines.where("line_no > 1").select("upload_id", "line_no", "line") \
        .join(reasons.drop("line"), ["upload_id", "line_no"], "left").where("status IS NULL OR status = 'rejected'") \
        .select("upload_id", "line_no", "line", F.coalesce("reject_reason", F.lit("no_header")).alias("reject_reason"))

    extended = {"upload_ledger": store.write("upload_ledger", taken.select(*LEDGER)), "rejected_lines": store.write("rejected_lines", rejected)}
    for kind in ("customers", "events"):
        if not found[kind].isEmpty():
            name = TARGETS[kind]
            start.setdefault(name, store.tables.get(name, []))
            extended[name] = store.write(name, _shaped_like(found[kind], tables[name]))
    newest = files.where("file_kind = 'products'").agg(F.max(F.struct("taken_as_of", "upload_id"))["upload_id"]).first()[0]
    if newest is not None:
        rows = found["products"].where(F.col("upload_id") == newest)
        start["product_catalog"] = [store.write("product_catalog", _shaped_like(rows, tables["product_catalog"]))]
    store.commit(replaced=start, extended=extended)
    return store.read("upload_ledger").select(*LEDGER)


def refresh_catalog(uploads: DataFrame, store: VersionedStore, encoder: Callable | None = None) -> DataFrame:
    """Replace the store's catalog by the newest product upload, with a text vector for every product.

    Of lines that repeat a product, the last one counts.  The text is the name
    and description; equal texts are encoded once, by ``encoder`` as in
    :func:`~storelens.operators.bot.embed_texts`.  Without an accepted line in the newest
    upload nothing changes and no rows are returned.
    """
    spark = store.spark
    parsed = write_table(csv.load_products(csv.newest_upload(uploads.where("file_kind = 'products'"))), new_location(spark, "newest_products"))
    text = F.concat_ws(" ", "name", "description").alias("text")
    products = write_table(
        parsed.where("status = 'accepted'").groupBy(F.col("product_id").alias("id"))
        .agg(F.max_by(F.struct(*PRODUCT_COLUMNS), "line_no").alias("row")).select("row.*").select("*", text),
        new_location(spark, "catalog_texts"))
    if products.isEmpty():
        return products.withColumn("embedding", F.lit(None).cast("array<double>"))
    catalog = store.write("product_catalog", products.drop("text"))
    vectors = store.write("product_embeddings", products.join(embed_texts(products, encoder), "text").select("product_id", "embedding"))
    rejected = store.write("rejected_lines", parsed.where("status = 'rejected'").select("upload_id", "line_no", "line", "reject_reason"))
    store.commit(replaced={"product_catalog": [catalog], "product_embeddings": [vectors], "rejected_lines": [rejected]})
    return products.join(store.read("product_embeddings"), "product_id")
