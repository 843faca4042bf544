"""The interaction log: de-duplication, cleaning and delay audits.

The log is append-only and dirty: exact repeats, redeliveries with a later
``ingested_at``, spelling variants of event types and orphan ids.  Every
report counts an *event* once per group of rows equal in all columns but
``ingested_at``; :func:`shop_events` is that view with the type normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import event_type_norm
from storelens.tables import EVENT_COLUMNS

CONTENT_COLUMNS = tuple(c for c in EVENT_COLUMNS if c != "ingested_at")

# Event types that the shop emits; anything else is quarantined by the cleaner.
KNOWN_EVENT_TYPES = ("view", "click", "add_to_cart", "cart", "purchase", "recommendation")


def dedupe_event_log(raw: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column but ``ingested_at``.

    Values stay as stored and the earliest ``ingested_at`` of the group is
    kept.  The grouping is a hash aggregate with a map-side partial ``min``, so
    a group of copies of any size collapses before the shuffle.
    """
    return (
        raw.groupBy(*CONTENT_COLUMNS)
        .agg(F.min("ingested_at").alias("ingested_at"))
        .select(*EVENT_COLUMNS)
    )


def typed_events(raw: DataFrame) -> DataFrame:
    """Log rows with the type normalised, repeats included: enough where only existence or extremes count."""
    return raw.withColumn("event_type", event_type_norm("event_type"))


def shop_events(raw: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Counted events: de-duplicated content with the type normalised.

    Without ``with_arrival`` the arrival time is dropped, which lets the
    de-duplication be a plain ``distinct`` over the content columns.
    """
    if with_arrival:
        events = dedupe_event_log(raw)
    else:
        events = raw.select(*CONTENT_COLUMNS).distinct()
    return events.withColumn("event_type", event_type_norm("event_type"))


def clean_event_log(deduped: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Mark each de-duplicated event valid or quarantined with the first failing reason."""
    known_customers = customers.select("customer_id").distinct().withColumn("_known_customer", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_known_product", F.lit(True))
    events = (
        deduped.withColumn("event_type", event_type_norm("event_type"))
        .join(known_customers, "customer_id", "left")
        .join(known_products, "product_id", "left")
    )
    reason = (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("product_id").isNull(), "no_product")
        .when(~F.col("event_type").isin(*KNOWN_EVENT_TYPES), "unknown_type")
        .when(F.col("_known_customer").isNull(), "unknown_customer")
        .when(F.col("_known_product").isNull(), "unknown_product")
    )
    return events.select(
        *EVENT_COLUMNS,
        F.when(reason.isNull(), "valid").otherwise("quarantined").alias("status"),
        reason.alias("reason"),
    )


def _lag_seconds() -> F.Column:
    micros = F.unix_micros("ingested_at") - F.unix_micros("event_ts")
    return micros


def late_event_audit(raw: DataFrame) -> DataFrame:
    """Per UTC day of arrival: rows, rows without event time, late and very late rows."""
    lag = _lag_seconds()
    return raw.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_ts").isNull()).alias("rows_without_event_ts"),
        F.count_if(lag > F.lit(3_600_000_000)).alias("late_rows"),
        F.count_if(lag > F.lit(86_400_000_000)).alias("very_late_rows"),
        F.max(F.floor(lag / F.lit(1_000_000))).cast("bigint").alias("max_lag_seconds"),
    )


def refresh_last_active(customers: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Each customer's last active date moved forward to their latest event day.

    Events are reduced to one latest date per customer before the join, so a
    customer with a third of all events costs one row after the partial
    aggregate.
    """
    latest = (
        raw_events.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(F.to_date("event_ts")).alias("_event_day"))
    )
    return (
        customers.join(latest, "customer_id", "left")
        .select(
            "customer_id",
            F.col("last_active").alias("previous_last_active"),
            F.greatest("last_active", "_event_day").alias("last_active"),
        )
    )


def merge_last_active(customers: DataFrame, refreshed: DataFrame) -> DataFrame:
    """The customer table with ``last_active`` replaced; other columns unchanged."""
    updates = refreshed.select("customer_id", F.col("last_active").alias("_new_last_active"))
    cols = [F.col("_new_last_active").alias("last_active") if c == "last_active" else F.col(c)
            for c in customers.columns]
    return customers.join(updates, "customer_id", "left").select(*cols)


def _orphan_check(name: str, ids: DataFrame, master_ids: DataFrame) -> DataFrame:
    known = master_ids.select(F.col(master_ids.columns[0]).alias("id")).distinct().withColumn("_known", F.lit(True))
    return (
        ids.where(F.col("id").isNotNull())
        .join(known, "id", "left")
        .agg(
            F.count(F.lit(1)).alias("checked"),
            F.count_if(F.col("_known").isNull()).alias("orphans"),
            F.count_distinct(F.when(F.col("_known").isNull(), F.col("id"))).alias("distinct_orphans"),
        )
        .select(F.lit(name).alias("check_name"), "checked", "orphans", "distinct_orphans")
    )


def orphan_key_audit(events: DataFrame, customers: DataFrame, products: DataFrame,
                     segments: DataFrame, vectors: DataFrame, history: DataFrame,
                     shoppers: DataFrame, offers: DataFrame) -> DataFrame:
    """Count references to customers and products that the master tables lack.

    Each check counts raw rows (or list items for the history), repeats
    included; ``distinct_orphans`` counts distinct missing ids.
    """
    from storelens.functions import json_id_list

    customer_ids = customers.select("customer_id")
    product_ids = products.select("product_id")
    history_items = history.select("customer_id", F.explode(json_id_list("recommendations")).alias("id"))
    checks = [
        _orphan_check("event_customer", events.select(F.col("customer_id").alias("id")), customer_ids),
        _orphan_check("event_product", events.select(F.col("product_id").alias("id")), product_ids),
        _orphan_check("segment_customer", segments.select(F.col("customer_id").alias("id")), customer_ids),
        _orphan_check("vector_product", vectors.select(F.col("product_id").alias("id")), product_ids),
        _orphan_check("history_customer", history.select(F.col("customer_id").alias("id")), customer_ids),
        _orphan_check("history_product", history_items.select("id"), product_ids),
        _orphan_check("shopper_customer", shoppers.select(F.col("customer_id").alias("id")), customer_ids),
        _orphan_check("offer_product", offers.select(F.col("product_id").alias("id")), product_ids),
    ]
    result = checks[0]
    for check in checks[1:]:
        result = result.unionByName(check)
    return result
