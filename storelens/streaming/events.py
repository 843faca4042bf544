"""Streaming jobs over the interaction log.

Each job reads the log as a file stream and merges every micro-batch into its
own de-duplicated event table (see :mod:`storelens.streaming.incremental`).
Per-batch results are stored by batch id; the final answer aggregates the
stored batches, so it does not depend on batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import event_type_norm
from storelens.sources.sinks import checkpoint, read_store
from storelens.streaming.incremental import (
    BATCH_COLUMN, committed, earlier_on_days, first_seen, run_stream, stream_table, write_batch,
)
from storelens.tables import EVENT_COLUMNS, EVENT_SCHEMA

HOUR_MICROS = 3_600_000_000
SESSION_GAP_MICROS = 30 * 60 * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    stored = read_store(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored


def incremental_event_merge(spark: SparkSession, source: str, root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving log rows into a de-duplicated event table; returns the table."""
    store = f"{root}/events"

    def handle(batch: DataFrame, batch_id: int) -> None:
        first_seen(batch, store, batch_id)

    run_stream(stream_table(spark, source, EVENT_SCHEMA, max_files_per_trigger), handle, f"{root}/checkpoint")
    return _result(spark, store, EVENT_SCHEMA).select(*EVENT_COLUMNS)


def hourly_event_counts(spark: SparkSession, source: str, root: str,
                        max_files_per_trigger: int | None = None, lateness_hours: int = 1) -> DataFrame:
    """Events per UTC hour of event time and type, split into on-time and late arrivals.

    An event is on time when it first arrives no later than its hour's end
    plus ``lateness_hours``.  Each batch stores partial counts of the events it
    saw first; the result sums them.
    """
    store, partials = f"{root}/events", f"{root}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_seen(batch, store, batch_id).where(F.col("event_ts").isNotNull())
        window_start = F.date_trunc("hour", "event_ts")
        deadline = F.unix_micros(window_start) + F.lit(HOUR_MICROS * (1 + lateness_hours))
        on_time = F.unix_micros("ingested_at") <= deadline
        counts = fresh.groupBy(window_start.alias("window_start"),
                               event_type_norm("event_type").alias("event_type")).agg(
            F.count_if(on_time).alias("events"), F.count_if(~on_time).alias("late_events"))
        write_batch(counts, partials, batch_id)

    run_stream(stream_table(spark, source, EVENT_SCHEMA, max_files_per_trigger), handle, f"{root}/checkpoint")
    stored = _result(spark, partials, "window_start timestamp, event_type string, events bigint, "
                                      "late_events bigint, batch_id int")
    return stored.groupBy("window_start", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"), F.sum("late_events").cast("bigint").alias("late_events"))


def daily_funnel(spark: SparkSession, source: str, root: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct customers per UTC day at each funnel stage, counting events that arrive by the next day's end.

    Distinct customers need no event de-duplication: each batch stores the
    (day, stage, customer) triples no earlier batch stored.
    """
    triples = f"{root}/triples"
    stages = {"view": "viewers", "click": "clickers", "add_to_cart": "carters", "purchase": "buyers"}

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("event_ts")
        deadline = F.unix_micros(F.to_timestamp(F.date_add(day, 2)))
        counted = batch.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull()).where(
            F.unix_micros("ingested_at") < deadline)
        rows = counted.select(day.alias("day"), event_type_norm("event_type").alias("stage"), "customer_id") \
            .distinct()
        rows = rows.withColumn("week", F.trunc("day", "week"))
        weeks = [r[0] for r in rows.select("week").distinct().collect()]
        earlier = earlier_on_days(batch.sparkSession, triples, batch_id, "week", weeks)
        if earlier is not None:
            rows = rows.join(earlier.drop(BATCH_COLUMN), ["week", "day", "stage", "customer_id"], "left_anti")
        write_batch(rows, triples, batch_id, "week")

    run_stream(stream_table(spark, source, EVENT_SCHEMA, max_files_per_trigger), handle, f"{root}/checkpoint")
    stored = _result(spark, triples, "day date, stage string, customer_id string, week date, batch_id int")
    return stored.groupBy("day").agg(*[
        F.count_if(F.col("stage") == s).alias(name) for s, name in stages.items()])


def sessionize(events: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions per customer: consecutive events at most ``gap_micros`` apart share one.

    Skew-safe: events are first cut into sessions inside (customer, hour)
    buckets, so no task sorts one customer's whole history; the partial
    sessions, a handful per bucket, are then stitched per customer.
    """
    ts = F.unix_micros("event_ts")
    bucketed = events.withColumn("_t", ts).withColumn("_bucket", F.floor(F.col("_t") / F.lit(HOUR_MICROS)))
    in_bucket = Window.partitionBy("customer_id", "_bucket").orderBy("_t")
    local = bucketed.withColumn(
        "_new", F.coalesce((F.col("_t") - F.lag("_t").over(in_bucket)) > gap_micros, F.lit(True)).cast("int")
    ).withColumn("_local", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    partial = local.groupBy("customer_id", "_bucket", "_local").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"))
    per_customer = Window.partitionBy("customer_id").orderBy("_start")
    stitched = partial.withColumn(
        "_new", F.coalesce((F.col("_start") - F.lag("_end").over(per_customer)) > gap_micros,
                           F.lit(True)).cast("int")
    ).withColumn("_session", F.sum("_new").over(per_customer.rowsBetween(Window.unboundedPreceding, 0)))
    tagged = local.join(stitched.select("customer_id", "_bucket", "_local", "_session"),
                        ["customer_id", "_bucket", "_local"], "inner")
    return tagged.groupBy("customer_id", "_session").agg(
        F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.collect_set("product_id").alias("products")).drop("_session")


def merge_sessions(parts: DataFrame, earlier: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """What changes when the sessions ``parts`` are added to the ``earlier`` ones.

    Earlier sessions within the gap of a new one are joined with it.  The
    result has the sessions that are new or have grown, and with ``removed``
    true those that are now part of a session with another start.
    """
    def micros(name: str) -> F.Column:
        return F.unix_micros(name)

    near = parts.select("customer_id", F.col("session_start").alias("_from"), F.col("session_end").alias("_to"))
    touched = earlier.join(near, "customer_id") \
        .where((micros("session_end") + gap_micros >= micros("_from")) & (micros("session_start") - gap_micros <= micros("_to"))) \
        .select(*earlier.columns).dropDuplicates(["customer_id", "session_start"])
    touched = checkpoint(touched.select(*parts.columns))
    by_start = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(micros("session_start") > F.max(micros("session_end")).over(before) + gap_micros, F.lit(True))
    merged = parts.unionByName(touched).withColumn("_new", apart.cast("int")) \
        .withColumn("_session", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("customer_id", "_session").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"), F.sum("purchases").alias("purchases"),
            F.array_distinct(F.flatten(F.collect_list("products"))).alias("products")).drop("_session")
    merged = checkpoint(merged)
    gone = touched.join(merged, ["customer_id", "session_start"], "left_anti")
    return merged.withColumn("removed", F.lit(False)).unionByName(gone.withColumn("removed", F.lit(True)))


def _current_sessions(versions: DataFrame) -> DataFrame:
    """The newest version of every session that was not removed."""
    newest = versions.groupBy("customer_id", "session_start").agg(
        F.max_by(F.struct("session_end", "events", "purchases", "products", "removed"), BATCH_COLUMN).alias("_v"))
    return newest.select("customer_id", "session_start", "_v.*").where(~F.col("removed")).drop("removed")


def session_summary(spark: SparkSession, source: str, root: str,
                    max_files_per_trigger: int | None = None, max_delay_hours: int = 24) -> DataFrame:
    """Event-time sessions (30-minute gap) over events that first arrive within ``max_delay_hours``.

    A batch cuts its own new events into sessions and merges these with the
    stored ones they touch, so a late event can still join two sessions.
    Changed sessions are stored as new versions by the week in which they end,
    and a batch reads no week that ended before its first event.
    """
    store, versions = f"{root}/events", f"{root}/sessions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_seen(batch, store, batch_id)
        keep = fresh.where(
            F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull()
            & ((F.unix_micros("ingested_at") - F.unix_micros("event_ts")) <= F.lit(max_delay_hours * HOUR_MICROS)))
        parts = checkpoint(sessionize(keep.withColumn("event_type", event_type_norm("event_type"))))
        earliest = parts.agg(F.min(F.col("session_start") - F.expr("INTERVAL 30 MINUTES")).alias("t")).first()["t"]
        stored = committed(batch.sparkSession, versions, batch_id)
        changed = parts.withColumn("removed", F.lit(False)) if stored is None or earliest is None else \
            merge_sessions(parts, _current_sessions(stored.where(F.col("week") >= F.trunc(F.lit(earliest), "week"))))
        write_batch(changed.withColumn("week", F.trunc(F.to_date("session_end"), "week")), versions, batch_id, "week")

    run_stream(stream_table(spark, source, EVENT_SCHEMA, max_files_per_trigger), handle, f"{root}/checkpoint")
    stored = _result(spark, versions, "customer_id string, session_start timestamp, session_end timestamp, events bigint, "
                                      "purchases bigint, products array<string>, removed boolean, week date, batch_id int")
    return _current_sessions(stored).select("customer_id", "session_start", "session_end", "events", "purchases",
                                            F.size("products").cast("bigint").alias("distinct_products"))
