"""Restartable incremental processing of appended tables with Structured Streaming.

Every job here reads its input as a file stream and handles each micro-batch
in ``foreachBatch``.  A batch writes only its own partition
(``batch_id=N``) of each output table with dynamic partition overwrite, and
the stream's checkpoint records which files each batch covered.  A restart
therefore replays an unfinished batch onto the same partition: nothing is
lost and nothing is counted twice.

Event content is de-duplicated across batches with a key store: the
SHA-256 of the event's content columns, written per batch.  A batch keeps the
events whose key no earlier batch has committed.  With the log read in
arrival order this keeps each event's earliest arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.events import CONTENT_COLUMNS
from storelens.sources.sinks import read_store

BATCH_COLUMN = "batch_id"


def stream_table(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None):
    """A file stream over a Parquet table stored as one file or as a folder of files."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    parent = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", parent[1]).parquet(parent[0])


def write_batch(df: DataFrame, path: str, batch_id: int, day_column: str | None = None) -> None:
    """Write (or rewrite) one batch's partitions of an output table.

    With ``day_column`` (a date such as an event week) the table is
    partitioned by it first, so later batches read back just the dates they
    touch.
    """
    columns = [day_column, BATCH_COLUMN] if day_column else [BATCH_COLUMN]
    out = df.withColumn(BATCH_COLUMN, F.lit(batch_id))
    if day_column:
        # Few files per date, but a date with many rows is split over several writers.
        out = out.hint("rebalance", day_column)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def earlier_on_days(spark: SparkSession, path: str, batch_id: int, day_column: str, days: list) -> DataFrame | None:
    """Rows that earlier batches stored under the given dates (partition-pruned read)."""
    stored = committed(spark, path, batch_id)
    if stored is None:
        return None
    known = [d for d in days if d is not None]
    wanted = F.col(day_column).isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        wanted = wanted | F.col(day_column).isNull()
    return stored.where(wanted)


def committed(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame | None:
    """Rows of earlier batches (all batches when ``batch_id`` is None), or None if nothing is stored."""
    stored = read_store(spark, path)
    if stored is None:
        return None
    if batch_id is not None:
        stored = stored.where(F.col(BATCH_COLUMN) < batch_id)
    return stored


def event_key() -> F.Column:
    """Content key of an event row: equal for rows equal in all columns but ``ingested_at``."""
    # As JSON, a time would lose its microseconds.
    content = [F.unix_micros(c).alias(c) if c == "event_ts" else F.col(c) for c in CONTENT_COLUMNS]
    return F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256)


def first_seen(batch: DataFrame, store: str, batch_id: int) -> DataFrame:
    """Merge one batch into a de-duplicated event table; returns the rows this batch added.

    Rows equal in all columns but ``ingested_at`` collapse to the earliest
    arrival, and content already committed by an earlier batch is skipped.
    Copies share their event time, so only the stored weeks this batch
    touches are read back (the table is partitioned by event week, then
    batch).  The new rows (event columns plus ``event_key`` and
    ``event_week``) are written as this batch's partitions, so the merge and
    its progress commit together.
    """
    spark = batch.sparkSession
    grouped = batch.groupBy(*CONTENT_COLUMNS).agg(F.min("ingested_at").alias("ingested_at")) \
        .withColumn("event_key", event_key()).withColumn("event_week", F.trunc(F.to_date("event_ts"), "week"))
    weeks = [r[0] for r in batch.select(F.trunc(F.to_date("event_ts"), "week")).distinct().collect()]
    earlier = earlier_on_days(spark, store, batch_id, "event_week", weeks)
    # The key covers the event time, also a missing one, so it needs no comparison of weeks.
    fresh = grouped if earlier is None else grouped.join(earlier.select("event_key"), "event_key", "left_anti")
    write_batch(fresh, store, batch_id, "event_week")
    stored = read_store(spark, store)
    if stored is None:
        return spark.createDataFrame([], fresh.schema)
    return stored.where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run ``handler(batch_df, batch_id)`` over everything available, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
