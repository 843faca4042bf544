"""From raw documents to training shards: judge, de-duplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, tables_folder)`` and returns a DataFrame,
which is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import compression_quality, mixing, sharding
from storelens.llm.benchmark_leaks import drop_leaking_documents
from storelens.llm.labelled import label_shares, training_sample
from storelens.llm.near_duplicates import drop_near_duplicates
from storelens.llm.queries import SHARD_BYTES, TRAINING_CHARS, TRAINING_ROWS
from storelens.session import new_location
from storelens.sources.sinks import write_table
from storelens.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the compression classifier, learnt from all labels, scores below 0.5."""
    labels, every_label = spark.read.parquet(table_path(folder, "labels")), F.lit(False)
    sample = training_sample(docs, labels, "quality", every_label, TRAINING_ROWS, TRAINING_CHARS)
    shares = label_shares(labels, "quality", every_label)
    return compression_quality.keep_good_documents(docs, compression_quality.fit_quality(sample, shares))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaking_documents(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that sources weigh 5, 2, 1 in turn, in a mix of 150% of the words left."""
    weighted = mixing.cycled_weights(mixing.source_sizes(docs), (5, 2, 1))
    planned = mixing.plan_mix(docs, mixing.source_targets(weighted, total_share=1.5, max_rate=2.0))
    return mixing.repeat_documents(planned)


def shard_by_hash(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of every document, none above the byte limit."""
    return sharding.assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("sharding", shard_by_hash),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the sharded corpus."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), new_location(spark, name.replace(" ", "_")))
    return docs
