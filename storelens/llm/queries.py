"""The corpus jobs with their production settings: ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import benchmark_leaks, compression_quality, divergence, licences, mixing, sharding, toxicity, url_rules
from storelens.llm.collocations import collocations
from storelens.llm.exact_copies import mark_exact_copies
from storelens.llm.labelled import fold_of, label_shares, training_sample
from storelens.llm.near_duplicates import near_duplicate_groups
from storelens.llm.repeated_passages import repeated_passages
from storelens.tables import table_path

TRAINING_ROWS = 1_500
TRAINING_CHARS = 20_000
SHARD_BYTES = 64 * 1024 * 1024

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2, 1 in turn.

    The mix has 150% of all words, and no source is taken more than twice.
    """
    docs = _read(spark, folder, "documents")
    weighted = mixing.cycled_weights(mixing.source_sizes(docs), (5, 2, 1))
    planned = mixing.plan_mix(docs, mixing.source_targets(weighted, total_share=1.5, max_rate=2.0))
    return planned.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, none above 64 MiB of text, and the shard's size."""
    sharded = sharding.assign_shards(_read(spark, folder, "documents"), SHARD_BYTES)
    return sharded.select("doc_id", "shard", "shard_bytes")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four of five folds of the labels."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(training_sample(docs, labels, "toxic", held_out, TRAINING_ROWS, TRAINING_CHARS))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that read like a known licence notice."""
    return licences.find_licences(_read(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with up to 5% of their characters edited."""
    return benchmark_leaks.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from two of three folds of the labels."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    model = compression_quality.fit_quality(
        training_sample(docs, labels, "quality", held_out, TRAINING_ROWS, TRAINING_CHARS),
        label_shares(labels, "quality", held_out))
    return compression_quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the address of every page."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_rules.judge_urls(_read(spark, folder, "pages"), rules)


def divergence_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether it reads like its language."""
    docs = _read(spark, folder, "documents")
    return divergence.judge_documents(docs, divergence.language_references(divergence.count_languages(docs)))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicate_groups(_read(spark, folder, "documents"), words=2, percent=80)


def repeated_passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a passage of 50 words or more from an earlier one."""
    return repeated_passages(_read(spark, folder, "documents")).drop("spans")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_read(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies of one another, and the one of each group that stays."""
    return mark_exact_copies(_read(spark, folder, "documents")) \
        .select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
