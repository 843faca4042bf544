"""Mixing sources to target weights by repeating documents.

A source whose target is ``r`` times its size has each of its documents
repeated ``floor(r)`` times, plus once more with the probability of the
fraction.  That draw hashes the document with a seed, so a rerun takes the
same ones and no task needs to know another's choice.  Only the totals per
source are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.words import word_count
from storelens.operators.ranking import row_number_within
from storelens.session import new_location
from storelens.sources.sinks import write_table


def source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """``source`` and ``source_size``: the summed sizes of its documents (by default their words)."""
    return docs.select("source", (word_count(F.col("text")) if size is None else size).alias("size")) \
        .groupBy("source").agg(F.sum("size").alias("source_size"))


def cycled_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sizes`` plus ``weight``: the given weights in turn, over sources by code point with null last."""
    numbered = row_number_within(sizes.withColumn("_all", F.lit(0)), "_all", [F.col("source").asc_nulls_last()],
                                 "_place")
    in_turn = F.array(*[F.lit(float(w)) for w in weights])
    return numbered.withColumn("weight", F.element_at(in_turn, (F.col("_place") - 1) % len(weights) + 1)) \
        .drop("_all", "_place")


def source_targets(weighted: DataFrame, total_share: float, max_rate: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from sizes and weights.

    The targets add up to ``total_share`` times all sizes, divided by weight.
    None exceeds ``max_rate`` times its source's size: what is above is shared
    out again, by weight, among the sources that have room.  If all are full,
    the targets stay at their limits.

    A target is then ``min(limit, level * weight)`` for one common level.  It
    rises from the level without limits: each round takes the sources that are
    full at the present level as full and raises it for the others.  A round
    is one aggregate over the sources that returns one row.
    """
    limit = F.col("source_size") * F.lit(float(max_rate))
    sources = write_table(weighted, new_location(weighted.sparkSession, "mixing_sources"))
    level = 0.0
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        row = sources.agg((F.sum("source_size") * F.lit(float(total_share))).alias("budget"),
                          F.sum(F.when(full, limit)).alias("spent"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        if not row["weights"]:
            break
        raised = (row["budget"] - (row["spent"] or 0.0)) / row["weights"]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.select("source", "source_size", F.least(limit, F.lit(level) * F.col("weight")).alias("target"))


def repeated(draw: Column, rate: Column) -> Column:
    """Copies of a document: the whole part of ``rate``, and one more if ``draw`` (0 to 1) is below the rest."""
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def plan_mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``size``, ``source_size``, ``target`` and ``copies``.

    Every row is kept, also those that the mix takes no copy of.  Null texts
    and texts without words have size 0; null is a source of its own.  Rows
    that repeat an id and a text share their draw.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text")), F.lit(2 ** 53)) / F.lit(2.0 ** 53)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # Spark broadcasts the targets if they are small; else the join is split where a source is large.
    return docs.select(F.struct("*").alias("doc")) \
        .join(targets, F.col("doc.source").eqNullSafe(targets["source"])) \
        .select("doc", word_count(F.col("doc.text")).alias("size"), "source_size", "target", repeated(draw, rate).alias("copies"))


def repeat_documents(planned: DataFrame) -> DataFrame:
    """The mix itself: every planned document with its own columns, as many times as it has copies."""
    return planned.where(F.col("copies") > 0) \
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("doc.*")
