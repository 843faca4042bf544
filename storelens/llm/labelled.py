"""Labelled training rows for the text classifiers: held-out folds and bounded samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id written as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds), F.lit(0))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column,
                    rows_per_class: int, max_chars: int) -> list[tuple[str, int]]:
    """At most ``rows_per_class`` (text, label) rows of each class, outside the held-out fold.

    The documents are drawn by a hash of their id, so a rerun draws the same
    ones.  A text with more than ``max_chars`` characters takes part with an
    excerpt of that length, from a place that depends on its id, which bounds
    what the driver receives by ``2 * rows_per_class * max_chars`` characters.
    Documents without text are left out.  An id labelled twice takes the
    higher label; ids without a label are ignored.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    drawn = reduce(DataFrame.unionAll, [
        marked.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        for value in (0, 1)])
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - max_chars + 1)).cast("int") + 1
    texts = docs.where(F.length("text") > 0).select("doc_id", F.substring("text", start, F.lit(max_chars)).alias("text")) \
        .join(F.broadcast(drawn), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    # In an order that has nothing to do with the texts, since fits split the rows by their place.
    rows = texts.orderBy(F.xxhash64("doc_id", F.lit("order")), "doc_id").collect()
    return [(row["text"], row["label"]) for row in rows]


def label_shares(labels: DataFrame, label: str, held_out: Column) -> tuple[float, float]:
    """Shares of the labels 0 and 1 among the training rows, each counted once more than found."""
    counts = labels.where(~held_out).agg(F.count_if(F.col(label) == 0).alias("zeros"),
                                         F.count_if(F.col(label) == 1).alias("ones")).first()
    zeros, ones = counts["zeros"] + 1, counts["ones"] + 1
    return zeros / (zeros + ones), ones / (zeros + ones)
