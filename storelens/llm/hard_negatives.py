"""Hard negatives for contrastive training: the closest rows of another label, but not too close.

For an anchor, its closest rows of the same label are positives.  The negatives
of a positive are the best rows of other labels whose score lies in a window
below the positive's.

Rows are searched in blocks with the threshold algorithm: a block keeps
a list of its rows by each dimension, and the lists are read from the end that
the sign of the anchor's component favours.  Every new row is scored in full.
The list positions reached bound the score of all rows not seen yet, and the
search ends once that bound is below the last place of every window, so it
returns what a comparison with all rows would.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import new_location
from storelens.sources.sinks import write_table

BLOCK_ROWS = 20_000
BLOCK_ANCHORS = 10_000
#: Read from every list before the bound is first checked; then twice as many each time.
FIRST_READ = 32
#: Larger components could give scores beyond 64 bits.
LARGEST_COMPONENT = 1 << 18
SCALE = 256


class Block:
    """Rows to search: their ids and vectors of whole numbers, and a list of the rows by each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.ascending = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.lengths = np.linalg.norm(vectors.astype(np.float64), axis=1).max()
        self.small = vectors.astype(np.float32)

    def best(self, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[int, int]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window of scores (``low``, ``high``), the ids and scores of its ``k`` best eligible rows.

        Higher scores come first, ties by smaller id.
        """
        size, dims = self.vectors.shape
        # Products and sums of whole numbers below 2**24 are exact in single precision.
        exact = np.linalg.norm(anchor.astype(np.float64)) * self.lengths < 1 << 24
        vectors, weights = (self.small, anchor.astype(np.float32)) if exact else (self.vectors, anchor)
        every, lists = np.arange(dims), np.where((anchor > 0)[:, None], self.ascending[:, ::-1], self.ascending)
        seen, found, scores = np.zeros(size, dtype=bool), [], []
        start, step = 0, FIRST_READ
        while True:
            end = min(size, start + step)
            fresh = np.zeros(size, dtype=bool)
            fresh[lists[:, start:end]] = True
            fresh &= ~seen
            seen |= fresh
            places = np.flatnonzero(fresh & eligible)
            found.append(places)
            scores.append((vectors[places] @ weights).astype(np.int64))
            bound = int(anchor @ self.vectors[lists[:, end - 1], every])
            known = np.concatenate(scores)
            if end == size or all(bound < low or _last_place(known, low, high, k) > bound for low, high in windows):
                break
            start, step = end, 2 * step
        ids, result = self.ids[np.concatenate(found)], []
        for low, high in windows:
            here = np.flatnonzero((known >= low) & (known <= high))
            if len(here) > k:
                here = here[known[here] >= np.partition(known[here], -k)[-k]]
            here = here[np.lexsort((ids[here], -known[here]))[:k]]
            result.append((ids[here], known[here]))
        return result


def _last_place(scores: np.ndarray, low: int, high: int, k: int) -> float:
    """The ``k``-th best of the scores in a window, minus infinity if there are fewer."""
    scores = scores[(scores >= low) & (scores <= high)]
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def _valid_rows(rows: DataFrame) -> DataFrame:
    """``id``, ``label`` and ``vector``, whose components are multiplied by ``SCALE`` and rounded down."""
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST_COMPONENT))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & usable) \
        .groupBy(F.col("vec_id").cast("long").alias("id")) \
        .agg(F.min(F.struct(F.col("label").alias("label"), vector.alias("vector"))).alias("row")) \
        .select("id", "row.*", F.size("row.vector").alias("dims"))


def _search(anchors: DataFrame, rows: DataFrame, pool: list[str], windows_of: Callable, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows of each block for every anchor and score window: ``anchor_id``, ``positive``, ``found_id``, ``score``.

    An anchor meets the rows with the same ``pool`` columns, block by block.
    ``windows_of`` gives the windows of an anchor's row, by number.
    """
    sizes = write_table(
        rows.groupBy(*pool).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))
        .join(anchors.groupBy(*pool).agg(F.ceil(F.count("*") / BLOCK_ANCHORS).cast("int").alias("anchor_blocks")), pool),
        new_location(rows.sparkSession, "block_counts"))

    def in_blocks(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.join(sizes, pool).withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("row_blocks", "anchor_blocks")

    def search(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(others):
            block = Block(others["id"].to_numpy(), np.stack(others["vector"]).astype(np.int64))
            labels = others["label"].to_numpy()
            for anchor in some.itertuples(index=False):
                eligible = ((labels == anchor.label) == same_label) & (block.ids != anchor.id)
                windows = windows_of(anchor)
                best = block.best(anchor.vector.astype(np.int64), eligible, list(windows.values()), k)
                found += [pd.DataFrame({"anchor_id": anchor.id, "positive": number, "found_id": ids, "score": scores})
                          for number, (ids, scores) in zip(windows, best)]
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "positive", "found_id", "score"], dtype="int64")

    keys = [*pool, "row_block", "anchor_block"]
    return in_blocks(anchors, "anchor_block", "row_block").groupBy(*keys) \
        .cogroup(in_blocks(rows, "row_block", "anchor_block").groupBy(*keys)) \
        .applyInPandas(search, "anchor_id long, positive int, found_id long, score long")


def _ranked(found: DataFrame, group: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*group).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Negatives for each anchor and each of its positives, best first.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``id``.  A score is the inner product of two vectors
    whose components are multiplied by ``SCALE`` and rounded down.  The
    positives of an anchor are the ``positives`` best other rows of its label;
    the negatives of a positive are the ``negatives`` best rows of other labels
    with ``low_percent`` to ``high_percent`` of its score.  Ties go to
    smaller ids, and fewer rows are returned where there are fewer.

    Rows without an id, label or vector take no part, and neither do vectors
    with a component that is null, not finite or beyond ``LARGEST_COMPONENT``.
    Only vectors of the same length are compared.  Of rows that repeat an id,
    the one with the smallest label and vector counts.
    """
    valid = write_table(_valid_rows(rows), new_location(rows.sparkSession, "whole_number_vectors"))
    anchors = write_table(valid.where(is_anchor), new_location(rows.sparkSession, "anchors"))
    anything = {0: (-(1 << 62), 1 << 62)}
    closest = _ranked(_search(anchors, valid, ["dims", "label"], lambda _: anything, True, positives), ["anchor_id"], positives)
    closest = write_table(closest.select("anchor_id", F.col("rank").alias("positive"), F.col("found_id").alias("positive_id"),
                                         F.col("score").alias("positive_score")), new_location(rows.sparkSession, "positives"))
    scores = closest.groupBy(F.col("anchor_id").alias("id")) \
        .agg(F.sort_array(F.collect_list(F.struct("positive", "positive_score"))).positive_score.alias("positive_scores"))

    def windows(anchor: tuple) -> dict[int, tuple[int, int]]:
        limits = {number: (-(-low_percent * int(score) // 100), high_percent * int(score) // 100)
                  for number, score in enumerate(anchor.positive_scores, 1)}
        return {number: (low, high) for number, (low, high) in limits.items() if low <= high}

    found = _search(anchors.join(scores, "id"), valid, ["dims"], windows, False, negatives)
    return _ranked(found, ["anchor_id", "positive"], negatives).join(closest, ["anchor_id", "positive"]) \
        .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))
