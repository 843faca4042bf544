"""Toxicity scores: a linear classifier over character n-grams scaled by naive Bayes ratios.

Each text is a set of hashed character n-grams.  The log ratio between an
n-gram's frequency in toxic and in other texts scales its feature, and a
logistic regression learns the weights on top of that, so the n-grams of
insults count and ordinary ones hardly do.  Features shrink with the root of
the number of n-grams, or long harmless texts would gather chance hits until
they look toxic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NGRAM_SIZES = (4, 6, 8)
BUCKET_BITS = 20
_BETWEEN_WORDS = re.compile(r"[\W_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per n-gram bucket (naive Bayes ratio times regression weight) and the intercept."""

    weights: np.ndarray
    intercept: float


def ngram_buckets(text: str) -> np.ndarray:
    """Distinct buckets of the text's lower-cased character n-grams, in order.

    One space stands for all that lies between two words.
    """
    plain = _BETWEEN_WORDS.sub(" ", f" {text.lower()} ")
    codes = np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    found = []
    mixed = codes * np.uint32(0x9E3779B1)
    rolled = mixed
    for size in range(2, min(max(NGRAM_SIZES), len(codes)) + 1):
        rolled = (rolled[:-1] * np.uint32(0x85EBCA6B)) ^ mixed[size - 1:]
        if size in NGRAM_SIZES:
            spread = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0xC2B2AE35)
            found.append(spread >> np.uint32(32 - BUCKET_BITS))
    if not found:
        return np.zeros(0, dtype=np.uint32)
    buckets = np.sort(np.concatenate(found))
    return buckets[np.append(True, buckets[1:] != buckets[:-1])]


def feature_size(ngrams: int) -> float:
    """How much each n-gram of a text with that many distinct ones counts."""
    return 4 / max(ngrams, 100) ** 0.5


def fit_toxicity(rows: list[tuple[str, int]], steps: int = 200, penalty: float = 1e-5,
                 smoothing: float = 1.0, min_deviations: float = 4.0) -> ToxicityModel:
    """Learn from (text, label) rows.

    N-grams whose shares of toxic and of other texts differ by less than
    ``min_deviations`` standard deviations may do so by chance and are left
    out.  Without rows of both classes every score is the base rate.
    """
    labels = np.array([label for _, label in rows], dtype=np.float64)
    toxic_rows, other_rows = labels.sum(), (1 - labels).sum()
    buckets = 1 << BUCKET_BITS
    if not toxic_rows or not other_rows:
        return ToxicityModel(np.zeros(buckets), float(np.log((toxic_rows + 1) / (other_rows + 1))))
    found = [ngram_buckets(text) for text, _ in rows]
    column = np.concatenate(found)
    row = np.repeat(np.arange(len(rows)), [len(f) for f in found])
    texts = np.bincount(column, minlength=buckets)
    toxic = np.bincount(column, weights=labels[row], minlength=buckets)
    other = texts - toxic
    ratio = np.log((toxic + smoothing) / (toxic_rows + 2 * smoothing)) \
        - np.log((other + smoothing) / (other_rows + 2 * smoothing))
    share = texts / len(rows)
    deviation = np.sqrt(share * (1 - share) * (1 / toxic_rows + 1 / other_rows))
    ratio[abs(toxic / toxic_rows - other / other_rows) < min_deviations * deviation] = 0
    used = ratio[column] != 0
    column, row = column[used], row[used]
    value = ratio[column] * np.array([feature_size(len(f)) for f in found])[row]
    # Gradient descent with one adaptive step size per bucket (Adam); both classes weigh the same.
    class_weight = np.where(labels == 1, 0.5 / toxic_rows, 0.5 / other_rows)
    weights = np.zeros(buckets + 1)
    mean, square = np.zeros(buckets + 1), np.zeros(buckets + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights=value * weights[column], minlength=len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels) * class_weight
        slope = np.append(np.bincount(column, weights=value * error[row], minlength=buckets)
                          + penalty * weights[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(weights[:-1] * ratio, float(weights[-1]))


def toxicity_score(text: str | None, model: ToxicityModel) -> float:
    """Probability that the text is toxic; a missing text counts as an empty one."""
    found = ngram_buckets(text or "")
    margin = model.weights[found].sum() * feature_size(len(found)) + model.intercept
    return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every row of ``docs``.

    Whole texts are scored, and nothing but the text.  Null and empty texts
    get the score of a text without n-grams; repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([toxicity_score(text, shared.value) for text in texts], dtype="float64")

    return docs.select("doc_id", score("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
