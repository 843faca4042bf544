"""Quality scores by compression: good text is what a dictionary of good text compresses best.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad.  Every text is compressed with both; the difference
of the two sizes, divided by the text's length, becomes a probability by a
logistic curve fitted on labelled texts that the dictionaries have not seen.
Texts are compressed in short pieces, since a long piece would serve as its
own dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 500
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Both dictionaries, and the slope and offset of the curve from size difference to score."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def pieces(text: str) -> list[bytes]:
    """The whole text as UTF-8 in pieces of ``PIECE_BYTES``."""
    data = text.encode("utf-8", "surrogatepass")
    return [data[start:start + PIECE_BYTES] for start in range(0, len(data), PIECE_BYTES)]


class SizeDifference:
    """Compressed size with the bad dictionary minus that with the good one, per byte of text."""

    def __init__(self, good: bytes, bad: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
        self._good, self._bad = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), compression_params=settings)
            if d else None for d in (good, bad))

    def __call__(self, text: str | None) -> float:
        parts = pieces(text or "")
        if not parts or not self._good or not self._bad:
            return 0.0
        difference = sum(len(self._bad.compress(p)) - len(self._good.compress(p)) for p in parts)
        return difference / sum(map(len, parts))


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary for the texts; too few of them for the trainer serve as they are."""
    samples = [piece for text in texts for piece in pieces(text)]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 4), samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def fit_quality(rows: list[tuple[str, int]], shares: tuple[float, float] = (0.5, 0.5),
                steps: int = 50) -> CompressionModel:
    """Learn from (text, label) rows; ``shares`` are those of the labels 0 and 1 among all texts.

    Of five rows, four go into the dictionaries and one fits the curve.
    Without rows of both classes every score is the share of label 1.
    """
    split = [[[t for t, label in rows if label == value][k::5] for k in range(5)] for value in (0, 1)]
    base = float(np.log(shares[1] / shares[0]))
    if not all(parts[0] and parts[1] for parts in split):
        return CompressionModel(b"", b"", 0.0, base)
    bad, good = (_dictionary([t for part in parts[1:] for t in part]) for parts in split)
    measure = SizeDifference(good, bad)
    values = np.array([measure(t) for parts in split for t in parts[0]])
    labels = np.repeat([0.0, 1.0], [len(parts[0]) for parts in split])
    weight = np.where(labels == 1, shares[1] / labels.sum(), shares[0] / (1 - labels).sum())
    # Newton's method for the two parameters, slightly held back so that separable rows stay finite.
    design, beta = np.stack([values, np.ones_like(values)], axis=1), np.zeros(2)
    held = np.diag([1e-6, 1e-6])
    for _ in range(steps):
        score = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (score - labels)) + held @ beta
        curve = (design * (weight * score * (1 - score))[:, None]).T @ design + held
        change = np.linalg.solve(curve, slope)
        beta -= change * min(1, 20 / (np.abs(change).max() + 1e-12))
    return CompressionModel(good, bad, float(beta[0]), float(beta[1]))


def quality_score(docs: DataFrame, model: CompressionModel) -> Column:
    """The score of column ``text`` as an expression: 0 to 1, higher for better text.

    Whole texts are scored, and nothing but the text.  Null and empty texts
    count as a size difference of zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        measure = SizeDifference(shared.value.good, shared.value.bad)
        values = np.array([measure(text) for text in texts], dtype=np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(values * shared.value.slope + shared.value.offset, -500, 500))))

    return score(docs["text"])


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from 0.5 on) for every row of ``docs``."""
    return docs.select("doc_id", quality_score(docs, model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.5 or more, with all their columns."""
    return docs.where(quality_score(docs, model) >= 0.5)
