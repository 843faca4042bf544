"""Passages that repeat across documents, found with one FM-index per shard.

A window of 50 words repeats if a document with a smaller id has it too.  Both
must then be indexed in the same shard.  To that end, each window is known by
its anchor, the least hash among the ten-word runs in it: equal windows have
equal anchors, and neighbouring windows mostly share theirs.  Windows whose
anchor occurs in one document only are unique and go no further; that is most
of the corpus.

The others form pieces: stretches of a document whose windows share an anchor.
Equal pieces are merged before they are indexed, so a passage in thousands of
documents is indexed once.  In a shard, every piece is then streamed through
the index, whose backward search tells for each window where else it occurs,
and so which document had it first.

Index symbols stand for ten-word runs rather than words: a window is five
symbols, ten words apart, and needs five steps instead of fifty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.fm_index import FMIndex
from storelens.llm.hashes import mixed, sequence_hashes, word_hashes
from storelens.session import new_location
from storelens.sources.sinks import write_table

RUN = 10
SYMBOLS = 5
WINDOW = RUN * SYMBOLS
SYMBOLS_PER_SHARD = 2_000_000
#: An anchor in more documents than this has its windows spread over all shards.
COMMON_ANCHOR = 10_000


def window_anchors(runs: np.ndarray) -> np.ndarray:
    """For each window, the least hash among its ten-word runs."""
    least, width, wanted = runs, 1, WINDOW - RUN + 1
    while width * 2 <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    return np.minimum(least[:len(least) - wanted + width], least[wanted - width:])


def text_runs(text: str | None) -> np.ndarray:
    """Hashes of the ten-word runs of a text; none if it has no whole window."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    return sequence_hashes(words, RUN if len(words) >= WINDOW else len(words) + 1)


def _stored(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, new_location(df.sparkSession, name))


def _read_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document: its words, a digest of them, and its distinct anchors."""
    for batch in batches:
        rows = []
        for row, doc_id, text in zip(batch["row"], batch["doc_id"].astype("Int64"), batch["text"]):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = text_runs(text) if doc_id is not pd.NA else np.zeros(0, np.uint64)
            anchors = np.unique(window_anchors(runs)).view(np.int64) if len(runs) else None
            rows.append((row, doc_id, len(words), sha256(b" ".join(words)).hexdigest(), anchors))
        yield pd.DataFrame(rows, columns=["row", "doc_id", "n_words", "sha256", "anchors"]).astype({"doc_id": "Int64"})


def _cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pieces of each document whose anchors other documents have too."""
    for batch in batches:
        rows = []
        for row, doc_id, text, shared, common in batch[["row", "doc_id", "text", "shared", "common"]].itertuples(index=False):
            runs = text_runs(text)
            anchors, symbols = window_anchors(runs).view(np.int64), np.maximum(runs >> np.uint64(32), 1).astype(np.uint32)
            edges = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1], [True]]))
            wanted, spread = np.isin(anchors[edges[:-1]], shared), np.isin(anchors[edges[:-1]], common)
            for start, end, apart in zip(edges[:-1][wanted], edges[1:][wanted], spread[wanted]):
                if apart:
                    for place in range(start, end):
                        window = symbols[place:place + WINDOW - RUN + 1:RUN]
                        rows.append((row, doc_id, place, int(mixed(anchors[start:start + 1].view(np.uint64) + window[0] + (
                            window[-1].astype(np.uint64) << np.uint64(32))).view(np.int64)[0]), True, window.tobytes()))
                else:
                    rows.append((row, doc_id, start, int(anchors[start]), False, symbols[start:end + WINDOW - RUN].tobytes()))
        yield pd.DataFrame(rows, columns=["row", "doc_id", "start", "route", "single", "symbols"])


def _in_strides(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A piece's symbols in ten strides, each closed by a zero, and where in that text its windows start."""
    padded = np.zeros((math.ceil(len(symbols) / RUN) + 1) * RUN, dtype=np.uint32)
    padded[:len(symbols)] = symbols
    height = len(padded) // RUN
    window = np.arange(len(symbols) - (SYMBOLS - 1) * RUN)
    return padded.reshape(height, RUN).T.ravel(), window % RUN * height + window // RUN


def _first_owners(pieces: pd.DataFrame) -> pd.DataFrame:
    """For each window of the pieces of one shard, the smallest id of a document that has it."""
    texts, starts, owners, counts, offset = [], [], [], [], 0
    for raw, single, owner in zip(pieces["symbols"], pieces["single"], pieces["owner"]):
        symbols = np.frombuffer(raw, dtype=np.uint32)
        text, start = (np.append(symbols, np.uint32(0)), np.zeros(1, np.int64)) if single else _in_strides(symbols)
        texts.append(text)
        starts.append(start + offset)
        owners.append(np.full(len(text), owner, dtype=np.int64))
        counts.append(len(start))
        offset += len(text)
    text, start, owner = np.concatenate(texts), np.concatenate(starts), np.concatenate(owners)
    index = FMIndex(text, SYMBOLS)
    low, high = index.intervals(text[start[:, None] + np.arange(SYMBOLS)])
    # Ranges of equal windows are equal, so the least owner of each range is taken once.
    ranges, which = np.unique(low, return_inverse=True)
    ends = np.zeros(len(ranges), np.int64)
    ends[which] = high
    bounds = np.stack([ranges, ends], axis=1).ravel()
    least = np.minimum.reduceat(np.append(owner[index.order], np.iinfo(np.int64).max), bounds)[::2]
    found = np.split(least[which], np.cumsum(counts)[:-1])
    return pd.DataFrame({"route": pieces["route"], "piece": pieces["piece"], "owners": [f.tobytes() for f in found]})


def _cut_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Remove the covered words of each document, and digest what is left."""
    for batch in batches:
        rows = []
        for row, doc_id, text, places in batch[["row", "doc_id", "text", "places"]].itertuples(index=False):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for place in places:
                repeated = place["start"] + np.flatnonzero(np.frombuffer(place["owners"], dtype=np.int64) < doc_id)
                np.add.at(change, repeated, 1)
                np.add.at(change, repeated + WINDOW, -1)
            covered = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
            spans = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]
            kept = b" ".join(word for word, gone in zip(words, covered) if not gone)
            rows.append((row, int(covered.sum()), sha256(kept).hexdigest(), spans))
        yield pd.DataFrame(rows, columns=["row", "n_removed", "kept_sha256", "spans"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``spans`` for every row of ``docs``.

    ``spans`` are the stretches of words (from ``start`` to before ``end``,
    counted from 0) that are covered by windows of 50 words which a document
    with a smaller id has too.  ``kept_sha256`` digests the other words, joined
    by spaces.  Null and short texts, and rows without an id, keep all words.
    Rows that repeat an id don't count as repeats of each other.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    read = _stored(texts.mapInPandas(
        _read_texts, "row long, doc_id long, n_words long, sha256 string, anchors array<long>"), "passage_anchors")
    anchors = read.select("row", "doc_id", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor") \
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("documents")) \
        .where("low < high").select("anchor", (F.col("documents") > COMMON_ANCHOR).alias("common"))
    wanted = anchors.join(shared, "anchor").groupBy("row") \
        .agg(F.collect_set("anchor").alias("shared"), F.collect_set(F.when(F.col("common"), F.col("anchor"))).alias("common"))
    candidates = _stored(texts.dropDuplicates(["row"]).join(wanted, "row"), "passage_texts")
    pieces = _stored(candidates.mapInPandas(
        _cut_pieces, "row long, doc_id long, start long, route long, single boolean, symbols binary")
        .withColumn("piece", F.xxhash64("symbols")), "passage_pieces")
    total = pieces.agg(F.sum(F.octet_length("symbols"))).first()[0] or 0
    shards = max(1, math.ceil(total / 4 / SYMBOLS_PER_SHARD))
    owners = pieces.groupBy("route", "piece", "single") \
        .agg(F.min("doc_id").alias("owner"), F.min("symbols").alias("symbols")) \
        .withColumn("shard", F.pmod(F.xxhash64("route"), F.lit(shards))) \
        .groupBy("shard").applyInPandas(_first_owners, "route long, piece long, owners binary")
    places = pieces.select("row", "start", "route", "piece").join(owners, ["route", "piece"]) \
        .groupBy("row").agg(F.collect_list(F.struct("start", "owners")).alias("places"))
    cut = candidates.select("row", "doc_id", "text").join(places, "row").mapInPandas(
        _cut_texts, "row long, n_removed long, kept_sha256 string, spans array<struct<start: long, end: long>>")
    return read.join(cut, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), F.coalesce("spans", F.array()).alias("spans"))
