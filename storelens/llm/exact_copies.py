"""Exact copies of documents, found by an exchange of compressed fingerprints.

The corpus is stored with each partition in the order of its texts' 64-bit
fingerprints.  Partitions send these to the owners of fingerprint ranges, as
Golomb-coded differences, and get back a bitmap of those that occur more than
once anywhere.  Only texts marked there are shuffled and compared byte by byte;
all others are known to be unique.  Copies within a partition are merged before
their text is shuffled, so a large group costs one text per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import new_location
from storelens.sources.sinks import write_table

#: Fingerprints that one owner compares.
OWNED_FINGERPRINTS = 2_000_000
#: ``monotonically_increasing_id`` has the partition above these bits and the place within it below.
_PLACE_BITS = 33
_MESSAGE = "owner int, part int, first int, size int, base long, width int, high binary, low binary"


def golomb_encode(ascending: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """Code ascending unsigned 64-bit numbers as differences, with a power of two as divisor.

    Returns the first number (as a signed one), the bits of a remainder, the
    quotients in unary and the remainders in binary.
    """
    gaps = np.diff(ascending, prepend=ascending[:1])
    width = max(1, int(ascending[-1] - ascending[0]) // len(ascending)).bit_length() - 1
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    high = np.zeros(ends[-1] + 1, dtype=np.uint8)
    high[ends] = 1
    low = gaps[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)
    return int(ascending[:1].view(np.int64)[0]), width, np.packbits(high).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def golomb_decode(size: int, base: int, width: int, high: bytes, low: bytes) -> np.ndarray:
    """The ``size`` numbers that ``golomb_encode`` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(high, dtype=np.uint8)))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    bits = np.unpackbits(np.frombuffer(low, dtype=np.uint8), count=size * width).reshape(size, width)
    for place in range(width):
        gaps |= bits[:, place].astype(np.uint64) << np.uint64(place)
    return np.cumsum(gaps, dtype=np.uint64) + np.array([base]).view(np.uint64)


def _messages(stored: DataFrame, owners: int) -> DataFrame:
    """The fingerprints of each partition, coded for each owner in the order in which they are stored."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row = batch["row_number"].to_numpy()
            prints = batch["fingerprint"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
            owner = ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
            # A message holds neighbours within a partition that have the same owner.
            starts = np.flatnonzero((np.diff(row, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
            rows = [(owner[start], row[start] >> _PLACE_BITS, row[start] & (1 << _PLACE_BITS) - 1, end - start,
                     *golomb_encode(prints[start:end])) for start, end in zip(starts, [*starts[1:], len(row)])]
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in _MESSAGE.split(", ")])

    return stored.select("row_number", "fingerprint").mapInPandas(send, _MESSAGE)


def _repeated(messages: DataFrame) -> DataFrame:
    """For each partition a bitmap, in 64-bit words, of the fingerprints that occur again anywhere."""
    def compare(received: pd.DataFrame) -> pd.DataFrame:
        coded = received[["size", "base", "width", "high", "low"]].itertuples(index=False)
        _, which, counts = np.unique(np.concatenate([golomb_decode(*message) for message in coded]),
                                     return_inverse=True, return_counts=True)
        marks = np.split(counts[which] > 1, np.cumsum(received["size"])[:-1])
        replies = received[["part", "first", "size"]].assign(marks=[np.packbits(mark).tobytes() for mark in marks])
        return replies[[bool(mark.any()) for mark in marks]]

    def gather(replies: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros((replies["first"] + replies["size"]).max() // 64 * 64 + 64, dtype=np.uint8)
        for first, size, marks in replies[["first", "size", "marks"]].itertuples(index=False):
            bits[first:first + size] = np.unpackbits(np.frombuffer(marks, dtype=np.uint8), count=size)
        return pd.DataFrame({"part": replies["part"].iloc[:1], "bitmap": [np.packbits(bits, bitorder="little").view(np.int64)]})

    return messages.groupBy("owner").applyInPandas(compare, "part int, first int, size int, marks binary") \
        .groupBy("part").applyInPandas(gather, "part int, bitmap array<long>")


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the group of texts that equal its own.

    ``row`` holds the columns of ``docs``.  Of each group, the row with the
    largest id has ``kept`` true, and ``keep_id`` is its id; ``group_size``
    counts rows and ``text_sha256`` is the text's digest.  A null text counts
    as empty.  A row without an id stays only where no row of its group has
    one; of rows that repeat both id and text, one stays.
    """
    spark, text = docs.sparkSession, F.coalesce("row.text", F.lit(""))
    stored = write_table(
        docs.select(F.struct("*").alias("row"))
        .select("row", F.xxhash64(text).alias("fingerprint"), F.sha2(text, 256).alias("text_sha256"))
        .sortWithinPartitions("fingerprint").withColumn("row_number", F.monotonically_increasing_id()),
        new_location(spark, "by_fingerprint"))
    bitmaps = write_table(_repeated(_messages(stored, stored.count() // OWNED_FINGERPRINTS + 1)),
                          new_location(spark, "repeated_fingerprints"))
    # The bitmaps take a bit per document; Spark broadcasts them if their stored size allows it.
    part, place = F.shiftright("row_number", _PLACE_BITS).cast("int"), F.col("row_number") % (1 << _PLACE_BITS)
    word = F.get("bitmap", F.floor(place / 64).cast("int"))
    marked = stored.withColumn("part", part).join(bitmaps, "part", "left") \
        .withColumn("suspect", F.coalesce(F.getbit(word, (place % 64).cast("int")) == 1, F.lit(False)))
    oldest = F.lit(-(1 << 63))
    groups = write_table(
        marked.where("suspect").groupBy(text.alias("text"))
        .agg(F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size"),
             F.max_by("row_number", F.coalesce(F.col("row.doc_id").cast("long"), oldest)).alias("keep_row"))
        .where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size", "keep_row"),
        new_location(spark, "copy_groups"))
    unique = marked.where("NOT suspect").select(
        "row", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    # A suspect without a group shared its fingerprint with a different text.
    alone = F.col("group_size").isNull()
    copies = marked.where("suspect").join(groups, "text_sha256", "left").select(
        "row", F.when(alone, F.col("row.doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row_number") == F.col("keep_row"))).alias("kept"), "text_sha256")
    return unique.unionByName(copies)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, as ``mark_exact_copies`` tells."""
    return mark_exact_copies(docs).where("kept").select("row.*")
