"""Shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a hash.  A directory maps every
prefix to a shard: it starts with one shard for all, and only shards that
exceed the byte limit are split on another bit.  The directory is computed
from byte totals per prefix, so texts are read once to measure and once to
place, and the directory grows with the number of shards alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import new_location
from storelens.sources.sinks import write_table

#: Bits beyond those that equally full shards would need, for uneven ones.
SPARE_BITS = 3


def _prefix(key: Column, bits: Column | int) -> Column:
    """The leading ``bits`` (1 or more) of a 64-bit hash as a number."""
    return F.call_function("shiftrightunsigned", key, (F.lit(64) - bits).cast("int"))


def _split(cells: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """A directory of one level: ``shard``, ``cell`` and the shard ``into`` which it goes.

    ``cells`` holds bytes and documents per crowded shard and cell, a cell
    being a prefix of ``bits`` bits.  The totals of every shorter prefix tell
    where splitting stops: at the shortest one that fits, or at the cell.
    """
    depths = F.explode(F.sequence(F.lit(1), F.lit(bits))).alias("depth")
    nodes = cells.select("*", depths) \
        .withColumn("node", F.expr(f"shiftright(cell, {bits} - depth)"))
    fitting = nodes.groupBy("shard", "depth", "node") \
        .agg(F.sum("bytes").alias("shard_bytes"), F.sum("documents").alias("shard_documents")) \
        .where((F.col("shard_bytes") <= max_bytes) | (F.col("depth") == bits))
    label = F.concat("shard", F.expr("lpad(bin(node), depth, '0')"))
    return nodes.join(fitting, ["shard", "depth", "node"]).groupBy("shard", "cell") \
        .agg(F.min_by(F.struct(label.alias("into"), "shard_bytes", "shard_documents"), "depth").alias("leaf")) \
        .select("shard", "cell", "leaf.*")


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """The columns of ``docs`` plus ``shard`` and ``shard_bytes``, no shard above ``max_bytes``.

    ``shard`` is the hash prefix as text of 0 and 1, empty if everything fits
    into one.  Sizes are UTF-8 bytes of the text; null texts have none.  A
    single text above the limit gets a shard of its own.  Rows that repeat an
    id and a text have equal hashes: where such a group exceeds the limit, the
    rows' positions tell them apart, for which ``docs`` must be read from
    storage.  Columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name not in ("shard", "shard_bytes")]
    placed = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("position")) \
        .select("doc", "position", F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("bytes"),
                F.xxhash64("doc.doc_id", "doc.text").alias("key"), F.lit("").alias("shard"))
    whole = placed.agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.count("*").alias("documents")).first()
    largest, documents = whole["bytes"], whole["documents"]
    placed = placed.withColumn("shard_bytes", F.lit(largest))
    level = 0
    while largest > max_bytes and documents > 1:
        bits = max(1, math.ceil(math.log2(largest / max_bytes))) + SPARE_BITS
        if level:
            placed = placed.withColumn("key", F.xxhash64(F.lit(level), "key", "position"))
        placed = placed.withColumn("cell", _prefix(F.col("key"), bits))
        crowded = placed if not level else placed.where((F.col("shard_bytes") > max_bytes) & (F.col("shard_documents") > 1))
        cells = crowded.groupBy("shard", "cell").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("documents"))
        cells = write_table(cells, new_location(spark, "shard_cells"))
        directory = write_table(_split(cells, bits, max_bytes), new_location(spark, "shard_directory"))
        # Spark broadcasts the directory if it is small; its keys are spread evenly by the hash.
        old = [F.col(name) for name in ("doc", "position", "bytes", "key")]
        found = directory.withColumnsRenamed({"shard_bytes": "new_bytes", "shard_documents": "new_documents"})
        placed = placed.join(found, ["shard", "cell"], "left").select(
            *old, F.coalesce("into", "shard").alias("shard"), F.coalesce("new_bytes", "shard_bytes").alias("shard_bytes"),
            F.coalesce("new_documents", F.lit(1)).alias("shard_documents"))
        over = directory.where((F.col("shard_bytes") > max_bytes) & (F.col("shard_documents") > 1)) \
            .agg(F.max("shard_bytes").alias("bytes"), F.max("shard_documents").alias("documents")).first()
        largest, documents = over["bytes"] or 0, over["documents"] or 0
        level += 1
    return placed.select(*kept, "shard", "shard_bytes")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write every shard into a folder of its own below ``path``, named ``shard=s`` and its hash prefix.

    The letter keeps readers from taking the names for numbers.
    """
    sharded.drop("shard_bytes").withColumn("shard", F.concat(F.lit("s"), "shard")) \
        .repartition("shard").write.partitionBy("shard").parquet(path)
