"""Near-duplicate documents by an inverted join on MinHash coordinates.

A document is the set of its word shingles, and its signature holds the least
hash of the set under each of ``ORDERS`` orders.  Two signatures agree in an
order with the probability of the sets' Jaccard similarity, so similar
documents agree in at least ``MIN_AGREEING`` orders.

Documents are posted under coordinates and their values, a coordinate being
the least hashes of ``ORDERS_TOGETHER`` orders taken together: unrelated texts
share common phrases, but hardly four of them at once.  A pair that shares
``m`` of ``n`` postings shares one of its ``n - m + 1`` rarest, so the most
frequent ones are skipped.  Documents that are left under a posting are
not all compared with each other: in each round, one of them is compared with
those that it isn't connected to yet, so a large group of copies takes about as
many comparisons as it has members.  Documents that stay apart after these
rounds are compared with all their neighbours, in blocks.  Agreeing pairs are confirmed on
their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.hashes import mixed, sequence_hashes, word_hashes
from storelens.operators.ranking import row_number_within
from storelens.session import new_location
from storelens.sources.sinks import write_table

ORDERS = 48
#: The limits below find pairs of at least this similarity; less similar ones would be missed.
LEAST_PERCENT = 80
#: Sets with a similarity of 0.8 agree in fewer orders about three times in a million.
MIN_AGREEING = 25
COORDINATES = 64
ORDERS_TOGETHER = 4
#: Similar sets share fewer postings about as rarely.
MIN_SHARED = 2
ROUNDS = 2
#: Documents that stay apart are compared in blocks of about this many.
BLOCK_DOCUMENTS = 2_000
#: Bits broadcast for each id that is looked for among all documents, and the most 64-bit words of them.
BITS_PER_ID = 8
MOST_MARK_WORDS = 1_000_000
_FACTORS = mixed(np.arange(1, ORDERS + 1, dtype=np.uint64)) | np.uint64(1)
#: Which orders make up each coordinate: differently spaced ones, so that two coordinates have few in common.
_GROUPS = np.array([[(c + step * (1 + c // ORDERS * 4 + c % 11)) % ORDERS for step in range(ORDERS_TOGETHER)]
                    for c in range(COORDINATES)])


def shingle_set(text: str | None, words: int, fold_case: bool = True) -> np.ndarray:
    """Hashes of the text's distinct runs of ``words`` words, sorted.

    A text with fewer words is one shingle, a text without words has none.
    ``fold_case`` makes A-Z equal to a-z.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    hashes = word_hashes(data.lower() if fold_case else data)
    return np.unique(sequence_hashes(hashes, min(words, max(1, len(hashes)))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Per order, the least 32-bit hash of a set that isn't empty."""
    least = [((part[:, None] * _FACTORS) >> np.uint64(32)).min(axis=0)
             for part in np.array_split(shingles, len(shingles) // 4096 + 1)]
    return np.min(least, axis=0).astype(np.uint32)


def _stored(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, new_location(df.sparkSession, name))


def _profiles(docs: DataFrame, words: int, fold_case: bool) -> DataFrame:
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                shingles = shingle_set(text, words, fold_case)
                rows.append((doc_id, len(shingles), *(
                    (blake2b(shingles.tobytes(), digest_size=16).digest(), signature(shingles).tobytes())
                    if len(shingles) else (None, None))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "signature"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInPandas(profile, "doc_id long, n_shingles long, set_id binary, signature binary")


def _postings(sets: DataFrame) -> DataFrame:
    """``posting`` and ``id``: the rarest postings of each set, without those that only one set has."""
    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch["signature"]), dtype=np.uint32).reshape(-1, ORDERS).astype(np.uint64)
            posting = np.broadcast_to(np.arange(COORDINATES, dtype=np.uint64), (len(values), COORDINATES))
            for member in _GROUPS.T:
                posting = mixed(posting * np.uint64(31) + values[:, member])
            yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), COORDINATES),
                                "posting": posting.view(np.int64).ravel()})

    # Counted where they meet, so that all postings are shuffled once and only shared ones again.
    shared = sets.select("id", "signature").mapInPandas(post, "id long, posting long") \
        .withColumn("sets", F.count("*").over(Window.partitionBy("posting"))).where("sets > 1")
    # Postings of a single set are the rarest: they take up their share of the prefix and are then of no use.
    of_set = Window.partitionBy("id")
    return shared \
        .withColumn("place", F.row_number().over(of_set.orderBy(F.desc("sets"), "posting"))) \
        .where(F.col("place") >= MIN_SHARED).select("posting", "id")


def _agreeing(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose signatures agree often enough."""
    @F.pandas_udf("boolean")
    def agree(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), dtype=np.uint32).reshape(-1, ORDERS) for x in (left, right))
        return pd.Series((a == b).sum(axis=1) >= MIN_AGREEING)

    return pairs.join(sets.select(F.col("id").alias("a"), F.col("signature").alias("left")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("signature").alias("right")), "b") \
        .where(agree("left", "right")).select("a", "b")


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        kept = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            kept.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pd.Series(kept, dtype=bool)

    # Joined apart, so that few pairs are broadcast to the sets and not the sets shuffled to them.
    return pairs.join(shingles.toDF("a", "left"), "a").join(pairs.join(shingles.toDF("b", "right"), "b"), ["a", "b"]) \
        .where(similar("left", "right")).select("a", "b")


def _compared_in_blocks(apart: DataFrame, sets: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links between documents of different components, with nothing left out.

    ``apart`` has each document's ``id`` and ``component``, and one document
    ``a`` that shares a posting with it.  Documents that hang together by
    postings form a neighbourhood, which is compared in pairs of blocks, so
    that no task holds more than two blocks and only links become rows.
    """
    hoods = connected_components(apart.select("a", F.col("id").alias("b"))).withColumnRenamed("component", "hood")
    blocks = hoods.groupBy("hood").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    placed = apart.select("id", "component").distinct().join(hoods, "id").join(blocks, "hood") \
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")) \
        .withColumn("partner", F.explode(F.expr("sequence(0, blocks - 1)"))) \
        .select("hood", "id", "component", "block", F.least("block", "partner").alias("low"),
                F.greatest("block", "partner").alias("high"))

    def compare(hood: pd.DataFrame) -> pd.DataFrame:
        ids, component, block = (hood[name].to_numpy() for name in ("id", "component", "block"))
        signatures = np.frombuffer(b"".join(hood["signature"]), dtype=np.uint32).reshape(-1, ORDERS)
        members = [np.frombuffer(raw, dtype=np.uint64) for raw in hood["shingles"]]
        sizes = np.array([len(m) for m in members])
        within = hood["low"].iloc[0] == hood["high"].iloc[0]
        links = []
        for i in np.flatnonzero(block == hood["low"].iloc[0]):
            others = np.flatnonzero((component != component[i]) & ((ids > ids[i]) if within else (block != block[i])))
            others = others[(signatures[others] == signatures[i]).sum(axis=1) >= MIN_AGREEING]
            if len(others):
                hits = np.isin(np.concatenate([members[j] for j in others]), members[i])
                shared = np.add.reduceat(hits, np.concatenate([[0], np.cumsum(sizes[others])[:-1]]), dtype=np.int64)
                alike = others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]
                links += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for j in alike]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return placed.join(sets.select("id", "signature"), "id").join(shingles, "id") \
        .groupBy("hood", "low", "high").applyInPandas(compare, "a long, b long")


def _split_by_marks(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` that may have one of the ``ids``, and those that certainly don't.

    Each id sets a bit that its hash picks, and the bits are broadcast.  So a
    join with many ids shuffles the texts of the first part only, which holds
    all rows with one of the ids and about an eighth of the others.
    """
    words = min(MOST_MARK_WORDS, ids.count() * BITS_PER_ID // 64 + 1)

    def place(column: Column) -> tuple[Column, Column]:
        number = F.xxhash64(column.cast("long"))
        return F.pmod(number, F.lit(words)), F.shiftrightunsigned(number, 58).cast("int")

    word, bit = place(ids[ids.columns[0]])
    marks = F.broadcast(ids.select(word.alias("word"), bit.alias("bit")).groupBy("word")
                        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))
    word, bit = place(docs["doc_id"])
    marked = (word == marks["word"]) & (F.getbit(marks["bits"], bit) == 1)
    return docs.join(marks, marked, "left_semi"), docs.join(marks, marked, "left_anti")


def _shingles_of(docs: DataFrame, ids: DataFrame, words: int, fold_case: bool) -> DataFrame:
    """``id`` and the full set of the given documents, for each of their rows."""
    @F.pandas_udf("binary")
    def whole_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, words, fold_case).tobytes() for text in texts])

    likely, _ = _split_by_marks(docs.select("doc_id", "text"), ids)
    texts = likely.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
    return texts.select("id", whole_set("text").alias("shingles"))


def _ids_repeat(docs: DataFrame) -> bool:
    rows = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("rows"))
    return not rows.where("rows > 1").isEmpty()


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, fold_case: bool = True) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` of their union; ``component_id`` is the smallest id that
    is reachable over links, the own one included, and has ``kept`` true.
    Null texts and texts without words are linked with nothing, and so are
    rows without an id.  Rows that repeat an id count as one document.
    Raises ValueError if ``percent`` is below ``LEAST_PERCENT``.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be at least {LEAST_PERCENT}, not {percent}: less similar pairs would be missed")
    profiles = _stored(_profiles(docs, words, fold_case), "profiles")
    sets = _stored(profiles.where("doc_id IS NOT NULL AND set_id IS NOT NULL").groupBy("set_id")
                   .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "shingle_sets")
    postings = _stored(_postings(sets), "rare_postings")
    shingles = _shingles_of(docs, _stored(postings.select("id").distinct(), "posted"), words, fold_case)
    shingles = _stored(shingles.dropDuplicates(["id"]) if _ids_repeat(profiles) else shingles, "full_sets")
    components = None
    for turn in range(ROUNDS + 1):
        here = postings if components is None else postings.join(components, "id", "left")
        here = here.withColumn("component", F.col("id") if components is None else F.coalesce("component", "id"))
        apart = here.groupBy("posting").agg(F.min_by(F.struct(F.col("id").alias("a"), F.col("component").alias("home")),
                                                     F.xxhash64(F.lit(turn), "id")).alias("one"),
                                            F.min("component").alias("low"), F.max("component").alias("high")) \
            .where("low < high").select("posting", "one.*")
        if turn < ROUNDS:
            pairs = here.join(apart, "posting").where("component != home").select("a", F.col("id").alias("b"))
            pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            found = _stored(_confirmed(_stored(_agreeing(pairs, sets), "agreeing"), shingles, percent), "links")
        else:
            left = _stored(here.join(apart.select("posting", "a"), "posting").select("id", "a", "component"), "apart")
            found = _stored(_compared_in_blocks(left, sets, shingles, percent), "links")
        if found.isEmpty():
            if turn < ROUNDS:
                continue
            break
        # Former components count as one link for each member, however many links had made them.
        components = connected_components(found if components is None else found.unionAll(components.toDF("a", "b")))
    members = profiles.join(sets.select("set_id", "id"), "set_id", "left")
    if components is not None:
        members = members.join(components, "id", "left")
    else:
        members = members.withColumn("component", F.col("id"))
    # Rows that repeat an id may have different sets; the smallest component counts for all of them.
    component = F.coalesce("component", "id", "doc_id")
    return members.select("doc_id", "n_shingles", component.alias("component_id"),
                          F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _numbered(docs: DataFrame) -> DataFrame:
    """Each ``row`` with a ``doc_id`` of its own for every id and text, in the order of the ids; null without an id."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                       F.coalesce(F.sha2("text", 256), F.lit("")).alias("digest"))
    different = rows.where("id IS NOT NULL").select(F.lit(0).alias("every"), "id", "digest").distinct()
    numbers = row_number_within(different, "every", [F.col("id"), F.col("digest")], "doc_id").select("id", "digest", "doc_id")
    return rows.join(numbers, ["id", "digest"], "left").select("row", "doc_id")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all its columns.

    Rows without an id and texts without words are kept.  Rows that repeat an
    id are different documents if their texts differ; of those that repeat
    both, one is kept.
    """
    if not _ids_repeat(docs):
        groups = _stored(near_duplicate_groups(docs, words, percent), "groups")
        dropped = groups.where(~F.col("kept")).select("doc_id")
        likely, others = _split_by_marks(docs, dropped)
        return likely.join(dropped, "doc_id", "left_anti").unionByName(others)
    numbered = _stored(_numbered(docs), "numbered")
    groups = _stored(near_duplicate_groups(numbered.select("doc_id", "row.text"), words, percent), "groups")
    kept = numbered.join(groups.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti")
    once = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return once.unionByName(kept.where("doc_id IS NULL")).select("row.*")
