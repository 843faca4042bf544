"""Phrases whose words belong together, from exact counts of all phrases in a corpus.

The phrases of a shard of text form a weighted acyclic automaton: a state is a
phrase, its edges are the words that may follow, and its weight is how often
the phrase occurs.  It is built from the shard's sorted windows of
``LONGEST`` words, in which phrases with the same start lie together.

Automata of different shards are united by prefix range.  A sample of the
corpus says where to cut ranges, within the continuations of a frequent phrase
if need be, so no task gets all that starts with a frequent word.  States that
a cut goes through have a part of their weight on either side, and these parts
are summed afterwards; all other states are complete, so rare ones end there.

The parts of a phrase are phrases too: composing phrases with the counts of
their parts is a join on their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import new_location
from storelens.sources.sinks import write_table

LONGEST = 4
#: A shard's automaton is sent on when it has so many windows or different words.
SHARD_WINDOWS = 1_000_000
SHARD_WORDS = 200_000
#: Very long texts are read in blocks of about this size.
BLOCK_BYTES = 1 << 22
#: Windows that one task unites.
RANGE_WINDOWS = 1_000_000
#: Ranges are cut by the windows of so many documents, or of this share of a large corpus.
SAMPLE_DOCUMENTS = 10_000
SAMPLE_SHARE = 1e-4
#: Pieces end at the characters that become a full stop here; words end at spaces.
_SEPARATORS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")
_END = np.zeros(1, dtype=np.int32)


def pieces(text: str) -> Iterator[list[bytes]]:
    """The words of a text with A-Z in lower case, and ``b"."`` where a piece ends.

    Very long texts come in blocks that end where a piece does.
    """
    data = text.encode().lower().translate(_SEPARATORS)
    start = 0
    while start < len(data):
        end = data.find(b".", start + BLOCK_BYTES) + 1 or len(data)
        yield data[start:end].replace(b".", b" . ").split()
        start = end


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all their lowest bytes first, then the next ones: small numbers then compress well."""
    return np.ascontiguousarray(numbers, dtype=np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that ``pack`` packed, in one row."""
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(4, -1).T).view(np.int32).ravel()


class _Numbers(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Shard:
    """Texts of one language that a task has read and not sent on yet."""

    def __init__(self) -> None:
        self.numbers = _Numbers({b".": 0})
        self.texts, self.size = [], 0

    def add(self, text: str) -> None:
        for words in pieces(text):
            self.texts += np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int32, count=len(words)), _END
            self.size += len(words)

    def full(self) -> bool:
        return self.size >= SHARD_WINDOWS or len(self.numbers) >= SHARD_WORDS

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The different windows, a row of word numbers each in ascending order, and how often each occurs.

        A window starts at every word and holds zeros from the end of its piece on.
        """
        words = np.concatenate([*self.texts, np.zeros(LONGEST, dtype=np.int32)])
        codes = _combined(words[:-1], len(self.numbers), words[1:])
        pairs = np.unique(codes)
        rank = np.searchsorted(pairs, codes).astype(np.int32)
        del codes
        starts = np.flatnonzero(words[:-LONGEST]).astype(np.int32)
        # The first pair is two zeros: it stands for the last two words if the piece ends before them.
        last = np.where((words[starts + 1] != 0) & (words[starts + 2] != 0), rank[starts + 2], 0)
        codes, counts = np.unique(_combined(rank[starts], len(pairs), last), return_counts=True)
        del words, rank, starts, last
        windows = np.empty((len(codes), LONGEST), dtype=np.int32)
        for column, half in zip((0, 2), np.divmod(codes, len(pairs))):
            windows[:, column], windows[:, column + 1] = np.divmod(pairs[half], len(self.numbers))
        return windows, counts.astype(np.int32)


def _combined(high: np.ndarray, size: int, low: np.ndarray) -> np.ndarray:
    """One 64-bit number for each two 32-bit ones, of which the lower is below ``size``."""
    codes = high.astype(np.int64)
    codes *= size
    codes += low
    return codes


def _places(windows: np.ndarray, words: list[bytes], lang: str) -> np.ndarray:
    """Where windows stand in an order that all shards share, by hashes of their first three words."""
    seed = crc32(lang.encode())
    first = np.array([crc32(word, seed) >> 1 for word in words], dtype=np.int64) << 32
    later = np.array([0, *(crc32(word) >> 16 for word in words[1:])], dtype=np.int64)
    places = first[windows[:, 0]]
    places |= (later << 16)[windows[:, 1]]
    places |= later[windows[:, 2]]
    return places


def _for_each_shard(use: Callable[[str, Shard], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function for ``mapInPandas`` that fills shards by language and applies ``use`` to each."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards: dict[str, Shard] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for text in texts:
                    shard = shards.setdefault(lang, Shard())
                    shard.add(text)
                    if shard.full():
                        yield use(lang, shards.pop(lang))
            if sum(shard.size for shard in shards.values()) >= SHARD_WINDOWS:
                largest = max(shards, key=lambda lang: shards[lang].size)
                yield use(largest, shards.pop(largest))
        for lang, shard in shards.items():
            yield use(lang, shard)

    return read


def _range_cuts(texts: DataFrame) -> list[int]:
    """Ascending places that cut the corpus into ranges of about ``RANGE_WINDOWS`` windows."""
    def placed(lang: str, shard: Shard) -> pd.DataFrame:
        windows, counts = shard.windows()
        return pd.DataFrame({"place": np.repeat(_places(windows, list(shard.numbers), lang), counts)})

    share = min(1.0, max(SAMPLE_SHARE, SAMPLE_DOCUMENTS / max(1, texts.count())))
    places = write_table(texts.sample(share, seed=1).mapInPandas(_for_each_shard(placed), "place long"),
                         new_location(texts.sparkSession, "places"))
    ranges = int(places.count() / share / RANGE_WINDOWS) + 1
    if ranges == 1:
        return []
    shares = [i / ranges for i in range(1, ranges)]
    return sorted(set(places.agg(F.percentile_approx("place", shares, 20 * ranges)).first()[0] or []))


def _shard_automata(texts: DataFrame, cuts: list[int]) -> DataFrame:
    """The windows of every shard, divided by range.

    Word numbers refer to the words in the same row.
    """
    def divided(lang: str, shard: Shard) -> pd.DataFrame:
        windows, counts = shard.windows()
        words = list(shard.numbers)
        place = np.searchsorted(np.array(cuts, dtype=np.int64), _places(windows, words, lang), side="right")
        order = np.argsort(place, kind="stable")
        windows, counts, place = windows[order], counts[order], place[order]
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        rows = []
        for start, end in zip(starts, [*starts[1:], len(place)]):
            used, numbers = np.unique(np.append(0, windows[start:end]), return_inverse=True)
            rows.append((place[start], lang, b" ".join([words[i] for i in used]),
                         pack(numbers[1:].reshape(-1, LONGEST).T), pack(counts[start:end])))
        return pd.DataFrame(rows, columns=["range", "lang", "words", "windows", "counts"])

    return texts.mapInPandas(_for_each_shard(divided), "range int, lang string, words binary, windows binary, counts binary")


def united_states(windows: np.ndarray, counts: np.ndarray, places: np.ndarray, low: int, high: int,
                  least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unite automata word by word: for phrases of 1, 2, ... words, their word numbers and weights.

    Complete states with less than ``least`` occurrences are left out, and so
    is what follows them.  States that reach over the range from ``low`` to
    ``high`` come with the part of their weight that lies in it.
    """
    state = np.zeros(len(windows), dtype=np.int64)
    for depth in range(1, LONGEST + 1):
        here = windows[:, depth - 1] != 0
        windows, counts, places, state = windows[here], counts[here], places[here], state[here]
        if not len(windows):
            return
        code = state * (windows[:, depth - 1].max() + 1) + windows[:, depth - 1]
        order = np.argsort(code, kind="stable")
        windows, counts, places, code = windows[order], counts[order], places[order], code[order]
        first = np.flatnonzero(np.diff(code, prepend=-1))
        weight = np.add.reduceat(counts, first)
        # A phrase of three or more words has one place, a shorter one all places that start with its hashes.
        width = 1 << 16 * max(0, 3 - depth)
        start = places[first] // width * width
        kept = (weight >= least) | (start < low) | (start > high - width)
        yield windows[first[kept], :depth], weight[kept]
        sizes = np.diff(first, append=len(code))
        followed = np.repeat(kept, sizes)
        windows, counts, places = windows[followed], counts[followed], places[followed]
        state = np.repeat(np.arange(len(first)), sizes)[followed]


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``occurrences`` of all phrases of up to four words found ``least`` times.

    Phrases lie within pieces of text between ``.,;:!?`` and line ends; A-Z
    count as lower case, and so do not other letters.  A null language counts as ``und``,
    a null text as empty.  A row without a phrase has the language's number of
    words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    cuts = _range_cuts(texts)
    bounds = [0, *cuts, (1 << 63) - 1]

    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = bounds[rows["range"].iloc[0]], bounds[rows["range"].iloc[0] + 1]
        found = []
        for lang, shards in rows.groupby("lang"):
            numbers, windows = _Numbers(), []
            for table, packed in zip(shards["words"], shards["windows"]):
                table = np.fromiter(map(numbers.__getitem__, table.split(b" ")), dtype=np.int32)
                windows.append(table[unpack(packed)].reshape(LONGEST, -1).T)
            windows, words = np.concatenate(windows), np.array(list(numbers), dtype=object)
            counts = np.concatenate([unpack(packed) for packed in shards["counts"]]).astype(np.int64)
            found.append(pd.DataFrame({"phrase": [None], "words": 0, "occurrences": counts.sum(), "lang": lang}))
            for states, weights in united_states(windows, counts, _places(windows, list(words), lang), low, high, least):
                found.append(pd.DataFrame({
                    "phrase": [b" ".join(phrase).decode() for phrase in words[states]],
                    "words": states.shape[1], "occurrences": weights, "lang": lang}))
        return pd.concat(found)[["lang", "phrase", "words", "occurrences"]]

    parts = _shard_automata(texts, cuts).groupBy("range") \
        .applyInPandas(unite, "lang string, phrase string, words int, occurrences long")
    return parts.groupBy("lang", "phrase", "words").agg(F.sum("occurrences").alias("occurrences")) \
        .where((F.col("occurrences") >= least) | F.col("phrase").isNull())


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with the counts ``l`` and ``r`` of the parts at their weakest cut."""
    words = F.split("phrase", " ")
    cuts = phrases.where("words > 1") \
        .select("lang", "phrase", "a", words.alias("all"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut")) \
        .select("lang", "phrase", "a", "cut", F.array_join(F.slice("all", F.lit(1), F.col("cut")), " ").alias("first"),
                F.array_join(F.slice("all", F.col("cut") + 1, F.size("all")), " ").alias("rest"))
    scores = cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"]) \
        .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    # In decimals, since the product may exceed 64 bits.
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    return scores.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")) \
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def _longest_around(phrases: DataFrame) -> DataFrame:
    """For phrases within longer ones, the occurrences of the most frequent longer one."""
    inner = F.expr("""flatten(transform(sequence(2, words - 1), size ->
        transform(sequence(1, words - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    return phrases.where("words > 2").select("lang", "a", F.explode(inner).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("a").alias("around"))


def collocations(docs: DataFrame, least: int = 30, covered_percent: int = 80, per_language: int = 2_000) -> DataFrame:
    """The phrases of 2 to 4 words in each language whose parts occur together most often.

    A phrase with ``a >= least`` occurrences scores 2,000,000 a / (l + r),
    rounded down, at its weakest cut into parts with ``l`` and ``r``
    occurrences (the first of equal cuts).  It is left out if a longer phrase
    around it has ``covered_percent`` of its occurrences.  ``n`` is the number
    of words in the language, ``rank`` counts from the best score, ties going
    to more frequent phrases, then in the order of their bytes.
    """
    counts = write_table(count_phrases(docs, least), new_location(docs.sparkSession, "phrases"))
    phrases = counts.where("phrase IS NOT NULL").withColumnRenamed("occurrences", "a")
    totals = counts.where("phrase IS NULL").select("lang", F.col("occurrences").alias("n"))
    covered = F.col("around").cast("decimal(19, 0)") * 100 >= F.col("a").cast("decimal(19, 0)") * covered_percent
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return _scored(phrases).join(_longest_around(phrases), ["lang", "phrase"], "left") \
        .where(F.col("around").isNull() | ~covered) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language) \
        .join(totals, "lang") \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
