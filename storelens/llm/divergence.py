"""Quality rules: documents whose character and word mix is far from their language's.

For every language the corpus itself gives the reference: how its characters
divide into classes (letters, capitals, digits, punctuation, symbols ...) and
how often its common words occur.  A document's own histograms are compared
with them by the Jensen-Shannon distance (0 for equal, 1 for disjoint).  Short
texts scatter too much to be judged, so each comparison has a least length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import new_location
from storelens.sources.sinks import write_table

#: Character classes by UTF-8 byte; whatever is in none of them belongs to "other".
CLASSES = {
    "space": b" \t\n\r\x0b\f",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "punctuation": b".,;:!?'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0xC0, 0x100)),  # the first byte of every such character
}
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_MEMBERSHIP = np.array([[byte in members for members in CLASSES.values()] for byte in range(256)], dtype=np.int64)
_FOLLOWS = np.zeros(256, dtype=bool)
_FOLLOWS[0x80:0xC0] = True  # bytes that continue a character
_SPACE = _MEMBERSHIP[:, 0] == 1
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

COUNTS = "lang string, kind string, key string, n long"
RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, class_distance double, word_distance double")


@dataclass(frozen=True)
class Limits:
    """Greatest distances of a kept document, and the least size at which each is judged."""

    class_distance: float = 0.22
    word_distance: float = 0.3
    min_chars: int = 100
    min_words: int = 50


@dataclass(frozen=True)
class Reference:
    """Shares of the character classes, and of the common words among all words."""

    classes: np.ndarray
    words: dict[bytes, float]


def byte_counts(data: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> float:
    """Distance of two histograms, each of which adds up to 1."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more."""
    windows = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    starts = np.flatnonzero([counts[window] > 1 for window in windows])
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(REPEAT_WINDOW):
        covered[starts + shift] = True
    return int(covered.sum())


def distances(counts: np.ndarray, words: list[bytes], reference: Reference) -> tuple[float, float]:
    """Distances of a text's character classes and common words from a reference."""
    classes = counts @ _MEMBERSHIP
    shares = np.append(classes, max(0, counts[~_FOLLOWS].sum() - classes.sum())) / max(1, counts[~_FOLLOWS].sum())
    found = Counter(word for word in words if word in reference.words)
    mine = np.array([found[word] for word in reference.words], dtype=float) / max(1, len(words))
    theirs = np.array(list(reference.words.values()), dtype=float)
    return jensen_shannon(shares, reference.classes), \
        jensen_shannon(np.append(mine, 1 - mine.sum()), np.append(theirs, 1 - theirs.sum()))


def count_languages(docs: DataFrame, held_words: int = 500_000) -> DataFrame:
    """Per ``lang``: characters by class, all words, and each word, over every whole text.

    Tasks add up what they read and pass it on whenever they hold
    ``held_words`` different words.
    """
    names = [*CLASSES, "other"]

    def rows(classes: dict, words: dict) -> pd.DataFrame:
        found = [(lang, "class", name, int(n)) for lang, counts in classes.items() for name, n in zip(names, counts)]
        found += [(lang, "word", word.decode("utf-8", "replace"), n) for lang, c in words.items() for word, n in c.items()]
        return pd.DataFrame(found, columns=["lang", "kind", "key", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes, words = defaultdict(lambda: np.zeros(len(names), np.int64)), defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                data = text.encode("utf-8", "surrogatepass")
                counts = byte_counts(data)
                mine = counts @ _MEMBERSHIP
                classes[lang] += np.append(mine, max(0, counts[~_FOLLOWS].sum() - mine.sum()))
                split = data.split()
                words[lang].update(split)
                words[lang][b""] += len(split)  # all words
            if sum(map(len, words.values())) >= held_words:
                yield rows(classes, words)
                classes.clear()
                words.clear()
        yield rows(classes, words)

    texts = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = texts.mapInPandas(count, COUNTS).groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
    return write_table(counts, new_location(docs.sparkSession, "language_counts"))  # read several times


def language_references(counts: DataFrame, min_words: int = 10_000, min_word_share: float = 0.005) -> dict[str, Reference]:
    """References of all languages with at least ``min_words`` words, however small their share of the corpus.

    With less text, a few unusual documents can shape the reference.  A common
    word has at least ``min_word_share`` of its language's words, so at most
    ``1 / min_word_share`` words of each language reach the driver.
    """
    totals = counts.where("kind = 'word' AND key = ''").select("lang", F.col("n").alias("all_words"))
    rows = counts.join(totals.where(F.col("all_words") >= max(1, min_words)), "lang") \
        .where((F.col("kind") == "class") | (F.col("key") != "") & (F.col("n") >= min_word_share * F.col("all_words")))
    classes, words = defaultdict(dict), defaultdict(dict)
    for row in rows.orderBy("lang", "kind", "key").collect():
        if row["kind"] == "class":
            classes[row["lang"]][row["key"]] = row["n"]
        else:
            words[row["lang"]][row["key"].encode()] = row["n"] / row["all_words"]
    histograms = {lang: np.array([own.get(name, 0) for name in [*CLASSES, "other"]], float) for lang, own in classes.items()}
    return {lang: Reference(h / max(1.0, h.sum()), words[lang]) for lang, h in histograms.items()}


def judge_documents(docs: DataFrame, references: dict[str, Reference], limits: Limits = Limits()) -> DataFrame:
    """Word statistics and the verdict ``kept`` for every row of ``docs``.

    ``base_failed`` marks texts of fewer than ten words and those in which
    more than a fifth of the words repeat.  Other documents are kept unless
    they are long enough to be judged and lie too far from the reference of
    their language.  A language without a reference has no distances to judge;
    for documents that name no language, the nearest reference counts.
    Distances that were not judged are null.  Null texts have no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((references, limits))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, most = shared.value
        for batch in batches:
            yield pd.DataFrame([(doc_id, *_judge(lang, text or "", known, most)) for doc_id, lang, text in
                                zip(batch["doc_id"].astype("Int64"), batch["lang"], batch["text"])],
                               columns=[part.split()[0] for part in RESULT.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text").mapInPandas(judge, RESULT)


def _judge(lang: str | None, text: str, known: dict[str, Reference], most: Limits) -> tuple:
    data = text.encode("utf-8", "surrogatepass")
    counts, words = byte_counts(data), data.split()
    chars = int(counts[~_FOLLOWS & ~_SPACE].sum())
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    classes = common = None
    fitting = known.values() if lang is None else [known[lang]] if lang in known else []
    if not failed and fitting and chars >= most.min_chars:
        classes, common = min((distances(counts, words, reference) for reference in fitting), key=sum)
        if len(words) < most.min_words:
            common = None
    kept = not failed and (classes or 0) <= most.class_distance and (common or 0) <= most.word_distance
    return len(words), chars, int(counts[_SYMBOL].sum()), repeated_lines(data), repeats, failed, kept, classes, common
