"""Benchmark items that leaked into documents, found with a few edits allowed.

An item of ``n`` characters may differ in ``k`` edits.  Cut into ``k + 1``
pieces, at least one piece must then be in the document unchanged, so one scan
for all pieces of all items finds every candidate.  Around each hit, Myers'
bit-parallel algorithm computes the least edit distance between the item and
any stretch of the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items are matched in blocks of at most so many characters, so that any benchmark fits into a task.
BLOCK_CHARS = 2_000_000
#: Edits allowed per character of an item.
ERROR_RATE = 0.05

RESULT = "doc_id long, item_id long, edits int, start long, end long"


def normalised(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def edit_budget(length: int, error_rate: float) -> int:
    return int(length * error_rate)


def pieces_of(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` consecutive pieces with their offsets, as even as possible; shorter items have fewer."""
    count = min(budget + 1, len(item))
    cuts = [len(item) * i // count for i in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Least edits between an item and any stretch of ``text``, and where the first such stretch ends.

    ``masks`` has, for each character, the bits of its positions in the item.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    rises, falls, score = full, 0, length
    best, end = length, 0
    for place, char in enumerate(text, start=1):
        equal = masks.get(char, 0)
        across = (((equal & rises) + rises) ^ rises) | equal | falls
        up = falls | (full & ~(across | rises))
        down = rises & across
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = (up << 1) & full, (down << 1) & full
        vertical = equal | falls
        rises, falls = down | (full & ~(vertical | up)), up & vertical
        if score < best:
            best, end = score, place
    return best, end


class ItemMatcher:
    """Finds the given (item_id, text) items in texts."""

    def __init__(self, items: Iterable[tuple[int, str]], error_rate: float):
        self._items = []
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            item = normalised(text)
            masks: dict[str, int] = {}
            for place, char in enumerate(item):
                masks[char] = masks.get(char, 0) | 1 << place
            budget = edit_budget(len(item), error_rate)
            for offset, piece in pieces_of(item, budget):
                places.setdefault(piece, []).append((len(self._items), offset))
            self._items.append((item_id, item, masks, budget))
        self._pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self._pieces.add_word(piece, (len(piece), found))
        if places:
            self._pieces.make_automaton()

    def __call__(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, edits, start, end) of each item found, at its closest match in the normalised text."""
        text = normalised(text or "")
        if not self._items or not text:
            return
        spans: dict[int, list[list[int]]] = {}
        for last, (length, found) in self._pieces.iter(text):
            for index, offset in found:
                _, item, _, budget = self._items[index]
                start = last + 1 - length - offset
                low, high = max(0, start - budget), start + len(item) + budget
                mine = spans.setdefault(index, [])
                if mine and low <= mine[-1][1]:
                    mine[-1] = [min(low, mine[-1][0]), max(high, mine[-1][1])]
                else:
                    mine.append([low, high])
        for index, mine in spans.items():
            item_id, item, masks, budget = self._items[index]
            edits, end = min((edits, low + end) for low, high in mine
                             for edits, end in [closest_match(masks, len(item), text[low:high])])
            if edits <= budget:
                yield item_id, edits, max(0, end - len(item)), end


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The distinct items that have a text, in blocks of bounded size; the driver holds one block at a time."""
    block, held = [], 0
    items = benchmark.select("item_id", "text").where(F.length(F.trim("text")) > 0).distinct()
    for row in items.orderBy("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        held += len(row["text"])
        if held >= block_chars:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits``, ``start`` and ``end`` for every item found in a document.

    Whole texts are searched, in lower case and with single spaces.  An item
    is found if some stretch of the text is within ``error_rate`` edits per
    character of it.  Null and empty texts and items match nothing; repeated
    rows repeat their matches.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    leaks = docs.sparkSession.createDataFrame([], RESULT)
    for block in item_blocks(benchmark):
        shared = context.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            matcher = ItemMatcher(shared.value, error_rate)
            for batch in batches:
                found = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"])
                         for match in matcher(text)]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "edits", "start", "end"]) \
                    .astype({"doc_id": "Int64", "item_id": "Int64"})

        leaks = leaks.unionAll(texts.mapInPandas(search, RESULT))
    return leaks


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The rows of ``docs`` in whose text no item is found, with all their columns."""
    for block in item_blocks(benchmark):
        docs = docs.where(~_has_leak(docs.sparkSession.sparkContext.broadcast(block), error_rate)("text"))
    return docs


def _has_leak(shared: Broadcast, error_rate: float) -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = ItemMatcher(shared.value, error_rate)
        for texts in batches:
            yield pd.Series([any(True for _ in matcher(text)) for text in texts], dtype=bool)

    return leaks
