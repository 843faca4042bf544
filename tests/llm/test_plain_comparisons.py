"""Licence matches and divergence distances against plain calculations on small made-up texts."""

import random
import re
from collections import Counter
from math import log2, sqrt

import pytest

from storelens.llm import divergence, licences


def _pairs(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def _best_dice(text: str, notices) -> float:
    """The highest Dice coefficient of any line, paragraph or run of words with any notice."""
    best = 0.0
    for _, notice in notices:
        wanted, pairs = set(_pairs(notice)), _pairs(text)
        for block in text.split("\n") + re.split(r"\n[ \t\r]*\n", text):
            own = set(_pairs(block))
            best = max(best, 2 * len(own & wanted) / (len(own) + len(wanted)))
        for first in range(len(pairs)):
            for last in range(first + 1, len(pairs) + 1):
                own = set(pairs[first:last])
                # A run shorter than the notice counts as long as the notice.
                best = max(best, 2 * len(own & wanted) / (max(len(own), len(wanted)) + len(wanted)))
    return best


def test_licence_matches_equal_a_search_of_every_run(spark):
    chance, notices = random.Random(4), [n for n in licences.NOTICES if len(n[1].split()) < 20]
    filler = "the software license under version is free of a licensed work rights table".split()
    texts = []
    for i in range(120):
        words = chance.choice(notices)[1].split()
        for _ in range(i % 5):  # change, drop or add words, so that some likenesses lie around the limit
            at = chance.randrange(len(words))
            words[at:at + chance.randrange(2)] = [chance.choice(filler)] * chance.randrange(2)
            words = words or ["word"]
        around = [" ".join(chance.choices(filler, k=chance.randrange(8))) for _ in range(2)]
        texts.append(chance.choice([" ", "\n", "\n \n"]).join([around[0], " ".join(words), around[1]]))
    found = {}
    for row in licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tuple(notices)).collect():
        found[row.doc_id] = max(row.dice, found.get(row.doc_id, 0))
    plain = {i: dice for i, dice in ((i, _best_dice(text, notices)) for i, text in enumerate(texts)) if dice >= 0.8}
    assert found == pytest.approx(plain) and 20 < len(plain) < 120


def _distance(p: dict, q: dict) -> float:
    """Jensen-Shannon distance of two histograms of shares."""
    total = 0.0
    for key in p.keys() | q.keys():
        a, b = p.get(key, 0), q.get(key, 0)
        total += sum(x * log2(2 * x / (a + b)) / 2 for x in (a, b) if x)
    return sqrt(max(0.0, total))


def _class_shares(texts: list[str]) -> dict:
    def name(char: str) -> str:
        if ord(char) > 127:
            return "beyond_ascii"
        return next((name for name, members in divergence.CLASSES.items() if char.encode() in members), "other")

    counts = Counter(name(char) for text in texts for char in text)
    return {name: n / sum(counts.values()) for name, n in counts.items()}


def test_distances_equal_a_plain_calculation(spark):
    chance = random.Random(8)
    vocabulary = ["the", "of", "Über", "naïve", "x1", "(so)", "字字", "C#", "end.", *(f"w{i}" for i in range(300))]
    texts = [" ".join(chance.choices(vocabulary, weights=[30 + 9 * (i % 4)] * 9 + [1] * 300, k=90)) + "\n\x07" * (i % 3) for i in range(40)]
    docs = spark.createDataFrame([(i, "en", text) for i, text in enumerate(texts)], "doc_id long, lang string, text string")
    references = divergence.language_references(divergence.count_languages(docs, held_words=50), min_words=1)
    words = Counter(word for text in texts for word in text.split())
    common = {word: n / words.total() for word, n in words.items() if n >= 0.005 * words.total()}

    def with_rest(shares: dict) -> dict:
        return shares | {None: 1 - sum(shares.values())}

    for row in divergence.judge_documents(docs, references, divergence.Limits(min_words=10)).where("NOT base_failed").collect():
        mine = Counter(texts[row.doc_id].split())
        shares = {word: mine[word] / mine.total() for word in common}
        assert row.class_distance == pytest.approx(_distance(_class_shares([texts[row.doc_id]]), _class_shares(texts)), abs=1e-6)
        assert row.word_distance == pytest.approx(_distance(with_rest(shares), with_rest(common)), abs=1e-6)
