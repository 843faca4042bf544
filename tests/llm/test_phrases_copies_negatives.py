"""Collocations, exact copies and hard negatives against brute force, on made-up rows."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import collocations, exact_copies, hard_negatives

DOCS = "doc_id long, text string, lang string, a long, row int, place string"
VECTORS = "vec_id long, embedding array<float>, label int, id string, dims int, score int"


@pytest.fixture(scope="module")
def docs(spark):
    # Random words with common phrases, and missing, empty, repeated, long and oddly separated texts.
    rng = random.Random(3)
    words = [f"w{n}" for n in range(40)]
    texts = [" ".join(rng.choices([*words, "New York", "a b c d", "É, e"], k=rng.randint(1, 60))) for _ in range(150)]
    texts += [None, "", " \t\n", "...", "x y\rx y\tx\x0by", "long phrase here " * 3_000, *texts[:20], *texts[:5], None, "É É é   é"]
    rows = [(i, text, (None, "en", "de", "und")[i % 4], 1, 2, "3") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], "en", 1, 2, "3"), (None, "no id", "en", 1, 2, "3"), rows[7]], DOCS)


def plain_collocations(rows, least, covered_percent, per_language):
    lower = {c: c + 32 for c in range(65, 91)}
    counts, totals, result = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        frequent, around = {p: a for p, a in found.items() if len(p) > 1 and a >= least}, Counter()
        for phrase, a in frequent.items():
            for inner in {phrase[i:j] for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)} - {phrase}:
                around[inner] = max(around[inner], a)
        ranked = []
        for phrase, a in frequent.items():
            score, cut = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
            if 100 * around[phrase] < covered_percent * a:
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        result += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:per_language], 1)]
    return sorted(result)


@pytest.mark.parametrize("shard, windows", [(1_000_000, 1_000_000), (50, 300)])
def test_collocations_equal_brute_force(docs, monkeypatch, shard, windows):
    monkeypatch.setattr(collocations, "SHARD_WINDOWS", shard)
    monkeypatch.setattr(collocations, "RANGE_WINDOWS", windows)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", shard)
    found = collocations.collocations(docs, least=4, per_language=50)
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs.select("text", "lang").collect(), 4, 80, 50)


def test_no_text_has_no_collocations(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs.where("text IS NULL")).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    a = 9 * 10 ** 15  # made-up counts
    counts = spark.createDataFrame([("en", "x", 1, a + 1), ("en", "y", 1, a), ("en", "x y", 2, a)], "lang string, phrase string, words int, a long")
    assert collocations._scored(counts).first()["score"] == 2_000_000 * a // (2 * a + 1)


def test_finding_windows_takes_little_memory():
    rng, shard = random.Random(5), collocations.Shard()
    shard.add(" ".join(f"w{rng.randrange(20_000)}" for _ in range(200_000)))
    tracemalloc.start()
    try:
        shard.windows()
        assert tracemalloc.get_traced_memory()[1] < 100 * shard.size
    finally:
        tracemalloc.stop()


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 2 ** 31 - 1])
    assert collocations.unpack(collocations.pack(numbers)).tolist() == numbers.tolist()


def test_exact_copies_equal_a_plain_grouping(docs, monkeypatch):
    monkeypatch.setattr(exact_copies, "OWNED_FINGERPRINTS", 30)
    marked = exact_copies.mark_exact_copies(docs).collect()
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row.text or ""].append(row.doc_id)
    assert len(marked) == docs.count()
    for row in marked:
        ids = groups[row.row.text or ""]
        assert (row.keep_id, row.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
        assert row.text_sha256 == sha256((row.row.text or "").encode()).hexdigest()
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and sorted(r.text or "" for r in kept.collect()) == sorted(groups)
    assert all(r.row.doc_id == r.keep_id for r in marked if r.kept)
    assert exact_copies.mark_exact_copies(docs.limit(0)).count() == 0


def test_equal_fingerprints_do_not_make_copies(docs, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(5).cast("long"))
    marked = exact_copies.mark_exact_copies(docs.where("doc_id BETWEEN 20 AND 60")).collect()
    assert all(row.kept and row.group_size == 1 and row.keep_id == row.row.doc_id for row in marked)


@pytest.mark.parametrize("numbers", [[0], [2 ** 64 - 1], [5, 5, 5], [0, 2 ** 64 - 1], list(range(0, 90_000, 7)), [3, 2 ** 40, 2 ** 40 + 1, 2 ** 63]])
def test_golomb_codes_come_back(numbers):
    numbers = np.array(numbers, dtype=np.uint64)
    assert (exact_copies.golomb_decode(len(numbers), *exact_copies.golomb_encode(numbers)) == numbers).all()


@pytest.fixture(scope="module")
def vectors(spark):
    # Random vectors with ties, copies, and rows that take no part.
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 4], int(i % 11 % 3), "x", 1, 2) for i in range(400)]
    rows += [(i + 400, rows[i][1], 1, "x", 1, 2) for i in range(60)]
    odd = [[None] * 6, [float("nan")] + [1.0] * 5, [float("inf")] * 6, [1e9] * 6, [], None]
    rows += [(500 + i, v, 0, None, None, None) for i, v in enumerate(odd)] + [(510, [1.0] * 6, None, None, None, None), (None, [1.0] * 6, 1, None, None, None)]
    rows += [(520 + i, [1.0, i / 5, -1.0], i % 2, "x", 1, 2) for i in range(15)] + [rows[20], rows[40]]
    return spark.createDataFrame(rows, VECTORS)


@pytest.mark.parametrize("block", [20_000, 40])
def test_hard_negatives_equal_brute_force(vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block // 4)
    monkeypatch.setattr(hard_negatives, "FIRST_READ", 2)
    found = hard_negatives.hard_negatives(vectors, F.col("id") % 20 == 0, positives=3, negatives=4)
    rows = {r.vec_id: (r.label, [int(np.floor(256 * x)) for x in r.embedding]) for r in vectors.collect()
            if None not in (r.vec_id, r.label) and r.embedding and all(x is not None and abs(x) < 1e6 for x in r.embedding)}
    expected = []
    for anchor, (label, own) in rows.items():
        if anchor % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(own, other)), i) for i, (_, other) in rows.items() if i != anchor and len(other) == len(own))
            for score, positive in [(-s, i) for s, i in scores if rows[i][0] == label][:3]:
                negatives = [(i, -s) for s, i in scores if rows[i][0] != label and 30 * score <= -100 * s <= 90 * score][:4]
                expected += [(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(negatives, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("id") % 20 == 0).count() == 0


def test_search_stops_early():
    # One row in the direction of the anchor, and thousands of short ones.
    vectors = np.zeros((5_000, 2), dtype=np.int64)
    vectors[:, 0], vectors[7] = np.arange(5_000) % 10, (500, 500)
    block, read = hard_negatives.Block(np.arange(5_000), vectors), []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            read.append(np.size(key))
            return super().__getitem__(key)

    block.small = block.small.view(Counted)
    (ids, scores), = block.best(np.array([3, 4]), np.ones(5_000, dtype=bool), [(100, 10_000)], 1)
    assert (ids.tolist(), scores.tolist()) == ([7], [3_500]) and sum(read) < 200
