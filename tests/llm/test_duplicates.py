"""Repeated passages, near duplicates and benchmark leaks against brute force."""

import random
from hashlib import sha256

import numpy as np
import pytest

from storelens.llm import near_duplicates, repeated_passages
from storelens.llm.benchmark_leaks import ItemMatcher, closest_match, drop_leaking_documents, find_leaks
from storelens.llm import components
from storelens.llm.components import connected_components
from storelens.llm.fm_index import FMIndex

DOCS = "doc_id long, text string, source string, component string, anchor int"


@pytest.fixture(scope="module")
def texts():
    # Made-up documents: random words, copies with edits, shared passages, short, blank and missing texts.
    rng = random.Random(5)
    words = ["w%d" % n for n in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(55, 200))) for _ in range(25)]
    passage = rng.choices(words, k=60)
    edited = []
    for text in base[:15]:
        own = text.split()
        for _ in range(rng.randint(1, 8)):
            own[rng.randrange(len(own))] = rng.choice(words)
        edited.append("\n".join(own))
    sharing = [" ".join([*rng.choices(words, k=9), *passage, *rng.choices(words, k=9)]) for _ in range(6)]
    return [*base, *edited, *sharing, *base[:4], "same " * 120, "same " * 90, "one two", "ONE two", "one", "", " ", None, None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "s", "c", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[0], None, None, None)], DOCS)


def test_repeated_passages_equal_brute_force(docs, texts):
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {p for i, w in enumerate(windows) if w in seen for p in range(i, i + 50)}
        seen.update(windows)
        kept = " ".join(w for p, w in enumerate(words) if p not in gone)
        expected[doc_id] = (len(words), len(gone), sha256(kept.encode()).hexdigest())
    rows = repeated_passages.repeated_passages(docs).collect()
    assert len(rows) == len(texts) + 2
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows if r.doc_id is not None} == expected
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in rows)


def test_common_anchors_give_the_same_passages(docs, monkeypatch):
    usual = repeated_passages.repeated_passages(docs).collect()
    monkeypatch.setattr(repeated_passages, "COMMON_ANCHOR", 1)
    monkeypatch.setattr(repeated_passages, "SYMBOLS_PER_SHARD", 100)
    key = lambda r: (r.doc_id is None, r.doc_id, r.n_removed, r.kept_sha256)
    assert sorted(map(key, usual)) == sorted(map(key, repeated_passages.repeated_passages(docs).collect()))


def test_full_text_index_finds_every_place():
    text = np.random.default_rng(1).integers(1, 5, 500).astype(np.uint32)
    text[[100, 300, -1]] = 0
    patterns = np.array([p for i in range(490) if 0 not in (p := text[i:i + 5])] + [[9] * 5], dtype=np.uint32)
    index = FMIndex(text, 5)
    for pattern, low, high in zip(patterns, *index.intervals(patterns)):
        places = [i for i in range(len(text) - 4) if (text[i:i + 5] == pattern).all()]
        assert sorted(index.order[low:high]) == places


@pytest.mark.parametrize("words", [2, 5])
@pytest.mark.parametrize("rounds", [0, 2])
def test_near_duplicates_equal_brute_force(docs, texts, words, rounds, monkeypatch):
    monkeypatch.setattr(near_duplicates, "ROUNDS", rounds)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 3)
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        size = min(words, max(1, len(own)))
        sets.append({tuple(own[i:i + size]) for i in range(len(own) - size + 1)})
    parent = list(range(len(texts)))
    for _ in parent:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    rows = near_duplicates.near_duplicate_groups(docs, words).collect()
    assert len(rows) == len(texts) + 2
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id is not None}
    assert found == {i: (len(sets[i]), parent[i], parent[i] == i) for i in range(len(texts))}


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    groups = near_duplicates.near_duplicate_groups(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(r.doc_id for r in groups.collect())
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_are_different_documents(spark, texts):
    rows = [(7, texts[0]), (7, texts[1]), (7, texts[1]), (3, texts[0]), (9, texts[2]), (9, texts[3])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([(3, texts[0]), (7, texts[1]), (9, texts[2]), (9, texts[3])])


def test_texts_that_share_nothing_are_not_shuffled(spark, monkeypatch):
    # Made-up texts without a common word, except for one pair of near copies.
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, texts[7] + " end")], "doc_id long, text string")
    looked_up, split = [], near_duplicates._split_by_marks

    def record(rows, ids):
        likely, others = split(rows, ids)
        looked_up.append((ids.count(), likely.count(), others.count()))
        return likely, others

    monkeypatch.setattr(near_duplicates, "_split_by_marks", record)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(300))
    assert [ids for ids, _, _ in looked_up] == [2, 1]
    assert all(ids <= likely < 100 and likely + others == 301 for ids, likely, others in looked_up)


def test_many_ids_are_found_without_broadcasting_them(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MOST_MARK_WORDS", 2)
    docs = spark.createDataFrame([*((i, str(i)) for i in range(-500, 500)), (None, "none")], "doc_id long, text string")
    ids = docs.where("doc_id % 3 = 0").select("doc_id")
    likely, others = near_duplicates._split_by_marks(docs, ids)
    assert likely.join(ids, "doc_id", "left_semi").count() == ids.count()
    assert likely.count() + others.count() == 1001


def test_similarities_that_would_be_missed_are_refused(docs):
    with pytest.raises(ValueError, match="at least 80"):
        near_duplicates.near_duplicate_groups(docs, percent=79)


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 40)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 40: 30}


def test_closest_match_equals_edit_distance():
    rng = random.Random(3)
    for _ in range(50):
        item, text = ("".join(rng.choices("abc", k=n)) for n in (rng.randint(1, 12), rng.randint(0, 30)))
        row = list(range(len(item) + 1))  # by dynamic programming; a match may start anywhere
        best = row[-1]
        for char in text:
            new = [0]
            for i, own in enumerate(item, start=1):
                new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (own != char)))
            row, best = new, min(best, new[-1])
        masks = {c: sum(1 << i for i, own in enumerate(item) if own == c) for c in set(item)}
        assert closest_match(masks, len(item), text)[0] == best


def test_leaks_are_found_with_edits(spark, docs, texts):
    item = texts[2][20:220]
    edited = item[:50] + "x" + item[52:120] + "yy" + item[120:]
    far = "".join(c if i % 9 else "#" for i, c in enumerate(item))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, " "), (4, far)], "item_id long, text string")
    tested = docs.unionByName(spark.createDataFrame([(900, f"Intro {edited.upper()}  end", None, None, None)], DOCS))
    found = {(r.doc_id, r.item_id) for r in find_leaks(tested, benchmark).collect()}
    holding = {i for i, text in enumerate(texts) if text and item in text}
    assert {(i, 1) for i in holding | {900}} <= found and all(item_id == 1 for _, item_id in found)
    left = drop_leaking_documents(tested, benchmark)
    assert left.columns == docs.columns and left.count() == tested.count() - len({d for d, _ in found})
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_matcher_takes_no_items():
    assert list(ItemMatcher([], 0.05)("any text")) == []


def test_links_inside_a_group_are_not_carried_on(spark, monkeypatch):
    # Everyone in a made-up group of 60 is linked with everyone else; two chains hang on it.
    links = [(a, b) for a in range(60) for b in range(a)] + [(59, 70), *((n, n + 1) for n in range(70, 90))]
    sizes, store = [], components._stored
    monkeypatch.setattr(components, "_stored", lambda df: (out := store(df), sizes.append(out.count()))[0])
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys([*range(60), *range(70, 91)], 0) and max(sizes) <= len(found)
