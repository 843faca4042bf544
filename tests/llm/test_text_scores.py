"""Quality rules and classifiers: small made-up texts and held-out labels."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import compression_quality, divergence, queries, toxicity
from storelens.llm.labelled import fold_of, training_sample

DOCS = "doc_id long, text string, lang string, score double, label int"
# Made-up texts: missing, empty, blank, repeated, very long, and with a stray surrogate-free symbol run.
ODD_TEXTS = [None, "", " \n\t", "one", "a b c " * 50_000, "###$$$%%%", "ünï çødé 字"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None, 0.5, 7) for i, text in enumerate(ODD_TEXTS)] + [(1, "", "en", None, None), (None, "x y", "en", 1.0, 1)]
    return spark.createDataFrame(rows, DOCS)


def test_word_statistics_match_a_plain_count(spark):
    text = "to be or not to be\n\nto be or not to be\nx # y\n# "
    words = text.split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {p for i, w in enumerate(windows) if Counter(windows)[w] > 1 for p in range(i, i + 5)}
    row = divergence.judge_documents(spark.createDataFrame([(1, text, "en", None, None)], DOCS), {}).first()
    assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), 2)
    assert (row.n_dup_lines, row.n_repeat_words) == (1, len(repeated))
    assert row.base_failed and not row.kept


def test_jensen_shannon_bounds():
    assert divergence.jensen_shannon(np.array([1.0, 0]), np.array([1.0, 0])) == 0
    assert divergence.jensen_shannon(np.array([1.0, 0]), np.array([0, 1.0])) == pytest.approx(1)


def test_divergence_rules_on_odd_rows(odd_docs):
    references = divergence.language_references(divergence.count_languages(odd_docs))
    rows = divergence.judge_documents(odd_docs, references).collect()
    assert len(rows) == odd_docs.count()
    assert all(row.n_words == 0 and row.base_failed for row in rows if row.doc_id in (0, 1, 2))


def test_words_are_counted_in_every_script_and_length(spark):
    # Made-up text.
    rows = [(1, "только который किन्तु which together неповторимый", "x", None, None)]
    counts = divergence.count_languages(spark.createDataFrame(rows, DOCS)).where("kind = 'word' AND key != ''")
    assert {r.key for r in counts.collect()} == set(rows[0][1].split())


def test_divergence_rules_on_no_rows(odd_docs):
    none = odd_docs.limit(0)
    assert divergence.judge_documents(none, divergence.language_references(divergence.count_languages(none))).count() == 0


def test_rare_languages_are_judged_by_their_own_text_or_not_at_all(spark):
    # Made-up counts and words: a large language, a rare one with enough text, and one with hardly any.
    counts = spark.createDataFrame(
        [(lang, "word", word, n) for lang, all_words, common in (("en", 10**9, "the"), ("gd", 20_000, "agus"), ("kw", 90, "ha"))
         for word, n in (("", all_words), (common, all_words // 4))]
        + [(lang, "class", name, n) for lang in ("en", "gd", "kw") for name, n in (("lower", 800), ("space", 200))], divergence.COUNTS)
    references = divergence.language_references(counts)
    assert set(references) == {"en", "gd"}
    texts = {word: " ".join(f"{word} {a}{b}x {b}{a}y {a}z{b}" for a in "abcdefg" for b in "hijklmn") for word in ("the", "agus", "ha")}
    rows = [(1, texts["the"], "en"), (2, texts["agus"], "gd"), (3, texts["ha"], "kw"), (4, texts["the"], "gd"), (5, texts["agus"], None)]
    found = {r.doc_id: r for r in divergence.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), references).collect()}
    assert {doc_id: r.kept for doc_id, r in found.items()} == {1: True, 2: True, 3: True, 4: False, 5: True}
    assert found[3].class_distance is None and found[3].word_distance is None


def test_long_labelled_texts_are_learnt_from(spark):
    # Made-up texts, all far above the limit of characters.
    docs = spark.createDataFrame([(i, f"{'bad' if i % 2 else 'fine'} word{i % 9} " * 300) for i in range(80)] + [(80, ""), (81, None)],
                                 "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    sample = training_sample(docs, labels, "toxic", F.lit(False), 1_000, 400)
    assert len(sample) == 80 and {len(text) for text, _ in sample} == {400}
    assert all(("bad" in text) == bool(label) for text, label in sample)
    scores = toxicity.score_toxicity(docs.where("doc_id < 80"), toxicity.fit_toxicity(sample)).collect()
    assert all(row.predicted == row.doc_id % 2 for row in scores)


@pytest.mark.parametrize("label, folds, fold, job", [
    ("toxic", 5, 0, queries.toxicity_scores),
    ("quality", 3, 1, queries.quality_scores),
])
def test_held_out_accuracy(spark, sf_large, label, folds, fold, job):
    scored = job(spark, sf_large)
    labels = spark.read.parquet(os.path.join(sf_large, "labels.parquet")).where(F.col(label).isNotNull())
    held_out = scored.join(labels, "doc_id").where("held_out").select("predicted", label).collect()
    assert scored.where(F.col("held_out") != (fold_of(F.col("doc_id"), folds) == fold)).isEmpty()
    for value in (0, 1):
        hits = [row.predicted == value for row in held_out if row[label] == value]
        assert len(hits) > 20 and sum(hits) / len(hits) > 0.9


def test_scores_of_odd_rows_lie_between_0_and_1(odd_docs):
    rows = [("you are a fool", 1), ("a fool you are", 1), ("good day to you", 0), ("what a good day", 0)] * 10
    for scored in (toxicity.score_toxicity(odd_docs, toxicity.fit_toxicity(rows)),
                   compression_quality.score_quality(odd_docs, compression_quality.fit_quality(rows)),
                   toxicity.score_toxicity(odd_docs, toxicity.fit_toxicity([])),
                   compression_quality.score_quality(odd_docs, compression_quality.fit_quality(rows[:1]))):
        assert scored.count() == odd_docs.count() == scored.where("score BETWEEN 0 AND 1").count()


def test_good_documents_keep_their_columns(odd_docs):
    kept = compression_quality.keep_good_documents(odd_docs, compression_quality.fit_quality([]))
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
