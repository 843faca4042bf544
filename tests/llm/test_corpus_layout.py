"""Mixing, sharding, licence notices and address rules on small made-up tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm import licences, mixing, queries, sharding, url_rules

DOCS = "doc_id long, text string, source string, size int, shard string, rules int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "word " * (i % 40), f"s{i % 7 if i % 3 else 0}", 1, "x", 2) for i in range(2_000)]
    return spark.createDataFrame([*rows, (5, None, None, None, None, None), (6, "null source", None, None, None, None), rows[9]], DOCS)


def plain_targets(sizes: dict, weights: dict, share: float, rate: float) -> dict:
    full, budget = {}, share * sum(sizes.values())
    while True:
        rest = budget - sum(full.values())
        open_weights = sum(w for s, w in weights.items() if s not in full)
        targets = full | {s: rest * w / open_weights for s, w in weights.items() if s not in full}
        above = {s: rate * sizes[s] for s in targets if s not in full and targets[s] > rate * sizes[s]}
        if not above:
            return targets
        full |= above


def test_targets_share_out_what_is_above_the_limit(docs):
    sizes = mixing.source_sizes(docs)
    own = {r.source: r.source_size for r in sizes.collect()}
    order = sorted(own, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    found = mixing.source_targets(mixing.cycled_weights(sizes, (5, 2, 1)), 1.5, 2.0).collect()
    expected = plain_targets(own, weights, 1.5, 2.0)
    assert {r.source: r.target for r in found} == {s: pytest.approx(t) for s, t in expected.items()}


def test_mix_repeats_documents(docs):
    targets = mixing.source_targets(mixing.cycled_weights(mixing.source_sizes(docs), (5, 2, 1)), 1.5, 2.0)
    planned = mixing.plan_mix(docs, targets)
    assert planned.count() == docs.count()
    assert planned.where("copies > 2 OR copies < 0").isEmpty()
    taken = planned.groupBy("doc.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 0.2 * r.target + 60 for r in taken.collect())
    mixed = mixing.repeat_documents(planned)
    assert mixed.count() == planned.agg(F.sum("copies")).first()[0]
    assert sorted(mixed.collect(), key=str) == sorted(mixing.repeat_documents(mixing.plan_mix(docs, targets)).collect(), key=str)


def test_mix_leaves_columns_as_they_are(spark, docs):
    named = docs.select("doc_id", "text", "source", *(F.lit(-7).alias(name) for name in ("size", "target", "copies", "source_size", "copy", "_copy", "doc")))
    targets = mixing.source_targets(mixing.cycled_weights(mixing.source_sizes(named), (5, 2, 1)), 1.5, 2.0)
    mixed = mixing.repeat_documents(mixing.plan_mix(named, targets))
    assert mixed.schema == named.schema and mixed.select(*named.columns[3:]).distinct().collect() == [(-7,) * 7]


@pytest.mark.parametrize("limit", [300, 5_000, 10_000_000])
def test_shards_fit_their_limit(spark, tmp_path, docs, limit):
    # Equal rows have equal hashes, and one text exceeds the smaller limits.
    equal = spark.createDataFrame([(1, "equal " * 10, None, None, None, None)] * 50 + [(2, "l" * 9_000, None, None, None, None)], DOCS)
    docs.unionByName(equal).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    placed = sharding.assign_shards(stored, limit)
    assert placed.columns == ["doc_id", "text", "source", "size", "rules", "shard", "shard_bytes"]
    shards = placed.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("text").alias("texts"),
                                         F.max("shard_bytes").alias("said")).collect()
    assert sum(s.texts for s in shards) == stored.where("text IS NOT NULL").count() and placed.count() == stored.count()
    assert all((s.bytes or 0) == s.said and (s.said <= limit or s.texts == 1) for s in shards)
    names = sorted(s.shard for s in shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(stored.limit(0), limit).count() == 0
    sharding.write_shards(placed, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert {r.shard for r in written.select("shard").distinct().collect()} == {f"s{name}" for name in names}
    assert written.count() == stored.count()


def test_licence_notices(spark):
    rows = [(1, "Intro\nReleased under the MIT licence text\nReleased under the MIT License."), (2, None), (3, ""), (4, "word"),
            (5, "licensed   under the APACHE license, version 2.0"), (6, "This license is not one of ours at all, by any means.")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (5, "Apache-2.0")}
    assert all(r.dice >= 0.8 for r in found)


def test_licence_notices_are_found_inside_other_text(spark):
    # Made-up documents around real wordings: a sentence, comment blocks, a text without line breaks, two notices in a row.
    notice = {name: text for name, text in licences.NOTICES}
    block = {name: "/*\n * Copyright 2020 A. Writer and all of the other people who helped\n *\n * "
             + "\n * ".join(" ".join(notice[name].split()[i:i + 9]) for i in range(0, 200, 9)).rstrip(" *\n")
             + "\n *\n * It parses tables of any size and writes them back in the order in which they came.\n */\nint main() {}"
             for name in ("GPL-3.0", "MIT")}
    rows = [(1, "The parser is small and fast. Released under the MIT License."), (2, block["GPL-3.0"]), (3, block["MIT"]),
            (4, "word " * 3_000 + "Licensed under CC BY-SA 4.0. " + "more " * 3_000),
            (5, "Released under the MIT License. Released under the MIT License."), (6, "It was released under the name of the author.")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(1, "MIT"), (2, "GPL-3.0"), (3, "MIT"), (4, "CC-BY-SA-4.0"), (5, "MIT"), (5, "MIT")]
    assert {r.passage for r in found if r.doc_id in (1, 5)} == {"Released under the MIT License."}
    assert all(r.dice == 1 for r in found)


def test_reserved_rights_are_reported(spark):
    rows = [(1, "Intro\nAll rights reserved.\nEnd"), (2, "Copyright 2020 A. Writer. All Rights Reserved"), (3, "All seats are reserved.")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(i, "LicenseRef-All-Rights-Reserved") for i in (1, 2)}


def test_every_notice_has_a_telling_word():
    for _, notice in licences.NOTICES:
        words = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
        pairs = [f"{a} {b}" for a, b in dict.fromkeys(zip(words, words[1:]))]
        telling = licences.telling_words(pairs, 0.8)
        assert sum(telling.isdisjoint(pair.split()) for pair in pairs) < 0.8 / 1.2 * len(pairs)


@pytest.mark.parametrize("keys_per_range", [1_000_000, 4])
def test_address_rules_equal_a_plain_search(spark, keys_per_range, monkeypatch):
    monkeypatch.setattr(url_rules, "KEYS_PER_RANGE", keys_per_range)
    hosts = ["example.org", "WWW.example.org", "a.b.example.org", "example.orga", "example.com", "x.example-a.com", "org", "net", "", "com"]
    paths = ["", "/", "/es/a", "/es", "/en/17?x=/es/", "/fr/#a", "/de/1"]
    urls = [f"https://{host}{path}" for host in hosts for path in paths] + [None, "", "no address", "a://b://c/d"]
    rules = [*queries.URL_RULES, ("b.example.org", "/es/", "allow"), ("example.org", "/", "block")]
    pages = spark.createDataFrame([(i, url, "h", "r") for i, url in enumerate([*urls, urls[0]])],
                                  "page_id long, url string, host string, rule string")
    found = {r.page_id: r for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1].split("#")[0].split("?")[0] if url and "://" in url else ""
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, rule, verdict), url
    assert url_rules.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).where("rule IS NOT NULL").isEmpty()


def test_pipeline_keeps_the_columns_of_documents(spark, odd_dir):
    columns = spark.read.parquet(f"{odd_dir}/documents.parquet").columns
    result = corpus_pipeline.run(spark, odd_dir)
    assert result.columns == [*columns, "shard", "shard_bytes"]
    assert 500 < result.select("doc_id").distinct().count() < 1_000
