"""Recommendations from stated interests.

Customers state free-text interests.  Each distinct interest list is scored
against the catalog by phrase, keyword and taxonomy matches; the best products
are picked with a quota for the list's primary category.

Scale: scoring works per *distinct* list, never per customer.  Phrases and
words are looked up in the catalog once each
(:func:`storelens.operators.matching.substring_matches`); lists and products
then meet in blocks (:mod:`storelens.operators.list_scores`), and only results
leave them.  A product with no phrase or word match always scores the 0.1 floor,
so the floor rows are never produced; the picker fills its quotas with the lowest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import list_items
from storelens.operators.list_scores import IN_CATEGORY, IN_DESCRIPTION, IN_NAME, CatalogBlock, compare_in_blocks
from storelens.operators.matching import short_text_matches, substring_matches
from storelens.operators.vector_search import best_per_row
from storelens.sources.sinks import checkpoint

# Primary-category rules, checked in this order; the first category with a term
# occurring in the space-joined interests wins.
PRIMARY_RULES = (
    ("Books", ("book", "fiction", "novel", "reading", "mystery")),
    ("Electronics", ("tech", "gadget", "electronic")),
    ("Fashion", ("fashion", "clothing", "wear", "apparel")),
)

# Match weights of the interest score.
NAME_HIT, DESCRIPTION_HIT, CATEGORY_HIT = 1.2, 0.8, 1.0
WORD_NAME_HIT, WORD_DESCRIPTION_HIT = 0.7, 0.4
CATEGORY_KEYWORD_HIT, SUBCATEGORY_KEYWORD_HIT = 0.6, 0.4
FLOOR_SCORE, EMPTY_LIST_SCORE = 0.1, 0.5
PRIMARY_QUOTA, OTHER_QUOTA = 4, 1


def customer_interests(customers: DataFrame) -> DataFrame:
    """``customer_id, interests``: parsed, lower-cased, blanks dropped, repeats kept."""
    return customers.select("customer_id", list_items("interests", lower=True).alias("interests"))


def primary_category_of(items) -> F.Column:
    joined = F.array_join(items, " ") if not isinstance(items, str) else F.array_join(F.col(items), " ")
    joined = F.lower(joined)
    expr = F.lit(None).cast("string")
    for category, terms in reversed(PRIMARY_RULES):
        hit = F.lit(False)
        for term in terms:
            hit = hit | joined.contains(term)
        expr = F.when(hit, F.lit(category)).otherwise(expr)
    return expr


def primary_category(customers: DataFrame) -> DataFrame:
    """Each customer's primary category from the fixed term rules, or null."""
    return customer_interests(customers).select("customer_id", primary_category_of("interests")
                                                .alias("primary_category"))


def _keyed(lists: DataFrame) -> DataFrame:
    # Items never contain commas (lists are split on them), so joining them with
    # commas is an exact, unique key for the list.
    return lists.select(F.array_join("interests", ",").alias("list_key"), "interests")


def _product_texts(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").alias("text_id"),
        F.lower("name").alias("name"),
        F.lower(F.coalesce("description", F.lit(""))).alias("description"),
    )


def _taxonomy_hits(terms: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per term: category-level and subcategory-level taxonomy hits (k in t or t in k)."""
    keywords = taxonomy.select(F.lower("keyword").alias("keyword"), "category", "subcategory")
    k_in_t = short_text_matches(terms, keywords.select("keyword")).toDF("t", "keyword")
    t_in_k = short_text_matches(keywords.select("keyword"), terms).toDF("keyword", "t")
    pairs = k_in_t.unionByName(t_in_k).distinct().join(keywords, "keyword", "inner")
    return pairs.groupBy("t").agg(
        F.count_distinct(F.when(F.col("subcategory").isNull(), F.col("category"))).alias("h6"),
        F.count_distinct(F.when(F.col("subcategory").isNotNull(),
                                F.struct("category", "subcategory"))).alias("h4"),
    )


def _category_hits(terms: DataFrame, products: DataFrame) -> DataFrame:
    """``t, category``: terms occurring in a (lower-cased) catalog category name."""
    categories = products.select("category").distinct().select("category", F.lower("category").alias("lc"))
    return short_text_matches(categories.select("lc"), terms).toDF("lc", "t").join(categories, "lc").select("t", "category")


def _taxo_score(h6: F.Column, h4: F.Column) -> F.Column:
    """Mean of the three largest hits (0.6 before 0.4) over 1.8; 0 without hits."""
    top6 = F.least(h6, F.lit(3))
    top4 = F.least(h4, F.lit(3) - top6)
    n = top6 + top4
    return F.when(n == 0, F.lit(0.0)).otherwise(
        (top6 * CATEGORY_KEYWORD_HIT + top4 * SUBCATEGORY_KEYWORD_HIT) / n / F.lit(1.8))


def _stored_with_words(keyed: DataFrame) -> DataFrame:
    """The keyed lists and the ``words`` of their items, stored."""
    words = F.flatten(F.transform("interests", lambda t: F.filter(F.split(t, r"\s+"), lambda u: F.length(u) > 3)))
    return checkpoint(keyed.withColumn("words", words))


class _Matches:
    """What stored lists with their words have in common with the catalog."""

    def __init__(self, lists: DataFrame, products: DataFrame, taxonomy: DataFrame):
        items = lists.select("list_key", F.explode("interests").alias("t"))
        # Each lookup below needs the different phrases, which are few beside the lists.
        patterns = checkpoint(items.select("t", F.lit(True).alias("phrase"))
                              .unionByName(lists.select(F.explode("words").alias("t"), F.lit(False).alias("phrase")))
                              .groupBy("t").agg(F.max("phrase").alias("phrase")))
        terms = patterns.where("phrase").select("t")
        in_texts = substring_matches(_product_texts(products), ["name", "description"], patterns.select(F.col("t").alias("pattern"))) \
            .select(F.col("text_id").alias("product_id"), F.col("pattern").alias("t"),
                    F.when(F.col("field") == "name", F.lit(IN_NAME)).otherwise(F.lit(IN_DESCRIPTION)).alias("found"))
        #: ``product_id, t, found``: each phrase or word that occurs in a product, and where.
        self.hits = in_texts.unionByName(_in_categories(terms, products))
        taxo = items.join(_taxonomy_hits(terms, taxonomy), "t").groupBy("list_key").agg(F.sum("h6").alias("h6"), F.sum("h4").alias("h4")) \
            .select("list_key", _taxo_score(F.col("h6"), F.col("h4")).alias("taxo"))
        #: The lists with their taxonomy score.
        self.lists = lists.join(taxo, "list_key", "left").withColumn("taxo", F.coalesce("taxo", F.lit(0.0)))


def _in_categories(terms: DataFrame, products: DataFrame) -> DataFrame:
    """``product_id, t, found`` for each term that occurs in a product's category."""
    return _category_hits(terms, products).join(products.select("product_id", "category"), "category") \
        .select("product_id", "t", F.lit(IN_CATEGORY).alias("found"))


def _scored_lists(lists: pa.Table, catalog: CatalogBlock) -> Iterator[tuple[dict[str, list], np.ndarray]]:
    """Some lists at a time, with the score of each kind of products for each of them."""
    found = np.arange(8)
    in_name, in_description, in_category = ((found & where > 0).astype(float) for where in (IN_NAME, IN_DESCRIPTION, IN_CATEGORY))
    phrase = catalog.weighted(NAME_HIT * in_name + DESCRIPTION_HIT * in_description + CATEGORY_HIT * in_category)
    word = catalog.weighted(WORD_NAME_HIT * in_name + WORD_DESCRIPTION_HIT * in_description)
    for step in catalog.steps(lists):
        sizes, taxo = np.array([len(items) for items in step["interests"]]), np.array(step["taxo"])
        phrases, words = (catalog.summed(step[terms], weights).ravel() for terms, weights in (("interests", phrase), ("words", word)))
        scores = np.empty((len(sizes), len(catalog.categories)))
        scores[:] = np.where(sizes > 0, FLOOR_SCORE, EMPTY_LIST_SCORE)[:, None]
        # Without any phrase or word in common, the taxonomy does not count either: most products need no more than the floor.
        common = np.flatnonzero((phrases > 0) | (words > 0))
        row = common // len(catalog.categories)
        d = np.minimum(1.0, phrases[common] / (3.0 * sizes)[row])
        k = np.minimum(1.0, words[common] / (1.1 * sizes)[row])
        s = 0.5 * d + (0.3 * taxo)[row] + 0.2 * k
        scores.ravel()[common] = np.maximum(FLOOR_SCORE, np.where(d > 0.8, np.minimum(1.0, 1.2 * s), s))
        yield step, scores


def interest_scores(lists: DataFrame, products: DataFrame, taxonomy: DataFrame, **block_sizes: int) -> DataFrame:
    """Interest score of every (distinct non-empty list, product) pair above the 0.1 floor.

    ``lists`` has an ``interests`` column of parsed, lower-cased items.  Pairs
    that are absent score 0.1; an empty list scores 0.5 everywhere.
    """
    def compare(lists: pa.Table, catalog: CatalogBlock) -> Iterator[pa.RecordBatch]:
        for step, scores in _scored_lists(lists, catalog):
            yield catalog.pairs_above(step["interests"], scores, FLOOR_SCORE, "interest_score")

    keyed = _stored_with_words(_keyed(lists.where(F.size("interests") > 0)).distinct())
    matches = _Matches(keyed, products, taxonomy)
    return compare_in_blocks(matches.lists, products, matches.hits, compare,
                             "interests array<string>, found array<struct<product_id: string, interest_score: double>>",
                             n_lists=keyed.count(), **block_sizes) \
        .select("interests", F.inline("found"))


def match_scores(lists: DataFrame, products: DataFrame, **block_sizes: int) -> DataFrame:
    """0.6 if an item occurs in the category, plus 0.4 if one occurs in the description."""
    def compare(lists: pa.Table, catalog: CatalogBlock) -> Iterator[pa.RecordBatch]:
        in_category, in_description = (catalog.weighted((np.arange(8) & where > 0).astype(float)) for where in (IN_CATEGORY, IN_DESCRIPTION))
        for step in catalog.steps(lists):
            scores = 0.6 * (catalog.summed(step["interests"], in_category) > 0) + 0.4 * (catalog.summed(step["interests"], in_description) > 0)
            yield catalog.pairs_above(step["interests"], scores, 0.0, "score")

    keyed = checkpoint(_keyed(lists.where(F.size("interests") > 0)).distinct())
    terms = checkpoint(keyed.select(F.explode("interests").alias("t")).distinct())
    in_texts = substring_matches(_product_texts(products), ["description"], terms.withColumnRenamed("t", "pattern")) \
        .select(F.col("text_id").alias("product_id"), F.col("pattern").alias("t"), F.lit(IN_DESCRIPTION).alias("found"))
    return compare_in_blocks(keyed, products, in_texts.unionByName(_in_categories(terms, products)), compare,
                             "interests array<string>, found array<struct<product_id: string, score: double>>", **block_sizes) \
        .select("interests", F.inline("found"))


def _best_products(catalog: CatalogBlock, kinds: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, places and scores of each row's ``count`` best products, ties to the lowest ids; ``scores`` has a column for each of ``kinds``."""
    # A kind behind ``count`` others has as many products before its first one.
    rows, cols, _ = best_per_row(scores, count)
    places, sizes = catalog.products_of(kinds[cols], count)
    rows, values = np.repeat(rows, sizes), np.repeat(scores[rows, cols], sizes)
    order = np.lexsort((places, -np.round(values, 9), rows))
    rows, places, values = rows[order], places[order], values[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    return rows[kept], places[kept], values[kept]


def recommend_for_lists(lists: DataFrame, products: DataFrame, taxonomy: DataFrame, n: int = 5, **block_sizes: int) -> DataFrame:
    """Top ``n`` per distinct interest list: ``list_key, rank, product_id, interest_score, score``.

    Each block of products names its best for a list, inside and outside of
    the list's primary category; the best of these are taken.
    """
    inside_quota, outside_quota = min(PRIMARY_QUOTA, n), max(0, n - PRIMARY_QUOTA)

    def compare(lists: pa.Table, catalog: CatalogBlock) -> Iterator[pa.RecordBatch]:
        sides = [(None, 1, n, np.arange(len(catalog.categories)))]
        for category, _ in PRIMARY_RULES:
            inside = catalog.categories == category
            sides += [(category, 0, inside_quota, np.flatnonzero(inside)), (category, 1, outside_quota, np.flatnonzero(~inside))]
        for step, scores in _scored_lists(lists, catalog):
            keys, primaries = np.array(step["list_key"], dtype=object), np.array(step["primary"], dtype=object)
            for primary, side, quota, kinds in sides:
                here = np.flatnonzero(primaries == primary)
                if len(here) and len(kinds) and quota:
                    rows, places, best = _best_products(catalog, kinds, scores[here].take(kinds, axis=1), quota)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[here[rows]], pa.string()), pa.array(np.full(len(rows), side, dtype=np.int32)),
                         catalog.ids.take(pa.array(places)), pa.array(best)],
                        names=["list_key", "side", "product_id", "interest_score"])

    keyed = _stored_with_words(_keyed(lists).distinct().withColumn("primary", primary_category_of("interests")))
    matches = _Matches(keyed, products, taxonomy)
    candidates = compare_in_blocks(matches.lists, products, matches.hits, compare,
                                   "list_key string, side int, product_id string, interest_score double",
                                   n_lists=keyed.count(), **block_sizes)
    best = Window.partitionBy("list_key", "side").orderBy(F.desc(F.round("interest_score", 9)), F.asc("product_id"))
    quota = F.when(F.col("primary").isNull(), F.lit(n)).when(F.col("side") == 0, F.lit(inside_quota)).otherwise(F.lit(outside_quota))
    picks = candidates.withColumn("place", F.row_number().over(best)).join(keyed.select("list_key", "primary"), "list_key") \
        .where(F.col("place") <= quota) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("list_key").orderBy("side", "place")))
    popularity = products.select("product_id", F.coalesce("popularity", F.lit(0.0)).alias("_pop"))
    return picks.join(popularity, "product_id", "inner").select(
        "list_key", "rank", "product_id", "interest_score",
        (F.lit(0.7) * F.col("interest_score") + F.lit(0.3) * F.col("_pop") / F.lit(100.0)).alias("score"),
    )


def lists_with_picks(keyed: DataFrame, recs: DataFrame) -> DataFrame:
    """``keyed`` rows, which have a ``list_key``, once for each product recommended for their list.

    A list's products travel as one row, so that lists of a single customer
    cost little and a list that many share makes no more rows before the join.
    """
    picks = recs.groupBy("list_key").agg(F.collect_list(F.struct("rank", "product_id", "interest_score", "score")).alias("picks"))
    others = [c for c in keyed.columns if c != "list_key"]
    return keyed.join(picks, "list_key").select(*others, F.inline("picks"))


def salted_lookup(big: DataFrame, small: DataFrame, key, salt_from: str, salts: int = 16) -> DataFrame:
    """Inner-join a big table to a small per-key table when one key may be hot.

    The small side is copied ``salts`` times and each big row picks one copy
    by a hash of ``salt_from``, so a key held by a third of the big rows is
    spread over ``salts`` tasks instead of one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(salt_from), F.lit(salts)).cast("int"))
    return salted_big.join(salted_small, [*keys, "_salt"], "inner").drop("_salt")


def recommend_from_interests(customers: DataFrame, products: DataFrame, taxonomy: DataFrame,
                             n: int = 5) -> DataFrame:
    """Five products per customer from stated interests, with catalog details."""
    interests = customer_interests(customers)
    recs = recommend_for_lists(interests.select("interests"), products, taxonomy, n)
    keyed_customers = interests.select("customer_id", F.array_join("interests", ",").alias("list_key"))
    joined = lists_with_picks(keyed_customers, recs)
    details = products.select("product_id", "name", "description", "price", "category")
    return joined.join(details, "product_id", "inner").select(
        "customer_id", "rank", "product_id", "interest_score", "score",
        "name", "description", "price", "category")


def impression_events(recs: DataFrame, run_id: str, as_of) -> DataFrame:
    """One ``recommendation`` event per product shown.

    The id is SHA-256 over run, customer and product, so it is unique and the
    same when a run is repeated.
    """
    from storelens.operators.segmentation import as_timestamp

    return recs.select(
        F.sha2(F.concat_ws("\u0001", F.lit(run_id), "customer_id", "product_id"), 256).alias("interaction_id"),
        "customer_id", "product_id",
        F.lit("recommendation").alias("event_type"),
        as_timestamp(as_of).alias("event_ts"),
        F.lit(None).cast("double").alias("dwell_time"),
    )
