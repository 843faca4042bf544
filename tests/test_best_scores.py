"""Best-of selections against plain sorting, and the budget recommender against scoring every offer."""

import numpy as np
import pytest

from storelens import jobs
from storelens.functions import list_items
from storelens.operators import bot
from storelens.tables import ShopTables


@pytest.mark.parametrize("block_rows", [100_000, 9])
def test_budget_offers_equal_scoring_every_pair(spark, block_rows):
    rng = np.random.default_rng(5)
    # Made-up shoppers and offers, with equal budgets, equal offers and repeated preferences.
    shoppers = [(f"s{i}", [["Books", "Toys"], ["Toys"], ["Toys", "Toys"], [], ["Unknown"]][i % 5], float(rng.integers(5, 15))) for i in range(30)]
    offers = [(f"p{i:03}", ["Books", "Toys"][i % 2], f"kind {i % 3}", float(rng.integers(1, 25)), int(rng.integers(0, 4)) / 4, 0.5) for i in range(80)]
    profiles = spark.createDataFrame([*shoppers, ("none", ["Toys"], None), ("zero", ["Toys"], 0.0)],
                                     "customer_id string, preferences array<string>, budget double")
    columns = "product_id string, category string, subcategory string, price double, probability double, sentiment double"
    found = bot.recommend_within_budget(profiles, spark.createDataFrame([*offers, ("p999", "Toys", "kind 1", None, 1.0, 1.0)], columns),
                                        block_rows=block_rows).collect()
    texts = {" ".join(p) for _, p, _ in shoppers} | {f"{c} {k}" for _, c, k, *_ in offers}
    vectors = {r.text: np.array(r.embedding) for r in bot.embed_texts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}

    def score(preferences, budget, category, kind, price, probability, sentiment):
        a, b = vectors[" ".join(preferences)], vectors[f"{category} {kind}"]
        likeness = a @ b / np.linalg.norm(a) / np.linalg.norm(b)
        return round(0.4 * likeness + 0.3 * probability + 0.2 * sentiment + 0.1 * (1 - abs(price - budget) / budget), 7)

    want = set()
    for shopper, preferences, budget in shoppers:
        scored = [(-score(preferences, budget, *offer[1:]), offer[0]) for offer in offers if offer[1] in preferences and offer[3] <= 1.5 * budget]
        want |= {(shopper, rank, product, -value) for rank, (value, product) in enumerate(sorted(scored)[:3], 1)}
    assert {(r.customer_id, r.rank, r.product_id, round(r.score, 7)) for r in found} == want and len(found) == len(want)


def test_bot_database_holds_each_shoppers_newest_row(spark, sf_mid):
    records = ShopTables(spark, sf_mid).shopper_records
    newest = {}
    for row in records.withColumn("browsing_history", list_items("browsing_history")) \
            .withColumn("purchase_history", list_items("purchase_history")).collect():
        if row.customer_id not in newest or row.loaded_at > newest[row.customer_id].loaded_at:
            newest[row.customer_id] = row
    stored = jobs.bot_database_load(spark, sf_mid)
    assert stored.columns == records.columns
    assert {row.customer_id: row for row in stored.collect()} == newest and stored.count() == len(newest)
