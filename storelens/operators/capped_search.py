"""First K items by id among those priced at or under a per-query cap.

``budget_candidates`` asks, for each (category, price cap), for the first K
offers of the category by id whose price fits the cap.  Joining every query
to every offer of its category grows with queries x offers.  Instead the
offers of each category are grouped, in id order, into a tree: a node covers
consecutive offers (``fanout`` children per node) and keeps the K smallest
prices below it.  A query walks down the tree keeping, at each level, only
the leading nodes (in id order) needed to reach K qualifying offers — it can
count the qualifying offers of a node from the stored prices, capped at K.
Per query and level that is at most K x fanout rows, whatever the category
size, and the result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.interests import salted_lookup
from storelens.operators.ranking import row_number_within
from storelens.sources.sinks import checkpoint


def _fits(prices: str, cap: str) -> F.Column:
    return F.size(F.filter(F.col(prices), lambda p: p <= F.col(cap)))


def _frontier(rows: DataFrame, k: int, parts: int) -> DataFrame:
    """Per query, the leading nodes (by position) whose earlier qualifying count is still below k.

    The queries are dealt to ``parts`` tasks by their number: their rows are
    short, but grow to hundreds per query in the next step.
    """
    w = Window.partitionBy("group", "cap").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    return rows.where(F.col("n_fit") > 0).select("group", "cap", "node", "n_fit").repartition(parts, "group", "cap").withColumn(
        "_before", F.coalesce(F.sum("n_fit").over(w), F.lit(0))
    ).where(F.col("_before") < k).drop("_before")


ITEMS_PER_PART = 1_000_000
#: Queries that one task follows down the tree.
QUERIES_PER_PART = 2_000


def first_k_under_cap(items: DataFrame, queries: DataFrame, k: int, fanout: int = 32,
                      items_per_part: int = ITEMS_PER_PART, queries_per_part: int = QUERIES_PER_PART) -> DataFrame:
    """``group, cap, item_id, price``: per query the first ``k`` items by id with ``price <= cap``.

    items:   ``group, item_id, price`` (price not null)
    queries: ``group, cap`` (distinct pairs)

    Items are range-partitioned by (group, id) and numbered inside each
    partition, so no task sorts a whole group; leaf nodes are runs of
    ``fanout`` consecutive items of one partition, numbered per group the
    same way (:func:`storelens.operators.ranking.row_number_within`).
    """
    parts = max(1, math.ceil(items.count() / items_per_part))
    placed = checkpoint(items.repartitionByRange(parts, "group", "item_id")
                        .withColumn("part", F.spark_partition_id()))
    local = placed.withColumn(
        "leaf", F.floor((F.row_number().over(Window.partitionBy("group", "part").orderBy("item_id")) - 1) / fanout))
    leaves = local.groupBy("group", "part", "leaf").agg(
        F.slice(F.array_sort(F.collect_list("price")), 1, k).alias("prices"))
    leaves = checkpoint(row_number_within(leaves, "group", [F.asc("part"), F.asc("leaf")], "node")
                        .withColumn("node", F.col("node") - 1))
    largest = leaves.agg(F.max("node")).first()[0]
    if largest is None:
        return items.sparkSession.createDataFrame([], "group string, cap double, item_id string, price double")
    levels = 1 + max(0, math.ceil(math.log(largest + 1, fanout)))

    # Level 1 is the leaves; each level above merges `fanout` consecutive nodes
    # and keeps their k smallest prices.  Upper levels are small and recomputed
    # from the checkpointed leaves rather than stored.
    tree = {1: leaves.select("group", "node", "prices")}
    for level in range(2, levels + 1):
        tree[level] = tree[level - 1].groupBy("group", F.floor(F.col("node") / fanout).alias("node")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("prices"))), 1, k).alias("prices"))

    queries = checkpoint(queries)
    query_parts = max(1, math.ceil(queries.count() / queries_per_part))
    # The top level has at most one node per group.
    top = salted_lookup(queries, tree[levels], "group", "cap")
    frontier = _frontier(top.withColumn("n_fit", _fits("prices", "cap")), k, query_parts).select("group", "cap", "node")
    for level in range(levels - 1, 0, -1):
        children = tree[level].withColumn("parent", F.floor(F.col("node") / fanout))
        step = salted_lookup(frontier.withColumnRenamed("node", "parent"), children, ["group", "parent"], "cap")
        frontier = _frontier(step.withColumn("n_fit", _fits("prices", "cap")), k, query_parts).select("group", "cap", "node")
    leaf_of = leaves.select("group", "node", "part", "leaf")
    members = local.select("group", "part", "leaf", "item_id", "price")
    chosen = frontier.join(leaf_of, ["group", "node"], "inner").select("group", "cap", "part", "leaf")
    fitting = salted_lookup(chosen, members, ["group", "part", "leaf"], "cap").where(F.col("price") <= F.col("cap")) \
        .select("group", "cap", "item_id", "price").repartition(query_parts, "group", "cap")
    w = Window.partitionBy("group", "cap").orderBy("item_id")
    return fitting.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k) \
        .select("group", "cap", "item_id", "price")
