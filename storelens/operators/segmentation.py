"""Customer value and segments: RFM measures, scores, k-means and tiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import strip_ws
from storelens.sources.sinks import checkpoint

DEFAULT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

# Blend of the three normalised measures into the total RFM score.
RFM_WEIGHTS = {"recency": 0.3, "frequency": 0.3, "monetary": 0.4}

# Segment names for k-means clusters, from the lowest centroid to the highest.
KMEANS_TAGS = ("frequent_buyer", "discount_seeker", "new_user", "at_risk", "loyal_customer")

MICROS_PER_DAY = 86_400_000_000


def as_timestamp(value) -> F.Column:
    if isinstance(value, F.Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def customer_segment(segments: DataFrame) -> DataFrame:
    """``customer_id, segment_tag``: the stored tag trimmed and lower-cased; null tags dropped."""
    return (
        segments.select("customer_id", F.lower(strip_ws("segment_tag")).alias("segment_tag"))
        .where(F.col("segment_tag").isNotNull())
    )


def purchases(events: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase events of known customers on catalog products, priced at today's price."""
    return (
        events.where((F.col("event_type") == "purchase") & F.col("customer_id").isNotNull())
        .join(products.select("product_id", "price"), "product_id", "inner")
    )


def rfm_metrics(events: DataFrame, products: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and spend per customer with a dated purchase.

    ``recency`` is whole elapsed days (floor of the time difference over 24 h),
    not calendar days.  Spend is summed as ``decimal(18,2)`` so the total does
    not depend on partition order.
    """
    bought = purchases(events, products).where(F.col("event_ts").isNotNull())
    metrics = bought.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.max("event_ts").alias("last_purchase"),
        F.sum(F.col("price").cast("decimal(18,2)")).cast("decimal(18,2)").alias("total_spent"),
    )
    elapsed = F.unix_micros(as_timestamp(as_of)) - F.unix_micros("last_purchase")
    return metrics.select(
        "customer_id", "frequency", "last_purchase", "total_spent",
        F.floor(elapsed / F.lit(MICROS_PER_DAY)).cast("bigint").alias("recency"),
    )


def one_row(df: DataFrame):
    """The single row of a global aggregate, fetched to the driver (a bounded handful of values)."""
    return df.first()


def _norm(x: str, lo, hi) -> F.Column:
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (F.col(x) - F.lit(lo)).cast("double") / F.lit(float(hi - lo))


def rfm_scores(metrics: DataFrame, weights: dict | None = None) -> DataFrame:
    """Min-max normalise recency, frequency and spend and blend them into ``total_score``.

    A measure that is the same for everybody normalises to 0.  The six
    extremes come from one global aggregate and enter the plan as literals;
    the metrics are checkpointed first so they are computed once.
    """
    w = dict(RFM_WEIGHTS, **(weights or {}))
    m = checkpoint(metrics.select("customer_id", "recency", "frequency",
                                  F.col("total_spent").cast("double").alias("monetary")))
    names = ("recency", "frequency", "monetary")
    stats = one_row(m.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in names for f in (F.min, F.max)]))
    scored = m.select(
        "customer_id",
        *[_norm(c, stats[f"min_{c}"], stats[f"max_{c}"]).alias(f"{c}_norm") for c in names],
    )
    return scored.withColumn(
        "total_score",
        F.lit(w["recency"]) * (F.lit(1.0) - F.col("recency_norm"))
        + F.lit(w["frequency"]) * F.col("frequency_norm")
        + F.lit(w["monetary"]) * F.col("monetary_norm"),
    )


def segment_tiers(scores: DataFrame, premium: float = 0.8, regular: float = 0.5) -> DataFrame:
    """Fixed cuts on the total score: strictly above ``premium`` or ``regular``."""
    return scores.select(
        "customer_id",
        F.col("total_score").alias("score"),
        F.when(F.col("total_score") > premium, "premium")
        .when(F.col("total_score") > regular, "regular")
        .otherwise("new_user").alias("segment_tag"),
    )


def _assign(score: F.Column, centroids: list[float]) -> F.Column:
    """Index of the nearest centroid (sorted ascending); ties go to the lower one."""
    expr = F.lit(0)
    # Walk upwards: move to centroid i when it is strictly nearer than i - 1.
    # For sorted centroids the nearest one is the last i whose midpoint with
    # i - 1 lies strictly below the score.
    for i in range(1, len(centroids)):
        mid_ok = F.abs(score - F.lit(centroids[i])) < F.abs(score - F.lit(centroids[i - 1]))
        expr = F.when(mid_ok, F.lit(i)).otherwise(expr)
    return expr


def _lloyd_weighted(points, weights, k: int, rounds: int = 1000) -> list[float]:
    """Lloyd's algorithm on a small weighted point set (the histogram), in NumPy.

    Starts from weighted quantiles; an emptied cluster is re-seeded at the
    point farthest from its centroid.
    """
    import numpy as np

    order = np.argsort(np.asarray(points, dtype=float))
    x = np.asarray(points, dtype=float)[order]
    w = np.asarray(weights, dtype=float)[order]
    cum = np.cumsum(w) / w.sum()
    c = np.unique(x[np.searchsorted(cum, (np.arange(k) + 0.5) / k)])
    while len(c) < k:
        free = np.setdiff1d(x, c)
        if len(free) == 0:
            break
        c = np.sort(np.append(c, free[-1]))
    for _ in range(rounds):
        mids = (c[1:] + c[:-1]) / 2.0
        idx = np.searchsorted(mids, x, side="left")
        sums = np.bincount(idx, weights=x * w, minlength=len(c))
        counts = np.bincount(idx, weights=w, minlength=len(c))
        new = np.where(counts > 0, sums / np.where(counts > 0, counts, 1.0), c)
        for i in np.flatnonzero(counts == 0):
            far = np.argmax(np.abs(x - new[idx]))
            new[i] = x[far]
        new = np.sort(new)
        if np.array_equal(new, c):
            break
        c = new
    return [float(v) for v in c]


def kmeans_1d(scores: DataFrame, k: int = 5, histogram_buckets: int = 4096) -> list[float]:
    """Lloyd's algorithm on one column, run as Spark aggregates.

    Only bounded summaries reach the driver: a histogram of at most
    ``histogram_buckets`` rows and the k centroids.  The histogram gives
    near-converged starting centroids; exact rounds over the distinct scores
    (with their counts) then run until the cluster sizes repeat: clusters are
    intervals, so equal sizes mean equal members, whatever the last digits of
    the sums.  Each round lowers the squared distances, so the rounds end.  An
    emptied cluster is re-seeded at the score farthest from its centroid.
    """
    values = scores.groupBy(F.col("total_score").alias("x")).agg(F.count(F.lit(1)).alias("n"))
    values = checkpoint(values)  # read again in every round
    bounds = values.agg(F.count(F.lit(1)).alias("d"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    distinct = bounds["d"]
    if distinct == 0:
        return []
    k = min(k, distinct)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if k == 1 or hi == lo:
        centroids = [float(values.agg((F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("m")).first()["m"])]
    else:
        width = (hi - lo) / histogram_buckets
        bucket = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(histogram_buckets - 1))
        hist = values.groupBy(bucket.alias("b")).agg(
            (F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("m"), F.sum("n").alias("w")).collect()
        centroids = _lloyd_weighted([r["m"] for r in hist], [r["w"] for r in hist], k)
        if len(set(centroids)) < k:
            smallest = [r["x"] for r in values.orderBy("x").limit(k).collect()]
            centroids = sorted(float(c) for c in smallest)
    sizes = None
    while True:
        assigned = values.withColumn("c", _assign(F.col("x"), centroids))
        # One global aggregate of k conditional sums: a single pass with
        # map-side partial sums and no grouped shuffle.
        row = assigned.agg(*[F.sum(F.when(F.col("c") == i, F.col("x") * F.col("n"))).alias(f"s{i}")
                             for i in range(k)],
                           *[F.sum(F.when(F.col("c") == i, F.col("n"))).alias(f"n{i}") for i in range(k)]
                           ).first()
        before, sizes = sizes, [row[f"n{i}"] for i in range(k)]
        if sizes == before and all(sizes):
            return centroids
        means = {i: float(row[f"s{i}"]) / float(row[f"n{i}"]) for i in range(k) if row[f"n{i}"]}
        empty = [i for i in range(k) if i not in means]
        if empty:
            # Re-seed each empty cluster at one of the scores farthest from
            # their centroids (distinct, so no two clusters coincide).
            far = (assigned.withColumn("d", F.abs(F.col("x") - F.element_at(
                F.array(*[F.lit(c) for c in centroids]), F.col("c") + 1)))
                .where(~F.col("x").isin(list(means.values())))
                .orderBy(F.desc("d"), "x").limit(len(empty)).collect())
            for i, row in zip(empty, far):
                means[i] = float(row["x"])
        centroids = sorted(means[i] for i in range(k))


def segment_kmeans(scores: DataFrame, k: int = 5, tags=KMEANS_TAGS) -> DataFrame:
    """One-dimensional k-means on ``total_score``; clusters take tags by ascending centroid.

    ``k`` is capped at the number of distinct scores.  The result is a
    converged state: each customer sits with the nearest centroid (ties to the
    lower), each centroid is its members' mean, and no cluster is empty.
    """
    centroids = kmeans_1d(scores, k)
    if not centroids:
        return scores.select("customer_id", F.col("total_score").alias("score"),
                             F.lit(None).cast("double").alias("centroid"),
                             F.lit(None).cast("string").alias("segment_tag")).limit(0)
    index = _assign(F.col("total_score"), centroids) + 1
    return scores.select(
        "customer_id",
        F.col("total_score").alias("score"),
        F.element_at(F.array(*[F.lit(c) for c in centroids]), index).alias("centroid"),
        F.element_at(F.array(*[F.lit(t) for t in tags[:len(centroids)]]), index).alias("segment_tag"),
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers per normalised segment and their share of all segmented rows, to 1 place."""
    counts = customer_segment(segments).groupBy("segment_tag").agg(F.count(F.lit(1)).alias("customer_count"))
    total = one_row(customer_segment(segments).agg(F.count(F.lit(1)).alias("n")))["n"]
    return counts.select(
        "segment_tag", "customer_count",
        F.round(F.lit(100.0) * F.col("customer_count") / F.lit(max(total, 1)), 1).alias("percentage"),
    )


def segment_preferences(events: DataFrame, segments: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases per segment and catalog product, ranked within the segment.

    Purchases are first counted per customer and product (partial aggregate),
    then joined to the customer's segment, so a heavy buyer adds one row.
    """
    per_customer = purchases(events, products).groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"))
    counts = (
        per_customer.join(customer_segment(segments), "customer_id", "inner")
        .groupBy("segment_tag", "product_id")
        .agg(F.sum("n").alias("purchase_count"))
    )
    from storelens.operators.ranking import row_number_within

    return row_number_within(counts, "segment_tag", [F.desc("purchase_count"), F.asc("product_id")])
